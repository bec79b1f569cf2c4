"""Test BPE encoding and decoding against the tokenizers library as a reference."""

import hashlib
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lossrank.llm import bpe, bpe_codec, queries
from tests.llm.support import (
    documents,
    to_sorted_tuples,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)

EDGE_CASE_CHARS = [*" \n\t\r\x0b\x1c\x85\xa0  　'.,!aésßΣ1́"]
EDGE_CASE_CHARS += ["  ", "'ll", "aaa", "</w>", "<|endoftext|>", "qzj"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return bpe.resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path):
    return bpe_codec.Codec(Path(path).read_text(encoding="utf-8"))


def reference_round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), tokenizer.decode(
        ids, skip_special_tokens=False
    )


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_CHARS) | st.text(max_size=3), max_size=25
        ).map("".join),
        max_size=6,
    )
)
def test_round_trip_matches_reference_for_arbitrary_text(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert list(zip(ids.to_pylist(), codec.decode(ids).to_pylist())) == [
        reference_round_trip(library, text) for text in texts
    ]


def test_forced_cuts_match_byte_pairs_absent_from_all_tokens(codec, library):
    tokens = "\n".join(token.removesuffix("</w>") for token in library.get_vocab())
    word = "theq7zx#jqing"
    split_mask = codec.forced_cuts(np.array(list(word.encode()))).tolist()[:-1]
    assert split_mask == [word[i : i + 2] not in tokens for i in range(len(word) - 1)]
    assert set(split_mask) == {False, True}


def test_decode_matches_reference_for_unknown_ids_and_invalid_utf8(codec, library):
    rows = [[72, 999_999, 127, 72], [], [999_999], [300]]
    decoded = codec.decode(pa.array([np.array(ids, "<u4").tobytes() for ids in rows]))
    assert decoded.to_pylist() == library.decode_batch(rows, skip_special_tokens=False)


def test_encode_matches_reference_when_cache_is_full(codec, library, monkeypatch):
    monkeypatch.setattr(bpe_codec, "MEMO_WORDS", 20)
    for text in (generate_text(1, 200), generate_text(2, 200), generate_text(1, 300)):
        assert (
            codec.encode(pa.array([text]))[0].as_py()
            == reference_round_trip(library, text)[0]
        )


def test_encode_matches_reference_with_small_merge_batches_and_cache_compaction(
    codec, library, monkeypatch
):
    monkeypatch.setattr(bpe_codec, "MERGE_BYTES", 50)
    monkeypatch.setattr(bpe_codec, "MEMO_CHUNKS", 2)
    for seed in (3, 4, 5, 6, 3, 5):
        text = f"{generate_text(seed, 100)} {'long' * 40}"
        assert (
            codec.encode(pa.array([text]))[0].as_py()
            == reference_round_trip(library, text)[0]
        )


def test_round_trip_handles_edge_cases_and_empty_input(spark, path, library):
    vocabulary = bpe.Vocabulary.load(spark, path)
    docs = make_edge_case_documents(spark)
    expected = [
        (doc_id, *reference_round_trip(library, text))
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert to_sorted_tuples(
        bpe.round_trip(docs, vocabulary).collect()
    ) == to_sorted_tuples(expected)
    decoded = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert to_sorted_tuples(decoded.collect()) == to_sorted_tuples(
        (doc_id, text) for doc_id, _, text in expected
    )
    assert bpe.round_trip(documents(spark, []), vocabulary).collect() == []


def test_rejects_unsupported_tokenizer(spark, path, tmp_path):
    tokenizer_config = json.loads(Path(path).read_text(encoding="utf-8")) | {
        "pre_tokenizer": {"type": "Whitespace"}
    }
    (tmp_path / "other.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(spark, str(tmp_path / "other.json"))


def test_sample_document_digests_match_reference(spark, tiny_dir):
    tokenizer = Tokenizer.from_file(bpe.resolve_tokenizer_path("word_bpe_49k.json"))
    actual = {
        doc_id: values
        for doc_id, *values in queries.bpe_round_trip(spark, tiny_dir).collect()
    }
    for doc in pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist():
        ids, decoded = reference_round_trip(tokenizer, doc["text"])
        digests = [hashlib.sha256(data).hexdigest() for data in (ids, decoded.encode())]
        assert actual[doc["doc_id"]] == [len(ids) // 4, *digests]
