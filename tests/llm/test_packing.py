"""Tests for sequence packing: each token is packed exactly once, within all limits and with little padding."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lossrank.llm import bpe, packing, queries
from lossrank.llm.packing import SequenceLimits, fill_sequences, pack_examples
from lossrank.runtime import create_small_df
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def token_ids():
    tokenizer = Tokenizer.from_file(bpe.resolve_tokenizer_path("byte_bpe_50k.json"))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


def assert_contiguous_offsets(chunks, max_tokens):
    for _, sequence in chunks.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == list(sequence.length.cumsum() - sequence.length)
        assert sequence.length.sum() <= max_tokens


def test_greedy_selection_maximizes_dot_product():
    rng = random.Random(3)
    capacity = np.array([100, 5, 40])
    demands = [
        (n, 1, rng.randint(0, min(n, 40))) for n in rng.choices(range(1, 70), k=150)
    ]
    unassigned = set(range(len(demands)))
    for members in fill_sequences(demands, SequenceLimits(*capacity)):
        remaining = capacity.copy()
        for member in members:
            scores = {
                i: np.sum(demands[i] * remaining / capacity**2)
                for i in unassigned
                if (demands[i] <= remaining).all()
            }
            assert scores[member] == pytest.approx(max(scores.values()))
            unassigned.remove(member)
            remaining -= demands[member]
        assert not any((demands[i] <= remaining).all() for i in unassigned)
    assert not unassigned


def test_pairs_long_prompts_with_long_responses_and_preserves_tie_order():
    demands = [(5, 1, 5), (5, 1, 5), (5, 1, 1), (5, 1, 1)]
    assert list(
        fill_sequences(demands, SequenceLimits(tokens=10, segments=4, loss_tokens=6))
    ) == [[0, 2], [1, 3]]


def test_instruction_data_respects_all_limits_across_pools(spark, monkeypatch):
    monkeypatch.setattr(packing, "POOL_PIECES", 40)
    rng = random.Random(5)
    masks = [
        b"\0" * rng.randint(0, 70) + b"\1" * rng.randint(1, 30) for _ in range(120)
    ]
    rows = [(i, rng.randbytes(4 * len(mask)), mask) for i, mask in enumerate(masks)]
    edge_case_rows = [
        (500, None, None),
        (501, b"", b"\1"),
        (502, bytes(12), None),
        (503, bytes(12), b"\0"),
    ]
    examples = with_conflicting_columns(
        create_small_df(
            spark, rows + edge_case_rows, "key long, tokens binary, mask binary"
        )
    ).coalesce(2)
    chunks = pack_examples(
        examples, SequenceLimits(64, 3, 24), "key", "tokens", "mask"
    ).toPandas()

    assert_contiguous_offsets(chunks, 64)
    sequences = chunks.groupby("sequence_id").loss_tokens
    assert (sequences.size().max(), sequences.sum().max()) == (3, 24)
    by_example = chunks.sort_values("start").groupby("key")
    assert by_example.ids.agg(b"".join).to_dict() == {
        key: ids for key, ids, _ in rows + edge_case_rows if ids
    }
    assert list(by_example.loss_tokens.sum()) == [*map(sum, masks), 3, 2]


def test_edge_case_rows_and_empty_input(spark, token_ids):
    chunks = queries.packing_manifest(make_edge_case_documents(spark)).toPandas()
    assert_contiguous_offsets(chunks, 1024)
    token_counts = sorted(len(token_ids(text)) for _, text, *_ in make_edge_case_rows())
    assert (sorted(chunks.doc_tokens[chunks.start == 0]), chunks.length.sum()) == (
        token_counts,
        sum(token_counts),
    )
    assert queries.packing_manifest(documents(spark, [])).collect() == []


def test_sample_documents_are_packed_losslessly_with_little_padding(
    spark, tiny_dir, token_ids
):
    chunks = queries.packed_sequences(spark, tiny_dir).toPandas().sort_values("start")
    assert_contiguous_offsets(chunks, 1024)
    assert chunks.length.sum() > 0.97 * 1024 * chunks.sequence_id.nunique()
    for doc in pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist():
        ids, doc_chunks = token_ids(doc["text"]), chunks[chunks.doc_id == doc["doc_id"]]
        assert [*doc_chunks.start, len(ids)] == [0, *doc_chunks.length.cumsum()]
        assert list(doc_chunks.ids_crc32) == [
            zlib.crc32(ids[start:][:length])
            for start, length in zip(doc_chunks.start, doc_chunks.length)
        ]
