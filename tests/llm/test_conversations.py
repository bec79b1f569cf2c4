"""Tests for conversation packing: each turn appears once, in order, and only assistant responses contribute to the loss."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lossrank.llm import bpe
from lossrank.llm.conversations import pack_conversations
from lossrank.llm.packing import SequenceLimits
from lossrank.runtime import create_small_df
from lossrank.sources.tables import read_table
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import physical_plan

TURN_SCHEMA = "conv_id long, turn int, role string, text string"
END = 50256


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.Vocabulary.load(spark, bpe.resolve_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def rendered():
    """Return a function that encodes (role, text) pairs as token IDs and a loss mask using the tokenizers library."""
    tokenizer = Tokenizer.from_file(bpe.resolve_tokenizer_path("byte_bpe_50k.json"))

    def render(turns):
        ids, mask = [], []
        for role, text in turns:
            header, body = tokenizer.encode_batch(
                [f"{role or ''}\n", text or ""], add_special_tokens=False
            )
            ids += [*header.ids, *body.ids, END]
            mask += [0] * len(header) + [role == "assistant"] * (len(body) + 1)
        return np.array(ids, "<u4").tobytes(), bytes(mask)

    return render


def concat_chunks(chunks):
    sorted_chunks = chunks.sort_values(["first_turn", "start"])
    return b"".join(sorted_chunks.ids), b"".join(sorted_chunks.loss_mask)


def test_sample_conversations_are_packed_losslessly_within_limits(
    spark, tiny_dir, vocabulary, rendered
):
    packed_df = pack_conversations(
        read_table(spark, tiny_dir, "conversations"),
        vocabulary,
        END,
        SequenceLimits(1024, 4, 512),
    )
    assert physical_plan(packed_df).count("Exchange") == 1
    chunks = packed_df.toPandas()
    sequences = (
        chunks.assign(segments=1)
        .groupby("sequence_id")[["length", "segments", "loss_tokens"]]
        .sum()
    )
    assert (sequences.max() <= [1024, 4, 512]).all()

    turns = (
        pq.read_table(f"{tiny_dir}/conversations.parquet")
        .to_pandas()
        .sort_values(["turn", "role", "text"])
    )
    for conv_id, conv_turns in turns.groupby("conv_id"):
        ids, mask = rendered(
            zip(conv_turns.role.fillna(""), conv_turns.text.fillna(""))
        )
        conv_chunks = chunks[chunks.conv_id == conv_id]
        assert concat_chunks(conv_chunks) == (ids, mask)
        assert len(conv_chunks) == 1 or len(mask) > 1024 or sum(mask) > 512


def test_large_conversation_is_split_after_assistant_turns_across_partitions(
    spark, vocabulary, rendered, like_a_cluster
):
    # The chat turns are synthetic test data.
    chat = [
        ("user", "What comes next?"),
        ("assistant", "The following number comes next."),
    ] * 1500
    turns = create_small_df(
        spark, [(7, i, *turn) for i, turn in enumerate(chat)][::-1], TURN_SCHEMA
    )
    chunks = pack_conversations(
        turns, vocabulary, END, SequenceLimits(64, 8, 16)
    ).toPandas()
    assert concat_chunks(chunks) == rendered(chat)
    assert set(chunks.ids) == {rendered(chat[:4])[0]}
    assert (chunks.sequence_id // 2**32).value_counts(normalize=True).max() < 0.3


def test_edge_case_turns_and_empty_input(spark, vocabulary, rendered):
    # The chat turns are synthetic test data.
    tied_rows = [
        (1, 0, None, None),
        (1, 1, "assistant", ""),
        (1, 1, "user", "Again"),
        (1, 1, "user", "Again"),
    ]
    null_key_rows = [
        (None, 0, "user", "Hi"),
        (None, 1, "assistant", "Hello"),
        (2, None, "user", "Hi"),
        (None,) * 4,
    ]
    long_rows = [
        (3, 0, "user", "Go on"),
        (3, 1, "assistant", generate_text("answer", 5_000)),
    ]
    turns = with_conflicting_columns(
        create_small_df(spark, tied_rows + null_key_rows + long_rows, TURN_SCHEMA)
    )
    chunks = pack_conversations(turns, vocabulary, END).toPandas()
    for conv_id, rows in ((1, tied_rows), (3, long_rows)):
        assert concat_chunks(chunks[chunks.conv_id == conv_id]) == rendered(
            row[2:] for row in rows
        )
    assert sorted(chunks.ids[~chunks.conv_id.isin([1, 3])]) == sorted(
        rendered([row[2:]])[0] for row in null_key_rows
    )
    assert pack_conversations(turns.limit(0), vocabulary, END).collect() == []
