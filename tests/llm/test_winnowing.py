"""Tests for winnowing against a rolling-hash, sliding-window reference implementation."""

import re

import pytest
import xxhash

from lossrank.llm.winnowing import (
    DEFAULT_WINNOWING,
    WinnowingSettings,
    fingerprint_documents,
    jaccard_similarity,
    matching_fingerprints,
)
from lossrank.runtime import create_small_df
from tests.llm.support import (
    documents,
    to_sorted_tuples,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import physical_plan


def marks(text, k=5, window=8):
    word_hashes = [
        xxhash.xxh64_intdigest(word.encode(), 42)
        for word in re.findall(r"[^\x20\x09-\x0D]+", text or "")
    ]
    word_hashes += [0] * (k - len(word_hashes)) if word_hashes else []
    kgram_hashes, rolling_hash = [], 0
    for i, incoming in enumerate(word_hashes):
        outgoing = word_hashes[i - k] << k if i >= k else 0
        rolling_hash = (rolling_hash << 1 ^ outgoing ^ incoming) % 2**64
        kgram_hashes += (
            [rolling_hash - (rolling_hash >> 63 << 64)] if i >= k - 1 else []
        )
    starts = range(max(len(kgram_hashes) - window + 1, bool(kgram_hashes)))
    windows = (range(len(kgram_hashes))[start : start + window] for start in starts)
    return [
        (i, kgram_hashes[i])
        for i in sorted(
            {
                min(positions, key=lambda i: (kgram_hashes[i] >> 32, -i))
                for positions in windows
            }
        )
    ]


@pytest.mark.parametrize("k, window", [(5, 8), (2, 3), (1, 1)])
def test_edge_case_fingerprints_match_reference(spark, k, window):
    result = fingerprint_documents(
        make_edge_case_documents(spark), winnowing=WinnowingSettings(k, window)
    )
    actual = [(row.doc_id, list(map(tuple, row.marks))) for row in result.collect()]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, marks(text, k, window)) for doc_id, text, *_ in make_edge_case_rows()
    )
    assert not any(
        operator in physical_plan(result)
        for operator in ("Exchange", "Python", "Arrow")
    )


def test_ties_select_rightmost_position(spark):
    [row] = fingerprint_documents(
        documents(spark, ["a a a a a a"]), winnowing=WinnowingSettings(2, 3)
    ).collect()
    assert [fingerprint.position for fingerprint in row.marks] == [2, 3, 4]


def test_detects_and_locates_shared_passages_of_guaranteed_length(spark):
    shared_passages = [
        generate_text(n, DEFAULT_WINNOWING.guaranteed_words) for n in range(60)
    ]
    pairs = [
        (
            n,
            f"{generate_text('a', n)} {passage} {generate_text('b', 9)}",
            f"{generate_text('c', 7)} {passage}",
        )
        for n, passage in enumerate(shared_passages)
    ]
    fingerprints_df = create_small_df(
        spark, pairs, "n int, a string, b string"
    ).selectExpr(
        "n",
        f"{DEFAULT_WINNOWING.marks('a')} AS a",
        f"{DEFAULT_WINNOWING.marks('b')} AS b",
    )
    comparison_df = fingerprints_df.selectExpr(
        "n",
        matching_fingerprints("a", "b"),
        jaccard_similarity("a", "b"),
        jaccard_similarity("a", "a"),
    )
    for n, matches, similarity, self_similarity in comparison_df.collect():
        assert {match.position - match.other_position for match in matches} == {n - 7}
        assert 0 < similarity < self_similarity == 1


def test_empty_input(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
