"""Tests for connected components, overlapping range partitions and size-based rebatching."""

import random

import pyarrow as pa
import pytest

from lossrank.llm import tables
from lossrank.llm.batches import rebatch_by_size
from lossrank.llm.components import connected_components
from lossrank.llm.neighbours import partition_with_overlap
from lossrank.runtime import create_small_df


@pytest.mark.parametrize(
    "broadcast_limit", [tables.SMALL_LOOKUP_BYTES, 0], ids=["broadcast", "salted"]
)
def test_connected_components_handles_chain_and_star_graphs(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(tables, "SMALL_LOOKUP_BYTES", broadcast_limit)
    chain_edges = [(n, n + 1) for n in range(20)]
    star_edges = [(1000, 1001 + n) for n in range(300)]
    edges = create_small_df(
        spark,
        [*chain_edges, *star_edges, (3, 2), (500, 500), (501, None)],
        "x long, y long",
    )
    components = (
        connected_components(edges)
        .rows.toPandas()
        .groupby("component")
        .node.agg(frozenset)
    )
    assert set(components) == {frozenset(range(21)), frozenset(range(1000, 1301))}


@pytest.mark.parametrize(
    "n_rows, wrap", [(200, False), (200, True), (1, True), (0, True)]
)
def test_each_row_is_colocated_with_both_neighbours(
    spark, like_a_cluster, n_rows, wrap
):
    keys = sorted(random.Random(1).sample(range(-(10**12), 10**12), n_rows))
    partitioned = partition_with_overlap(
        create_small_df(spark, [(key,) for key in keys], "k long"), "k", wrap=wrap
    )
    windows = []
    for _, partition in (
        partitioned.selectExpr("*", "spark_partition_id() AS part")
        .toPandas()
        .groupby("part")
    ):
        padded = [None, *partition.k, None]
        windows += [
            tuple(padded[i : i + 3])
            for i, side in enumerate(partition.side)
            if side == 0
        ]
        assert len(partition) < 60
    padded = [*keys[-1:], *keys, *keys[:1]] if wrap else [None, *keys, None]
    assert windows == [tuple(padded[i : i + 3]) for i in range(n_rows)]


def test_rebatch_splits_after_row_that_reaches_size_limit():
    batch = pa.record_batch({"text": ["aaa", None, "bbb", "c" * 20, "", "d"]})
    actual = [
        chunk["text"].to_pylist()
        for chunk in rebatch_by_size([batch.slice(0, 0), batch], "text", 5)
    ]
    assert actual == [["aaa", None, "bbb"], ["c" * 20], ["", "d"]]
