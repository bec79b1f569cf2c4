"""Connected components by iterative graph contraction, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lossrank.functions.text import aliased_columns
from lossrank.llm.tables import Lookup
from lossrank.sources.tables import write_scratch_table


def connected_components(edges: DataFrame) -> Lookup:
    """Map each non-isolated ``node`` to its ``component``, which is identified by one of its nodes.

    ``edges`` has two columns of the same type. Edge direction, duplicates, self-loops and edges with a null
    endpoint are ignored.

    Each iteration merges every node into the node with the lowest hash among itself and its neighbours, then
    rewrites the edges between the merged nodes. Hashing randomizes the node order along a path, so the graph shrinks
    by a roughly constant fraction per iteration. High-degree nodes are handled with partial aggregation and a salted
    join, so no task holds a full adjacency list or component. Each iteration is materialized to shared storage.
    """
    merge_maps = []
    remaining = _materialize_edges(edges.toDF("a", "b"))
    while not remaining.isEmpty():
        merge_maps.append(_compute_merges(remaining))
        merged = merge_maps[-1].attach(
            merge_maps[-1].attach(remaining, "a", component="new_a"),
            "b",
            component="new_b",
        )
        remaining = _materialize_edges(merged.selectExpr("new_a AS a", "new_b AS b"))

    components = (
        merge_maps.pop()
        if merge_maps
        else Lookup(remaining.toDF("node", "component"), 0)
    )
    for merge_map in reversed(merge_maps):
        joined = components.attach(merge_map.rows, "component", component="later")
        components = Lookup.store(
            joined.selectExpr("node", "coalesce(later, component) AS component"),
            "components",
        )
    return components


def _materialize_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return write_scratch_table(undirected.distinct(), "links")


def _compute_merges(edges: DataFrame) -> Lookup:
    min_endpoint = "least(struct(xxhash64(a) AS hash, a AS node), struct(xxhash64(b) AS hash, b AS node))"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint} AS offer"
    )
    return Lookup.store(
        candidates.groupBy("node").agg(*aliased_columns(component="min(offer).node")),
        "merges",
    )
