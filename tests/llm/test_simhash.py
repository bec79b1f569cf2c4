"""Tests for SimHash against a per-bit majority vote reference and a brute-force all-pairs comparison."""

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from lossrank.llm import queries, simhash
from lossrank.llm.simhash_kernels import TILE, find_near_pairs, find_spanning_edges
from lossrank.runtime import create_small_df
from tests.llm.support import (
    documents,
    to_sorted_tuples,
    make_edge_case_documents,
    make_edge_case_rows,
)
from tests.support import physical_plan


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_clusters(fingerprints, radius=2):
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]
    return reference_connected_components(fingerprints, edges)


def make_clustered_fingerprints():
    """Return random fingerprints plus a dense cluster within a small Hamming distance of one of them."""
    rng = random.Random(7)
    values = [rng.getrandbits(64) for _ in range(100)]
    values += [
        values[0] ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 4)))
        for _ in range(500)
    ]
    return np.unique(np.array(values, np.uint64)).view(np.int64)


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_tiled_search_matches_brute_force_clusters(radius):
    fingerprints = make_clustered_fingerprints()
    edges = list(
        zip(
            *(
                endpoints.tolist()
                for endpoints in find_spanning_edges([fingerprints], radius)
            )
        )
    )
    assert len(edges) < len(fingerprints)
    assert reference_connected_components(
        fingerprints.tolist(), edges
    ) == brute_force_clusters({n: n for n in fingerprints.tolist()}, radius)


def test_tiles_with_distant_population_counts_are_skipped():
    assert (
        list(
            find_near_pairs(
                np.full(TILE, 0b1, np.uint64), np.full(TILE, 0b1111, np.uint64), 2
            )
        )
        == []
    )


@pytest.mark.parametrize("radius", [2, 3])
def test_splitting_oversized_buckets_preserves_connectivity(
    spark, like_a_cluster, radius
):
    fingerprints = make_clustered_fingerprints().tolist()
    edges = simhash.find_near_duplicate_edges(
        create_small_df(spark, [(n,) for n in fingerprints], "fingerprint long"),
        radius,
        block_size=32,
    )
    assert reference_connected_components(
        fingerprints, edges.collect()
    ) == brute_force_clusters({n: n for n in fingerprints}, radius)


def test_clusters_sample_documents_and_near_duplicates(spark, tiny_dir, tmp_path):
    docs = pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    docs += [
        doc | {"doc_id": -1 - doc["doc_id"], "text": f"{doc['text']} postscript"}
        for doc in docs
    ]
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")
    fingerprints = {doc["doc_id"]: fingerprint(doc["text"]) for doc in docs}
    groups = brute_force_clusters(fingerprints)
    assert (
        len(set(groups.values())) < len(set(fingerprints.values())) < len(fingerprints)
    )
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert to_sorted_tuples(
        queries.simhash_groups(spark, str(tmp_path)).collect()
    ) == to_sorted_tuples(expected)


def test_deduplicates_edge_case_rows_with_one_shuffle_per_join_side(
    spark, like_a_cluster
):
    docs = make_edge_case_documents(spark)
    actual = [
        (doc_id, value % 2**64, group)
        for doc_id, value, group in simhash.near_duplicate_groups(docs).collect()
    ]
    fingerprints = [
        (doc_id, fingerprint(text)) for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, value, doc_id if value else 0) for doc_id, value in fingerprints
    )

    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert (
        deduplicated_df.columns,
        physical_plan(deduplicated_df).count("Exchange hashpartitioning"),
    ) == (docs.columns, 2)
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id").collect()
    ) == to_sorted_tuples((n,) for n in [None, None, *range(3, 10), 100])


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
