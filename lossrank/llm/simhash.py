"""Near-duplicate detection with SimHash (Charikar, 2002) and an exact, tiled comparison of the fingerprints.

Texts are read once and never shuffled, and fingerprints are deduplicated before comparison. Edges are found with
XOR and popcount over tiles, skipping tile pairs whose popcounts differ by more than the Hamming radius.

An all-pairs comparison would be quadratic in corpus size. Two fingerprints within Hamming distance ``radius`` match
on at least one of ``radius + 1`` bands, so bucketing by band value (the ``cell`` column) misses no edges. Oversized
buckets are split into blocks, and each pair of blocks within a bucket is a bounded unit of work.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lossrank.functions.text import aliased_columns, quoted
from lossrank.llm.batches import rebatch_by_size
from lossrank.llm.components import connected_components
from lossrank.llm.expressions import ascii_lower, let, shingles, words
from lossrank.llm.simhash_kernels import majority_bits, find_spanning_edges
from lossrank.llm.tables import Lookup, row_struct
from lossrank.runtime import get_cluster_parallelism, limit_arrow_batch_size
from lossrank.sources.tables import write_scratch_table

SHINGLE_WORDS = 3
RADIUS = 2

# Fingerprints per block. Buckets target half this size, so only skewed buckets are split.
BLOCK_SIZE = 4_096

HASHES_PER_BATCH = 250_000


def compute_fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id and 64-bit SimHash ``fingerprint`` of each row.

    Text is ASCII-lowercased and split into word shingles. A bit is set if it is set in more than half of their XXH64
    hashes, including duplicates. Text shorter than ``shingle_words`` is one shingle. Null or blank text hashes to 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "hashes", HASHES_PER_BATCH):
            yield pa.record_batch(
                [batch["id"], majority_bits(batch["hashes"])], ["id", "fingerprint"]
            )

    limit_arrow_batch_size(docs.sparkSession)
    hashes_expr = let(
        shingles("_words", shingle_words, "xxhash64({})"),
        _words=words(ascii_lower(quoted(text_column))),
    )
    hashes_df = docs.selectExpr(
        f"{quoted(id_column)} AS id", f"{hashes_expr} AS hashes"
    )
    return hashes_df.mapInArrow(
        fingerprint_batches, f"id {hashes_df.dtypes[0][1]}, fingerprint long"
    ).withColumnRenamed("id", id_column)


def find_near_duplicate_edges(
    distinct_fingerprints_df: DataFrame,
    radius: int = RADIUS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all ``fingerprint`` pairs within ``radius``."""
    if not 0 <= radius < 64:
        raise ValueError(f"radius must lie between 0 and 63, not {radius}.")

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blocks in batch["blocks"]:
                edges = find_spanning_edges(
                    [block.values.to_numpy() for block in blocks], radius
                )
                yield pa.record_batch(list(edges), ["a", "b"])

    n_buckets = max(1, math.ceil(2 * distinct_fingerprints_df.count() / block_size))
    band_bounds = [64 * band // (radius + 1) for band in range(radius + 2)]
    bands = (
        f"shiftrightunsigned(shiftleft(fingerprint, {low}), {64 - high + low})"
        for low, high in pairwise(band_bounds)
    )
    bucket_exprs = ", ".join(
        f"{n * n_buckets} + pmod(xxhash64({band}), {n_buckets})"
        for n, band in enumerate(bands)
    )
    bucketed_df = distinct_fingerprints_df.selectExpr(
        "fingerprint", f"explode(array({bucket_exprs})) AS cell"
    )

    block_counts_df = bucketed_df.groupBy("cell").agg(
        *aliased_columns(n_blocks=f"ceil(count(*) / {block_size})")
    )
    return (
        Lookup.store(block_counts_df.filter("n_blocks > 1"), "crowded-cells")
        .attach(bucketed_df, "cell")
        .fillna({"n_blocks": 1})
        .groupBy(
            "cell",
            "n_blocks",
            *aliased_columns(block="pmod(hash(fingerprint), n_blocks)"),
        )
        .agg(*aliased_columns(members="collect_list(fingerprint)"))
        .selectExpr(
            "cell", "block", "members", "explode(sequence(0, n_blocks - 1)) AS partner"
        )
        .selectExpr(
            "array(cell, least(block, partner), greatest(block, partner)) AS pair",
            "members",
        )
        .repartition(get_cluster_parallelism(bucketed_df.sparkSession), "pair")
        .groupBy("pair")
        .agg(*aliased_columns(blocks="collect_list(members)"))
        .mapInArrow(compare_blocks, "a long, b long")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Null and blank texts share a fingerprint, so they form one group. Duplicate rows are preserved. ``component_id``
    is null only if every id in the group is null. Empty input returns an empty result.
    """
    fingerprints_df = compute_fingerprints(docs, shingle_words, id_column, text_column)
    fingerprints_df = write_scratch_table(
        fingerprints_df.toDF("id", "fingerprint"), "prints"
    )
    distinct_df = write_scratch_table(
        fingerprints_df.groupBy("fingerprint").agg(
            *aliased_columns(first="min(id)", n_rows="count(*)")
        ),
        "distinct",
    )
    components = connected_components(
        find_near_duplicate_edges(distinct_df.select("fingerprint"), radius)
    )

    # Only fingerprints with exact or near duplicates need a lookup; all other rows are singleton groups.
    duplicates_df = components.attach(distinct_df, "fingerprint").filter(
        "n_rows > 1 OR component IS NOT NULL"
    )
    root_expr = "coalesce(component, fingerprint) AS root"
    duplicates_df = write_scratch_table(
        duplicates_df.selectExpr("fingerprint", "first", root_expr), "grouped"
    )
    min_id_by_root = Lookup.store(
        duplicates_df.groupBy("root").agg(*aliased_columns(leader="min(first)")),
        "leaders",
    )
    component_id_lookup = Lookup.store(
        min_id_by_root.attach(duplicates_df, "root").select("fingerprint", "leader"),
        "led",
    )
    return component_id_lookup.attach(fingerprints_df, "fingerprint").selectExpr(
        f"id AS {quoted(id_column)}",
        "fingerprint",
        "coalesce(leader, id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the lowest id (nulls first), with ties broken by text hash."""
    # Match the stored column's type. A mismatch would add a cast to the join key and cause an extra shuffle.
    stored_type = f"struct<id:{dict(docs.dtypes)[id_column]},text_hash:bigint>"
    key_expr = f"cast(struct({quoted(id_column)}, xxhash64({quoted(text_column)})) AS {stored_type})"
    keyed_df = docs.selectExpr(
        f"{key_expr} AS identity",
        f"{quoted(text_column)} AS text",
        f"{row_struct(docs)} AS row",
    )
    groups_df = near_duplicate_groups(keyed_df, shingle_words, radius, "identity")
    canonical_keys_df = (
        groups_df.filter("identity = component_id").select("identity").distinct()
    )
    # Duplicate rows are pruned map-side before the only shuffle of the texts, and the join reuses that shuffle.
    numbered_df = keyed_df.withColumn(
        "copy", expr("row_number() OVER (PARTITION BY identity ORDER BY identity)")
    )
    return (
        numbered_df.filter("copy = 1")
        .join(canonical_keys_df, "identity")
        .select("row.*")
    )
