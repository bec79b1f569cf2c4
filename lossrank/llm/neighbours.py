"""Range partitioning with a one-row overlap, so every row is co-located with both neighbours in sort order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, monotonically_increasing_id

from lossrank.functions.text import column_map, is_in, aliased_columns
from lossrank.llm.expressions import constant
from lossrank.llm.tables import bounded_sample
from lossrank.runtime import get_cluster_parallelism
from lossrank.sources.tables import write_scratch_table

# Keys sampled to estimate range bounds, per range and in total. These only affect partition balance.
KEYS_PER_RANGE = 200
MAX_KEYS = 1_000_000


def partition_with_overlap(
    df: DataFrame, key: str, *tiebreakers: str, wrap: bool = False
) -> DataFrame:
    """Range-partition by the ``key`` column and sort each partition by ``side``, ``key`` and ``tiebreakers``.

    Adds ``range_id`` and ``side``. Rows within the range have side 0. The last row of the previous range is copied
    in with side -1, and the first row of the next range with side 1. With ``wrap``, the first and last ranges are
    also treated as adjacent.

    The key must be a non-null number or string with few duplicates. Bounds are computed from that column alone and
    embedded in the plan as literals, so wide rows are shuffled once and a recomputed partition holds the same rows.
    """
    array_type = f"array<{dict(df.dtypes)[key]}>"
    min_keys, max_keys = _compute_range_bounds(
        df.selectExpr(f"{key} AS key"), array_type
    )
    n_ranges = max(len(max_keys), 1)
    is_first = f"{key} = get({constant(min_keys, array_type)}, range_id) AND ({wrap} OR range_id > 0)"
    is_last = f"{key} = get({constant(max_keys, array_type)}, range_id) AND ({wrap} OR range_id < {n_ranges - 1})"
    sides_expr = (
        f"array_compact(array(0, if({is_first}, 1, NULL), if({is_last}, -1, NULL)))"
    )
    return (
        df.withColumns(
            column_map(range_id=_count_bounds_below(key, max_keys, array_type))
        )
        .withColumns(column_map(side=f"explode({sides_expr})"))
        .withColumns(column_map(range_id=f"pmod(range_id - side, {n_ranges})"))
        .repartitionById(n_ranges, "range_id")
        .sortWithinPartitions("range_id", "side", key, *tiebreakers)
    )


def salt_hot_keys(df: DataFrame, key: str, tiebreaker: str) -> DataFrame:
    """Salt hot values of the string column ``key`` with ``tiebreaker`` and a unique id so they can span ranges.

    A key is hot if it would fill over half a range, so there are fewer hot keys than twice the number of ranges.
    Salted rows are materialized so that every pass sees the same generated ids.
    """
    threshold = df.count() // (2 * get_cluster_parallelism(df.sparkSession)) + 1
    key_counts_df = df.groupBy(*aliased_columns(key_hash=f"xxhash64({key})")).count()
    hot_hashes = [
        row.key_hash for row in key_counts_df.filter(f"count > {threshold}").collect()
    ]
    if not hot_hashes:
        return df
    is_hot = is_in(f"xxhash64({key})", hot_hashes)
    salted_df = df.filter(is_hot).withColumn(
        key, concat_ws(" ", key, tiebreaker, monotonically_increasing_id())
    )
    return df.filter(f"NOT {is_hot}").union(write_scratch_table(salted_df, "hot-keys"))


def _compute_range_bounds(keys_df: DataFrame, array_type: str) -> tuple[list, list]:
    """Split the keys into non-empty ranges of roughly equal size and return their minimum and maximum keys."""
    n_ranges = get_cluster_parallelism(keys_df.sparkSession)
    sample = sorted(
        row.key
        for row in bounded_sample(
            keys_df, "key", min(n_ranges * KEYS_PER_RANGE, MAX_KEYS)
        ).collect()
    )
    bounds = (
        sorted({sample[len(sample) * i // n_ranges] for i in range(1, n_ranges)})
        if sample
        else []
    )
    min_max_df = keys_df.groupBy(
        expr(_count_bounds_below("key", bounds, array_type)).alias("range_id")
    ).agg(F.min("key"), F.max("key"))
    ranges = sorted(min_max_df.collect())
    return [min_key for _, min_key, _ in ranges], [max_key for _, _, max_key in ranges]


def _count_bounds_below(key: str, bounds: list, array_type: str) -> str:
    """Build a SQL expression that counts the sorted ``bounds`` less than ``key`` using binary search."""
    steps = ", ".join(
        str(1 << power) for power in range(len(bounds).bit_length(), -1, -1)
    )
    is_below = f"get({constant(bounds, array_type)}, _n + _step - 1) < {key}"
    return (
        f"aggregate(array({steps}), 0, (_n, _step) -> if({is_below}, _n + _step, _n))"
    )
