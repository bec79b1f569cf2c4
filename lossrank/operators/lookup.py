"""A skew-resistant left join of a large DataFrame to a lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from lossrank.functions.text import is_in
from lossrank.runtime import get_cluster_parallelism

# Broadcast threshold for lookup tables, and the estimated row size excluding string data.
BROADCAST_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 96

# A key in more than this fraction of the rows is hot, so there are at most 200 hot keys.
HOT_KEY_FRACTION = 0.005


def lookup_size_expr(*string_cols: str) -> str:
    """Return a SQL aggregate that estimates a narrow lookup table's size in bytes for ``lookup_join``."""
    length_terms = "".join(
        f" + coalesce(octet_length({column}), 0)" for column in string_cols
    )
    return f"coalesce(sum({ROW_OVERHEAD_BYTES}L{length_terms}), 0)"


def lookup_join(
    df: DataFrame,
    key: str,
    lookup_df: DataFrame,
    lookup_key: str,
    condition: str = "true",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df`` where the join keys match and ``condition`` holds.

    The inputs must not share column names, and ``lookup_df`` should have few rows per key. It is broadcast if
    ``lookup_bytes`` is given and within the threshold. Otherwise a salted shuffle join spreads the null and
    hot keys of ``df`` across all tasks and replicates the lookup rows of hot keys for each salt value.
    """
    join_condition = f"{key} = {lookup_key} AND ({condition})"
    if lookup_bytes is not None and lookup_bytes <= BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), expr(join_condition), "left")

    hot_keys = (
        df.selectExpr(f"{key} AS key")
        .dropna()
        .freqItems(["key"], HOT_KEY_FRACTION)
        .first()[0]
    )
    n_salts = get_cluster_parallelism(df.sparkSession)
    salt_expr = f"if({key} IS NULL OR {is_in(key, hot_keys)}, spark_partition_id() % {n_salts}, 0)"
    lookup_salt_expr = (
        f"explode(sequence(0, if({is_in(lookup_key, hot_keys)}, {n_salts - 1}, 0)))"
    )
    return (
        df.withColumn("_salt", expr(salt_expr))
        .join(
            lookup_df.withColumn("_copy", expr(lookup_salt_expr)),
            expr(f"_salt = _copy AND {join_condition}"),
            "left",
        )
        .drop("_salt", "_copy")
    )
