"""Global and per-group top-K selection, with a 1-based ``rank`` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, row_number

from lossrank.functions.text import quoted

# Sort keys in the form accepted by `orderBy`.
Order = Sequence[Column | str]

# Salt buckets used to merge each group in parallel. The final stage sees at most MERGE_BUCKETS * K rows per group.
MERGE_BUCKETS = 256


def top_k(df: DataFrame, order: Order, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` rows by ``order``, globally or for each group of the ``by`` columns.

    Each task keeps only K rows per group before the shuffle. These partial results are merged in two stages, so
    the final stage does not grow with the input partition count, which can be very large. Spark applies the
    pre-shuffle limit only up to ``windowGroupLimitThreshold``; a larger global top-K is merged in one stage.
    """
    if k < 0:
        raise ValueError(f"k must not be negative, but is {k}.")
    if not by and k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return top_k_small_groups(df.orderBy(*order).limit(k), order, k)
    salted_df = df.withColumn("_lane", expr(f"spark_partition_id() % {MERGE_BUCKETS}"))
    return top_k_small_groups(
        top_k_small_groups(salted_df, order, k, [*by, "_lane"]).drop("_lane"),
        order,
        k,
        by,
    )


def top_k_small_groups(
    df: DataFrame, order: Order, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows per group using a single window. Use only for groups known to be small."""
    ranked_df = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*map(quoted, by)).orderBy(*order))
    )
    return ranked_df.filter(f"rank <= {k}").withColumn("rank", expr("bigint(rank)"))
