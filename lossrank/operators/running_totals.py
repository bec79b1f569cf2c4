"""Running sums and ranks over a whole table, or over groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from lossrank.functions.text import column_map, aliased_columns, quoted
from lossrank.operators.top_k import Order
from lossrank.runtime import materialize


def with_running_totals(
    df: DataFrame, order: Order, sum_exprs: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add inclusive running sums, ordered by ``order`` and grouped by the ``by`` columns.

    ``sum_exprs`` maps each output column to a non-null expression; summing ``1L`` gives a rank. ``order``
    must uniquely order the rows within each group.

    A plain window would process an entire group in one task. Instead, the data is evenly range-partitioned,
    summed within each partition, and offset by the totals of preceding partitions. The partitions are
    checkpointed because Spark samples the range boundaries, which could otherwise differ between the two reads.
    """
    increment_columns = {name: f"_step_{name}" for name in sum_exprs}
    group_expr = f"struct({', '.join(map(quoted, by))})" if by else "0"
    partitioned_df = materialize(
        df.repartitionByRange(*map(quoted, by), *order).withColumns(
            column_map(
                _range="spark_partition_id()",
                _group=group_expr,
                **{increment_columns[name]: sum_exprs[name] for name in sum_exprs},
            )
        )
    )
    n_partitions = partitioned_df.rdd.getNumPartitions()
    running_window = (
        Window.partitionBy("_range", "_group")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partition_sums = {
        name: F.sum(column).over(running_window)
        for name, column in increment_columns.items()
    }
    if n_partitions <= 1:
        return (
            partitioned_df.coalesce(1)
            .withColumns(partition_sums)
            .select(*map(quoted, df.columns), *sum_exprs)
        )
    return (
        partitioned_df.repartitionById(n_partitions, "_range")
        .withColumns(partition_sums)
        .join(
            broadcast(_compute_range_offsets(partitioned_df, increment_columns)),
            ["_group", "_range"],
            "left",
        )
        .select(
            *map(quoted, df.columns),
            *aliased_columns(
                **{name: f"{name} + coalesce(_carry_{name}, 0)" for name in sum_exprs}
            ),
        )
    )


def _compute_range_offsets(
    partitioned_df: DataFrame, increment_columns: Mapping[str, str]
) -> DataFrame:
    """Sum each group's preceding partitions. Only one group can span a boundary, so each partition has at most one row."""
    preceding_window = "PARTITION BY _group ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offset_exprs = {
        f"_carry_{name}": f"sum({column}) OVER ({preceding_window})"
        for name, column in increment_columns.items()
    }
    return (
        partitioned_df.groupBy("_group", "_range")
        .agg(
            *aliased_columns(
                **{column: f"sum({column})" for column in increment_columns.values()}
            )
        )
        .select("_group", "_range", *aliased_columns(**offset_exprs))
        .dropna(subset=list(offset_exprs))
    )
