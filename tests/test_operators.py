"""Tests comparing the distributed operators with naive single-task implementations on skewed data."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, rank, spark_partition_id

from lossrank.operators.barrier import with_pushdown_barrier
from lossrank.operators.lookup import BROADCAST_BYTES, lookup_join
from lossrank.operators.order_statistics import (
    OrderStatistics,
    high_bits_cell,
    order_statistics,
)
from lossrank.operators.running_totals import with_running_totals
from lossrank.operators.top_k import top_k
from lossrank.runtime import create_small_df
from tests.support import assert_same_rows, physical_plan, records


@pytest.fixture
def skewed(spark, like_a_cluster):
    """Return a DataFrame where half the rows share a hot key, a sixth have a null key, and a third share a score."""
    return spark.range(0, 6000, numPartitions=8).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 6 != 1 THEN string(id % 401) END AS team",
        "if(id % 3 = 0, 5, id * 37 % 1000) AS score",
    )


def max_partition_fraction(df):
    partition_sizes = [
        row["count"]
        for row in df.checkpoint().groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("by", [[], ["team"]])
def test_running_totals_match_window_with_balanced_partitions(skewed, by):
    order_by = [desc("score"), "id"]
    window = Window.partitionBy(*by).orderBy(*order_by)
    result_df = with_running_totals(
        skewed, order_by, {"rank": "1L", "total": "score"}, by
    )
    assert_same_rows(
        result_df,
        skewed.withColumns(
            {"rank": rank().over(window), "total": F.sum("score").over(window)}
        ),
    )
    assert max_partition_fraction(result_df) < 0.2


def test_running_totals_handle_empty_input(skewed):
    assert (
        with_running_totals(
            skewed.filter("score < 0"), ["id"], {"rank": "1L"}
        ).collect()
        == []
    )


@pytest.mark.parametrize("by", [[], ["team"]])
@pytest.mark.parametrize("k", [0, 7, 10_000])
def test_top_k_matches_window_rank(skewed, by, k):
    order_by = [desc("score"), "id"]
    ranked_df = skewed.withColumn(
        "rank", rank().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    assert_same_rows(top_k(skewed, order_by, k, by), ranked_df.filter(f"rank <= {k}"))


def test_top_k_limits_rows_before_shuffle(skewed):
    assert "TakeOrderedAndProject" in physical_plan(top_k(skewed, ["score", "id"], 5))
    assert "row_number(), 5, Partial" in physical_plan(
        top_k(skewed, ["score", "id"], 5, ["team"])
    )
    with pytest.raises(ValueError, match="negative"):
        top_k(skewed, ["id"], -1)


@pytest.mark.parametrize(
    "size, broadcasts", [(1000, True), (BROADCAST_BYTES + 1, False), (None, False)]
)
def test_lookup_join_broadcasts_only_small_tables_and_avoids_skew(
    spark, skewed, size, broadcasts
):
    lookup_df = create_small_df(
        spark,
        [("hot", 1), ("7", 2), ("7", 3), (None, 4), ("unused", 5)],
        "name string, code int",
    )
    result_df = lookup_join(skewed, "team", lookup_df, "name", "code != score", size)
    assert ("BroadcastHashJoin" in physical_plan(result_df)) == broadcasts
    assert_same_rows(
        result_df, skewed.join(lookup_df, expr("team = name AND code != score"), "left")
    )
    assert max_partition_fraction(result_df) < 0.25


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=12)
)
def test_order_statistics_distinguish_adjacent_doubles(spark, seeds):
    values = sorted(
        [
            *seeds,
            *seeds,
            *np.nextafter(seeds, 0).tolist(),
            *(seed * (1 - 1e-7) for seed in seeds),
        ]
    )
    df = create_small_df(spark, [(value,) for value in [None, *values]], "x double")
    [[stats]] = order_statistics(df, ["x"], lambda _, n: range(n))
    assert [(pick.value, pick.n_below) for pick in stats.picks] == [
        (value, values.index(value)) for value in values
    ]


def test_order_statistics_support_multiple_columns_and_filters(skewed):
    df = skewed.selectExpr("*", "xxhash64(id) AS hash", "bigint(NULL) AS nothing")
    columns = ["nothing", "score", "hash"]
    predicates = ["true", "team = 'hot'", "false"]
    results = order_statistics(
        df,
        columns,
        lambda _, n: [0, n // 3, n - 1],
        predicates,
        ["id"],
        high_bits_cell(52),
    )
    for predicate, (null_stats, *column_stats) in zip(predicates, results, strict=True):
        assert null_stats == OrderStatistics()
        filtered_rows = records(df.filter(predicate))
        for name, stats in zip(columns[1:], column_stats, strict=True):
            values = sorted(row[name] for row in filtered_rows)
            assert stats.n == len(values)
            expected = (
                [values[0], values[len(values) // 3], values[-1]] if values else []
            )
            assert [pick.value for pick in stats.picks] == expected
            for pick in stats.picks:
                assert pick.amounts_below == [
                    sum(row["id"] for row in filtered_rows if row[name] < pick.value)
                ]


def test_pushdown_barrier_prevents_inlining_into_filters(skewed):
    filtered_df = with_pushdown_barrier(skewed, digest="sha1(team)").filter(
        "digest > '4' AND digest < 'c'"
    )
    assert physical_plan(filtered_df).count("sha1(") == 1
