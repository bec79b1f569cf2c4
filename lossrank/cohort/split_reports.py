"""Reports that help to choose a split before any model is trained."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from lossrank.cohort.splits import (
    MIN_DATED_ROWS,
    MIN_SIDE_ROWS,
    cutoff_position,
    find_cutoffs,
)
from lossrank.config import TEST_SHARE
from lossrank.functions.dates import epoch_micros, time_from_micros
from lossrank.functions.text import column_map, literal, aliased_columns, quoted
from lossrank.operators.lookup import lookup_join, lookup_size_expr
from lossrank.operators.order_statistics import RankedValue
from lossrank.operators.running_totals import with_running_totals
from lossrank.runtime import materialize, create_small_df

# The quantile sketch's rank error is at most the row count divided by this value.
SKETCH_ACCURACY = 10_000


def compare_cutoffs(
    cohort: DataFrame, test_percents: Sequence[int] = (10, 20, 30)
) -> DataFrame:
    """Return the exact cutoff and train/test counts for each test share; empty with fewer than two dated loans."""
    cutoff_stats = find_cutoffs(cohort, [percent / 100 for percent in test_percents])

    def build_row(percent: int, first_test: RankedValue) -> tuple:
        n_train = first_test.n_below
        train_defaults = int(first_test.amounts_below[0])
        counts = (
            n_train,
            cutoff_stats.n - n_train,
            train_defaults,
            int(cutoff_stats.amounts[0]) - train_defaults,
        )
        return (
            percent,
            cutoff_stats.n,
            cutoff_position(cutoff_stats.n, percent / 100),
            time_from_micros(first_test.value),
            *counts,
        )

    return create_small_df(
        cohort.sparkSession,
        map(build_row, test_percents, cutoff_stats.picks),
        "test_percent bigint, n_dated bigint, position bigint, cutoff timestamp_ntz, "
        "n_train bigint, n_test bigint, train_defaults bigint, test_defaults bigint",
    )


def estimate_cutoff(cohort: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    """Return an approximate cutoff from one quantile sketch, with the exact train/test sizes it produces."""
    timestamps = cohort.select(
        "listed_at", *aliased_columns(micros=f"double({epoch_micros('listed_at')})")
    )
    approx_cutoff = timestamps.selectExpr(
        f"approx_percentile(micros, {1 - test_share}, {SKETCH_ACCURACY})"
    ).first()[0]
    is_test = f"micros >= {literal(approx_cutoff)}"
    return timestamps.agg(
        *aliased_columns(
            n_dated="count(listed_at)",
            cutoff=f"min(listed_at) FILTER (WHERE {is_test})",
            n_train=f"count_if(NOT {is_test})",
            n_test=f"count_if({is_test})",
        )
    )


def plan_splits(
    cohort: DataFrame, portfolio_column: str, scope: str, test_share: float = TEST_SHARE
) -> DataFrame:
    """Report the split that ``split_with_fallback`` would choose for the whole cohort and for each portfolio.

    The scope column is set to ``scope`` for portfolio rows and to ``all`` for the whole cohort.
    All cutoffs are computed in one distributed ranking, regardless of the number and size of the portfolios.
    """
    grouping_expr = (
        f"explode(array(struct('all' AS scope, NULL AS portfolio), "
        f"struct({literal(scope)} AS scope, string({quoted(portfolio_column)}) AS portfolio))) AS part"
    )
    overall_placeholder = create_small_df(
        cohort.sparkSession,
        [[("all", None)]],
        "part struct<scope string, portfolio string>",
    )
    counts_by_time = materialize(
        cohort.selectExpr(grouping_expr, "listed_at", "y_pd")
        .unionByName(overall_placeholder, allowMissingColumns=True)
        .groupBy("part", "listed_at")
        .agg(*aliased_columns(n="count(y_pd)", n_defaults="count_if(y_pd = 1)"))
    )
    dated_count = "if(listed_at IS NULL, 0, n)"
    group_sizes = counts_by_time.groupBy(*aliased_columns(sized_part="part")).agg(
        *aliased_columns(n_dated=f"sum({dated_count})")
    )
    lookup_bytes = group_sizes.selectExpr(
        lookup_size_expr("string(sized_part.portfolio)")
    ).first()[0]
    ranked = with_running_totals(
        counts_by_time, ["listed_at"], {"n_through": dated_count}, by=["part"]
    )

    position = (
        f"least(greatest(floor(n_dated * {literal(1 - test_share)}), 1), n_dated - 1)"
    )
    at_cutoff = f"listed_at IS NOT NULL AND n_through - n <= {position} AND {position} < n_through"
    plans = (
        lookup_join(
            ranked,
            "to_json(part)",
            group_sizes,
            "to_json(sized_part)",
            lookup_bytes=lookup_bytes,
        )
        .groupBy("part", "n_dated")
        .agg(
            *aliased_columns(
                n_rows="sum(n)",
                n_defaults="sum(n_defaults)",
                cutoff=f"min(listed_at) FILTER (WHERE {at_cutoff})",
                n_earlier=f"min(n_through - n) FILTER (WHERE {at_cutoff})",
            )
        )
    )
    share = Fraction(str(test_share))
    decision_columns = column_map(
        n_drawn=f"(n_rows * {share.numerator}BD + {share.denominator - 1}) div {share.denominator}",
        method=f"""CASE
            WHEN n_dated >= {MIN_DATED_ROWS} AND least(n_earlier, n_dated - n_earlier) >= {MIN_SIDE_ROWS}
                THEN 'temporal'
            WHEN 1 IN (n_defaults, n_rows - n_defaults) THEN 'refused'
            ELSE 'stratified' END""",
    )
    return plans.withColumns(decision_columns).selectExpr(
        "part.scope",
        f"part.portfolio AS {quoted(portfolio_column)}",
        "n_rows",
        "n_dated",
        "method",
        "if(method = 'temporal', cutoff, NULL) AS cutoff",
        "CASE method WHEN 'temporal' THEN n_earlier WHEN 'stratified' THEN n_rows - n_drawn END AS n_train",
        "CASE method WHEN 'temporal' THEN n_dated - n_earlier WHEN 'stratified' THEN n_drawn END AS n_test",
    )
