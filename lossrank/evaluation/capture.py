"""Metrics for the realized loss a ranking captures when only its top K accounts can be contacted.

Input rows must have ``pd_pred``, ``ead``, ``y_pd`` and ``y_el``. ``order`` is the contact order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from lossrank.config import CAPACITIES, DAILY_CAPACITY
from lossrank.evaluation.curves import curve_metrics
from lossrank.functions.numbers import divide_if_positive
from lossrank.functions.text import (
    inline_rows,
    column_map,
    is_in,
    literal,
    aliased_columns,
    quoted,
)
from lossrank.operators.running_totals import with_running_totals
from lossrank.operators.top_k import Order, top_k
from lossrank.runtime import create_small_df

METRICS = ("auc", "ap", "brier", "loss_at_k", "capture_at_k", "lift_at_k")

# Capture is the top k rows' share of total loss; lift is their loss relative to that of k random rows.
_CAPTURE_AND_LIFT = {
    "capture_at_k": divide_if_positive("loss_at_k", "total_loss"),
    "lift_at_k": divide_if_positive(
        "try_divide(loss_at_k, k)", "try_divide(total_loss, n_rows)"
    ),
}
_TOTALS = {"n_rows": "count(*)", "total_loss": "coalesce(sum(y_el), 0D)"}


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by name, filling missing columns with nulls, so they can be aggregated together."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def evaluate(
    scored_df: DataFrame,
    order: Order,
    k: int = DAILY_CAPACITY,
    by: Sequence[str] = (),
    curves: DataFrame | None = None,
) -> DataFrame:
    """Compute ``METRICS``, ``n_rows`` and ``total_loss`` as a single row, or one row per ``by`` group.

    If groups share the same probabilities, compute ``curve_metrics`` once and pass the result as ``curves``.
    """
    group_keys = [quoted(name) for name in by]
    combined_df = union_by_name(
        curve_metrics(scored_df, by) if curves is None else curves,
        scored_df.groupBy(*group_keys).agg(
            *aliased_columns(total_loss=_TOTALS["total_loss"])
        ),
        top_k(scored_df, order, k, by).select(*group_keys, "y_el"),
    )
    metric_aggs = {
        name: f"max({name})" for name in ("n_rows", "total_loss", "auc", "ap", "brier")
    }
    return (
        combined_df.groupBy(*group_keys)
        .agg(
            *aliased_columns(
                **metric_aggs, k="count(y_el)", loss_at_k="coalesce(sum(y_el), 0D)"
            )
        )
        .withColumns(column_map(**_CAPTURE_AND_LIFT))
        .select(*group_keys, "n_rows", "total_loss", *METRICS)
    )


def metrics_at_capacities(
    scored_df: DataFrame, order: Order, capacities: Sequence[int] = CAPACITIES
) -> DataFrame:
    """Compute expected loss (the sum of ``el_pred``), realized loss, capture and lift at each capacity."""
    top_df = top_k(scored_df, order, max(capacities)).select("rank", "y_el", "el_pred")
    metrics_expr = inline_rows(
        _capacity_aggregates(capacity)
        | {"expected_at_k": _sum_if("el_pred", f"rank <= {capacity}")}
        | {"loss_at_k": _sum_if("y_el", f"rank <= {capacity}")}
        for capacity in capacities
    )
    return (
        union_by_name(top_df, scored_df.agg(*aliased_columns(**_TOTALS)))
        .selectExpr(metrics_expr)
        .select(
            "capacity",
            "k",
            "expected_at_k",
            "loss_at_k",
            *aliased_columns(**_CAPTURE_AND_LIFT),
        )
    )


def metrics_from_totals(
    totals_df: DataFrame, n_accounts: int, capacities: Sequence[int] = CAPACITIES
) -> DataFrame:
    """Compute all metrics at each capacity for ``n_accounts`` ranked accounts, only some of which are resolved.

    ``totals_df`` holds ``n_rows`` and summed ``y_el`` for the resolved accounts, grouped by ``pd_pred``,
    ``y_pd`` and ``rank``.
    """
    curve_aggs = {"n_resolved": "max(n_rows)"} | {
        name: f"max({name})" for name in ("n_defaults", "auc", "ap", "brier")
    }
    metrics_expr = inline_rows(
        {
            "capacity": literal(capacity),
            **curve_aggs,
            "k": literal(min(capacity, n_accounts)),
        }
        | {"loss_at_k": _sum_if("y_el", f"rank <= {capacity}")}
        | {"n_rows": literal(n_accounts), "total_loss": "sum(y_el)"}
        for capacity in capacities
    )
    combined_df = union_by_name(
        curve_metrics(totals_df, copies="n_rows"), totals_df.select("rank", "y_el")
    )
    return (
        combined_df.selectExpr(metrics_expr)
        .withColumns(column_map(**_CAPTURE_AND_LIFT))
        .drop(*_TOTALS)
    )


def compare_rankings(
    scored_df: DataFrame,
    orders: Mapping[str, Order],
    capacities: Sequence[int] = CAPACITIES,
) -> DataFrame:
    """Compute loss, capture and lift for each named ranking, plus their expected values for a ``random`` baseline."""
    top_dfs = [
        top_k(scored_df, order, max(capacities)).select(
            lit(name).alias("ranked_by"), "rank", "y_el"
        )
        for name, order in orders.items()
    ]
    metrics_expr = inline_rows(
        _capacity_aggregates(capacity)
        | {
            "strategy": name,
            "loss_at_k": _sum_if("y_el", f"ranked_by = {name} AND rank <= {capacity}"),
        }
        for name in map(literal, [*orders, "random"])
        for capacity in capacities
    )
    random_loss_expr = "coalesce(try_divide(total_loss * k, n_rows), 0D)"
    return (
        union_by_name(*top_dfs, scored_df.agg(*aliased_columns(**_TOTALS)))
        .selectExpr(metrics_expr)
        .withColumns(
            column_map(
                loss_at_k=f"if(strategy = 'random', {random_loss_expr}, loss_at_k)"
            )
        )
        .select(
            "strategy",
            "capacity",
            "k",
            "loss_at_k",
            *aliased_columns(**_CAPTURE_AND_LIFT),
        )
    )


def capture_curve(scored_df: DataFrame, order: Order) -> DataFrame:
    """Compute cumulative defaults and loss at each 1% step through the ranked accounts."""
    n_rows, total_loss = scored_df.agg(*aliased_columns(**_TOTALS)).first()
    k_by_percent = {
        percent: (n_rows * percent + 99) // 100 for percent in range(1, 101)
    }
    cumulative_df = with_running_totals(
        scored_df, order, {"k": "1L", "defaults_at_k": "y_pd", "loss_at_k": "y_el"}
    )
    cutoffs_df = cumulative_df.filter(is_in("k", set(k_by_percent.values()))).select(
        "k", "defaults_at_k", "loss_at_k"
    )
    return (
        create_small_df(
            scored_df.sparkSession, k_by_percent.items(), "percent bigint, k bigint"
        )
        .join(broadcast(cutoffs_df), "k", "left")
        .fillna(0)
        .withColumns(column_map(n_rows=literal(n_rows), total_loss=literal(total_loss)))
        .select(
            "percent",
            "k",
            "defaults_at_k",
            "loss_at_k",
            *aliased_columns(**_CAPTURE_AND_LIFT),
        )
    )


def capacity_needed(
    scored_df: DataFrame,
    order: Order,
    target_percents: Sequence[int] = (25, 50, 80, 90),
) -> DataFrame:
    """Return the smallest K that captures each target share of the loss, or null if total loss is not positive."""
    n_rows, total_loss = scored_df.agg(*aliased_columns(**_TOTALS)).first()

    def build_target_aggs(percent: int) -> dict[str, str]:
        target_filter = f"FILTER (WHERE {total_loss > 0} AND loss_so_far * 100 >= {literal(total_loss * percent)})"
        return {
            "target_percent": literal(percent),
            "k": f"min(place) {target_filter}",
            "loss_at_k": f"min_by(loss_so_far, place) {target_filter}",
            "account_share": f"try_divide(min(place) {target_filter}, {n_rows})",
        }

    ranked_df = with_running_totals(
        scored_df, order, {"place": "1L", "loss_so_far": "y_el"}
    )
    return ranked_df.selectExpr(inline_rows(map(build_target_aggs, target_percents)))


def _capacity_aggregates(capacity: int) -> dict[str, str]:
    total_aggs = {name: f"max({name})" for name in _TOTALS}
    return total_aggs | {
        "capacity": literal(capacity),
        "k": f"least({capacity}, max(n_rows))",
    }


def _sum_if(value_expr: str, condition: str) -> str:
    return f"coalesce(sum({value_expr}) FILTER (WHERE {condition}), 0D)"
