"""Predicted versus observed outcomes by probability band, segment and vintage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lossrank.cohort.outcomes import mean_lgd
from lossrank.config import DAILY_CAPACITY
from lossrank.evaluation.capture import union_by_name
from lossrank.evaluation.curves import curve_metrics
from lossrank.functions.text import inline_rows, literal, aliased_columns, quoted
from lossrank.operators.top_k import Order, top_k


def calibration_by_band(scored_df: DataFrame, n_bands: int = 10) -> DataFrame:
    """Aggregate predicted and observed defaults and losses by equal-width ``pd_pred`` band."""
    return scored_df.groupBy(
        *aliased_columns(band=f"least(floor(pd_pred * {n_bands}), {n_bands - 1})")
    ).agg(
        *aliased_columns(
            n_rows="count(*)",
            n_defaults="sum(y_pd)",
            mean_pd="avg(pd_pred)",
            default_rate="avg(y_pd)",
            brier="avg(pow(pd_pred - y_pd, 2))",
            predicted_loss="sum(el_pred)",
            realized_loss="sum(y_el)",
        )
    )


def segment_metrics(
    scored_df: DataFrame,
    order: Order,
    dimensions: Sequence[str],
    k: int = DAILY_CAPACITY,
) -> DataFrame:
    """Compute exact metrics for each segment of each dimension, and its contribution to the overall top K."""
    segments_expr = inline_rows(
        {"dimension": literal(name), "segment": f"string({quoted(name)})"}
        for name in dimensions
    )
    group_keys = ["dimension", "segment"]
    segmented_df = scored_df.selectExpr(segments_expr, "pd_pred", "y_pd", "y_el")
    combined_df = union_by_name(
        curve_metrics(segmented_df, group_keys),
        segmented_df.groupBy(*group_keys).agg(*aliased_columns(total_loss="sum(y_el)")),
        top_k(scored_df, order, k).selectExpr(segments_expr, "y_el"),
    )
    metric_aggs = {
        name: f"max({name})"
        for name in ("n_rows", "n_defaults", "auc", "ap", "brier", "total_loss")
    }
    return combined_df.groupBy(*group_keys).agg(
        *aliased_columns(
            **metric_aggs,
            n_selected="count(y_el)",
            selected_loss="coalesce(sum(y_el), 0D)",
        )
    )


def losses_by_vintage(scored_df: DataFrame) -> DataFrame:
    """Aggregate expected loss, realized loss, default rate and LGD by listing quarter."""
    return scored_df.groupBy(
        *aliased_columns(vintage="trunc(date(listed_at), 'quarter')")
    ).agg(
        *aliased_columns(
            n_loans="count(*)",
            total_ead="sum(ead)",
            mean_pd="avg(pd_pred)",
            default_rate="avg(y_pd)",
            mean_lgd=mean_lgd(),
            predicted_loss="sum(el_pred)",
            realized_loss="sum(y_el)",
        )
    )
