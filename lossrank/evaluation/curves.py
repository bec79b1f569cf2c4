"""ROC and precision-recall curves and the areas under them.

Rows are first aggregated by distinct score, so ties add no extra work. The counts are then accumulated
with distributed running totals. Undefined metrics are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from lossrank.functions.text import column_map, is_in, aliased_columns, quoted
from lossrank.operators.running_totals import with_running_totals
from lossrank.runtime import materialize

# Histogram bin count and error tolerances for the single-pass approximation.
N_SCORE_BINS = 16_384
AUC_TOLERANCE = 0.005
AP_TOLERANCE = 0.01

# Aggregate expressions over curve points. Counts are multiplied as doubles to avoid bigint overflow.
PAIRS = "(double(sum(pos)) * sum(neg))"
CONCORDANT_PAIRS = "sum(neg * (tp - pos / 2))"
_CURVE_AGGREGATES = {
    "n_rows": "coalesce(sum(pos + neg), 0)",
    "n_defaults": "coalesce(sum(pos), 0)",
    "auc": f"try_divide({CONCORDANT_PAIRS}, {PAIRS})",
    "ap": f"if({PAIRS} > 0, try_divide(sum(pos * (tp / (tp + fp))), sum(pos)), NULL)",
}
_CLASS_COUNTS = {"pos": "count_if(y_pd = 1)", "neg": "count_if(y_pd = 0)"}


def curve_points(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    score: str = "pd_pred",
    copies: str = "1",
) -> DataFrame:
    """Count defaults and non-defaults at each ``threshold`` (``pos``, ``neg``) and at or above it (``tp``, ``fp``)."""
    class_counts = aliased_columns(
        pos=f"sum(if(y_pd = 1, {copies}, 0))", neg=f"sum(if(y_pd = 0, {copies}, 0))"
    )
    counts_df = scored_df.groupBy(
        *map(quoted, by), *aliased_columns(threshold=score)
    ).agg(*class_counts)
    return with_running_totals(
        counts_df, [desc("threshold")], {"tp": "pos", "fp": "neg"}, by
    )


def curve_metrics(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    score: str = "pd_pred",
    copies: str = "1",
) -> DataFrame:
    """Compute exact ``auc``, ``ap`` and ``brier``, plus ``n_rows`` and ``n_defaults``, overall or per group.

    ``auc`` gives tied pairs half credit. ``ap`` is step-wise average precision, without interpolation.
    ``copies`` is a frequency weight expression: the number of loans each row represents.
    """
    brier_expr = (
        "sum(pos * pow(1 - threshold, 2) + neg * pow(threshold, 2)) / sum(pos + neg)"
    )
    return (
        curve_points(scored_df, by, score, copies)
        .groupBy(*map(quoted, by))
        .agg(*aliased_columns(**_CURVE_AGGREGATES, brier=brier_expr))
    )


def full_curves(scored_df: DataFrame) -> DataFrame:
    """Return every point on the ROC and precision-recall curves."""
    n_defaults, n_non_defaults = scored_df.agg(
        *aliased_columns(**_CLASS_COUNTS)
    ).first()
    return curve_points(scored_df).selectExpr(
        "threshold",
        "pos + neg AS n_rows",
        "tp",
        "fp",
        f"try_divide(tp, {n_defaults}) AS recall",
        f"try_divide(fp, {n_non_defaults}) AS fp_rate",
        "tp / (tp + fp) AS precision",
    )


def yearly_curve_estimates(scored_df: DataFrame) -> DataFrame:
    """Estimate ``auc`` and ``ap`` per listing year from a score histogram.

    Binning only loses the ordering within bins that contain multiple distinct scores, so the bin counts
    bound the error. Years whose bound exceeds ``AUC_TOLERANCE`` or ``AP_TOLERANCE`` are computed exactly.
    """
    yearly_df = scored_df.withColumns(
        column_map(listing_year="bigint(year(listed_at))")
    )
    cumulative_window = "OVER (PARTITION BY listing_year ORDER BY bin DESC)"
    precision_range = "tp / (tp + fp - neg) - (tp - pos + 1) / (tp - pos + 1 + fp)"
    estimates_df = materialize(
        yearly_df.groupBy(
            "listing_year",
            *aliased_columns(bin=f"floor(sqrt(pd_pred) * {N_SCORE_BINS})"),
        )
        .agg(*aliased_columns(**_CLASS_COUNTS, mixed="min(pd_pred) < max(pd_pred)"))
        .withColumns(
            column_map(
                tp=f"sum(pos) {cumulative_window}", fp=f"sum(neg) {cumulative_window}"
            )
        )
        .groupBy("listing_year")
        .agg(
            *aliased_columns(
                **_CURVE_AGGREGATES,
                certain=f"""sum(if(mixed, pos * (neg / 2), 0)) <= {AUC_TOLERANCE} * {PAIRS}
                    AND sum(if(mixed AND pos > 0, pos * ({precision_range}), 0)) <= {AP_TOLERANCE} * sum(pos)""",
            )
        )
    )
    result_df = estimates_df.filter("certain").select(
        "listing_year", *_CURVE_AGGREGATES
    )
    if (
        fallback_years := estimates_df.filter("NOT certain")
        .select("listing_year")
        .collect()
    ):
        fallback_filter = is_in(
            "coalesce(listing_year, -1)",
            (-1 if year is None else year for [year] in fallback_years),
        )
        result_df = result_df.union(
            curve_metrics(yearly_df.filter(fallback_filter), ["listing_year"]).select(
                *result_df.columns
            )
        )
    return result_df
