"""Audits of the row counts and amounts that the cohort and label rules drop, impute and clip."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lossrank.cohort.labels import in_cohort, is_resolved, with_labels
from lossrank.cohort.splits import Split
from lossrank.config import LAYOUT, LoanLayout
from lossrank.functions.numbers import finite_column
from lossrank.functions.text import inline_rows, literal, aliased_columns, quoted


def build_cohort_funnel(
    loans: DataFrame, split: Split, layout: LoanLayout = LAYOUT
) -> DataFrame:
    """Count the rows and outcomes remaining at each stage from the raw table to train and test, in one scan."""
    stage_filters = {
        "raw": "true",
        "resolved": "resolved",
        "with_exposure": "kept",
        "dated": "kept AND dated",
        "train": "kept AND NOT is_test",
        "test": "kept AND is_test",
    }
    outcome_filters = {"n_rows": "true"} | {
        quoted(f"n_{status.lower()}"): f"status = {literal(status)}"
        for status in layout.resolved_statuses
    }
    flags = with_labels(loans, layout).select(
        *aliased_columns(
            status=quoted(layout.status),
            resolved=is_resolved(layout),
            kept=in_cohort(layout),
            dated="listed_at IS NOT NULL",
            is_test=split.is_test,
        )
    )
    return flags.selectExpr(
        inline_rows(
            {"stage": literal(stage)}
            | {
                name: f"count_if({in_stage} AND {has_outcome})"
                for name, has_outcome in outcome_filters.items()
            }
            for stage, in_stage in stage_filters.items()
        )
    )


def summarize_loss_adjustments(cohort: DataFrame) -> DataFrame:
    """Group defaults by the loss adjustment applied during labelling, with booked and realized loss totals."""
    reason = """CASE
        WHEN y_loss IS NULL THEN 'missing_loss'
        WHEN ead = 0 THEN 'zero_exposure'
        WHEN try_divide(y_loss, ead) < 0 THEN 'below_zero'
        WHEN try_divide(y_loss, ead) > 1 THEN 'above_one'
        ELSE 'in_range' END"""
    return (
        cohort.filter("y_pd = 1")
        .groupBy(*aliased_columns(reason=reason))
        .agg(
            *aliased_columns(
                n_defaults="count(*)",
                total_ead="sum(ead)",
                booked_loss="sum(coalesce(y_loss, 0D))",
                realized_loss="sum(y_el)",
                mean_lgd="avg(y_lgd)",
            )
        )
    )


def missing_exposure_by_year(
    loans: DataFrame, layout: LoanLayout = LAYOUT
) -> DataFrame:
    """Summarize the resolved loans and losses excluded from the cohort for missing exposure, by listing year.

    ``n_with_amount`` counts the dropped loans that have a finite value in the lowest-priority exposure column.
    """
    fallback_column = layout.exposures[-1]
    amount = (
        finite_column(loans, fallback_column)
        if fallback_column in loans.columns
        else "NULL"
    )
    return (
        with_labels(loans, layout)
        .filter(is_resolved(layout))
        .groupBy(*aliased_columns(listing_year="bigint(year(listed_at))"))
        .agg(
            *aliased_columns(
                n_resolved="count(*)",
                n_dropped="count_if(ead IS NULL)",
                n_with_amount=f"count_if(ead IS NULL AND {amount} IS NOT NULL)",
                dropped_defaults="count_if(ead IS NULL AND y_pd = 1)",
                dropped_loss="coalesce(sum(y_loss) FILTER (WHERE ead IS NULL AND y_pd = 1), 0D)",
            )
        )
    )


def summarize_duplicate_listings(
    split: Split, layout: LoanLayout = LAYOUT
) -> DataFrame:
    """Summarize duplicate listings by whether their rows fall in ``train``, ``test`` or ``both``.

    Duplicates are retained everywhere else, so they are overweighted in training and their loss is
    double-counted in the metrics. A listing in both sets causes train/test leakage.
    """
    duplicates = (
        split.rows.dropna(subset=quoted(layout.listing_key))
        .groupBy(quoted(layout.listing_key))
        .agg(
            *aliased_columns(
                n="count(*)",
                n_test="count_if(side = 'test')",
                recounted="sum(y_el) - max(y_el)",
            )
        )
        .filter("n > 1")
    )
    sides = "CASE n_test WHEN 0 THEN 'train' WHEN n THEN 'test' ELSE 'both' END"
    return duplicates.groupBy(*aliased_columns(sides=sides)).agg(
        *aliased_columns(
            n_listings="count(*)",
            n_extra_rows="sum(n - 1)",
            most_rows="max(n)",
            recounted_loss="sum(recounted)",
        )
    )
