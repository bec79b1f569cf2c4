"""Queries that evaluate the lender-provided default probabilities using the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossrank.cohort.labels import label_cohort
from lossrank.cohort.queries import book_cohort, book_split
from lossrank.evaluation.bootstrap import bootstrap_intervals
from lossrank.evaluation.breakdowns import (
    losses_by_vintage,
    calibration_by_band,
    segment_metrics,
)
from lossrank.evaluation.capture import (
    METRICS,
    capacity_needed,
    capture_curve,
    compare_rankings,
    evaluate,
    metrics_at_capacities,
)
from lossrank.evaluation.curves import full_curves, yearly_curve_estimates
from lossrank.models.loss_model import with_expected_loss, with_provided_pd
from lossrank.models.queries import portfolio_lgd
from lossrank.outreach.worklists import AMOUNT_AT_RISK, contact_order
from lossrank.runtime import materialize
from lossrank.sources.tables import loan_book

# Sort key for each contact strategy. Hindsight ranks by realized loss, so it is the upper bound.
STRATEGIES = {
    "expected_loss": AMOUNT_AT_RISK,
    "probability": "pd_pred",
    "exposure": "ead",
    "hindsight": "y_el",
}


def _with_valid_pd(cohort_df: DataFrame) -> DataFrame:
    return with_provided_pd(cohort_df).filter("pd_pred IS NOT NULL")


def _materialize_test_set(
    spark: SparkSession, sf_dir: str, *extra_columns: str
) -> DataFrame:
    """Materialize only the test set columns that the metrics need, for reuse across multiple passes."""
    scored_df = _with_valid_pd(book_split(spark, sf_dir).test)
    return materialize(
        scored_df.select("row_id", "pd_pred", "ead", "y_pd", "y_el", *extra_columns)
    )


def held_out_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return test set loans that have a valid probability, with expected loss based on the training LGD."""
    split = book_split(spark, sf_dir)
    return with_expected_loss(_with_valid_pd(split.test), split.outcomes.lgd)


def evaluate_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute ROC AUC, average precision and Brier score, plus loss, capture and lift at the daily capacity."""
    return evaluate(
        _materialize_test_set(spark, sf_dir), contact_order(AMOUNT_AT_RISK)
    ).select(*METRICS)


def score_curves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full ROC and precision-recall curves, with one point per distinct score."""
    return full_curves(_materialize_test_set(spark, sf_dir))


def capacity_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute expected loss, realized loss, capture and lift at several daily capacities."""
    return metrics_at_capacities(
        held_out_losses(spark, sf_dir), contact_order(AMOUNT_AT_RISK)
    )


def loss_capture_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the realized loss captured as outreach grows from 1% to 100% of the ranked accounts."""
    return capture_curve(
        _materialize_test_set(spark, sf_dir), contact_order(AMOUNT_AT_RISK)
    )


def capacity_for_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many accounts must be contacted to capture 25%, 50%, 80% and 90% of the realized loss."""
    return capacity_needed(
        _materialize_test_set(spark, sf_dir), contact_order(AMOUNT_AT_RISK)
    )


def ranking_strategies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare ranking by expected loss with simple heuristics, a random baseline and perfect hindsight."""
    orders = {
        strategy: contact_order(priority) for strategy, priority in STRATEGIES.items()
    }
    return compare_rankings(_materialize_test_set(spark, sf_dir), orders)


def reliability_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare predicted and observed defaults and losses across ten probability bands."""
    return calibration_by_band(held_out_losses(spark, sf_dir))


def metrics_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute score and worklist performance metrics by risk grade and by region."""
    dimensions = ("risk_grade", "borrower_region")
    return segment_metrics(
        _materialize_test_set(spark, sf_dir, *dimensions),
        contact_order(AMOUNT_AT_RISK),
        dimensions,
    )


def metric_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the test set AUC, Brier score and capture."""
    return bootstrap_intervals(
        _materialize_test_set(spark, sf_dir), contact_order(AMOUNT_AT_RISK)
    )


def vintage_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare expected and realized loss by listing quarter across the full cohort."""
    loans_df = loan_book(spark, sf_dir)
    return losses_by_vintage(
        with_expected_loss(
            _with_valid_pd(label_cohort(loans_df)), portfolio_lgd(loans_df)
        )
    )


def approx_curve_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate ROC AUC and average precision per listing year, for low-cost monitoring of the full history."""
    return yearly_curve_estimates(_with_valid_pd(book_cohort(spark, sf_dir)))
