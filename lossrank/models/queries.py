"""Queries that fit models on the tables in a data directory and score the held-out loans."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lossrank.cohort.labels import label_cohort
from lossrank.cohort.queries import book_split
from lossrank.cohort.splits import Split, temporal_split
from lossrank.config import OPTIONS, RunOptions
from lossrank.features.economy import with_economic_indicators
from lossrank.features.roles import usable_features
from lossrank.functions.text import column_map, literal
from lossrank.models.boosted import BoostedModel
from lossrank.models.isotonic import fit_isotonic
from lossrank.models.lgd import lgd_by_segment, with_loan_lgd
from lossrank.models.loss_model import (
    save_lgd,
    train_loss_model,
    with_expected_loss,
    with_provided_pd,
)
from lossrank.models.survival import (
    HORIZONS,
    loan_lifetimes,
    survival_curves,
    with_default_horizons,
)
from lossrank.runtime import new_scratch_path, create_small_df
from lossrank.sources.tables import loan_book, read_table, write_table

# Export date of the loan book, and the earliest listing time scored by the timing model.
EXPORT_DAY = date(2024, 1, 1)
TIMING_CUTOFF = datetime(2021, 1, 1)

_SCORE_COLUMNS = ("row_id", "y_pd", "pd_pred", "lgd_pred", "ead", "el_pred")


def portfolio_lgd(loans_df: DataFrame) -> float:
    """Return the empirical LGD of the training set after a temporal split."""
    return temporal_split(label_cohort(loans_df)).outcomes.lgd


def _score_test_set(split: Split, options: RunOptions = OPTIONS) -> DataFrame:
    return train_loss_model(split, options).score(split.test).select(*_SCORE_COLUMNS)


def pd_model_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the logistic PD model's weights by feature slot, with the final objective value."""
    [member] = train_loss_model(book_split(spark, sf_dir)).default_model.members
    return member.logistic.weight_table().withColumns(
        column_map(objective=literal(member.logistic.objective))
    )


def pd_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict PD and expected loss for each held-out loan with the logistic model."""
    return _score_test_set(book_split(spark, sf_dir))


def pd_scores_calibrated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score held-out loans with the logistic model and three-fold isotonic calibration."""
    return _score_test_set(book_split(spark, sf_dir), RunOptions(calibrate=True))


def pd_with_economy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score held-out loans with a logistic model that includes regional economic indicators as of listing time."""
    split = book_split(spark, sf_dir)
    enriched_df = with_economic_indicators(
        split.cohort, read_table(spark, sf_dir, "region_economy")
    )
    return _score_test_set(replace(split, cohort=enriched_df))


def pd_boosted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score held-out loans with gradient-boosted trees, the challenger to the logistic model."""
    split = book_split(spark, sf_dir)
    scored_df = BoostedModel.learn(split.train, split.outcomes).predict(
        split.test, "pd_pred"
    )
    return with_expected_loss(scored_df, split.outcomes.lgd).select(*_SCORE_COLUMNS)


def isotonic_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calibrate the lender-provided PD on the training set and apply the curve to the held-out loans."""
    split = book_split(spark, sf_dir)
    train_df, test_df = (
        with_provided_pd(df).filter("pd_pred IS NOT NULL")
        for df in (split.train, split.test)
    )
    curve = fit_isotonic(train_df, "pd_pred")
    return test_df.selectExpr(
        "row_id", "pd_pred AS score", "y_pd", f"{curve.at('pd_pred')} AS pd_calibrated"
    )


def empirical_lgd(
    spark: SparkSession, sf_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Estimate the portfolio LGD from the training defaults and save it."""
    outcomes = book_split(spark, sf_dir).outcomes
    save_lgd(spark, outcomes.lgd, model_dir or new_scratch_path(spark, "lgd"))
    row = (outcomes.n_defaults, outcomes.lgd, outcomes.n_defaults == 0)
    return create_small_df(
        spark, [row], "n_defaults bigint, lgd double, used_fallback boolean"
    )


def expected_loss_scores(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every loan, resolved or not, with its expected loss based on the lender-provided PD."""
    loans_df = loan_book(spark, sf_dir)
    scored_df = with_expected_loss(with_provided_pd(loans_df), portfolio_lgd(loans_df))
    written_df = write_table(
        scored_df, f"{out_dir or new_scratch_path(spark, 'expected-loss')}/scores"
    )
    return written_df.select(
        "row_id", "listing_key", "loan_status", "pd_pred", "lgd_pred", "ead", "el_pred"
    )


def segment_lgd(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return LGD by risk grade and term, falling back to the portfolio LGD where defaults are sparse."""
    return lgd_by_segment(book_split(spark, sf_dir), ["risk_grade", "term_months"])


def lgd_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the predicted LGD for each held-out loan alongside the portfolio LGD."""
    split = book_split(spark, sf_dir)
    scored_df = with_loan_lgd(split.train, split.outcomes, split.test)
    return scored_df.select("row_id", "y_pd", "y_lgd", "portfolio_lgd", "lgd_pred")


def default_survival_curves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the monthly default hazard and survival probability per risk grade."""
    return survival_curves(
        loan_lifetimes(loan_book(spark, sf_dir), EXPORT_DAY), "risk_grade"
    )


def default_timing_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict one-, two- and three-year cumulative PD for recent loans with a model trained on earlier loans."""
    loans_df = loan_book(spark, sf_dir)
    lifetimes_df = loan_lifetimes(loans_df, EXPORT_DAY)
    is_recent = f"listed_at >= {literal(TIMING_CUTOFF)}"
    features = usable_features(temporal_split(label_cohort(loans_df)).train)
    scored_df = with_default_horizons(
        lifetimes_df.filter(f"NOT {is_recent}"),
        lifetimes_df.filter(is_recent),
        features,
    )
    return scored_df.select(
        "row_id", "days", "defaulted", *(f"pd_{days}" for days in HORIZONS)
    )
