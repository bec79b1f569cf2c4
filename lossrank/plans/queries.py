"""End-to-end jobs over the tables in a data directory. ``out_dir`` defaults to a new shared scratch directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lossrank.cohort.labels import is_open
from lossrank.cohort.queries import book_cohort, book_split
from lossrank.config import OPTIONS, RunOptions
from lossrank.functions.text import column_map, literal
from lossrank.models.loss_model import train_loss_model
from lossrank.models.queries import portfolio_lgd
from lossrank.models.reasons import REASON_COLUMNS, with_reason_codes
from lossrank.operators.top_k import top_k
from lossrank.outreach.worklists import contact_order
from lossrank.plans.early_warning import rank_by_early_warning
from lossrank.plans.experiments import (
    ablate_features,
    backtest_by_year,
    compare_variants,
)
from lossrank.plans.production import refresh_and_rank, score_loans
from lossrank.plans.ranking import RankingRun, rank_csv_load, rank_loans
from lossrank.runtime import new_scratch_path
from lossrank.sources.queries import load_inferred_export
from lossrank.sources.tables import LOAN_FIELDS, loan_book, loan_updates


def _fields_between(first: str, last: str) -> list[str]:
    names = list(LOAN_FIELDS)
    return names[names.index(first) : names.index(last) + 1]


# Feature columns grouped by category.
SIGNAL_GROUPS = {
    "loan": _fields_between("principal_borrowed", "listing_category"),
    "borrower": _fields_between("borrower_region", "debt_to_income"),
    "credit": _fields_between("credit_score", "cashflow_score"),
}

# Month boundaries of the feed (end exclusive). Early warning trains on the first two months and ranks the third.
FEED_MONTHS = tuple(date(2024, month, 1) for month in range(1, 5))


def run_ranking(
    loans: DataFrame, out_dir: str | None = None, options: RunOptions = OPTIONS
) -> RankingRun:
    """Run the ranking job, saving the model to the ``model`` subdirectory of the output directory."""
    out_dir = out_dir or new_scratch_path(loans.sparkSession, "ranking")
    return rank_loans(loans, out_dir, f"{out_dir}/model", options)


def rank_accounts(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the default pipeline: label, split by time, train, score, and export the highest-priority accounts."""
    return run_ranking(loan_book(spark, sf_dir), out_dir).worklist


def rank_accounts_calibrated(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank accounts with probabilities calibrated so they can be multiplied by exposure (recommended)."""
    return run_ranking(
        loan_book(spark, sf_dir), out_dir, RunOptions(calibrate=True)
    ).worklist


def rank_accounts_snapshot(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank accounts with a snapshot model, which may also use the current delinquency fields."""
    return run_ranking(
        loan_book(spark, sf_dir), out_dir, RunOptions(snapshot=True)
    ).worklist


def rank_accounts_from_csv(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank accounts from the raw CSV export, inferring the schema from all records."""
    out_dir = out_dir or new_scratch_path(spark, "ranking")
    run = rank_csv_load(
        load_inferred_export(spark, sf_dir), out_dir, f"{out_dir}/model"
    )
    return run.worklist_with("split_method", "n_train", "n_test").withColumnRenamed(
        "row_id", "line_id"
    )


def worklist_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return reason codes for each open worklist account: the features that most increase its odds of default."""
    model = train_loss_model(book_split(spark, sf_dir))
    scored = model.score(loan_book(spark, sf_dir).filter(is_open())).filter(
        "ead IS NOT NULL"
    )
    explained = with_reason_codes(
        top_k(scored, contact_order(), OPTIONS.k), model.default_model
    )
    return explained.select(
        "rank", "row_id", "listing_key", "pd_pred", "el_pred", *REASON_COLUMNS
    )


def compare_model_variants(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return holdout metrics for each on/off combination of snapshot features and calibration."""
    results = compare_variants(
        loan_book(spark, sf_dir), out_dir or new_scratch_path(spark, "variants")
    )
    return results.drop("variant", "test_share", "k", "split_method")


def score_with_saved_model(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a model, then reload it in a separate step to score every open loan."""
    out_dir = out_dir or new_scratch_path(spark, "scoring")
    train_loss_model(book_split(spark, sf_dir)).save(f"{out_dir}/model")
    scores = score_loans(
        loan_book(spark, sf_dir).filter(is_open()), f"{out_dir}/model", out_dir
    )
    return scores.select(
        "row_id", "listing_key", "pd_pred", "lgd_pred", "ead", "el_pred"
    )


def refresh_and_rank_open(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the daily production job: apply servicing updates, retrain, and list the open accounts to contact."""
    out_dir = out_dir or new_scratch_path(spark, "refresh")
    run = refresh_and_rank(
        loan_book(spark, sf_dir),
        loan_updates(spark, sf_dir),
        out_dir,
        f"{out_dir}/model",
    )
    return run.worklist.withColumns(
        column_map(n_train=literal(run.n_train), n_open=literal(run.n_open))
    )


def feature_ablation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each feature group's contribution by refitting without it and reporting holdout metrics."""
    return ablate_features(book_split(spark, sf_dir), SIGNAL_GROUPS).drop(
        "loss_at_k", "lift_at_k"
    )


def rolling_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest the ranking over time, evaluating each listing year with a model trained on earlier years."""
    return backtest_by_year(book_cohort(spark, sf_dir)).drop(
        "ap", "loss_at_k", "lift_at_k"
    )


def early_warning_ranking(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank accounts open on 1 March by one-month expected loss, training on January and February."""
    out_dir = out_dir or new_scratch_path(spark, "early-warning")
    book = loan_book(spark, sf_dir)
    run = rank_by_early_warning(
        book,
        loan_updates(spark, sf_dir),
        FEED_MONTHS,
        portfolio_lgd(book),
        out_dir,
        f"{out_dir}/model",
    )
    n_train = f"{literal(run.n_train)} AS n_train"
    return run.accounts.selectExpr(
        "row_id", "listing_key", "rank", "pd_pred", "ead", "el_pred", "y_pd", n_train
    )
