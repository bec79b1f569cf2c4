"""Label, audit and split queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossrank.cohort.audits import (
    build_cohort_funnel,
    summarize_duplicate_listings,
    summarize_loss_adjustments,
    missing_exposure_by_year,
)
from lossrank.cohort.branch_cohort import label_branch_files, refused_files
from lossrank.cohort.folds import assign_folds
from lossrank.cohort.labels import label_cohort
from lossrank.cohort.split_reports import compare_cutoffs, plan_splits, estimate_cutoff
from lossrank.cohort.splits import Split, stratified_split, temporal_split
from lossrank.runtime import run_concurrently, new_scratch_path
from lossrank.sources.queries import read_branch_files
from lossrank.sources.tables import loan_book, write_table


def book_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    return label_cohort(loan_book(spark, sf_dir))


def book_split(spark: SparkSession, sf_dir: str) -> Split:
    """Return the temporal split of the loan book's cohort, the input to most reports and models."""
    return temporal_split(book_cohort(spark, sf_dir))


def labelled_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return resolved loans with their default flag, exposure, loss given default and realized loss."""
    cohort = book_cohort(spark, sf_dir)
    return cohort.selectExpr(
        "row_id",
        "listing_key",
        "loan_status",
        "y_pd",
        "ead",
        "y_loss AS loss",
        "y_lgd",
        "y_el",
    )


def legacy_labelled_cohort(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label the valid branch files, and record the rejected ones in the ``refused_files`` table."""
    branch_files = read_branch_files(spark, sf_dir)
    rejects_path = (
        f"{out_dir or new_scratch_path(spark, 'legacy-cohort')}/refused_files"
    )
    cohort, _ = run_concurrently(
        spark,
        [
            lambda: label_branch_files(branch_files),
            lambda: write_table(refused_files(branch_files), rejects_path),
        ],
    )
    return cohort.select(
        "file_id", "record_no", "ead_source", "ead", "y_pd", "y_lgd", "y_el"
    )


def default_loss_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the defaults whose loss is zero-filled or clipped, and total the affected amounts."""
    return summarize_loss_adjustments(book_cohort(spark, sf_dir))


def cohort_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows and outcomes remaining at each stage from the raw table to train and test."""
    loans = loan_book(spark, sf_dir)
    return build_cohort_funnel(loans, temporal_split(label_cohort(loans)))


def exposure_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the resolved loans and losses dropped because the preferred exposure is missing, by listing year."""
    return missing_exposure_by_year(loan_book(spark, sf_dir))


def repeated_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the extra rows and loss from duplicate listings, and whether they span train and test."""
    return summarize_duplicate_listings(book_split(spark, sf_dir))


def split_temporal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each dated cohort row to train or test, holding out the latest 20 percent."""
    return book_split(spark, sf_dir).rows.select("row_id", "listed_at", "y_pd", "side")


def time_cutoffs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exact cutoffs and train/test counts for test shares of 10, 20 and 30 percent."""
    return compare_cutoffs(book_cohort(spark, sf_dir))


def approx_time_cutoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an approximate cutoff from a quantile sketch, with the exact train/test sizes it produces."""
    return estimate_cutoff(book_cohort(spark, sf_dir))


def split_stratified(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each cohort row to train or test using a seeded, exact-size sample that preserves the default rate."""
    return stratified_split(book_cohort(spark, sf_dir)).rows.select(
        "row_id", "y_pd", "class_quota", "side"
    )


def split_guarded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether the loan book, overall and per region, supports a temporal split or needs a stratified one."""
    return plan_splits(book_cohort(spark, sf_dir), "borrower_region", scope="region")


def calibration_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each training row to one of three chronological calibration folds within its class."""
    return assign_folds(book_split(spark, sf_dir)).select(
        "row_id", "y_pd", "class_position", "fold"
    )
