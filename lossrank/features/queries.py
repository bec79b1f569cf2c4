"""Queries that build feature tables and reports from a data directory, using the loan book's time-based split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossrank.cohort.queries import book_cohort, book_split
from lossrank.features.diagnostics import (
    population_stability,
    single_column_auc,
    estimate_quantiles,
)
from lossrank.features.economy import INDICATORS, with_economic_indicators
from lossrank.features.encoder import fit_encoder
from lossrank.features.fill_reports import (
    category_report,
    median_imputation_report,
    mode_imputation_report,
)
from lossrank.features.roles import role_report, select_features, write_training_table
from lossrank.runtime import new_scratch_path
from lossrank.sources.tables import read_table


def feature_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each column is eligible as a model feature, with the reason for any exclusion."""
    return role_report(book_split(spark, sf_dir).train)


def training_table(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None, snapshot: bool = False
) -> DataFrame:
    """Write the training table, excluding identifiers and columns that leak the target."""
    return write_training_table(
        book_split(spark, sf_dir),
        out_dir or new_scratch_path(spark, "training-table"),
        snapshot,
    )


def impute_medians(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each numeric feature's exact training median and the number of missing values it fills."""
    split = book_split(spark, sf_dir)
    return median_imputation_report(split, select_features(split.cohort).numeric)


def impute_modes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each categorical feature's training mode and the number of missing values it fills."""
    split = book_split(spark, sf_dir)
    return mode_imputation_report(split, select_features(split.cohort).categorical)


def category_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each category's one-hot index, along with the test categories unseen in training."""
    split = book_split(spark, sf_dir)
    return category_report(split, select_features(split.cohort).categorical)


def feature_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each loan as a sparse feature vector, using training statistics only."""
    split = book_split(spark, sf_dir)
    encoder = fit_encoder(split.train, select_features(split.cohort))
    return encoder.sparse_vectors(split.rows).select(
        "row_id", "side", "n_slots", "slots", "slot_values"
    )


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and test periods."""
    split = book_split(spark, sf_dir)
    return population_stability(split, select_features(split.cohort))


def leakage_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each numeric column's univariate AUC to detect target leakage that the exclusion list misses."""
    return single_column_auc(book_split(spark, sf_dir).train)


def approx_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quartiles and tail quantiles of the numeric features in the training set."""
    split = book_split(spark, sf_dir)
    return estimate_quantiles(split.train, select_features(split.cohort).numeric)


def economy_at_listing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the regional economic indicators available as of each resolved loan's listing time."""
    columns = ["release_id", "quarter_start", *INDICATORS]
    enriched_df = with_economic_indicators(
        book_cohort(spark, sf_dir), read_table(spark, sf_dir, "region_economy"), columns
    )
    return enriched_df.select("row_id", "listed_at", *columns)
