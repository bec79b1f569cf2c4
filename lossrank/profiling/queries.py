"""Profiling reports over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossrank.config import LAYOUT
from lossrank.profiling.columns import (
    profile_columns,
    profile_dates,
    estimate_cardinality,
)
from lossrank.profiling.files import inspect_files
from lossrank.profiling.report import (
    fill_rates_by_kind,
    inspect_loans,
    profile_keyword_columns,
    audit_label_fields,
)
from lossrank.profiling.statuses import status_report
from lossrank.sources.queries import read_branch_files
from lossrank.sources.tables import loan_book

DATE_COLUMNS = (LAYOUT.listing_date, LAYOUT.closed_date, "first_credit_date")


def portfolio_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full profiling report for the loan book."""
    return inspect_loans(loan_book(spark, sf_dir))


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the kind, missing-value statistics and exact distinct count of each loan column."""
    return profile_columns(loan_book(spark, sf_dir).drop(LAYOUT.row_id))


def type_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the counts and fill rates of numeric, boolean and text columns."""
    return fill_rates_by_kind(loan_book(spark, sf_dir).drop(LAYOUT.row_id))


def keyword_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return fill rates for columns whose names suggest an outcome, a balance or a date."""
    return profile_keyword_columns(loan_book(spark, sf_dir))


def label_field_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each label source column exists and how many of its values are usable."""
    return audit_label_fields(loan_book(spark, sf_dir))


def date_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the data quality and range of each date column. Check these before splitting by time."""
    return profile_dates(loan_book(spark, sf_dir), DATE_COLUMNS)


def status_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count loans by raw status, including misspelt outcomes that are excluded from the cohort."""
    return status_report(loan_book(spark, sf_dir))


def approx_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each string column's cardinality, which indicates the dimensionality of the encoded features."""
    return estimate_cardinality(loan_book(spark, sf_dir))


def inspect_legacy_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each branch file and report whether it is usable."""
    return inspect_files(read_branch_files(spark, sf_dir))
