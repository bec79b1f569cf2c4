"""Ingestion jobs for the tables in a data directory. Without an ``out_dir`` they write to a new scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossrank.config import LAYOUT
from lossrank.functions.dates import parse_time
from lossrank.functions.text import column_map
from lossrank.operators.top_k import top_k
from lossrank.runtime import new_scratch_path
from lossrank.sources.branch_files import load_branch_files, parse_files
from lossrank.sources.csv_export import (
    filter_valid_records,
    validate_lines,
    infer_column_kinds,
    get_first_valid_records,
    load_export,
    rejected_lines,
    cast_records,
)
from lossrank.sources.csv_loans import CsvLoad, infer_and_cast_loans
from lossrank.sources.tables import (
    LOAN_FIELDS,
    loan_book,
    read_table,
    write_scratch_table,
)

PREVIEW_RECORDS = 5_000


def read_validated_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    return validate_lines(read_table(spark, sf_dir, "export_lines"), len(LOAN_FIELDS))


def load_inferred_export(spark: SparkSession, sf_dir: str) -> CsvLoad:
    """Load the export with an inferred schema. Each line is parsed once, and its ``line_id`` becomes the row id."""
    validated = write_scratch_table(
        read_validated_export(spark, sf_dir), "checked-lines"
    )
    rejected = rejected_lines(validated)
    return CsvLoad(
        infer_and_cast_loans(filter_valid_records(validated), list(LOAN_FIELDS)),
        rejected,
        rejected.count(),
    )


def read_branch_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return parse_files(read_table(spark, sf_dir, "legacy_files"))


def _with_listed_at(loans: DataFrame) -> DataFrame:
    return loans.withColumns(column_map(listed_at=parse_time(LAYOUT.listing_date)))


def listing_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each loan's listing date as a UTC timestamp, with its status: parsed, missing or invalid."""
    parse_status = f"CASE WHEN {LAYOUT.listing_date} IS NULL THEN 'missing' ELSE nvl2(listed_at, 'parsed', 'invalid') END"
    return _with_listed_at(loan_book(spark, sf_dir)).selectExpr(
        "row_id", "listed_at", f"{parse_status} AS outcome"
    )


def csv_load(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the CSV export into a typed table, quarantine malformed lines, and return the table's main columns."""
    loans = load_export(
        read_table(spark, sf_dir, "export_lines"),
        out_dir or new_scratch_path(spark, "csv-load"),
    )
    return _with_listed_at(loans).select(
        "line_id",
        "listing_key",
        "listed_at",
        "loan_status",
        "principal_borrowed",
        "occupation",
        "employment_status",
        "is_homeowner",
        "lp_net_principal_loss",
        "lp_notes",
        "n_missing",
    )


def csv_column_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each column's inferred kind and the first line with a non-numeric value."""
    return infer_column_kinds(
        filter_valid_records(read_validated_export(spark, sf_dir)), list(LOAN_FIELDS)
    ).drop("data_type")


def csv_first_rows(
    spark: SparkSession, sf_dir: str, limit: int = PREVIEW_RECORDS
) -> DataFrame:
    """Preview the first ``limit`` valid records across the export's files."""
    records = get_first_valid_records(
        read_table(spark, sf_dir, "export_lines"), len(LOAN_FIELDS), limit
    )
    preview = top_k(records, ["line_id"], limit)
    return _with_listed_at(
        cast_records(preview, LOAN_FIELDS, "rank AS record_no", "line_id")
    ).select(
        "record_no",
        "line_id",
        "listing_key",
        "listed_at",
        "loan_status",
        "principal_borrowed",
    )


def legacy_load(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the Latin-1 branch files, whose headers may differ, into one table and return its main columns."""
    loans = load_branch_files(
        read_branch_files(spark, sf_dir),
        out_dir or new_scratch_path(spark, "legacy-load"),
    )
    return _with_listed_at(loans).select(
        "file_id",
        "record_no",
        "listing_key",
        "listed_at",
        "loan_status",
        "loan_original_amount",
        "borrower_region",
        "occupation",
        "lp_notes",
    )
