"""Profiling of branch files to determine which are valid inputs for the ranking job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lossrank.config import LAYOUT, LoanLayout
from lossrank.functions.dates import parse_time
from lossrank.functions.text import column_map, literal, aliased_columns
from lossrank.sources.branch_files import (
    field,
    first_in_header,
    lacking_columns,
    get_valid_records,
)


def inspect_files(files: DataFrame, layout: LoanLayout = LAYOUT) -> DataFrame:
    """Return one row per file: its size, status columns, date quality, sparsest column and usability for labelling."""
    date_column = literal(layout.listing_date)
    headers = files.select("file_id", "header")
    records = get_valid_records(files).withColumns(
        column_map(listed_at=parse_time(field(date_column)))
    )
    # Explode each record into one row per missing field index, plus a sentinel row (-1) to count the record itself.
    missing_index_expr = "explode(filter(sequence(-1, size(header) - 1), index -> get(fields, index) IS NULL)) AS gap"
    file_stats = (
        records.selectExpr("file_id", "listed_at", missing_index_expr)
        .groupBy("file_id", "gap")
        .agg(
            *aliased_columns(
                n="count(*)",
                n_dated="count(listed_at)",
                earliest="min(listed_at)",
                latest="max(listed_at)",
            )
        )
        .groupBy("file_id")
        .agg(
            *aliased_columns(
                n_rows="max(n)",
                n_dated="max(n_dated)",
                earliest="min(earliest)",
                latest="max(latest)",
                emptiest="coalesce(min_by(gap, struct(-n, gap)) FILTER (WHERE gap >= 0), 0)",
            )
        )
    )
    return headers.join(file_stats, "file_id", "left").select(
        "file_id",
        *aliased_columns(
            n_rows="coalesce(n_rows, 0)",
            n_columns="bigint(size(header))",
            status_columns="array_join(filter(header, name -> name RLIKE '(?i)status'), ',')",
            unparsed_date_rate=f"if(array_contains(header, {date_column}), (n_rows - n_dated) / n_rows, NULL)",
            earliest="earliest",
            latest="latest",
            emptiest_column="get(header, emptiest)",
            exposure_column=first_in_header(layout.exposures),
            usable=f"size({lacking_columns(layout)}) = 0",
        ),
    )
