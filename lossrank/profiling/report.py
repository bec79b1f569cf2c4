"""Profiling report for any loan table, as rows of ``section``, ``item`` and ``value``."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import desc

from lossrank.config import LAYOUT, LoanLayout
from lossrank.functions.dates import epoch_micros, time_column
from lossrank.functions.numbers import finite_column
from lossrank.functions.text import (
    array_of,
    inline_rows,
    column_map,
    literal,
    aliased_columns,
    quoted,
)
from lossrank.profiling.columns import fill_rates, get_column_kind, nan_to_null
from lossrank.profiling.statuses import count_statuses
from lossrank.runtime import run_concurrently, create_small_df

# Column name substrings that suggest an outcome, an exposure amount or a date.
KEYWORDS = (
    "status",
    "loss",
    "principal",
    "outstanding",
    "balance",
    "delinq",
    "charge",
    "recovery",
    "closed",
    "date",
)

N_TOP_STATUSES = 30
N_SPARSEST_COLUMNS = 10

ReportEntry = tuple[str, str | None, float | None]


def inspect_loans(loans: DataFrame, layout: LoanLayout = LAYOUT) -> DataFrame:
    """Profile the full table: shape, columns, keyword matches, statuses, dates, missing rates, types and label fields.

    No column is required. A missing status or date column is listed in the ``absent`` section.
    If the status column is missing, the ``status_candidate`` section suggests alternatives.
    """
    df = loans.drop(layout.row_id)
    totals, status_entries = run_concurrently(
        loans.sparkSession,
        [lambda: _compute_totals(df, layout), lambda: _status_entries(df, layout)],
    )
    entries = [
        *_layout_entries(df, layout),
        *_content_entries(df, totals, layout),
        *status_entries,
    ]
    return create_small_df(
        loans.sparkSession,
        [
            (section, item, None if value is None else float(value))
            for section, item, value in entries
        ],
        "section string, item string, value double",
    )


def fill_rates_by_kind(df: DataFrame) -> DataFrame:
    """Return the column count and the mean and minimum fill rate for each kind: numeric, boolean and text."""
    aggregates = aliased_columns(
        n_columns="count(*)",
        mean_fill_rate="avg(fill_rate)",
        lowest_fill_rate="min(fill_rate)",
    )
    return fill_rates(df).groupBy("kind").agg(*aggregates)


def profile_keyword_columns(df: DataFrame) -> DataFrame:
    """Return fill rates for columns whose names contain any of the ``KEYWORDS``, with one row per match."""
    keywords = array_of(map(literal, KEYWORDS), "string")
    matches_expr = f"explode(filter({keywords}, word -> column_name RLIKE concat('(?i)', word))) AS keyword"
    return fill_rates(df).selectExpr(matches_expr, "*")


def audit_label_fields(df: DataFrame, layout: LoanLayout = LAYOUT) -> DataFrame:
    """Report whether each exposure and loss column exists and how many of its values are usable."""

    def build_stat_exprs(name: str) -> dict[str, str]:
        amount = finite_column(df, name) if name in df.columns else "double(NULL)"
        return {
            "column_name": literal(name),
            "present": literal(name in df.columns),
            "n_usable": f"count({amount})",
            "n_zero": f"count_if({amount} = 0)",
            "n_negative": f"count_if({amount} < 0)",
        }

    return df.selectExpr(
        inline_rows(map(build_stat_exprs, (*layout.exposures, layout.loss)))
    )


def _compute_totals(df: DataFrame, layout: LoanLayout) -> Row:
    aggregates = aliased_columns(
        n_rows="count(*)",
        n_present=array_of(
            (f"count({nan_to_null(column)})" for column in df.schema.fields), "bigint"
        ),
        n_dated="count(_listed_at)",
        earliest=epoch_micros("min(_listed_at)"),
        latest=epoch_micros("max(_listed_at)"),
    )
    return (
        df.withColumns(column_map(_listed_at=time_column(df, layout.listing_date)))
        .agg(*aggregates)
        .first()
    )


def _layout_entries(df: DataFrame, layout: LoanLayout) -> Iterator[ReportEntry]:
    names = df.columns
    n_numeric = sum(
        get_column_kind(column.dataType) == "numeric" for column in df.schema.fields
    )
    yield "shape", "columns", len(names)
    yield from (
        ("column", name, position) for position, name in enumerate(names, start=1)
    )
    yield from (
        ("keyword", f"{keyword}:{name}", 1)
        for keyword in KEYWORDS
        for name in names
        if keyword in name.lower()
    )
    yield "types", "numeric", n_numeric
    yield "types", "other", len(names) - n_numeric
    yield from (
        ("label_field", name, name in names)
        for name in (*layout.exposures, layout.loss)
    )
    yield from (
        ("absent", name, 1)
        for name in (layout.status, layout.listing_date)
        if name not in names
    )


def _content_entries(
    df: DataFrame, totals: Row, layout: LoanLayout
) -> Iterator[ReportEntry]:
    def compute_missing_rate(n_present: int) -> float | None:
        return (totals.n_rows - n_present) / totals.n_rows if totals.n_rows else None

    yield "shape", "rows", totals.n_rows
    for n_present, name in sorted(zip(totals.n_present, df.columns, strict=True))[
        :N_SPARSEST_COLUMNS
    ]:
        yield "missing", name, compute_missing_rate(n_present)
    if layout.listing_date in df.columns:
        yield "date", "unparsed_rate", compute_missing_rate(totals.n_dated)
        for bound in ("earliest", "latest"):
            yield "date", bound, totals[bound] // 1_000_000 if totals.n_dated else None


def _status_entries(df: DataFrame, layout: LoanLayout) -> list[ReportEntry]:
    if layout.status not in df.columns:
        return [
            ("status_candidate", name, 1)
            for name in df.columns
            if "status" in name.lower()
        ]
    counts = count_statuses(df, layout).selectExpr(
        f"string({quoted(layout.status)}) AS status", "n_rows"
    )
    return [
        ("status", *row)
        for row in counts.orderBy(desc("n_rows"), "status").take(N_TOP_STATUSES)
    ]
