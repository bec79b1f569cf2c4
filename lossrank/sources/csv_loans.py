"""Load a loan table from standard CSV, taking column names from the header and inferring types from all records."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lossrank.config import LAYOUT, LoanLayout
from lossrank.functions.csv_fields import join_fields, nullify_missing
from lossrank.functions.text import column_map, literal, quoted
from lossrank.operators.order_statistics import high_bits_cell, order_statistics
from lossrank.runtime import run_concurrently
from lossrank.sources.csv_export import infer_column_kinds, cast_records
from lossrank.sources.csv_records import read_records
from lossrank.sources.headers import map_standard_names
from lossrank.sources.tables import write_scratch_table, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CsvLoad:
    """Result of a CSV load: the typed records, and the rejected ones with their file, number, ``reason`` and text."""

    loans: DataFrame
    rejected: DataFrame
    n_rejected: int

    def save(self, out_dir: str) -> CsvLoad:
        """Write the ``loans`` and ``rejected_records`` tables."""
        return CsvLoad(
            write_table(self.loans, f"{out_dir}/loans"),
            self.quarantine(out_dir),
            self.n_rejected,
        )

    def quarantine(self, out_dir: str) -> DataFrame:
        return write_table(self.rejected, f"{out_dir}/rejected_records")


def read_csv_loans(
    spark: SparkSession,
    path: str,
    layout: LoanLayout = LAYOUT,
    *,
    row_limit: int | None = None,
    encoding: str = "UTF-8",
    single_line: bool = False,
    types: Mapping[str, str] | None = None,
) -> CsvLoad:
    """Read CSV files of any size that share a header, optionally only the first ``row_limit`` valid records.

    Records with an unclosed quote or more fields than the header are rejected. Shorter records are padded with
    nulls. ``types`` overrides the inferred types; its column names are matched ignoring case and separators.
    Use ``single_line`` for exports that have no line breaks inside quotes but may contain truncated lines.
    """
    if row_limit is not None and row_limit < 0:
        raise ValueError(f"The row limit must not be negative, but is {row_limit}.")
    for file_filter in (
        ["true"] if row_limit is None else _iter_file_filters(spark, path)
    ):
        records = read_records(spark, path, encoding, file_filter, single_line)
        names = _resolve_common_header(records, layout)
        records = records.filter("record_no > 0")
        is_valid = f"(fields IS NOT NULL AND size(fields) <= {len(names)})"
        if file_filter == "true" or records.filter(is_valid).count() >= row_limit:
            break
    if row_limit is not None:
        records = records.filter(_limit_predicate(records.filter(is_valid), row_limit))

    accepted = records.filter(is_valid).withColumns(
        column_map(fields=nullify_missing("fields"))
    )
    rejected = records.filter(f"NOT {is_valid}").selectExpr(
        "file_name",
        "record_no",
        "nvl2(fields, 'too_many_fields', 'unclosed_quote') AS reason",
        f"coalesce(text, {join_fields('fields')}) AS text",
    )
    loans, n_rejected = run_concurrently(
        spark,
        [lambda: infer_and_cast_loans(accepted, names, layout, types), rejected.count],
    )
    if n_rejected:
        log.warning("%d broken records of %s were set aside.", n_rejected, path)
    return CsvLoad(loans, rejected, n_rejected)


def _iter_file_filters(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield predicates for the first 1, 8, 64, ... files and finally all files, so a trial run opens only a few."""
    file_paths = (
        spark.read.format("binaryFile")
        .load(path)
        .filter("length > 0")
        .select("_metadata.file_path")
    )
    n_files, n_selected = file_paths.count(), 1
    while n_selected < n_files:
        last_path = (
            file_paths.orderBy("file_path")
            .limit(n_selected)
            .selectExpr("max(file_path)")
            .first()[0]
        )
        yield f"_metadata.file_path <= {literal(last_path)}"
        n_selected *= 8
    yield "true"


def _limit_predicate(records: DataFrame, limit: int) -> str:
    """Return a predicate for the ``limit`` rows with the lowest ``line_id``, which keeps the result distributed."""
    [[cutoff]] = order_statistics(
        records,
        ["line_id"],
        lambda _, n: [limit] if limit < n else [],
        coarse_cell=high_bits_cell(24),
    )
    return f"line_id < {literal(cutoff.picks[0].value)}" if cutoff.picks else "true"


def _resolve_common_header(records: DataFrame, layout: LoanLayout) -> list[str]:
    """Return the shared header, suffixing blank and duplicate names with their position. Duplicate layout columns raise."""
    headers = records.filter("record_no = 0").select("fields").distinct().take(2)
    if len(headers) != 1 or headers[0].fields is None:
        problem = (
            "have differing headers; load them as branch files"
            if len(headers) > 1
            else "have no header"
        )
        raise ValueError(f"The CSV files {problem}.")
    names: list[str] = []
    for position, name in enumerate(headers[0].fields, start=1):
        while not name or name.lower() in map(str.lower, names):
            if map_standard_names([name], layout)[name] in layout.named_columns:
                raise ValueError(f"Two header names stand for the same column: {name}.")
            name = f"{name}_{position}"
        names.append(name)
    return names


def infer_and_cast_loans(
    records: DataFrame,
    names: Sequence[str],
    layout: LoanLayout = LAYOUT,
    type_overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Cast the records to the inferred schema and write a scratch table, so later passes do not reparse the text.

    Keys, the status and the listing date stay strings even if they look numeric. If there is no row id column,
    ``line_id`` is used as the row id.
    """
    string_columns = (
        layout.listing_key,
        layout.member_key,
        layout.status,
        layout.listing_date,
    )
    explicit_types = {
        **dict.fromkeys(string_columns, "string"),
        **(type_overrides or {}),
    }
    standard_names = map_standard_names(names, layout, explicit_types)
    inferred_types = {
        row.column_name: row.data_type
        for row in infer_column_kinds(records, names).collect()
    }
    types = {
        name: explicit_types.get(standard_names[name], inferred_types[name])
        for name in names
    }
    row_id = (
        []
        if layout.row_id in standard_names.values()
        else [f"line_id AS {quoted(layout.row_id)}"]
    )
    return write_scratch_table(cast_records(records, types, *row_id), "typed-loans")
