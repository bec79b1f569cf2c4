"""Load branch files: many CSV files, each with its own header and with line breaks inside quoted notes.

The input is a *files* DataFrame with ``file_id``, ``file_name`` and ``file_bytes``. A record boundary
depends on every preceding quote, so each file is split into records in one sequential scan. The records
are then repartitioned, so field processing runs in parallel regardless of file size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lossrank.config import LAYOUT, LoanLayout
from lossrank.functions.csv_fields import (
    first_record,
    is_well_formed,
    nullify_missing,
    split_fields,
    split_records,
)
from lossrank.functions.numbers import parse_as
from lossrank.functions.text import array_of, literal, aliased_columns
from lossrank.operators.barrier import with_pushdown_barrier
from lossrank.sources.tables import LOAN_FIELDS, write_table

LATIN_1 = "ISO-8859-1"
_BYTE_ORDER_MARK = "\ufeff"


def read_files(spark: SparkSession, path: str, file_filter: str = "true") -> DataFrame:
    """Read the files at ``path`` whose ``_metadata`` matches ``file_filter``, using each path as its ``file_id``."""
    files = spark.read.format("binaryFile").load(path).filter(file_filter)
    return files.selectExpr(
        "_metadata.file_path AS file_id", "_metadata.file_name", "content AS file_bytes"
    )


def parse_files(files: DataFrame, encoding: str = LATIN_1) -> DataFrame:
    """Split each file into ``header`` (the column names) and ``body`` (the raw text of each remaining record)."""
    text = f"decode(file_bytes, {literal(encoding)})"
    if encoding.upper() == "UTF-8":
        text = f"trim(LEADING {literal(_BYTE_ORDER_MARK)} FROM {text})"
    with_header = with_pushdown_barrier(files, heading=first_record(text))
    with_header = with_pushdown_barrier(
        with_header, header=f"if(heading = '', array(), {split_fields('heading')})"
    )
    # Skip the header. The byte count is a safe upper bound on the number of records.
    body = f"slice({split_records(text)}, 2, length(file_bytes))"
    return with_header.select(
        "file_id", "file_name", "header", *aliased_columns(body=body)
    )


def get_valid_records(parsed_files: DataFrame) -> DataFrame:
    """Return ``file_id``, ``header``, ``record_no`` and ``fields`` for records that close their quotes and fit the header.

    Records are numbered by array position, so the repartition is the only shuffle.
    """
    valid_records = (
        f"filter(body, record -> {is_well_formed('record', 'size(header)')})"
    )
    exploded = parsed_files.selectExpr(
        "file_id", "header", f"posexplode_outer({valid_records}) AS (place, record)"
    )
    repartitioned = exploded.filter("record IS NOT NULL").repartition(
        "file_id", "place"
    )
    return with_pushdown_barrier(
        repartitioned,
        record_no="place + 1L",
        fields=nullify_missing(split_fields("record")),
    ).drop("record")


def select_valid_records(
    parsed_files: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Select ``file_id``, ``record_no`` (1-based within each file) and ``columns`` from the valid records.

    ``columns`` are SQL expressions over ``header`` and ``fields``, such as those built by ``field``.
    """
    return get_valid_records(parsed_files).select(
        "file_id", "record_no", *aliased_columns(**columns)
    )


def field(name: str) -> str:
    """Return SQL for the field under the first header entry equal to the expression ``name``, or null if none is."""
    return f"get(fields, int(array_position(header, {name})) - 1)"


def first_in_header(names: Sequence[str]) -> str:
    """Return SQL for the first of ``names`` present in a file's header, or null if none is."""
    when_clauses = " ".join(
        f"WHEN array_contains(header, {name}) THEN {name}"
        for name in map(literal, names)
    )
    return f"CASE {when_clauses} END"


def lacking_columns(layout: LoanLayout = LAYOUT) -> str:
    """Return SQL for the columns that are required for labelling but missing from a file's header."""
    checks = (
        f"if({first_in_header(group)} IS NULL, {literal(' or '.join(group))}, NULL)"
        for group in layout.label_requirements
    )
    return f"array_compact({array_of(checks, 'string')})"


def unknown_fields(known_columns: Sequence[str]) -> str:
    """Return SQL for a map of the fields not in ``known_columns``, so that no source column is lost."""
    names = f"array_except(header, {array_of(map(literal, known_columns), 'string')})"
    return (
        f"map_from_entries(transform({names}, name -> struct(name, {field('name')})))"
    )


def load_branch_files(
    parsed_files: DataFrame, out_dir: str, types: Mapping[str, str] = LOAN_FIELDS
) -> DataFrame:
    """Write the valid records of all files to a single ``loans`` table and return it.

    Columns are matched by name rather than position. Columns missing from a file are null, and columns
    not declared in ``types`` are kept as strings in the ``other_fields`` map.
    """
    columns = {
        name: parse_as(field(literal(name)), data_type)
        for name, data_type in types.items()
    }
    loans = select_valid_records(
        parsed_files, columns | {"other_fields": unknown_fields(list(types))}
    )
    return write_table(loans, f"{out_dir}/loans")
