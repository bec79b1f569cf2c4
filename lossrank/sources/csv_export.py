"""Load CSV exports with one record per line, which are splittable and can be read in parallel at any size.

The input is a *lines* DataFrame with ``line_id`` (unique, increasing in read order), ``file_name``,
``line_no`` (1-based; line 1 is the header) and ``line_text``. ``read_lines`` builds it from files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, monotonically_increasing_id

from lossrank.functions.csv_fields import is_well_formed, nullify_missing, split_fields
from lossrank.functions.numbers import is_number, parse_as, parse_boolean
from lossrank.functions.text import column_map, literal, aliased_columns, quoted
from lossrank.operators.barrier import with_pushdown_barrier
from lossrank.operators.lookup import lookup_join, lookup_size_expr
from lossrank.operators.running_totals import with_running_totals
from lossrank.runtime import cached, run_concurrently, materialize, create_small_df
from lossrank.sources.tables import LOAN_FIELDS, write_scratch_table, write_table

IS_DATA_LINE = "(line_no != 1 AND line_text != '')"


def read_lines(
    spark: SparkSession, path: str, encoding: str = "UTF-8", file_filter: str = "true"
) -> DataFrame:
    """Read the lines of the files at ``path`` and number them in file path order.

    ``file_filter`` is a predicate on ``_metadata``; files that do not match are not opened.
    """
    lines = with_line_locations(
        spark.read.text(path, lineSep="\n").filter(file_filter), encoding
    )
    return number_lines(write_scratch_table(with_serial_numbers(lines), "lines"))


def with_line_locations(raw_lines: DataFrame, encoding: str = "UTF-8") -> DataFrame:
    """Decode the rows of a batch or streaming text source and add each row's file path and block offset."""
    line = (
        "value"
        if encoding.upper() == "UTF-8"
        else f"decode(binary(value), {literal(encoding)})"
    )
    return raw_lines.select(
        *aliased_columns(
            file_name="_metadata.file_path",
            block_start="_metadata.file_block_start",
            line_text=rf"if(endswith(value, '\r'), left({line}, length({line}) - 1), {line})",
        )
    )


def with_serial_numbers(lines: DataFrame) -> DataFrame:
    """Add a ``serial`` that is consecutive within each partition. Write the result to storage to keep it stable."""
    return lines.withColumn("serial", monotonically_increasing_id())


def number_lines(staged_lines: DataFrame) -> DataFrame:
    """Convert the stored output of ``with_serial_numbers`` to a lines DataFrame without sorting or regrouping it.

    Serial numbers are consecutive within a block, so their offsets come from the much smaller table of block sizes.
    """
    blocks = materialize(
        staged_lines.groupBy("file_name", "block_start").agg(
            *aliased_columns(last_serial="max(serial)", n_lines="count(*)")
        )
    )
    block_key = "concat(block_start, ':', file_name)"
    offsets = with_running_totals(
        blocks, ["file_name", "block_start"], {"last_line_id": "n_lines"}
    ).select(
        *aliased_columns(
            block=block_key,
            shift="last_line_id - last_serial",
            lines_before_file="min(last_line_id - n_lines) OVER (PARTITION BY file_name)",
        )
    )
    lookup_bytes = blocks.selectExpr(lookup_size_expr("file_name")).first()[0]
    return lookup_join(
        staged_lines, block_key, offsets, "block", lookup_bytes=lookup_bytes
    ).selectExpr(
        "serial + shift AS line_id",
        "file_name",
        "serial + shift - lines_before_file AS line_no",
        "line_text",
    )


def validate_lines(lines: DataFrame, n_columns: int) -> DataFrame:
    """Validate and split each data line once. Valid lines get ``fields``; others get a ``reason`` and keep their text.

    Missing-value tokens and absent trailing fields are null. Persist the result if you need both valid and rejected lines.
    """
    is_closed = f"""NOT contains(line_text, '"') OR {is_well_formed("line_text")}"""
    parsed = with_pushdown_barrier(
        lines.filter(IS_DATA_LINE),
        fields=f"if({is_closed}, {split_fields('line_text')}, NULL)",
    )
    reason = f"CASE WHEN fields IS NULL THEN 'unclosed_quote' WHEN size(fields) > {n_columns} THEN 'too_many_fields' END"
    return parsed.withColumns(column_map(reason=reason)).withColumns(
        column_map(
            fields=f"nvl2(reason, NULL, {nullify_missing('fields')})",
            line_text="nvl2(reason, line_text, NULL)",
        )
    )


def filter_valid_records(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NULL").drop("reason", "line_text")


def rejected_lines(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NOT NULL").select(
        "file_name", "line_no", "reason", "line_text"
    )


def get_first_valid_records(
    lines: DataFrame, n_columns: int, min_records: int
) -> DataFrame:
    """Return the first valid records, widening a pushed-down ``line_id`` filter until it covers ``min_records`` or all lines."""
    min_id, max_id = lines.selectExpr(
        "coalesce(min(line_id), 0)", "coalesce(max(line_id), 0)"
    ).first()
    span = 2 * min_records + 1
    while True:
        records = filter_valid_records(
            validate_lines(
                lines.filter(f"line_id <= {literal(min(min_id + span, max_id))}"),
                n_columns,
            )
        )
        if min_id + span >= max_id or records.count() >= min_records:
            return records
        span *= 8


def cast_records(
    records: DataFrame, types: Mapping[str, str], *leading_exprs: str
) -> DataFrame:
    """Select ``leading_exprs`` followed by one typed column per field. Unparseable fields become null."""
    columns = [
        f"{parse_as(f'get(fields, {index})', data_type)} AS {quoted(name)}"
        for index, (name, data_type) in enumerate(types.items())
    ]
    return records.selectExpr(*leading_exprs, *columns)


def infer_column_kinds(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Infer each column's kind from all records and report the first line with a non-numeric value.

    A column is numeric if all non-null values are numbers, boolean if all are booleans, and text otherwise. Its
    ``data_type`` is ``bigint`` if all the numbers are 64-bit integers with no decimal point or exponent.
    """
    column_stats = (
        records.selectExpr("line_id", "posexplode(fields) AS (index, field)")
        .filter("field IS NOT NULL")
        .selectExpr(
            "line_id",
            "index + 1L AS position",
            "field",
            f"{is_number('field')} AS is_number",
        )
        .groupBy("position")
        .agg(
            *aliased_columns(
                n_filled="count(*)",
                n_numbers="count_if(is_number)",
                n_integers="count(if(is_number AND NOT field RLIKE '[.eE]', try_cast(field AS bigint), NULL))",
                n_booleans=f"count(if(is_number, NULL, {parse_boolean('field')}))",
                first_non_number="min(line_id) FILTER (WHERE NOT is_number)",
            )
        )
    )
    columns = create_small_df(
        records.sparkSession,
        enumerate(names, start=1),
        "position bigint, column_name string",
    )
    kind = "CASE n_filled WHEN n_numbers THEN 'numeric' WHEN n_booleans THEN 'boolean' ELSE 'text' END"
    data_type = """CASE n_filled
        WHEN n_integers THEN 'bigint' WHEN n_numbers THEN 'double' WHEN n_booleans THEN 'boolean' ELSE 'string' END"""
    result_columns = aliased_columns(
        kind=kind, first_non_number="first_non_number", data_type=data_type
    )
    return (
        columns.join(broadcast(column_stats), "position", "left")
        .fillna(0, ["n_filled", "n_numbers", "n_integers"])
        .select("column_name", "position", "n_filled", "n_numbers", *result_columns)
    )


def load_export(
    lines: DataFrame, out_dir: str, types: Mapping[str, str] = LOAN_FIELDS
) -> DataFrame:
    """Write the typed ``loans`` table and the ``rejected_lines`` table, and return the stored loans.

    ``n_missing`` counts a record's missing fields before casting, to distinguish missing values from invalid ones.
    """
    n_missing = f"{len(types)}L - size(array_compact(fields)) AS n_missing"
    with cached(validate_lines(lines, len(types))) as validated:
        loans = cast_records(
            filter_valid_records(validated), types, "line_id", n_missing
        )
        stored, _ = run_concurrently(
            lines.sparkSession,
            [
                lambda: write_table(loans, f"{out_dir}/loans"),
                lambda: write_table(
                    rejected_lines(validated), f"{out_dir}/rejected_lines"
                ),
            ],
        )
    return stored
