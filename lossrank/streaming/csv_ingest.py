"""Exactly-once streaming ingestion and labelling of CSV export files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lossrank.cohort.labels import label_cohort
from lossrank.config import LAYOUT, LoanLayout
from lossrank.functions.text import aliased_columns
from lossrank.runtime import run_concurrently
from lossrank.sources.csv_export import (
    IS_DATA_LINE,
    filter_valid_records,
    validate_lines,
    with_line_locations,
    number_lines,
    rejected_lines,
    cast_records,
    with_serial_numbers,
)
from lossrank.sources.tables import LOAN_FIELDS, write_scratch_table, write_table
from lossrank.streaming.runner import batch_path, create_stream_reader, start


def ingest_csv_files(
    spark: SparkSession,
    input_dir: str,
    out_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
    types: Mapping[str, str] = LOAN_FIELDS,
    layout: LoanLayout = LAYOUT,
) -> StreamingQuery:
    """Append each new file to the ``raw_lines``, ``cohort``, ``quarantine`` and ``file_totals`` tables.

    Each file belongs to exactly one micro-batch, so its totals are final when written and the query is stateless.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = number_lines(
            write_table(
                with_serial_numbers(batch_df),
                batch_path(out_dir, "raw_lines", batch_id),
            )
        )
        validated = write_scratch_table(
            validate_lines(lines, len(types)), "checked-lines"
        )
        records = cast_records(
            filter_valid_records(validated), types, "file_name", "line_no"
        )
        cohort, rejected = run_concurrently(
            spark,
            [
                lambda: write_table(
                    label_cohort(records, layout),
                    batch_path(out_dir, "cohort", batch_id),
                ),
                lambda: write_table(
                    rejected_lines(validated),
                    batch_path(out_dir, "quarantine", batch_id),
                ),
            ],
        )
        write_table(
            _file_totals(lines, rejected, cohort),
            batch_path(out_dir, "file_totals", batch_id),
        )

    return start(
        with_line_locations(
            create_stream_reader(spark, files_per_batch).text(input_dir, lineSep="\n")
        ),
        process_batch,
        out_dir,
        interval,
    )


def _file_totals(lines: DataFrame, rejected: DataFrame, cohort: DataFrame) -> DataFrame:
    combined = (
        lines.selectExpr("file_name", f"{IS_DATA_LINE} AS is_data")
        .unionByName(rejected.select("file_name", "reason"), allowMissingColumns=True)
        .unionByName(
            cohort.select("file_name", "y_pd", "y_el"), allowMissingColumns=True
        )
    )
    return combined.groupBy("file_name").agg(
        *aliased_columns(
            n_accepted="count_if(is_data) - count(reason)",
            n_rejected="count(reason)",
            n_cohort="count(y_pd)",
            n_defaults="count_if(y_pd = 1)",
            realized_loss="coalesce(sum(y_el), 0D)",
        )
    )
