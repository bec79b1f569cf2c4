"""Ranking pipeline: label, split, train, score, evaluate, and export the highest-priority accounts."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id

from lossrank.cohort.labels import in_cohort, with_labels
from lossrank.cohort.splits import split_with_fallback
from lossrank.config import LAYOUT, OPTIONS, LoanLayout, RunOptions
from lossrank.evaluation.capture import METRICS, evaluate
from lossrank.features.roles import column_roles, modelling_cohort, select_features
from lossrank.functions.text import array_of, literal, quoted
from lossrank.models.loss_model import LossModel, train_loss_model
from lossrank.outreach.worklists import contact_order, export_worklist, worklist_columns
from lossrank.runtime import run_concurrently, materialize
from lossrank.sources.csv_loans import CsvLoad, read_csv_loans
from lossrank.sources.headers import map_standard_names
from lossrank.sources.tables import (
    next_version_path,
    write_scratch_table,
    write_document,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Input statistics, settings and metrics for a run. Undefined metrics are None.

    Columns use their source names, and ``status_counts`` covers only the cohort. ``n_rejected`` counts malformed
    CSV records, which are excluded from ``n_raw``.
    """

    n_rejected: int
    n_raw: int
    n_columns: int
    n_resolved: int
    n_cohort: int
    status_counts: dict[str, int]
    roles: dict[str, str]
    features: list[str]
    exposure_column: str
    split_method: str
    cutoff: datetime | None
    n_train: int
    n_test: int
    lgd: float
    metrics: dict[str, float | None]
    options: RunOptions


@dataclass(frozen=True)
class RankingRun:
    """Outputs of a ranking run, all of which have also been written to storage."""

    worklist: DataFrame
    model: LossModel
    report: RunReport

    def worklist_with(self, *report_fields: str) -> DataFrame:
        """Return the worklist with the given report fields added as literal columns."""
        return self.worklist.withColumns(
            {
                name: _literal_column(getattr(self.report, name))
                for name in report_fields
            }
        )


def _literal_column(value: object) -> Column:
    return expr(
        array_of(map(literal, value), "string")
        if isinstance(value, list)
        else literal(value)
    )


def rank_loans(
    loans: DataFrame,
    out_dir: str,
    model_dir: str,
    options: RunOptions = OPTIONS,
    layout: LoanLayout = LAYOUT,
    *,
    n_rejected: int = 0,
) -> RankingRun:
    """Train on the earlier resolved loans and rank the holdout set by expected loss.

    Column names are normalized to match the layout. The exposure column and split method are chosen from the
    available columns and dates. New versions of the CSV worklist and ``run_report`` are written to ``out_dir``, and
    a new model version to ``model_dir``. The input is scanned twice: once for the cohort and once for row counts.
    """
    spark = loans.sparkSession
    source_names = {
        standard: name
        for name, standard in map_standard_names(loans.columns, layout).items()
    }
    layout.require_label_columns(source_names)
    loans = with_row_ids(loans.toDF(*source_names), layout)
    cohort, (n_raw, n_resolved, status_counts) = run_concurrently(
        spark,
        [
            lambda: modelling_cohort(loans, options.snapshot, layout),
            lambda: _count_input_rows(loans, layout),
        ],
    )
    split = split_with_fallback(cohort, options.test_share, options.seed, layout)
    model = train_loss_model(split, options, layout)

    scored = model.score(split.test)
    scored = materialize(
        scored.select(*map(quoted, [layout.row_id, *worklist_columns(scored, layout)]))
    )
    sort_order = contact_order(layout=layout)
    metrics, worklist, _ = run_concurrently(
        spark,
        [
            lambda: evaluate(scored, sort_order, options.k)
            .select(*METRICS)
            .first()
            .asDict(),
            lambda: export_worklist(scored, sort_order, out_dir, options.k, layout),
            lambda: model.save(model_dir),
        ],
    )
    roles = column_roles(loans, layout)
    features = select_features(loans, options.snapshot, layout).names
    report = RunReport(
        n_rejected=n_rejected,
        n_raw=n_raw,
        n_columns=len(loans.columns) - 1,
        n_resolved=n_resolved,
        n_cohort=sum(status_counts.values()),
        status_counts=status_counts,
        roles={
            name: roles.get(standard, "row_id")
            for standard, name in source_names.items()
        },
        features=[
            name for standard, name in source_names.items() if standard in features
        ],
        exposure_column=source_names[layout.exposure_column(loans.columns)],
        split_method=split.method,
        cutoff=split.cutoff,
        n_train=split.n_train,
        n_test=split.n_test,
        lgd=model.lgd,
        metrics=metrics,
        options=options,
    )
    write_document(
        spark, asdict(report), next_version_path(spark, f"{out_dir}/run_report")
    )
    log.info("Ranking finished: %s", report)
    return RankingRun(worklist, model, report)


def rank_csv_files(
    spark: SparkSession,
    csv_path: str,
    out_dir: str,
    model_dir: str,
    options: RunOptions = OPTIONS,
    layout: LoanLayout = LAYOUT,
    **read_options: Any,
) -> RankingRun:
    """Rank loans from CSV files with headers, passing ``read_options`` (e.g. ``row_limit``) to ``read_csv_loans``."""
    csv_load = read_csv_loans(spark, csv_path, layout, **read_options)
    return rank_csv_load(csv_load, out_dir, model_dir, options, layout)


def rank_csv_load(
    csv_load: CsvLoad,
    out_dir: str,
    model_dir: str,
    options: RunOptions = OPTIONS,
    layout: LoanLayout = LAYOUT,
) -> RankingRun:
    """Rank loaded CSV records. Malformed records are counted in the report and written to ``rejected_records``."""
    run, _ = run_concurrently(
        csv_load.loans.sparkSession,
        [
            lambda: rank_loans(
                csv_load.loans,
                out_dir,
                model_dir,
                options,
                layout,
                n_rejected=csv_load.n_rejected,
            ),
            lambda: csv_load.quarantine(out_dir),
        ],
    )
    return run


def with_row_ids(loans: DataFrame, layout: LoanLayout = LAYOUT) -> DataFrame:
    """Add a unique row ID column if missing. Generated IDs are written to a scratch table to keep them stable."""
    if layout.row_id in loans.columns:
        return loans
    return write_scratch_table(
        loans.withColumn(layout.row_id, monotonically_increasing_id()), "numbered-loans"
    )


def _count_input_rows(
    loans: DataFrame, layout: LoanLayout
) -> tuple[int, int, dict[str, int]]:
    """Return the raw row count, the resolved row count, and the cohort's row counts by status."""
    status_conditions = [
        f"{quoted(layout.status)} = {literal(status)}"
        for status in layout.resolved_statuses
    ]
    n_raw, n_resolved, *counts = (
        with_labels(loans, layout)
        .selectExpr(
            "count(*)",
            f"count_if({' OR '.join(status_conditions)})",
            *(
                f"count_if({in_cohort(layout)} AND {condition})"
                for condition in status_conditions
            ),
        )
        .first()
    )
    return n_raw, n_resolved, dict(zip(layout.resolved_statuses, counts, strict=True))
