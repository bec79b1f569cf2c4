"""Production jobs for open loans: batch scoring with a saved model, and the daily retrain-and-rank refresh."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lossrank.cohort.labels import exposure, is_open, label_cohort
from lossrank.cohort.outcomes import OutcomeTotals, aggregate_outcomes
from lossrank.config import DAILY_CAPACITY, LAYOUT, LoanLayout
from lossrank.features.encoder import fit_encoder
from lossrank.features.roles import select_features, unused_columns
from lossrank.models.default_model import fit_default_models
from lossrank.models.loss_model import LossModel
from lossrank.outreach.worklists import contact_order, export_worklist
from lossrank.plans.ranking import with_row_ids
from lossrank.runtime import run_concurrently
from lossrank.servicing.updates import apply_updates
from lossrank.sources.csv_loans import read_csv_loans
from lossrank.sources.headers import with_standard_names
from lossrank.sources.tables import write_scratch_table, write_table

# Maps a column's training type to its CSV read type. All other types are categorical and are read as strings.
_CSV_TYPES = dict.fromkeys(
    ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal"), "double"
)
_CSV_TYPES["boolean"] = "boolean"


def score_loans(loans: DataFrame, model_dir: str, out_dir: str) -> DataFrame:
    """Score loans with a saved model, write all columns to the ``scores`` table, and return that table.

    The input must have the model's feature and exposure columns, whose names are normalized before matching.
    Status and label columns are not required.
    """
    return write_table(
        _score_loans(loans, LossModel.load(loans.sparkSession, model_dir)),
        f"{out_dir}/scores",
    )


def score_csv_files(
    spark: SparkSession,
    csv_path: str,
    model_dir: str,
    out_dir: str,
    **read_options: Any,
) -> DataFrame:
    """Score CSV files with headers like ``score_loans``, writing malformed records to ``rejected_records``.

    Feature types come from the training schema, so a loan's score never depends on which file it is in.
    ``read_options`` are passed to ``read_csv_loans``.
    """
    model = LossModel.load(spark, model_dir)
    types = {
        name: _CSV_TYPES.get(model.types[name].partition("(")[0], "string")
        for name in model.columns
    }
    csv_load = read_csv_loans(
        spark, csv_path, model.layout, types=types, **read_options
    )
    scores = write_table(_score_loans(csv_load.loans, model), f"{out_dir}/scores")
    csv_load.quarantine(out_dir)
    return scores


def rank_with_saved_model(
    loans: DataFrame, model_dir: str, out_dir: str, k: int = DAILY_CAPACITY
) -> DataFrame:
    """Rank unlabelled loans with a saved model, then export and return the worklist."""
    model = LossModel.load(loans.sparkSession, model_dir)
    scored = with_row_ids(
        _score_loans(loans, model).filter("ead IS NOT NULL"), model.layout
    )
    return export_worklist(
        scored, contact_order(layout=model.layout), out_dir, k, model.layout
    )


def _score_loans(loans: DataFrame, model: LossModel) -> DataFrame:
    return model.score(with_standard_names(loans, model.layout, also=model.columns))


def train_on_all_resolved(
    loans: DataFrame, layout: LoanLayout = LAYOUT
) -> tuple[LossModel, OutcomeTotals]:
    """Train on the full cohort, including undated loans, and return the model and the cohort's outcome totals."""
    cohort = label_cohort(loans, layout)
    encoder, outcomes = run_concurrently(
        loans.sparkSession,
        [
            lambda: fit_encoder(cohort, select_features(cohort, layout=layout)),
            lambda: aggregate_outcomes(cohort),
        ],
    )
    [default_model] = fit_default_models(cohort, outcomes, [(encoder, False)])
    return LossModel.trained_on(cohort, default_model, outcomes.lgd, layout), outcomes


@dataclass(frozen=True)
class RefreshResult:
    """Result of a daily refresh: the worklist, the model, and the counts of training and ranked loans."""

    worklist: DataFrame
    model: LossModel
    n_train: int
    n_open: int


def refresh_and_rank(
    book: DataFrame,
    updates: DataFrame,
    out_dir: str,
    model_dir: str,
    k: int = DAILY_CAPACITY,
    layout: LoanLayout = LAYOUT,
) -> RefreshResult:
    """Apply servicing updates, retrain on all resolved loans, and export the top ``k`` open accounts to contact."""
    layout.require_label_columns(book.columns)
    spark = book.sparkSession
    columns_to_drop = unused_columns(book, layout=layout)
    loans = write_scratch_table(
        apply_updates(book.drop(*columns_to_drop), updates, layout), "current-loans"
    )

    accounts = loans.filter(
        f"{is_open(layout)} AND {exposure(loans, layout)} IS NOT NULL"
    )
    (model, outcomes), n_open = run_concurrently(
        spark, [lambda: train_on_all_resolved(loans, layout), accounts.count]
    )
    sort_order = contact_order("el_pred", layout.listing_key, layout=layout)
    worklist, _ = run_concurrently(
        spark,
        [
            lambda: export_worklist(
                model.score(accounts), sort_order, out_dir, k, layout
            ),
            lambda: model.save(model_dir),
        ],
    )
    return RefreshResult(worklist, model, outcomes.n_rows, n_open)
