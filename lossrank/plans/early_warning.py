"""Rank open accounts by expected loss over the next month.

Arrears as of the export date cause target leakage. Here each training row is a point-in-time snapshot of an account
on the first day of a month, labelled by whether it had defaulted a month later, so arrears are a valid predictor.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from lossrank.cohort.labels import exposure, is_default, is_open
from lossrank.cohort.outcomes import OutcomeTotals
from lossrank.config import DAILY_CAPACITY, LAYOUT, LoanLayout
from lossrank.features.encoder import fit_encoder
from lossrank.features.roles import Features, select_features
from lossrank.functions.dates import utc_date
from lossrank.functions.text import literal, aliased_columns, quoted
from lossrank.models.default_model import constant_model, fit_default_models
from lossrank.models.loss_model import LossModel
from lossrank.operators.running_totals import with_running_totals
from lossrank.outreach.worklists import contact_order, export_worklist
from lossrank.runtime import run_concurrently, materialize
from lossrank.servicing.updates import VERSION, is_applicable, outer_join_updates
from lossrank.sources.tables import write_scratch_table


@dataclass(frozen=True)
class EarlyWarningResult:
    """All accounts on the scoring date with their ``rank``, the fitted model, and the training row count."""

    accounts: DataFrame
    model: LossModel
    n_train: int


def rank_by_early_warning(
    book_df: DataFrame,
    updates_df: DataFrame,
    snapshot_dates: Sequence[date],
    lgd: float,
    out_dir: str,
    model_dir: str,
    k: int = DAILY_CAPACITY,
    layout: LoanLayout = LAYOUT,
) -> EarlyWarningResult:
    """Rank accounts on the second-to-last of the ascending ``snapshot_dates``, training on the earlier dates.

    The last date only provides the ranked accounts' ``y_pd`` labels, as far as the update feed covers it. If training
    lacks either class, every account gets the training default rate. The model and the top ``k`` accounts are saved.
    """
    features = select_features(book_df, snapshot=True, layout=layout)
    snapshots_df = write_scratch_table(
        accounts_by_day(book_df, updates_df, snapshot_dates, features, layout),
        "accounts-by-day",
    )
    train_df = snapshots_df.filter(f"_period < {len(snapshot_dates) - 2}")
    current_df = snapshots_df.filter(f"_period = {len(snapshot_dates) - 2}")
    encoder, counts = run_concurrently(
        book_df.sparkSession,
        [
            lambda: fit_encoder(train_df, features),
            train_df.selectExpr("count(*)", "count_if(y_pd = 1)").first,
        ],
    )
    outcomes = OutcomeTotals(*counts)
    if 0 in outcomes.class_sizes:
        default_model = constant_model(encoder, always=outcomes.n_defaults > 0)
    else:
        [default_model] = fit_default_models(train_df, outcomes, [(encoder, False)])
    model = LossModel.trained_on(train_df, default_model, lgd, layout)

    output_columns = [
        layout.row_id,
        layout.listing_key,
        layout.status,
        "pd_pred",
        "lgd_pred",
        "ead",
        "el_pred",
        "y_pd",
    ]
    scored_df = materialize(
        model.score(current_df).select(*map(quoted, output_columns))
    )
    order = contact_order("el_pred", layout.listing_key, layout=layout)
    ranked_df, *_ = run_concurrently(
        book_df.sparkSession,
        [
            lambda: with_running_totals(scored_df, order, {"rank": "1L"}),
            lambda: export_worklist(scored_df.drop("y_pd"), order, out_dir, k, layout),
            lambda: model.save(model_dir),
        ],
    )
    return EarlyWarningResult(ranked_df, model, outcomes.n_rows)


def accounts_by_day(
    book_df: DataFrame,
    updates_df: DataFrame,
    snapshot_dates: Sequence[date],
    features: Features,
    layout: LoanLayout = LAYOUT,
) -> DataFrame:
    """Snapshot open accounts at the start of each date except the last; ``y_pd`` flags default by the next date.

    ``_period`` indexes ``snapshot_dates``. Updates are aggregated once for all dates and joined to the loan book once.
    """
    listing_key = quoted(layout.listing_key)
    row_id = quoted(layout.row_id)
    fields = dict.fromkeys(
        [layout.status, layout.exposure_column(book_df.columns), *features.names]
    )
    record_expr = (
        f"struct({', '.join(map(quoted, fields))}, {is_default(layout)} AS _defaulted)"
    )
    as_of_exprs = (
        f"max_by({record_expr}, {VERSION}) FILTER (WHERE {utc_date('sent_at')} < {literal(day)})"
        for day in snapshot_dates
    )
    as_of_updates_df = (
        updates_df.filter(is_applicable(layout))
        .groupBy(listing_key)
        .agg(*aliased_columns(_news=f"array({', '.join(as_of_exprs)})"))
    )
    states_sql = ", ".join(
        f"coalesce(_news[{period}], _booked)" for period in range(len(snapshot_dates))
    )
    snapshots_df = (
        outer_join_updates(
            book_df.selectExpr(row_id, listing_key, f"{record_expr} AS _booked"),
            as_of_updates_df,
            layout,
        )
        .selectExpr(row_id, listing_key, f"array({states_sql}) AS _states")
        .selectExpr(
            "*",
            f"posexplode(slice(_states, 1, {len(snapshot_dates) - 1})) AS (_period, _state)",
        )
        .selectExpr(
            row_id,
            listing_key,
            "_period",
            "_state.*",
            "if(_states[_period + 1]._defaulted, 1L, 0L) AS y_pd",
        )
    )
    return snapshots_df.filter(
        f"{is_open(layout)} AND {exposure(snapshots_df, layout)} IS NOT NULL"
    ).drop("_defaulted")
