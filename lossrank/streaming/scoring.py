"""Streaming scoring of open-loan updates, with a fixed model or automatic retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lossrank.cohort.labels import exposure, is_open
from lossrank.config import LAYOUT, LoanLayout
from lossrank.features.roles import unused_columns
from lossrank.functions.text import column_map, literal, quoted
from lossrank.models.loss_model import LossModel
from lossrank.plans.production import train_on_all_resolved
from lossrank.runtime import cached
from lossrank.servicing.store import LoanStore
from lossrank.sources.tables import (
    get_latest_partition_paths,
    next_version_path,
    read_document,
    write_document,
    write_table,
)
from lossrank.streaming.runner import batch_path, deduplicate_updates, start

# Retrain once the number of new or changed outcomes reaches this fraction of the model's training rows.
REFIT_SHARE = 0.005


def score_feed(
    feed: DataFrame,
    model_dir: str,
    out_dir: str,
    interval: str | None = None,
    layout: LoanLayout = LAYOUT,
) -> StreamingQuery:
    """Append one row per open-loan update to the ``scores`` table, dropping duplicates however late they arrive."""
    model = LossModel.load(feed.sparkSession, model_dir)

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        with cached(updates):
            write_table(
                _score_updates(updates, model, layout),
                batch_path(out_dir, "scores", batch_id),
            )

    required_columns = {"update_id", layout.listing_key, *model.columns}
    updates = _filter_open_updates(feed, layout).drop(
        *(set(feed.columns) - required_columns)
    )
    return start(deduplicate_updates(updates), process_batch, out_dir, interval)


def score_and_retrain(
    feed: DataFrame,
    book: DataFrame,
    out_dir: str,
    refit_share: float = REFIT_SHARE,
    interval: str | None = None,
    layout: LoanLayout = LAYOUT,
) -> StreamingQuery:
    """Score each micro-batch with the active model and retrain once enough new outcomes have arrived.

    Model version N is trained on ``book`` and the batches before N, and is active from batch N. An update is
    therefore never scored by a model trained on it, and a replayed batch uses the same model version.
    ``scores`` records each row's ``model_version``, and ``releases`` stores each version's training metadata.
    """
    spark = feed.sparkSession
    store = LoanStore(spark, f"{out_dir}/loans", layout)

    def get_release_paths() -> dict[int, str]:
        return get_latest_partition_paths(spark, f"{out_dir}/releases", "model_version")

    def train_and_release(version: int) -> None:
        model, outcomes = train_on_all_resolved(store.read(), layout)
        model.save(f"{out_dir}/models/{version}")
        metadata = {
            "n_train": outcomes.n_rows,
            "n_defaults": outcomes.n_defaults,
            "lgd": outcomes.lgd,
        }
        write_document(
            spark,
            metadata,
            next_version_path(spark, f"{out_dir}/releases/model_version={version}"),
        )

    def needs_retraining(version: int) -> bool:
        n_train = read_document(spark, get_release_paths()[version])["n_train"]
        return store.n_new_outcomes(since=version) >= refit_share * n_train

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        release_paths = get_release_paths()
        active_version = max(
            version for version in release_paths if version <= batch_id
        )
        model = LossModel.load(spark, f"{out_dir}/models/{active_version}")
        with cached(updates):
            scores = _score_updates(
                _filter_open_updates(updates, layout), model, layout
            )
            versioned_scores = scores.withColumns(
                column_map(model_version=literal(active_version))
            )
            write_table(versioned_scores, batch_path(out_dir, "scores", batch_id))
            store.upsert(updates, batch_id)
        if batch_id + 1 not in release_paths and needs_retraining(active_version):
            store.compact()
            train_and_release(batch_id + 1)

    columns_to_drop = unused_columns(book, layout=layout)
    store.initialize(book.drop(*columns_to_drop))
    if not get_release_paths():
        train_and_release(0)
    return start(
        deduplicate_updates(feed.drop(*columns_to_drop)),
        process_batch,
        out_dir,
        interval,
    )


def _filter_open_updates(updates: DataFrame, layout: LoanLayout) -> DataFrame:
    return updates.filter(
        f"{is_open(layout)} AND {exposure(updates, layout)} IS NOT NULL"
    )


def _score_updates(
    updates: DataFrame, model: LossModel, layout: LoanLayout
) -> DataFrame:
    scored = model.score(updates)
    return scored.select(
        "update_id", quoted(layout.listing_key), "pd_pred", "lgd_pred", "ead", "el_pred"
    )
