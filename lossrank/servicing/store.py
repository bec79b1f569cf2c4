"""A persistent loan table that supports batch upserts from the servicing feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lossrank.cohort.labels import in_cohort, with_labels
from lossrank.config import LAYOUT, LoanLayout
from lossrank.functions.text import aliased_columns, quoted
from lossrank.operators.key_filter import KeyBloomFilter
from lossrank.runtime import run_concurrently
from lossrank.servicing.updates import (
    VERSION,
    apply_updates,
    is_applicable,
    with_versions,
)
from lossrank.sources.tables import get_latest_partition_paths, read_latest, write_table


@dataclass(frozen=True)
class LoanStore:
    """A merge-on-read loan store backed by three Parquet tables in one directory.

    - ``snapshots/before_batch=N``: the full table, with all batches before N applied.
    - ``changes/batch=N``: the valid updates in batch N.
    - ``quarantine/batch=N``: the updates in batch N that are missing a key or timestamp.

    An upsert writes only its own batch, so its cost is independent of the table size. Readers merge the
    batches since the latest snapshot, and ``compact`` writes the result as a new snapshot. A partition is
    visible only once fully written, and a retried batch supersedes its earlier attempt, so a job can be
    safely interrupted at any point. Superseded partitions are left to the operator's retention policy.
    """

    spark: SparkSession
    folder: str
    layout: LoanLayout = LAYOUT

    def initialize(self, book: DataFrame) -> None:
        """Write ``book`` as the initial snapshot if no snapshot exists."""
        if not self._snapshots():
            write_table(with_versions(book), self._snapshot_path(0))

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert one batch. Batch IDs increase from 0, and a retry must use the same ID and rows."""
        is_valid = is_applicable(self.layout)
        run_concurrently(
            self.spark,
            [
                lambda: write_table(
                    updates.filter(is_valid), f"{self.folder}/changes/batch={batch_id}"
                ),
                lambda: write_table(
                    updates.filter(f"NOT {is_valid}"),
                    f"{self.folder}/quarantine/batch={batch_id}",
                ),
            ],
        )

    def read(self) -> DataFrame:
        """Return the latest snapshot with all pending batches applied."""
        snapshot_id, pending_batches = self._state()
        loans = read_latest(self.spark, self._snapshot_path(snapshot_id))
        return (
            apply_updates(loans, self.changes(since=snapshot_id), self.layout)
            if pending_batches
            else loans
        )

    def changes(self, since: int) -> DataFrame:
        """Return the valid updates from batch ``since`` onward. At least one such batch must exist."""
        return self.spark.read.parquet(*self._batches(since).values())

    def n_new_outcomes(self, since: int) -> int:
        """Count listings with a new or changed resolved outcome relative to the snapshot before batch ``since``."""
        key = quoted(self.layout.listing_key)
        changes = self.changes(since)
        snapshot_rows, _ = KeyBloomFilter.of(changes, key).split(
            read_latest(self.spark, self._snapshot_path(since)), key
        )

        def select_outcomes(df: DataFrame, is_old: bool) -> DataFrame:
            outcome = f"if({in_cohort(self.layout)}, y_pd, NULL)"
            columns = aliased_columns(
                version=VERSION, outcome=outcome, is_old=str(is_old)
            )
            return with_labels(df, self.layout).select(key, *columns)

        latest_outcome = "max_by(outcome, version)"
        by_listing = (
            select_outcomes(snapshot_rows, True)
            .union(select_outcomes(changes, False))
            .groupBy(key)
        )
        outcomes = by_listing.agg(
            *aliased_columns(
                now=latest_outcome, was=f"{latest_outcome} FILTER (WHERE is_old)"
            )
        )
        return outcomes.filter("now IS NOT NULL AND NOT now <=> was").count()

    def compact(self) -> None:
        """Write the current table as a new snapshot so that reads need no merge."""
        _, pending_batches = self._state()
        if pending_batches:
            write_table(self.read(), self._snapshot_path(pending_batches[-1] + 1))

    def quarantined(self) -> DataFrame:
        """Return the quarantined updates, deduplicated by ``update_id``."""
        batch_paths = get_latest_partition_paths(
            self.spark, f"{self.folder}/quarantine", "batch"
        )
        return self.spark.read.parquet(*batch_paths.values()).dropDuplicates(
            ["update_id"]
        )

    def _state(self) -> tuple[int, list[int]]:
        snapshot_ids = self._snapshots()
        if not snapshot_ids:
            raise ValueError(
                f"{self.folder} holds no loan table; initialize it with a loan book first."
            )
        return snapshot_ids[-1], list(self._batches(since=snapshot_ids[-1]))

    def _batches(self, since: int) -> dict[int, str]:
        batch_paths = get_latest_partition_paths(
            self.spark, f"{self.folder}/changes", "batch"
        )
        return {
            batch_id: path
            for batch_id, path in batch_paths.items()
            if batch_id >= since
        }

    def _snapshots(self) -> list[int]:
        return list(
            get_latest_partition_paths(
                self.spark, f"{self.folder}/snapshots", "before_batch"
            )
        )

    def _snapshot_path(self, before_batch: int) -> str:
        return f"{self.folder}/snapshots/before_batch={before_batch}"
