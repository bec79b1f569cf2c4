"""Derive a per-listing changelog from update batches so aggregates can be maintained incrementally."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lossrank.config import LAYOUT, LoanLayout
from lossrank.functions.text import column_map, aliased_columns, quoted
from lossrank.operators.key_filter import KeyBloomFilter
from lossrank.runtime import materialize
from lossrank.servicing.updates import VERSION, VERSION_COLUMNS, latest_updates
from lossrank.sources.tables import (
    get_latest_partition_paths,
    latest_version,
    read_latest,
    write_table,
)

# Compact the changelog into a snapshot after this many batches.
BATCHES_PER_SNAPSHOT = 32


@dataclass(frozen=True)
class ListingStateLog:
    """Changelog in ``folder`` that tracks selected ``columns`` of each listing's latest update.

    A batch writes and shuffles only the listings it contains. Their previous versions are found by scanning the log
    with a Bloom filter of the batch's keys. A batch reads only state from earlier batches, so it is safe to replay.
    """

    spark: SparkSession
    folder: str
    columns: Sequence[str]
    layout: LoanLayout = LAYOUT

    def apply(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Write and return the batch's changes: ``sign`` is 1 for a new latest version, -1 for the one it replaces."""
        if batch_id % BATCHES_PER_SNAPSHOT == 0 and batch_id > self._last_snapshot(
            batch_id
        ):
            write_table(
                self.before(batch_id).selectExpr("*", "1 AS sign"),
                self._snapshot_path(batch_id),
            )

        key = quoted(self.layout.listing_key)
        incoming = materialize(latest_updates(updates, self.columns, self.layout))
        existing = (
            KeyBloomFilter.of(incoming, key).split(self._log(batch_id), key)[0]
            if batch_id
            else incoming.limit(0)
        )
        latest_expr = f"max_by(struct({', '.join(map(quoted, [*VERSION_COLUMNS, *self.columns]))}), {VERSION})"
        changes = (
            incoming.selectExpr("*", "false AS is_known")
            .unionByName(existing.drop("sign").selectExpr("*", "true AS is_known"))
            .groupBy(key)
            .agg(
                *aliased_columns(
                    new=latest_expr, old=f"{latest_expr} FILTER (WHERE is_known)"
                )
            )
            .filter("old IS NULL OR old.update_id != new.update_id")
            .selectExpr(key, "stack(2, new, 1, old, -1) AS (record, sign)")
            .filter("record IS NOT NULL")
            .select(key, "record.*", "sign")
        )
        return write_table(changes, f"{self.folder}/changes/batch={batch_id}")

    def before(self, batch_id: int) -> DataFrame:
        """Return each listing's latest state before ``batch_id``. Requires at least one earlier batch."""
        return latest_updates(self._log(batch_id), self.columns, self.layout)

    def revise_totals(
        self, changes: DataFrame, batch_id: int, by: Sequence[str]
    ) -> DataFrame:
        """Apply labelled ``changes`` to the stored totals and return the new ``n_rows``, ``n_bad`` and label sums.

        Sums are stored as decimals, so retractions are exact and the result is independent of batch order. Each
        group has one row per ``unit``, the power of 1e9 that scales its losses to avoid decimal overflow.
        """
        group_keys = [*map(quoted, by), "unit"]
        delta_exprs = {
            "n_rows": "bigint(sign)",
            "n_bad": "sign * y_pd",
            "y_lgd": "cast(sign * y_lgd AS decimal(38, 18))",
            "y_el": "cast(sign * y_el / unit AS decimal(38, 18))",
        }
        scaled = changes.withColumns(
            column_map(unit="pow(1e9, floor(log10(1 + abs(y_el)) / 9))")
        )
        deltas = scaled.select(*group_keys, *aliased_columns(**delta_exprs))
        if batch_id:
            deltas = deltas.union(
                read_latest(self.spark, f"{self.folder}/totals/batch={batch_id - 1}")
            )
        totals = (
            deltas.groupBy(*group_keys)
            .agg(*aliased_columns(**{name: f"sum({name})" for name in delta_exprs}))
            .filter("n_rows != 0")
        )
        return write_table(
            totals, f"{self.folder}/totals/batch={batch_id}"
        ).withColumns(column_map(y_lgd="double(y_lgd)", y_el="double(y_el) * unit"))

    def _log(self, batch_id: int) -> DataFrame:
        snapshot_id = self._last_snapshot(batch_id)
        paths = [
            f"{self.folder}/changes/batch={batch}"
            for batch in range(snapshot_id, batch_id)
        ]
        paths += [self._snapshot_path(snapshot_id)] if snapshot_id else []
        return self.spark.read.parquet(
            *(latest_version(self.spark, path) for path in paths)
        ).filter("sign = 1")

    def _last_snapshot(self, batch_id: int) -> int:
        snapshots = get_latest_partition_paths(
            self.spark, f"{self.folder}/snapshots", "before_batch"
        )
        return max(
            (snapshot_id for snapshot_id in snapshots if snapshot_id <= batch_id),
            default=0,
        )

    def _snapshot_path(self, batch_id: int) -> str:
        return f"{self.folder}/snapshots/before_batch={batch_id}"
