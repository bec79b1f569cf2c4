"""Hash-based sharding with fixed virtual slots, using only DataFrame operations.

Each record id hashes to a stable slot, one of a few thousand. A small versioned map assigns slots to shards.
Rebalancing or changing the shard count updates that map, so only records in reassigned slots move.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from lossrank.functions.text import column_map, is_in, aliased_columns, quoted
from lossrank.llm.tables import constant_table
from lossrank.sources.tables import list_completed_partitions, write_scratch_table

N_SLOTS = 4_096

# An id is a hot key if its row count exceeds this multiple of the mean per slot, so hot keys are fewer than slots.
HOT_SLOTS = 2

_MAP_SCHEMA = "virtual_slot int, shard int, n_shards int"


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping, where ``shards[slot]`` is the slot's assigned shard."""

    version: int
    n_shards: int
    shards: tuple[int, ...]

    @classmethod
    def round_robin(cls, n_shards: int, n_slots: int = N_SLOTS) -> SlotMap:
        return cls(0, n_shards, tuple(slot % n_shards for slot in range(n_slots)))

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> SlotMap | None:
        """Load the given version. By default, load the latest committed version, or return None if there is none."""
        version = (
            max(list_completed_partitions(spark, path, "version"), default=None)
            if version is None
            else version
        )
        if version is None:
            return None
        rows = sorted(
            spark.read.schema(_MAP_SCHEMA)
            .parquet(f"{path}/version={version}")
            .collect()
        )
        return cls(version, rows[0].n_shards, tuple(row.shard for row in rows))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write this version under ``path``. Raise ``ValueError`` if it is already committed."""
        if self.version in list_completed_partitions(spark, path, "version"):
            raise ValueError(
                f"{path} already holds version {self.version} of the slot map."
            )
        rows = [(slot, shard, self.n_shards) for slot, shard in enumerate(self.shards)]
        constant_table(spark, rows, _MAP_SCHEMA).write.parquet(
            f"{path}/version={self.version}", mode="append"
        )

    def rebalanced(
        self, slot_bytes: Sequence[int], n_shards: int, tolerance: float = 0.001
    ) -> SlotMap:
        """Return a rebalanced map with the next version number, or ``self`` if nothing changes.

        Slots from removed shards are reassigned to the least-loaded shard. Slots then move from larger to smaller
        shards until loads differ by at most ``tolerance`` times the mean, or no single move reduces the imbalance.
        """
        slots_by_shard = [[] for _ in range(n_shards)]
        loads = [0] * n_shards

        def assign_slot(entry: tuple[int, int], shard: int) -> None:
            insort(slots_by_shard[shard], entry)
            loads[shard] += entry[0]

        for slot in sorted(
            range(len(self.shards)),
            key=lambda s: (self.shards[s] >= n_shards, -slot_bytes[s]),
        ):
            shard = self.shards[slot]
            assign_slot(
                (slot_bytes[slot], slot),
                shard if shard < n_shards else loads.index(min(loads)),
            )
        while max(loads) - min(loads) > tolerance * sum(loads) / n_shards and (
            move := _find_best_move(slots_by_shard, loads)
        ):
            entry, source, target = move
            slots_by_shard[source].remove(entry)
            loads[source] -= entry[0]
            assign_slot(entry, target)

        shard_by_slot = {
            slot: shard
            for shard, entries in enumerate(slots_by_shard)
            for _, slot in entries
        }
        shards = tuple(shard_by_slot[slot] for slot in range(len(self.shards)))
        is_unchanged = (shards, n_shards) == (self.shards, self.n_shards)
        return self if is_unchanged else SlotMap(self.version + 1, n_shards, shards)


def _find_best_move(
    slots_by_shard: list[list[tuple[int, int]]], loads: list[int]
) -> tuple[tuple[int, int], int, int] | None:
    """Find the slot closest in size to half the load gap to the smallest shard, trying the largest shard first."""
    shards_by_load = sorted(range(len(loads)), key=loads.__getitem__)
    for source in reversed(shards_by_load):
        gap = loads[source] - loads[shards_by_load[0]]
        index = bisect_left(slots_by_shard[source], (gap / 2,))
        if candidates := [
            entry
            for entry in slots_by_shard[source][max(index - 1, 0) : index + 1]
            if 0 < entry[0] < gap
        ]:
            return (
                min(candidates, key=lambda entry: abs(entry[0] - gap / 2)),
                source,
                shards_by_load[0],
            )
    return None


def stored_size(text_expr: str) -> str:
    """Build SQL for a text's size in a shard: its UTF-8 byte length (0 if null) plus one separator byte."""
    return f"coalesce(octet_length({text_expr}), 0) + 1L"


def assign_shards(
    df: DataFrame,
    slot_map_dir: str,
    n_shards: int,
    id_column: str = "doc_id",
    size: str = stored_size("text"),
    n_slots: int = N_SLOTS,
) -> DataFrame:
    """Add ``virtual_slot``, ``shard``, ``position`` (contiguous from 0 within each shard) and ``map_version``.

    The latest map in ``slot_map_dir`` is rebalanced by the SQL expression ``size`` and saved as a new version if it
    changes. ``n_slots`` only applies to the first version; use a few hundred per shard. Only per-slot totals are
    collected and positions are computed within slots, so no task processes a whole shard. Duplicate texts are
    distributed by id.

    Existing columns with these four names are overwritten. A null size counts as 0, and null is a valid id. Rows with
    the same id share a slot and are ordered by size. Hot keys are the exception: their rows, identical or not, are
    spread across all slots by input position. Empty input produces an empty result and a round-robin map.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, but is {n_shards}.")
    spark = df.sparkSession
    saved_map = SlotMap.load(spark, slot_map_dir)
    current_map = saved_map or SlotMap.round_robin(n_shards, n_slots)
    n_slots = len(current_map.shards)

    id_hash = f"xxhash64({quoted(id_column)})"
    slotted_df = _with_slot(df, id_hash, n_slots)
    slot_row_counts, slot_bytes = _slot_totals(slotted_df, size, n_slots)
    if hot_key_hashes := _find_hot_key_hashes(slotted_df, id_hash, slot_row_counts):
        is_hot_key = is_in(id_hash, hot_key_hashes)
        # Materialize these nondeterministic assignments so the totals and recomputed tasks see the same slots.
        redistributed_df = _with_slot(
            df.filter(is_hot_key), "xxhash64(monotonically_increasing_id())", n_slots
        )
        slotted_df = slotted_df.filter(f"NOT {is_hot_key}").union(
            write_scratch_table(redistributed_df, "hot-ids")
        )
        slot_row_counts, slot_bytes = _slot_totals(slotted_df, size, n_slots)

    slot_map = current_map.rebalanced(slot_bytes, n_shards)
    if slot_map != saved_map:
        slot_map.save(spark, slot_map_dir)

    slot_offsets = []
    shard_row_counts = [0] * n_shards
    for slot, shard in enumerate(slot_map.shards):
        slot_offsets.append((slot, shard, shard_row_counts[shard]))
        shard_row_counts[shard] += slot_row_counts[slot]
    offsets_df = constant_table(
        spark, slot_offsets, "virtual_slot int, shard int, position long"
    )
    position_in_slot = f"row_number() OVER (PARTITION BY virtual_slot ORDER BY {quoted(id_column)}, {size}) - 1"
    return (
        slotted_df.drop("shard", "position")
        .join(broadcast(offsets_df), "virtual_slot")
        .withColumns(
            column_map(
                position=f"position + {position_in_slot}",
                map_version=str(slot_map.version),
            )
        )
    )


def _with_slot(df: DataFrame, hash_expr: str, n_slots: int) -> DataFrame:
    return df.withColumns(column_map(virtual_slot=f"int(pmod({hash_expr}, {n_slots}))"))


def _slot_totals(
    slotted_df: DataFrame, size: str, n_slots: int
) -> tuple[list[int], list[int]]:
    """Return the row count and total bytes for each slot."""
    slot_row_counts = [0] * n_slots
    slot_bytes = [0] * n_slots
    totals_df = slotted_df.groupBy("virtual_slot").agg(
        *aliased_columns(n_rows="count(*)", n_bytes=f"coalesce(sum({size}), 0)")
    )
    for slot, n_rows, n_bytes in totals_df.collect():
        slot_row_counts[slot], slot_bytes[slot] = n_rows, n_bytes
    return slot_row_counts, slot_bytes


def _find_hot_key_hashes(
    slotted_df: DataFrame, id_hash: str, slot_row_counts: Sequence[int]
) -> list[int]:
    """Return the hashes of hot keys. Only skewed slots can contain one, so ids in other slots are not counted."""
    threshold = HOT_SLOTS * sum(slot_row_counts) // len(slot_row_counts) + 1
    skewed_slots = [
        slot for slot, n_rows in enumerate(slot_row_counts) if n_rows > threshold
    ]
    if not skewed_slots:
        return []
    counts_df = (
        slotted_df.filter(is_in("virtual_slot", skewed_slots))
        .groupBy(*aliased_columns(id_hash=id_hash))
        .count()
    )
    return [row.id_hash for row in counts_df.filter(f"count > {threshold}").collect()]


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as a new Parquet dataset, partitioned by shard and sorted by position."""
    sorted_df = sharded_df.repartitionByRange("shard", "position").sortWithinPartitions(
        "shard", "position"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
