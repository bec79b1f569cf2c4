"""Upsert updates into a loan table. The latest version of a listing wins, so merges are idempotent and order-independent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lossrank.config import LAYOUT, LoanLayout
from lossrank.functions.text import column_map, aliased_columns, quoted
from lossrank.operators.key_filter import KeyBloomFilter
from lossrank.operators.lookup import lookup_join
from lossrank.sources.tables import write_scratch_table

VERSION_COLUMNS = ("updated_at", "update_id")
VERSION = f"struct({', '.join(VERSION_COLUMNS)})"
_VERSION_METADATA = {"lossrank": "version"}


def is_applicable(layout: LoanLayout = LAYOUT) -> str:
    """Return a SQL predicate for updates with a non-null listing key and ``updated_at``."""
    return f"({quoted(layout.listing_key)} IS NOT NULL AND updated_at IS NOT NULL)"


def latest_updates(
    updates: DataFrame, columns: Sequence[str], layout: LoanLayout = LAYOUT
) -> DataFrame:
    """Return the key, version and ``columns`` of each listing's latest update, for batch or streaming input.

    Partial aggregation deduplicates each listing's updates before the shuffle, which limits skew.
    """
    key = quoted(layout.listing_key)
    record = f"struct({', '.join(map(quoted, [*VERSION_COLUMNS, *columns]))})"
    latest = (
        updates.filter(is_applicable(layout))
        .groupBy(key)
        .agg(*aliased_columns(latest=f"max_by({record}, {VERSION})"))
    )
    return latest.select(key, "latest.*")


def with_versions(loans: DataFrame) -> DataFrame:
    """Add the version columns if they are missing. They stay null until an update is applied to the row."""
    if "update_id" in loans.columns:
        return loans
    return _with_version_metadata(
        loans.withColumns(
            column_map(updated_at="timestamp(NULL)", update_id="bigint(NULL)")
        )
    )


def get_version_columns(loans: DataFrame) -> list[str]:
    """Return the version columns added by a merge, excluding lender columns that have the same names."""
    return [field.name for field in loans.schema if field.metadata == _VERSION_METADATA]


def _with_version_metadata(loans: DataFrame) -> DataFrame:
    for name in VERSION_COLUMNS:
        loans = loans.withMetadata(name, _VERSION_METADATA)
    return loans


def apply_updates(
    loans: DataFrame, updates: DataFrame, layout: LoanLayout = LAYOUT
) -> DataFrame:
    """Upsert ``updates`` into ``loans`` and return the result with each row's version.

    A listing's latest update overwrites every field of all its rows, unless they are already newer. A
    listing that is not in the table is inserted as one row with a null row id.
    """
    loans, key = with_versions(loans), quoted(layout.listing_key)
    updatable_columns = [
        name
        for name in loans.columns
        if name not in (layout.row_id, layout.listing_key)
    ]
    latest = latest_updates(
        updates,
        [name for name in updatable_columns if name not in VERSION_COLUMNS],
        layout,
    )
    joined = outer_join_updates(
        loans,
        latest.select(key, *aliased_columns(_version=VERSION, _new="struct(*)")),
        layout,
    )
    merge_exprs = {
        name: f"if(_replace, _new.{quoted(name)}, {quoted(name)})"
        for name in updatable_columns
    }
    merged = joined.withColumns(
        column_map(_replace=f"_version > {VERSION}")
    ).selectExpr(
        *(
            f"{merge_exprs.get(name, quoted(name))} AS {quoted(name)}"
            for name in loans.columns
        )
    )
    return _with_version_metadata(merged)


def outer_join_updates(
    loans: DataFrame, updates: DataFrame, layout: LoanLayout = LAYOUT
) -> DataFrame:
    """Full outer join ``loans`` with ``updates``, which must have one row per listing and share only the join key.

    The updates are materialized once. A Bloom filter on their keys lets loans without updates (the majority) skip
    the shuffle; the rest are written to a scratch table and joined with hot keys salted.
    """
    key = quoted(layout.listing_key)
    updates = write_scratch_table(updates, "news")
    candidates, unchanged = KeyBloomFilter.of(updates, key).split(loans, key)
    candidates = write_scratch_table(candidates, "loans-with-news")
    joined = lookup_join(
        candidates, key, updates.withColumnRenamed(layout.listing_key, "_key"), "_key"
    ).drop("_key")
    # The count stops the optimizer from removing the aggregation, so a hot key is shuffled once per task.
    existing_keys = candidates.groupBy(key).agg(*aliased_columns(_n_rows="count(*)"))
    inserts = (
        updates.join(existing_keys, layout.listing_key, "left")
        .filter("_n_rows IS NULL")
        .drop("_n_rows")
    )
    return joined.unionByName(unchanged, allowMissingColumns=True).unionByName(
        inserts, allowMissingColumns=True
    )
