"""Point-in-time worklists as of the end of each day, without rebuilding a daily snapshot of the loan book.

Each account version has one validity interval, which is split into aligned (dyadic) blocks of
1, 2, 4, ... days, at most two of each length. An account outside a block's top K is also outside the
top K on every day in that block, so only each block's top K rows are exploded into days. The cost
is logarithmic in the number of days, and the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from lossrank.config import DAILY_CAPACITY, LAYOUT, LoanLayout
from lossrank.functions.dates import utc_date
from lossrank.functions.text import column_map, aliased_columns, quoted
from lossrank.models.loss_model import with_provided_pd
from lossrank.operators.lookup import lookup_join
from lossrank.operators.top_k import top_k, top_k_small_groups
from lossrank.outreach.worklists import AMOUNT_AT_RISK, contact_order, is_contactable
from lossrank.runtime import materialize, create_small_df
from lossrank.servicing.updates import VERSION, is_applicable
from lossrank.sources.tables import overwrite_partitions


def replay_worklists(
    book_df: DataFrame,
    updates_df: DataFrame,
    k: int = DAILY_CAPACITY,
    layout: LoanLayout = LAYOUT,
    *,
    once_per_listing: bool = False,
) -> DataFrame:
    """Return the top ``k`` contactable accounts for each UTC ``work_date`` on which an update was sent.

    ``update_id`` identifies the update in effect on that date, or is null if the original record was still current.
    ``once_per_listing`` deduplicates each listing to its top-ranked row and drops rows with a null key.
    """
    dates = sorted(
        row[0]
        for row in updates_df.selectExpr(utc_date("sent_at")).distinct().collect()
    )
    calendar_df = broadcast(
        create_small_df(
            book_df.sparkSession, enumerate(dates), "day int, work_date date"
        )
    )
    max_level = max(len(dates) - 1, 0).bit_length()
    horizon = 1 << max_level

    valid_updates_df = _terms(
        updates_df.filter(is_applicable(layout)),
        layout,
        version=VERSION,
        work_date=utc_date("sent_at"),
    )
    history_df = _build_update_history(
        valid_updates_df.join(calendar_df, "work_date"), horizon
    )
    intervals_df = _build_validity_intervals(
        _terms(book_df, layout, row_id=quoted(layout.row_id)),
        history_df,
        horizon,
        k,
        once_per_listing,
    )
    order = contact_order(AMOUNT_AT_RISK, "listing_key")
    candidates_df = (
        top_k(_blocks(intervals_df, max_level), order, k, by=["level", "block"])
        .withColumn(
            "day",
            expr(
                "explode(sequence(shiftleft(block, level), shiftleft(block + 1, level) - 1))"
            ),
        )
        .join(calendar_df, "day")
        .select("work_date", "row_id", "listing_key", "update_id", "pd_pred", "ead")
    )
    # Each day belongs to one block per level, so it has at most K candidates per level.
    return top_k_small_groups(candidates_df, order, k, by=["work_date"])


def write_daily_worklists(worklists_df: DataFrame, out_dir: str) -> DataFrame:
    """Write and return the ``daily_worklists`` table, overwriting only the date partitions present in the input."""
    return overwrite_partitions(
        worklists_df.repartition("work_date"), f"{out_dir}/daily_worklists", "work_date"
    )


def _terms(loans_df: DataFrame, layout: LoanLayout, **extra_columns: str) -> DataFrame:
    """Select each record's listing key and a ``terms`` struct of ranking inputs, which is null if not contactable."""
    terms_expr = f"if({is_contactable(layout)}, struct(pd_pred, ead), NULL)"
    return with_provided_pd(loans_df, layout).select(
        *aliased_columns(
            listing_key=quoted(layout.listing_key), terms=terms_expr, **extra_columns
        )
    )


def _build_update_history(updates_df: DataFrame, horizon: int) -> DataFrame:
    """Return the latest ``known`` version and the next update day for each listing and update ``day``."""
    # The aggregation leaves at most one row per listing per day, which bounds the window partition size.
    listing_window = "OVER (PARTITION BY listing_key ORDER BY day)"
    history_columns = aliased_columns(
        known=f"max(newest) {listing_window}",
        until=f"lead(day, 1, {horizon}) {listing_window}",
        is_first=f"lag(day) {listing_window} IS NULL",
    )
    daily_latest_df = updates_df.groupBy("listing_key", "day").agg(
        *aliased_columns(newest="max(struct(version, terms))")
    )
    return materialize(daily_latest_df.select("listing_key", "day", *history_columns))


def _build_validity_intervals(
    book_df: DataFrame,
    history_df: DataFrame,
    horizon: int,
    k: int,
    once_per_listing: bool,
) -> DataFrame:
    """Return the contactable versions of each row with their half-open validity intervals ``[day, until)``."""
    first_updates_df = history_df.filter("is_first").selectExpr(
        "listing_key AS updated_key", "day AS first_update"
    )
    joined_df = lookup_join(book_df, "listing_key", first_updates_df, "updated_key")
    candidates_df = materialize(
        joined_df.filter("terms IS NOT NULL OR first_update IS NOT NULL").drop(
            "updated_key"
        )
    )
    initial_interval_columns = aliased_columns(
        update_id="bigint(NULL)", day="0", until=f"coalesce(first_update, {horizon})"
    )
    original_df = candidates_df.filter("terms IS NOT NULL").select(
        "row_id", "listing_key", "terms.*", *initial_interval_columns
    )
    if once_per_listing:
        keyed_df = original_df.dropna(subset="listing_key")
        k = 1
        original_df = top_k(
            keyed_df, contact_order(AMOUNT_AT_RISK), 1, by=["listing_key"]
        ).drop("rank")

    # After an update, all rows of a listing tie on priority, so only its K lowest row ids can reach the top K.
    superseded_df = candidates_df.filter("first_update IS NOT NULL").select(
        "listing_key", "row_id"
    )
    updated_df = (
        history_df.filter("known.terms IS NOT NULL")
        .join(
            top_k(superseded_df, ["row_id"], k, by=["listing_key"]),
            "listing_key",
            "left",
        )
        .select(
            "row_id",
            "listing_key",
            "known.terms.*",
            "known.version.update_id",
            "day",
            "until",
        )
    )
    return original_df.unionByName(updated_df)


def _blocks(intervals_df: DataFrame, max_level: int) -> DataFrame:
    """Explode intervals into dyadic blocks; block ``b`` at level ``l`` covers ``2 ** l`` days from ``b * 2 ** l``."""
    block_bounds = column_map(
        low="shiftright(day + shiftleft(1, level) - 1, level)",
        high="shiftright(until, level)",
    )
    # At each level, keep only the unpaired blocks at either end; the rest are covered by larger blocks.
    boundary_blocks_expr = (
        "explode(array(if(low % 2 = 1, low, NULL), if(high % 2 = 1, high - 1, NULL)))"
    )
    return (
        intervals_df.withColumn("level", expr(f"explode(sequence(0, {max_level}))"))
        .withColumns(block_bounds)
        .filter("low < high")
        .withColumn("block", expr(boundary_blocks_expr))
        .filter("block IS NOT NULL")
        .drop("day", "until", "low", "high")
    )
