"""Historical replay of an outreach campaign with a contact cooldown and realized losses."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from lossrank.cohort.labels import in_cohort, with_labels
from lossrank.config import DAILY_CAPACITY, LAYOUT, LoanLayout
from lossrank.functions.text import column_map, is_in, aliased_columns, quoted
from lossrank.models.loss_model import with_expected_loss
from lossrank.outreach.replay import replay_worklists
from lossrank.runtime import create_small_df
from lossrank.servicing.updates import latest_updates
from lossrank.sources.tables import write_scratch_table, write_table

DAYS_BETWEEN_CONTACTS = 30

# Approximate number of shortlisted keys collected to the driver per batch.
KEYS_PER_FETCH = 500_000


def replay_campaign(
    book_df: DataFrame,
    updates_df: DataFrame,
    lgd: float,
    out_dir: str,
    capacity: int = DAILY_CAPACITY,
    cooldown_days: int = DAYS_BETWEEN_CONTACTS,
    layout: LoanLayout = LAYOUT,
) -> DataFrame:
    """Write and return ``contact_log``, partitioned by day with one row per contact.

    Each day selects the top ``capacity`` listings that were not contacted in the last ``cooldown_days`` days.
    ``realized_loss`` is computed retrospectively from the listing's latest update and never affects selection.

    Each day depends on earlier days, but fewer than ``capacity * cooldown_days`` listings can be in cooldown. Spark
    therefore ranks all days at once into shortlists of that size, and only the shortlists are processed sequentially
    on the driver. Their size is bounded by these two parameters, regardless of the size of the loan book.
    """
    shortlist_size = capacity * max(cooldown_days, 1)
    shortlists_df = write_scratch_table(
        replay_worklists(
            book_df, updates_df, shortlist_size, layout, once_per_listing=True
        ),
        "shortlists",
    )
    contacts_df = create_small_df(
        book_df.sparkSession,
        _schedule_contacts(shortlists_df, capacity, cooldown_days),
        "work_date date, rank long, listing_key string",
    )
    labelled_df = with_labels(updates_df, layout).withColumns(
        column_map(lost=f"if({in_cohort(layout)}, y_el, 0D)")
    )
    latest_df = latest_updates(labelled_df, ["lost"], layout)
    realized_losses_df = latest_df.select(
        *aliased_columns(listing_key=quoted(layout.listing_key)), "lost"
    )
    contact_log_df = (
        with_expected_loss(shortlists_df.drop("rank"), lgd)
        .join(broadcast(contacts_df), ["work_date", "listing_key"])
        .join(realized_losses_df, "listing_key", "left")
        .selectExpr(
            *contacts_df.columns,
            "bigint(row_number() OVER (PARTITION BY listing_key ORDER BY work_date)) AS contact_no",
            "el_pred",
            "coalesce(lost, 0D) AS realized_loss",
        )
    )
    return write_table(
        contact_log_df.repartition("work_date"), f"{out_dir}/contact_log", "work_date"
    )


def _schedule_contacts(
    shortlists_df: DataFrame, capacity: int, cooldown_days: int
) -> Iterator[tuple[date, int, str]]:
    next_eligible_date: dict[str, date] = {}
    for day, keys in _iter_daily_shortlists(
        shortlists_df, KEYS_PER_FETCH // max(capacity * cooldown_days, 1) + 1
    ):
        eligible_keys = (key for key in keys if next_eligible_date.get(key, day) <= day)
        for rank, key in enumerate(islice(eligible_keys, capacity), start=1):
            next_eligible_date[key] = day + timedelta(cooldown_days)
            yield day, rank, key


def _iter_daily_shortlists(
    shortlists_df: DataFrame, days_per_batch: int
) -> Iterator[tuple[date, list[str]]]:
    days = sorted(
        row.work_date for row in shortlists_df.select("work_date").distinct().collect()
    )
    ranked_keys = expr(
        "sort_array(collect_list(struct(rank, listing_key))).listing_key"
    )
    for start in range(0, len(days), days_per_batch):
        batch_df = shortlists_df.filter(
            is_in("work_date", days[start : start + days_per_batch])
        )
        yield from sorted(batch_df.groupBy("work_date").agg(ranked_keys).collect())
