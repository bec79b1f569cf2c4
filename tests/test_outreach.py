"""Tests for worklist replay on inputs that exercise pruning: a small K, ties, duplicates and a hot listing key."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from lossrank.operators.top_k import top_k
from lossrank.outreach.replay import replay_worklists
from lossrank.outreach.worklists import (
    AMOUNT_AT_RISK,
    contact_order,
    contactable_accounts,
)
from lossrank.servicing.updates import apply_updates
from tests.support import assert_same_rows, records

COLUMNS = ("work_date", "rank", "row_id", "listing_key", "update_id")
FIRST_DAY = date(2024, 1, 1)


def loan_fields(n_listings):
    return [
        f"CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 17 != 1 THEN string(id % {n_listings}) END AS listing_key",
        f"if(pmod(hash(id, {n_listings}), 4) = 0, 'Completed', 'Current') AS loan_status",
        f"double(pmod(hash({n_listings}, id), 12)) AS principal_borrowed",
        "0.5D AS estimated_loss",
    ]


@pytest.mark.parametrize("n_days", [1, 4, 7])
def test_replay_matches_daily_full_recompute(spark, like_a_cluster, n_days):
    loan_book_df = spark.range(60).selectExpr("id AS row_id", *loan_fields(25))
    updates_df = spark.range(90).selectExpr(
        "id AS update_id",
        "if(id % 13 = 5, NULL, timestamp_seconds(pmod(hash(id), 9))) AS updated_at",
        f"id % {n_days} AS day_sent",
        f"timestamp_seconds((unix_date(DATE'{FIRST_DAY}') + day_sent) * 86400) AS sent_at",
        *loan_fields(32),
    )
    expected = []
    for day in range(n_days):
        accounts_df = contactable_accounts(
            apply_updates(loan_book_df, updates_df.filter(f"day_sent <= {day}"))
        )
        ranked_df = top_k(accounts_df, contact_order(AMOUNT_AT_RISK, "listing_key"), 6)
        expected += records(
            ranked_df.withColumn("work_date", lit(FIRST_DAY + timedelta(day))).select(
                *COLUMNS
            )
        )
    assert_same_rows(
        replay_worklists(loan_book_df, updates_df, k=6).select(*COLUMNS), expected
    )
