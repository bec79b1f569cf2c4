"""Monitor a production ranking by the share of realized loss captured by its top-ranked accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import StreamingQuery

from lossrank.cohort.labels import in_cohort, with_labels
from lossrank.config import CAPACITIES, LAYOUT, LoanLayout
from lossrank.evaluation.capture import metrics_from_totals
from lossrank.functions.text import column_map, quoted
from lossrank.operators.key_filter import KeyBloomFilter
from lossrank.operators.lookup import lookup_join, lookup_size_expr
from lossrank.operators.top_k import top_k
from lossrank.outreach.worklists import (
    AMOUNT_AT_RISK,
    contact_order,
    contactable_accounts,
)
from lossrank.streaming.ledger import ListingStateLog
from lossrank.streaming.runner import is_published, publish_table, read_output, start


def monitor_outcomes(
    feed: DataFrame,
    book: DataFrame,
    out_dir: str,
    capacities: Sequence[int] = CAPACITIES,
    interval: str | None = None,
    layout: LoanLayout = LAYOUT,
) -> StreamingQuery:
    """Maintain the ``metrics`` table: ranking performance to date for the book's open accounts, per capacity.

    The ranking is persisted on the first run and never changes. Each account uses the outcome of its listing's
    latest update, so a correction replaces the earlier outcome and a reopened loan becomes unresolved again.
    """
    spark = feed.sparkSession
    key = quoted(layout.listing_key)
    row_id = quoted(layout.row_id)
    open_accounts = contactable_accounts(book, layout).select(
        row_id, key, "pd_pred", "ead"
    )
    top_accounts = top_k(
        open_accounts, contact_order(AMOUNT_AT_RISK, layout=layout), max(capacities)
    ).select(row_id, "rank")
    ranked = open_accounts.join(broadcast(top_accounts), layout.row_id, "left")
    if not is_published(spark, out_dir, "accounts"):
        publish_table(
            ranked.selectExpr(f"{key} AS account", "pd_pred", "rank"),
            out_dir,
            "accounts",
        )
    accounts = read_output(spark, out_dir, "accounts")
    n_accounts = accounts.count()
    state_log = ListingStateLog(
        spark, f"{out_dir}/ledger", ["counts", "y_pd", "y_lgd", "y_el"], layout
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        outcomes = state_log.apply(updates, batch_id).filter("counts")
        candidate_accounts, _ = KeyBloomFilter.of(outcomes, key).split(
            accounts, "account"
        )
        lookup_bytes = outcomes.selectExpr(lookup_size_expr(key)).first()[0]
        changes = lookup_join(
            candidate_accounts, "account", outcomes, key, lookup_bytes=lookup_bytes
        ).filter("sign IS NOT NULL")
        totals = state_log.revise_totals(changes, batch_id, ["pd_pred", "rank", "y_pd"])
        publish_table(
            metrics_from_totals(totals, n_accounts, capacities), out_dir, "metrics"
        )

    return start(
        with_labels(feed, layout).withColumns(column_map(counts=in_cohort(layout))),
        process_batch,
        out_dir,
        interval,
    )
