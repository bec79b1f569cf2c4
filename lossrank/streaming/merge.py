"""Streaming upserts from the update feed into the loan table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lossrank.servicing.store import LoanStore
from lossrank.streaming.runner import start


def merge_feed(
    feed: DataFrame, book: DataFrame, store: LoanStore, interval: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch of the feed into ``store``, initializing it from ``book`` on the first run.

    The query is stateless: record versions in the table resolve late and duplicate updates.
    """
    store.initialize(book)
    return start(feed, store.upsert, store.folder, interval)
