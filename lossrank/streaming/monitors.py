"""Small tables maintained from the feed: daily data quality metrics, loss given default, and the worklist.

Updates are accepted however late they arrive, so none of these jobs uses a watermark. Each micro-batch updates the
results incrementally from the changed listings and publishes a new table version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lossrank.cohort.labels import exposure, in_cohort, is_resolved, with_labels
from lossrank.config import DAILY_CAPACITY, FALLBACK_LGD, LAYOUT, LoanLayout
from lossrank.functions.dates import time_column, utc_date
from lossrank.functions.text import column_map, literal, aliased_columns, quoted
from lossrank.models.loss_model import with_expected_loss, with_provided_pd
from lossrank.operators.top_k import top_k
from lossrank.outreach.worklists import AMOUNT_AT_RISK, is_contactable
from lossrank.runtime import materialize
from lossrank.sources.tables import (
    latest_version,
    next_version_path,
    read_document,
    read_latest,
    write_document,
    write_table,
)
from lossrank.streaming.ledger import ListingStateLog
from lossrank.streaming.runner import (
    batch_path,
    deduplicate_updates,
    publish_table,
    start,
)

# An update is late if it was sent more than 24 hours after its event time.
LATENESS_THRESHOLD_MICROS = 24 * 3600 * 1_000_000

# Size of the candidate buffer as a multiple of the worklist size.
CANDIDATE_BUFFER_FACTOR = 2


def monitor_feed(
    feed: DataFrame,
    out_dir: str,
    interval: str | None = None,
    layout: LoanLayout = LAYOUT,
) -> StreamingQuery:
    """Maintain the ``daily_figures`` table: daily counts of total, late, resolved and incomplete updates."""
    checks = {
        "late": f"unix_micros(sent_at) - unix_micros(updated_at) > {LATENESS_THRESHOLD_MICROS}",
        "resolved": is_resolved(layout),
        "no_status": f"{quoted(layout.status)} IS NULL",
        "no_exposure": f"{exposure(feed, layout)} IS NULL",
        "undated": f"{time_column(feed, layout.listing_date)} IS NULL",
    }
    daily_metrics = (
        deduplicate_updates(
            feed.select(
                "update_id",
                *aliased_columns(update_date=utc_date("updated_at"), **checks),
            )
        )
        .groupBy("update_date")
        .agg(
            *aliased_columns(
                n_updates="count(*)",
                **{f"n_{check}": f"count_if({check})" for check in checks},
            )
        )
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        publish_table(materialize(batch_df).coalesce(1), out_dir, "daily_figures")

    return start(daily_metrics, publish_batch, out_dir, interval, "complete")


def monitor_lgd(
    feed: DataFrame,
    out_dir: str,
    segment: str = "risk_grade",
    interval: str | None = None,
    layout: LoanLayout = LAYOUT,
) -> StreamingQuery:
    """Maintain the ``lgd`` table: defaults and losses per ``segment``, based on each listing's latest update.

    A recovery therefore replaces the earlier loss, and a reopened loan is removed from the totals.
    """
    state_log = ListingStateLog(
        feed.sparkSession,
        f"{out_dir}/ledger",
        [segment, "counts", "y_pd", "y_lgd", "y_el"],
        layout,
    )
    agg_columns = aliased_columns(
        n_resolved="sum(n_rows)",
        n_defaults="sum(n_bad)",
        lgd=f"coalesce(try_divide(sum(y_lgd), sum(n_bad)), {FALLBACK_LGD}D)",
        realized_loss="sum(y_el)",
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        changes = state_log.apply(updates, batch_id).filter("counts")
        totals = state_log.revise_totals(changes, batch_id, [segment])
        publish_table(totals.groupBy(quoted(segment)).agg(*agg_columns), out_dir, "lgd")

    return start(
        with_labels(feed, layout).withColumns(column_map(counts=in_cohort(layout))),
        process_batch,
        out_dir,
        interval,
    )


def maintain_worklist(
    feed: DataFrame,
    out_dir: str,
    k: int = DAILY_CAPACITY,
    lgd: float = FALLBACK_LGD,
    interval: str | None = None,
    layout: LoanLayout = LAYOUT,
) -> StreamingQuery:
    """Maintain the ``worklist`` table: the top ``k`` listings that are contactable as of their latest update.

    The worklist comes from a buffer (``reserve``) of all candidates at or above a cutoff (``floor``). Each batch
    updates the buffer incrementally. All listings are re-ranked only when fewer than ``k`` candidates remain.
    """
    spark = feed.sparkSession
    key = quoted(layout.listing_key)
    buffer_size = CANDIDATE_BUFFER_FACTOR * k
    state_log = ListingStateLog(
        spark, f"{out_dir}/ledger", ["contactable", "pd_pred", "ead"], layout
    )
    sort_order = [F.expr(AMOUNT_AT_RISK).desc(), key]

    def select_top_candidates(
        candidates: DataFrame, cutoff: list | None
    ) -> tuple[DataFrame, int, list | None]:
        """Return the candidate buffer, its row count, and the (amount, key) cutoff down to which it is complete."""
        buffer = materialize(
            top_k(
                candidates.filter("contactable").drop("rank", "sign"),
                sort_order,
                buffer_size,
            )
        )
        cutoff_exprs = (f"max_by({expr}, rank)" for expr in (AMOUNT_AT_RISK, key))
        n_buffered, *new_cutoff = buffer.selectExpr("count(*)", *cutoff_exprs).first()
        return (
            buffer,
            n_buffered,
            new_cutoff if n_buffered == buffer_size > 0 else cutoff,
        )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        changes = state_log.apply(updates, batch_id)
        cutoff = None
        candidates = changes.filter("sign = 1")
        if batch_id:
            previous_cutoff_path = latest_version(
                spark, batch_path(out_dir, "floor", batch_id - 1)
            )
            if cutoff := read_document(spark, previous_cutoff_path)["floor"]:
                cutoff_amount, cutoff_key = map(literal, cutoff)
                meets_cutoff = f"if({AMOUNT_AT_RISK} = {cutoff_amount}, {key} <= {cutoff_key}, {AMOUNT_AT_RISK} > {cutoff_amount})"
                candidates = candidates.filter(meets_cutoff)
            previous_buffer = read_latest(
                spark, batch_path(out_dir, "reserve", batch_id - 1)
            )
            unchanged = previous_buffer.join(changes, layout.listing_key, "anti")
            candidates = candidates.unionByName(unchanged, allowMissingColumns=True)
        buffer, n_buffered, cutoff = select_top_candidates(candidates, cutoff)
        if cutoff and n_buffered < k:
            buffer, _, cutoff = select_top_candidates(
                state_log.before(batch_id + 1), None
            )
        write_table(buffer, batch_path(out_dir, "reserve", batch_id))
        write_document(
            spark,
            {"floor": cutoff},
            next_version_path(spark, batch_path(out_dir, "floor", batch_id)),
        )
        worklist = with_expected_loss(buffer.filter(f"rank <= {k}"), lgd)
        publish_table(
            worklist.select("rank", key, "update_id", "pd_pred", "ead", "el_pred"),
            out_dir,
            "worklist",
        )

    accounts = with_provided_pd(feed, layout).withColumns(
        column_map(contactable=is_contactable(layout))
    )
    return start(accounts, process_batch, out_dir, interval)
