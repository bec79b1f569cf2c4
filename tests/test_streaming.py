"""Test streaming jobs across multiple deliveries with out-of-order data, duplicates, restarts and a lost commit."""

import re
import shutil
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lossrank.cohort.labels import is_open
from lossrank.cohort.queries import book_split
from lossrank.features.roles import select_features
from lossrank.models.loss_model import train_loss_model
from lossrank.plans.production import train_on_all_resolved
from lossrank.servicing.store import LoanStore
from lossrank.servicing.updates import apply_updates
from lossrank.sources.tables import (
    loan_book,
    loan_updates,
    next_version_path,
    read_latest,
)
from lossrank.streaming import ledger
from lossrank.streaming.csv_ingest import ingest_csv_files
from lossrank.streaming.merge import merge_feed
from lossrank.streaming.monitors import maintain_worklist, monitor_feed, monitor_lgd
from lossrank.streaming.outcomes import monitor_outcomes
from lossrank.streaming.runner import read_feed, read_output
from lossrank.streaming.scoring import score_and_retrain, score_feed
from tests.support import assert_same_rows, physical_plan, spark_settings, write_files

SCORE_COLUMNS = ("update_id", "listing_key", "pd_pred", "lgd_pred", "ead", "el_pred")


class StreamingJobHarness:
    """Manages input files and output tables to simulate scheduled runs of a streaming job."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.inbox = base_dir / "inbox"
        self.out_dir = str(base_dir / "out")
        self.inbox.mkdir()

    @property
    def feed(self):
        return read_feed(self.spark, str(self.inbox))

    def deliver(self, table):
        pq.write_table(table, self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet")

    def lose_last_commit(self, batch_id):
        """Simulate a crash just before the batch commits by switching to a copy of the output without that commit."""

        def ignore_commit_files(directory, _):
            return (
                [str(batch_id), f".{batch_id}.crc"]
                if directory.endswith("commits")
                else []
            )

        self.out_dir = shutil.copytree(
            self.out_dir, f"{self.out_dir}-stopped", ignore=ignore_commit_files
        )

    def output(self, table_name):
        return read_output(self.spark, self.out_dir, table_name)


@pytest.fixture
def operator(spark, tmp_path):
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield StreamingJobHarness(spark, tmp_path)


@pytest.fixture(scope="module")
def deliveries(awkward_dir):
    """Split the out-of-order feed into two overlapping batches."""
    feed = pq.read_table(f"{awkward_dir}/loan_updates.parquet")
    return feed.slice(0, len(feed) * 2 // 3), feed.slice(len(feed) // 2)


def updates(*rows):
    """Build synthetic updates for grade A loans with a principal of 1,000, all sent on 9 January."""
    return pa.Table.from_pylist(
        [
            {
                "update_id": update_id,
                "updated_at": day and datetime(2024, 1, day, tzinfo=timezone.utc),
                "sent_at": datetime(2024, 1, 9, tzinfo=timezone.utc),
                "listing_key": listing_key,
                "loan_status": status,
                "risk_grade": "A",
                "principal_borrowed": 1000.0,
                "estimated_loss": loss_rate,
                "lp_net_principal_loss": 1000 * loss_rate,
            }
            for update_id, day, listing_key, status, loss_rate in rows
        ]
    )


def test_lgd_reflects_recoveries_and_reopened_loans(operator):
    defaults = (1, 1, "a", "Defaulted", 0.8), (2, 2, "b", "Chargedoff", 0.4)
    operator.deliver(updates(*defaults, (3, 5, "c", "Completed", 0.0)))
    monitor_lgd(operator.feed, operator.out_dir).awaitTermination()
    assert tuple(operator.output("lgd").first()) == (
        "A",
        3,
        2,
        pytest.approx(0.6),
        1200,
    )

    recovery = (4, 1, "a", "Defaulted", 0.5)
    reopened = (5, 3, "b", "Current", 0.1)
    stale = (6, 4, "c", "Defaulted", 1.0)
    undated = (7, None, "d", "Defaulted", 1.0)
    operator.deliver(updates(recovery, reopened, stale, undated))
    operator.lose_last_commit(0)
    monitor_lgd(operator.feed, operator.out_dir).awaitTermination()
    assert operator.output("lgd").collect() == [("A", 2, 1, 0.5, 500)]


def test_worklist_promotes_account_when_higher_ranked_account_resolves(operator):
    def refresh_worklist():
        maintain_worklist(operator.feed, operator.out_dir, k=2).awaitTermination()
        return [
            (row.listing_key, row.update_id)
            for row in operator.output("worklist").orderBy("rank").collect()
        ]

    first_update = (1, 1, "a", "Current", 0.9)
    operator.deliver(
        updates(
            first_update, (2, 2, "b", "Past Due 1-30", 0.5), (3, 1, "c", "Current", 0.1)
        )
    )
    assert refresh_worklist() == [("a", 1), ("b", 2)]
    operator.deliver(
        updates(
            (4, 2, "a", "Completed", 0.9), first_update, (5, 1, "b", "Completed", 0.5)
        )
    )
    assert refresh_worklist() == [("b", 2), ("c", 3)]


def test_batch_emits_only_changed_rows_and_refills_exhausted_reserve(
    operator, monkeypatch
):
    monkeypatch.setattr(ledger, "BATCHES_PER_SNAPSHOT", 2)

    def run_worklist_batch(*rows):
        operator.deliver(updates(*rows))
        maintain_worklist(operator.feed, operator.out_dir, k=1).awaitTermination()
        return [row.listing_key for row in operator.output("worklist").collect()]

    assert run_worklist_batch(
        *((i, 1, key, "Current", 0.5) for i, key in enumerate("abcde"))
    ) == ["a"]
    assert run_worklist_batch((10, 2, "a", "Current", 0.1)) == ["b"]
    changes_df = read_latest(
        operator.spark, f"{operator.out_dir}/ledger/changes/batch=1"
    )
    assert sorted(changes_df.select("listing_key", "update_id", "sign").collect()) == [
        ("a", 0, -1),
        ("a", 10, 1),
    ]
    operator.lose_last_commit(1)
    assert run_worklist_batch((11, 2, "b", "Completed", 0.5)) == ["c"]

    Path(next_version_path(operator.spark, f"{operator.out_dir}/worklist")).mkdir()
    assert operator.output("worklist").count() == 1


def test_outcome_metrics_reflect_corrections(spark, operator):
    accounts = updates(
        (1, 1, "a", "Current", 0.9),
        (2, 1, "b", "Current", 0.5),
        (3, 1, "c", "Current", 0.1),
    )
    book_df = spark.createDataFrame(accounts).withColumnRenamed("update_id", "row_id")

    def run_metrics_batch(*rows):
        operator.deliver(updates(*rows))
        monitor_outcomes(
            operator.feed, book_df, operator.out_dir, [1]
        ).awaitTermination()
        return tuple(operator.output("metrics").first())

    outcomes = (
        (4, 2, "a", "Defaulted", 0.6),
        (5, 2, "b", "Defaulted", 0.2),
        (6, 2, "stranger", "Defaulted", 1.0),
    )
    assert run_metrics_batch(*outcomes) == pytest.approx(
        (1, 2, 2, None, None, 0.13, 1, 600, 0.75, 2.25)
    )
    operator.lose_last_commit(0)
    corrections = (7, 3, "b", "Current", 0.2), (8, 3, "c", "Completed", 0.0)
    assert run_metrics_batch(*corrections) == pytest.approx(
        (1, 2, 1, 1, 1, 0.01, 1, 600, 1, 3)
    )


def test_store_counts_only_new_or_reversed_outcomes_and_avoids_shuffling_snapshot(
    spark, tmp_path, like_a_cluster
):
    statuses = {
        "a": "Current",
        "b": "Defaulted",
        "c": "Completed",
        "d": "Current",
        "e": "Current",
    }
    book_df = spark.createDataFrame(
        updates(*((i, 1, *loan, 0.5) for i, loan in enumerate(statuses.items())))
    )
    store = LoanStore(spark, str(tmp_path))
    store.initialize(
        book_df.drop("updated_at", "sent_at").withColumnRenamed("update_id", "row_id")
    )
    resolved = (
        (1, 2, "a", "Defaulted", 0.5),
        (2, 3, "a", "Defaulted", 0.4),
        (3, 2, "new", "Completed", 0.0),
    )
    recovery = (4, 2, "b", "Chargedoff", 0.1)
    reversal = (5, 2, "c", "Defaulted", 0.5)
    reopened = (6, 2, "d", "Defaulted", 0.5), (7, 3, "d", "Current", 0.5)
    store.upsert(
        spark.createDataFrame(updates(*resolved, recovery, reversal, *reopened)), 0
    )
    assert store.n_new_outcomes(since=0) == 3
    assert select_features(store.read()).names == ("principal_borrowed", "risk_grade")

    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan_branches = re.split(r"\n   [:+]- ", physical_plan(store.read()))
    [snapshot_branch] = [branch for branch in plan_branches if "snapshots" in branch]
    assert "hashpartitioning(listing_key" not in snapshot_branch
    assert not any("/changes/" in branch for branch in plan_branches)


def test_daily_metrics_include_late_updates_and_ignore_duplicates(operator):
    on_time = (1, 8, "a", "Completed", 0.0)
    operator.deliver(updates(on_time, (2, 1, "b", None, 0.0)))
    monitor_feed(operator.feed, operator.out_dir).awaitTermination()
    operator.deliver(
        updates(on_time, (3, 1, "c", "Current", 0.0), (4, None, None, "Current", 0.0))
    )
    operator.lose_last_commit(0)
    monitor_feed(operator.feed, operator.out_dir).awaitTermination()
    daily_df = (
        operator.output("daily_figures")
        .orderBy("update_date")
        .withColumn("update_date", F.day("update_date"))
    )
    assert daily_df.collect() == [
        (None, 1, 0, 0, 0, 0, 1),
        (1, 2, 2, 0, 1, 0, 2),
        (8, 1, 0, 1, 0, 0, 1),
    ]


def test_streaming_merge_matches_batch_merge(spark, operator, awkward_dir, deliveries):
    book_df = loan_book(spark, awkward_dir)
    feed_df = loan_updates(spark, awkward_dir)
    operator.deliver(deliveries[0])
    store = LoanStore(spark, operator.out_dir)
    merge_feed(operator.feed, book_df, store).awaitTermination()
    store.compact()

    operator.deliver(deliveries[1])
    operator.lose_last_commit(0)
    store = LoanStore(spark, operator.out_dir)
    merge_feed(operator.feed, book_df, store).awaitTermination()
    assert_same_rows(store.read(), apply_updates(book_df, feed_df))
    store.compact()
    assert_same_rows(store.read(), apply_updates(store.read(), feed_df))
    assert select_features(store.read()) == select_features(book_df)
    assert_same_rows(
        store.quarantined(),
        feed_df.filter("listing_key IS NULL OR updated_at IS NULL").distinct(),
    )


def score_open_updates(model, updates_df):
    return (
        model.score(updates_df.filter(is_open()).distinct())
        .filter("ead IS NOT NULL")
        .select(*SCORE_COLUMNS)
    )


def test_streaming_scores_match_batch_scores(
    spark, operator, awkward_dir, deliveries, tmp_path
):
    model = train_loss_model(book_split(spark, awkward_dir))
    model.save(str(tmp_path / "model"))
    for batch_id, delivery in enumerate(deliveries):
        operator.deliver(delivery)
        score_feed(
            operator.feed, str(tmp_path / "model"), operator.out_dir
        ).awaitTermination()
        operator.lose_last_commit(batch_id)
    assert_same_rows(
        operator.output("scores"),
        score_open_updates(model, loan_updates(spark, awkward_dir)),
        tolerance=0,
    )


def test_updates_are_scored_by_model_trained_on_prior_data(
    spark, operator, awkward_dir, deliveries
):
    book_df = loan_book(spark, awkward_dir)
    for batch_id, (delivery, retrain_threshold) in enumerate(
        zip(deliveries, (0.01, 0.9), strict=True)
    ):
        operator.deliver(delivery)
        score_and_retrain(
            operator.feed, book_df, operator.out_dir, retrain_threshold
        ).awaitTermination()
        operator.lose_last_commit(batch_id)

    first_df, second_df = (spark.createDataFrame(delivery) for delivery in deliveries)
    expected = [
        (book_df, first_df),
        (
            apply_updates(book_df, first_df),
            second_df.join(first_df, "update_id", "anti"),
        ),
    ]
    for version, (train_df, batch_df) in enumerate(expected):
        scores_df = (
            operator.output("scores")
            .filter(f"model_version = {version}")
            .select(*SCORE_COLUMNS)
        )
        assert_same_rows(
            scores_df, score_open_updates(train_on_all_resolved(train_df)[0], batch_df)
        )
    assert {
        row.model_version
        for row in spark.read.json(f"{operator.out_dir}/releases").collect()
    } == {0, 1}


def test_csv_files_are_loaded_exactly_once(spark, operator):
    types = {
        "loan_status": "string",
        "principal_borrowed": "double",
        "lp_net_principal_loss": "double",
    }
    header = ",".join(types).encode() + b"\n"
    # All lines, including the malformed ones, are synthetic test data.
    file_batches = [
        {
            "a.csv": header
            + b'Defaulted,100,40\nDefaulted,100,40\n\nCurrent,5,0\n"cut\n',
            "empty.csv": header,
        },
        {"b.csv": header + b"Completed,1d,0\nCompleted,7\n1,2,3,4"},
    ]
    for batch_id, files in enumerate(file_batches):
        ingest_csv_files(
            spark, write_files(operator.inbox, files), operator.out_dir, types=types
        ).awaitTermination()
        operator.lose_last_commit(batch_id)
    totals_df = operator.output("file_totals").orderBy("file_name").drop("file_name")
    assert totals_df.collect() == [(3, 1, 2, 2, 80), (2, 1, 1, 0, 0), (0, 0, 0, 0, 0)]
    assert operator.output("cohort").count() == 3
    assert [
        row.line_no
        for row in operator.output("quarantine").orderBy("file_name").collect()
    ] == [6, 4]
