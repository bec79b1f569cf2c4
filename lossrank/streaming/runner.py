"""Shared streaming helpers for reading the feed, starting queries and managing output tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from lossrank.sources.tables import (
    FEED_SCHEMA,
    list_completed_partitions,
    get_latest_partition_paths,
    read_latest,
    write_table,
)

# Number of salt buckets used to spread duplicates of one update across tasks.
DEDUP_SALT_BUCKETS = 64


def read_feed(
    spark: SparkSession,
    input_dir: str,
    files_per_batch: int | None = None,
    schema: str = FEED_SCHEMA,
) -> DataFrame:
    """Read the Parquet files arriving in ``input_dir`` as a stream of updates."""
    return (
        create_stream_reader(spark, files_per_batch).schema(schema).parquet(input_dir)
    )


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``update_id``, regardless of how late duplicates arrive.

    Spark's streaming deduplication shuffles all duplicates of a key to one task. A salted first pass leaves at
    most one row per salt bucket for that task, so bulk redelivery of a message does not cause skew.
    """
    salted = updates.selectExpr(
        "*", f"spark_partition_id() % {DEDUP_SALT_BUCKETS} AS _lane"
    )
    return (
        salted.dropDuplicates(["update_id", "_lane"])
        .drop("_lane")
        .dropDuplicates(["update_id"])
    )


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    out_dir: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, every ``interval`` or, if unset, until available input is consumed.

    After a restart Spark may replay the last batch with the same ID, so the handler must be idempotent:
    its output must supersede anything that batch wrote before.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{out_dir}/checkpoint"
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def batch_path(out_dir: str, table: str, batch_id: int) -> str:
    """Return the partition path for one batch of an append-only table."""
    return f"{out_dir}/{table}/batch={batch_id}"


def publish_table(df: DataFrame, out_dir: str, table: str) -> None:
    """Publish ``df`` as the latest table version. Readers see the previous version until the write completes."""
    write_table(df, f"{out_dir}/{table}")


def is_published(spark: SparkSession, out_dir: str, table: str) -> bool:
    return bool(list_completed_partitions(spark, f"{out_dir}/{table}", "version"))


def read_output(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Read a streaming output table: its latest published version, or else the latest version of each batch."""
    if is_published(spark, out_dir, table):
        return read_latest(spark, f"{out_dir}/{table}")
    return spark.read.parquet(
        *get_latest_partition_paths(spark, f"{out_dir}/{table}", "batch").values()
    )
