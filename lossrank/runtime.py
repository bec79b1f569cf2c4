"""Spark session setup, shared scratch storage, and caching and checkpointing helpers."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_JOBS = 8

# Each task in an iterative fit returns partial aggregates, so it needs enough rows to amortize that overhead.
MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 1_000_000

# Maximum batch size sent to a Python worker. The JVM and the worker each hold several off-heap copies of a batch.
TRANSFER_BYTES = 4 << 20


def build_session(
    app_name: str = "lossrank", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with project defaults. Set master, memory and partition counts via ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # The JVM does not JIT-compile larger methods, which wide projections would otherwise generate.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # Push the top-k limit down to each task, even for large worklists.
        "spark.sql.optimizer.windowGroupLimitThreshold": "1000000",
        # Streaming state grows with the feed, so store it off-heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be durable storage accessible to all executors.

    Uses ``spark.checkpoint.dir`` or the context's existing directory. Only a local session may leave both unset,
    in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lossrank-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/lossrank/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def fixed_file_splits(spark: SparkSession) -> Iterator[None]:
    """Pin file split boundaries for all scans within the context. By default they vary with the available cores."""
    conf_key = "spark.sql.files.minPartitionNum"
    was_unset = spark.conf.get(conf_key, None) is None
    if was_unset:
        spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(conf_key)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size unless already configured. Spark's default suits narrow rows."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, TRANSFER_BYTES)


def partition_for_iteration(rows: DataFrame, n_rows: int) -> tuple[DataFrame, int]:
    """Return ``rows`` partitioned for iterative processing, and the partition count. Only small inputs are shuffled."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    if (n_partitions := math.ceil(n_rows / MAX_ROWS_PER_TASK)) > n_cores:
        return rows.coalesce(n_partitions), n_partitions
    n_partitions = max(1, min(n_cores, n_rows // MIN_ROWS_PER_TASK))
    return rows.repartition(n_partitions), n_partitions


def repartition_evenly(rows: DataFrame, n_rows: int) -> DataFrame:
    """Repartition ``rows`` evenly across all cores, for work that costs far more than a shuffle.

    A loan book is usually stored in time order, so each side of a time split is skewed toward a subset of its files.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(n_rows / (n_cores * MAX_ROWS_PER_TASK))
    return rows.repartition(
        max(1, min(n_cores * tasks_per_core, n_rows // MIN_ROWS_PER_TASK))
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows. Uses Arrow so that reading it does not start a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def get_cluster_parallelism(spark: SparkSession) -> int:
    """Return a task count high enough to fully utilize the cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
