"""Schema definitions and I/O helpers for Parquet tables and small JSON documents.

Writes never delete data. Each output is a directory of versions, and readers use the latest complete one, so an
interrupted or rerun job never leaves a table unavailable or removes files that a running query is reading.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lossrank.functions.text import quoted
from lossrank.runtime import materialize, new_scratch_path, create_small_df

# The fields of a loan record with their types, in export order.
LOAN_FIELDS = {
    "listing_key": "string",
    "listing_number": "bigint",
    "loan_key": "string",
    "loan_number": "bigint",
    "member_key": "string",
    "listing_creation_date": "string",
    "loan_status": "string",
    "closed_date": "string",
    "principal_borrowed": "double",
    "loan_original_amount": "double",
    "term_months": "bigint",
    "borrower_rate": "double",
    "risk_grade": "string",
    "listing_category": "string",
    "borrower_region": "string",
    "affinity_group": "string",
    "occupation": "string",
    "employment_status": "string",
    "employment_months": "bigint",
    "is_homeowner": "boolean",
    "income_verified": "boolean",
    "monthly_income": "double",
    "debt_to_income": "double",
    "credit_score": "bigint",
    "first_credit_date": "string",
    "open_credit_lines": "bigint",
    "recent_inquiries": "bigint",
    "revolving_balance": "double",
    "card_utilization": "double",
    "cashflow_score": "double",
    "loan_current_days_delinquent": "bigint",
    "amount_delinquent": "double",
    "current_delinquencies": "bigint",
    "estimated_loss": "double",
    "principal_outstanding": "double",
    "lp_customer_payments": "double",
    "lp_gross_principal_loss": "double",
    "lp_recovery_payments": "double",
    "lp_net_principal_loss": "double",
    "lp_notes": "string",
}
LOAN_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in LOAN_FIELDS.items()
)

# Schema of a servicing feed message: envelope fields followed by the full updated loan record.
FEED_SCHEMA = (
    f"update_id bigint, updated_at timestamp, sent_at timestamp, {LOAN_SCHEMA}"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name``, either a single file or a directory, from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_book")


def loan_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_updates")


def write_table(
    df: DataFrame, table_dir: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as the next version of the Parquet table in ``table_dir`` and return the stored rows."""
    path = next_version_path(df.sparkSession, table_dir)
    df.write.parquet(path, partitionBy=partition_by)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.select(*map(quoted, df.columns)) if partition_by else stored


def overwrite_partitions(df: DataFrame, table_dir: str, partition_by: str) -> DataFrame:
    """Write the next version of a small table, replacing the partitions in ``df`` and copying the rest forward."""
    spark, key = df.sparkSession, quoted(partition_by)
    if list_completed_partitions(spark, table_dir, "version"):
        df = materialize(df)
        previous = spark.read.schema(df.schema).parquet(
            latest_version(spark, table_dir)
        )
        updated_partitions = df.selectExpr(f"{key} AS _revised").distinct()
        df = df.unionByName(
            previous.join(updated_partitions, expr(f"{key} <=> _revised"), "anti")
        )
    return write_table(df, table_dir, partition_by)


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the latest complete version of a Parquet table."""
    return spark.read.parquet(latest_version(spark, table_dir))


def write_scratch_table(df: DataFrame, label: str) -> DataFrame:
    """Write a wide DataFrame to shared scratch storage and read it back. Unlike a checkpoint, this allows column pruning."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_document(spark: SparkSession, document: dict[str, Any], path: str) -> None:
    """Write a small document as one line of JSON to a new directory on any file system that Spark supports."""
    df = create_small_df(spark, [(json.dumps(document, default=str),)], "value string")
    df.coalesce(1).write.text(path)


def read_document(spark: SparkSession, path: str) -> dict[str, Any]:
    line = spark.read.text(path).first()
    if line is None:
        raise ValueError(f"{path} is empty; the run that wrote it did not finish.")
    return json.loads(line.value)


def list_completed_partitions(
    spark: SparkSession, base_dir: str, key: str
) -> list[int]:
    """Return the sorted numbers N whose ``key=N`` subdirectory has a ``_SUCCESS`` marker."""
    return _list_partition_numbers(spark, base_dir, key, "_SUCCESS")


def next_version_path(spark: SparkSession, base_dir: str) -> str:
    """Return the ``version=N`` path that follows all versions in ``base_dir``, including incomplete ones."""
    return f"{base_dir}/version={max(_list_partition_numbers(spark, base_dir, 'version'), default=0) + 1}"


def latest_version(
    spark: SparkSession, base_dir: str, last_part: str | None = None
) -> str:
    """Return the latest ``version=N`` path with a ``_SUCCESS`` marker, checked under ``last_part`` if given."""
    versions = _list_partition_numbers(
        spark, base_dir, "version", *filter(None, [last_part, "_SUCCESS"])
    )
    if not versions:
        raise ValueError(f"{base_dir} holds no finished version.")
    return f"{base_dir}/version={versions[-1]}"


def get_latest_partition_paths(
    spark: SparkSession, base_dir: str, key: str
) -> dict[int, str]:
    """Map each ``key=N`` partition, in ascending order, to the path of its latest complete version, if it has one."""
    matches = _glob_path_components(
        spark, base_dir, f"{key}=*", "version=*", "_SUCCESS"
    )
    partition_versions = sorted(
        (_parse_partition_number(partition), _parse_partition_number(version))
        for partition, version, _ in matches
    )
    return {
        partition: f"{base_dir}/{key}={partition}/version={version}"
        for partition, version in partition_versions
    }


def _list_partition_numbers(
    spark: SparkSession, base_dir: str, key: str, *child_patterns: str
) -> list[int]:
    return sorted(
        _parse_partition_number(names[0])
        for names in _glob_path_components(spark, base_dir, f"{key}=*", *child_patterns)
    )


def _glob_path_components(
    spark: SparkSession, base_dir: str, *patterns: str
) -> list[list[str]]:
    """Glob under ``base_dir`` with one pattern per level and return the relative path components of each match."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path("/".join([base_dir, *patterns]))
    statuses = (
        pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
        or []
    )
    return [
        status.getPath().toString().split("/")[-len(patterns) :] for status in statuses
    ]


def _parse_partition_number(name: str) -> int:
    return int(name.partition("=")[2])
