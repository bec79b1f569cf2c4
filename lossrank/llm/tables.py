"""Helpers for small constant tables, training samples, materialized lookup tables and passthrough row structs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from lossrank.functions.text import quoted
from lossrank.llm.expressions import constant
from lossrank.operators.lookup import lookup_join, lookup_size_expr
from lossrank.sources.tables import write_scratch_table

# Broadcast threshold for tables that grow with the corpus. Kept low because a query plan may contain several.
SMALL_LOOKUP_BYTES = 4 << 20


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows using only SQL."""
    column_names = StructType.fromDDL(schema).names
    records = [dict(zip(column_names, row, strict=True)) for row in rows]
    return spark.sql(f"SELECT inline({constant(records, f'array<struct<{schema}>>')})")


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` training rows by hashing ``key``. A prefilter keeps only about twice that many."""
    sampling_modulus = max(1, rows.count() // max(2 * limit, 1))
    return (
        rows.filter(f"pmod(hash({key}), {sampling_modulus}) = 0")
        .orderBy(xxhash64(key))
        .limit(limit)
    )


def row_struct(rows: DataFrame) -> str:
    """Build SQL that wraps all columns in a struct, avoiding name collisions with an operator's own columns."""
    return f"struct({', '.join(map(quoted, rows.columns))})"


@dataclass(frozen=True)
class Lookup:
    """A narrow lookup table materialized in shared storage, keyed by its first column, with its size in bytes."""

    rows: DataFrame
    n_bytes: int

    @classmethod
    def store(cls, rows: DataFrame, label: str) -> Lookup:
        return cls.measure(write_scratch_table(rows, label))

    @classmethod
    def measure(cls, materialized_df: DataFrame) -> Lookup:
        string_columns = [
            quoted(name)
            for name, data_type in materialized_df.dtypes
            if data_type == "string"
        ]
        return cls(
            materialized_df,
            materialized_df.selectExpr(lookup_size_expr(*string_columns)).first()[0],
        )

    def attach(
        self, rows: DataFrame, key: str, condition: str = "true", **aliases: str
    ) -> DataFrame:
        """Left-join the non-key columns to ``rows``. Broadcast if small; otherwise shuffle with hot keys salted."""
        lookup_df = self.rows.withColumnsRenamed(
            {self.rows.columns[0]: "_lookup_key", **aliases}
        )
        n_bytes = self.n_bytes if self.n_bytes <= SMALL_LOOKUP_BYTES else None
        return lookup_join(
            rows, key, lookup_df, "_lookup_key", condition, n_bytes
        ).drop("_lookup_key")
