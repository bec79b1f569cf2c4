"""Profiles of all the columns of a table. The number of jobs does not grow with its width."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from lossrank.functions.dates import time_column
from lossrank.functions.numbers import is_floating
from lossrank.functions.text import (
    array_of,
    inline_rows,
    literal,
    name_at,
    aliased_columns,
    quoted,
)
from lossrank.runtime import create_small_df

# The distinct-count sketch has 2 ** 14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14


def get_column_kind(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "numeric"
    return "boolean" if isinstance(data_type, BooleanType) else "text"


def nan_to_null(column: StructField) -> str:
    """The column with null for NaN. Empty text and texts like ``N/A`` are values."""
    return (
        f"nanvl({quoted(column.name)}, NULL)"
        if is_floating(column.dataType)
        else quoted(column.name)
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """Kind, gaps and exact number of distinct values of every column, and its rank by gaps.

    Columns are stacked into one long list of values per type, so that no number is printed or loses
    digits. Each column is read once, and repeats collapse before the shuffle.
    """
    carriers: dict[str, list[StructField]] = {}
    for column in table.schema.fields:
        is_whole = isinstance(column.dataType, (IntegralType, BooleanType))
        carrier = (
            "bigint"
            if is_whole
            else "double" if is_floating(column.dataType) else "string"
        )
        carriers.setdefault(carrier, []).append(column)

    def count_values(carrier: str) -> DataFrame:
        values = array_of(
            (f"{carrier}({nan_to_null(column)})" for column in carriers[carrier]),
            carrier,
        )
        return (
            table.selectExpr(f"posexplode({values}) AS (index, value)")
            .groupBy("index", "value")
            .agg(*aliased_columns(n="count(*)"))
            .groupBy(
                *aliased_columns(
                    column_name=name_at(
                        "index", (column.name for column in carriers[carrier])
                    )
                )
            )
            .agg(
                *aliased_columns(
                    n_rows="sum(n)",
                    n_missing="sum(if(value IS NULL, n, 0))",
                    n_distinct="count(value)",
                )
            )
        )

    one_row_per_column = reduce(DataFrame.union, map(count_values, carriers))
    columns = create_small_df(
        table.sparkSession,
        [
            (column.name, position, get_column_kind(column.dataType))
            for position, column in enumerate(table.schema, start=1)
        ],
        "column_name string, position bigint, kind string",
    )
    return (
        columns.join(broadcast(one_row_per_column), "column_name", "left")
        .fillna(0)
        .selectExpr(
            *columns.columns,
            "n_missing",
            "try_divide(n_missing, n_rows) AS missing_rate",
            "n_distinct",
            "bigint(row_number() OVER (ORDER BY n_missing DESC, column_name)) AS missing_rank",
        )
    )


def profile_dates(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """For each date column: its nulls, the values that do not parse, and the range of those that do."""
    parsed = table.selectExpr(
        *(
            f"{quoted(name)} IS NULL AS absent_{index}"
            for index, name in enumerate(names)
        ),
        *(
            f"{time_column(table, name)} AS time_{index}"
            for index, name in enumerate(names)
        ),
    )
    return parsed.selectExpr(
        inline_rows(
            {
                "column_name": literal(name),
                "n_null": f"count_if(absent_{index})",
                "n_invalid": f"count_if(NOT absent_{index} AND time_{index} IS NULL)",
                "unparsed_rate": f"try_divide(count_if(time_{index} IS NULL), count(*))",
                "earliest": f"min(time_{index})",
                "latest": f"max(time_{index})",
            }
            for index, name in enumerate(names)
        )
    )


def estimate_cardinality(table: DataFrame) -> DataFrame:
    """An estimate of the number of distinct values of every text column, without shuffling any value."""

    def describe(name: str) -> dict[str, str]:
        # The sketch would skip empty text, so it is fed hashes.
        hashed = f"if({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))"
        return {
            "column_name": literal(name),
            "n_values": f"count({quoted(name)})",
            "approx_distinct": f"hll_sketch_estimate(hll_sketch_agg({hashed}, {SKETCH_BITS}))",
        }

    texts = [
        column.name
        for column in table.schema.fields
        if isinstance(column.dataType, StringType)
    ]
    return table.selectExpr(inline_rows(map(describe, texts)))


def fill_rates(table: DataFrame) -> DataFrame:
    """``column_name``, ``kind``, ``n_populated`` and ``fill_rate`` of every column, from one aggregate."""
    return table.selectExpr(
        inline_rows(
            {
                "column_name": literal(column.name),
                "kind": literal(get_column_kind(column.dataType)),
                "n_populated": f"count({nan_to_null(column)})",
                "fill_rate": f"try_divide(count({nan_to_null(column)}), count(*))",
            }
            for column in table.schema
        )
    )
