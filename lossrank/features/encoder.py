"""Preprocessing fitted on training data: median and mode imputation, and one-hot encoding.

A feature vector contains the unscaled numeric features, followed by a block of one-hot slots for each
categorical feature. Categories are stored in a lookup table and joined to the input, so cardinality is
not limited by the memory of a single machine.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame

from lossrank.features.roles import Features
from lossrank.functions.numbers import finite_column
from lossrank.functions.text import (
    array_of,
    column_map,
    literal,
    name_at,
    aliased_columns,
    quoted,
)
from lossrank.operators.lookup import lookup_join, lookup_size_expr
from lossrank.operators.order_statistics import order_statistics
from lossrank.operators.running_totals import with_running_totals
from lossrank.runtime import run_concurrently, materialize


@dataclass(frozen=True)
class Vocabulary:
    """Lookup table of each feature's categories, indexed from 0 in code point order, and its measured size."""

    table: DataFrame
    sizes: dict[str, int]
    n_bytes: int

    def look_up(self, df: DataFrame, value_expr: str = "int(position)") -> DataFrame:
        """Join ``df`` to the vocabulary, adding ``value_expr`` as the column ``found(name)`` for each feature."""
        for index, name in enumerate(self.sizes):
            join_key = f"_category_{index}"
            lookup_df = self.table.filter(f"column_name = {literal(name)}").selectExpr(
                f"category AS {join_key}", f"{value_expr} AS {self.found(name)}"
            )
            df = lookup_join(
                df,
                f"string({quoted(name)})",
                lookup_df,
                join_key,
                lookup_bytes=self.n_bytes,
            )
        return df

    def found(self, name: str) -> str:
        """Return the name of a feature's lookup result column, which is null for missing or unseen categories."""
        return f"_found_{list(self.sizes).index(name)}"

    def position(self, name: str, gap: int) -> str:
        """Return a SQL expression for the category index after ``look_up``: ``gap`` if missing, null if unseen."""
        return f"if({quoted(name)} IS NULL, {gap}, {self.found(name)})"


@dataclass(frozen=True)
class Encoder:
    """Fitted encoder holding the imputation value (median or mode index) of each usable training feature."""

    medians: dict[str, float]
    modes: dict[str, int]
    vocabulary: Vocabulary

    @property
    def columns(self) -> list[str]:
        return [*self.medians, *self.modes]

    @property
    def blocks(self) -> dict[str, range]:
        """The range of vector slots for each categorical feature."""
        sizes = [self.vocabulary.sizes[name] for name in self.modes]
        offsets = accumulate(sizes, initial=len(self.medians))
        return {
            name: range(offset, offset + size)
            for name, offset, size in zip(self.modes, offsets, sizes)
        }

    @property
    def n_slots(self) -> int:
        return len(self.medians) + sum(map(len, self.blocks.values()))

    def without(self, columns: Collection[str]) -> Encoder:
        return replace(
            self,
            medians={
                name: median
                for name, median in self.medians.items()
                if name not in columns
            },
            modes={
                name: mode for name, mode in self.modes.items() if name not in columns
            },
        )

    def numbers(self, df: DataFrame) -> list[str]:
        """Return SQL expressions for the median-imputed numeric features of ``df``."""
        return [
            f"coalesce({finite_column(df, name)}, {literal(median)})"
            for name, median in self.medians.items()
        ]

    def positions(self) -> list[str]:
        """Return SQL expressions for the mode-imputed category index within each block, valid after ``look_up``."""
        return [
            self.vocabulary.position(name, gap=mode)
            for name, mode in self.modes.items()
        ]

    def sparse_vectors(self, df: DataFrame) -> DataFrame:
        """Add each row's sparse vector as its size (``n_slots``), non-zero indices (``slots``) and ``slot_values``."""
        numeric_exprs = {
            f"_number_{slot}": expr for slot, expr in enumerate(self.numbers(df))
        }
        one_hot_slots = [
            f"{block.start} + {position}"
            for block, position in zip(
                self.blocks.values(), self.positions(), strict=True
            )
        ]
        slot_exprs = [
            f"if({name} = 0, -1, {slot})" for slot, name in enumerate(numeric_exprs)
        ]
        slot_exprs += [f"coalesce({slot}, -1)" for slot in one_hot_slots]
        non_zero_values = f"array_remove({array_of(numeric_exprs, 'double')}, 0D)"
        return (
            self.vocabulary.look_up(df)
            .withColumns(column_map(**numeric_exprs))
            .withColumns(
                column_map(
                    slots=f"array_remove({array_of(slot_exprs, 'int')}, -1)",
                    _non_zero=non_zero_values,
                )
            )
            .selectExpr(
                *map(quoted, df.columns),
                f"{literal(self.n_slots)} AS n_slots",
                "slots",
                "concat(_non_zero, array_repeat(1D, size(slots) - size(_non_zero))) AS slot_values",
            )
        )


def fit_encoder(train_df: DataFrame, features: Features) -> Encoder:
    return fit_encoders(train_df, features, ["true"])[0]


def fit_encoders(
    df: DataFrame, features: Features, subsets: Sequence[str]
) -> list[Encoder]:
    """Fit one encoder per subset of ``df``, sharing the same passes over the data.

    A feature with no values in a subset is dropped from that subset's encoder. All encoders share one
    vocabulary. A category absent from a subset keeps a weight of exactly 0 in a regularized fit, which
    is equivalent to omitting its slot.
    """
    medians, (vocabulary, modes) = run_concurrently(
        df.sparkSession,
        [
            lambda: compute_medians(df, features.numeric, subsets),
            lambda: _fit_categories(df, features.categorical, subsets),
        ],
    )
    return [
        Encoder(*fill_values, vocabulary)
        for fill_values in zip(medians, modes, strict=True)
    ]


def compute_medians(
    df: DataFrame, columns: Sequence[str], subsets: Sequence[str] = ("true",)
) -> list[dict[str, float]]:
    """Compute exact column medians for each subset, skipping columns with no finite values in that subset."""
    value_exprs = [finite_column(df, name) for name in columns]
    median_stats = order_statistics(
        df, value_exprs, lambda _, n: [(n - 1) // 2, n // 2], subsets
    )
    return [
        {
            name: sum(middle.value / 2 for middle in stats.picks)
            for name, stats in zip(columns, subset_stats, strict=True)
            if stats.n
        }
        for subset_stats in median_stats
    ]


def category_counts(df: DataFrame, columns: Sequence[str], **subsets: str) -> DataFrame:
    """Count the rows in each named subset by ``column_name`` and ``category``, including null categories."""
    category_array = array_of((f"string({quoted(name)})" for name in columns), "string")
    return (
        df.select(*aliased_columns(**subsets, categories=category_array))
        .selectExpr(*subsets, "posexplode_outer(categories) AS (feature, category)")
        .filter("feature IS NOT NULL")
        .groupBy("feature", "category")
        .agg(*aliased_columns(**{subset: f"count_if({subset})" for subset in subsets}))
        .select(
            *aliased_columns(column_name=name_at("feature", columns)),
            "category",
            *subsets,
        )
    )


def mode_expr(value_expr: str, count_column: str) -> str:
    """Build a SQL aggregate that returns ``value_expr`` for the most frequent category, or the smallest if tied."""
    return f"min_by({value_expr}, struct(-{count_column}, category)) FILTER (WHERE category IS NOT NULL AND {count_column} > 0)"


def _fit_categories(
    df: DataFrame, columns: Sequence[str], subsets: Sequence[str]
) -> tuple[Vocabulary, list[dict[str, int]]]:
    conditions = {
        f"n_{index}": f"({condition})" for index, condition in enumerate(subsets)
    }
    counts_df = category_counts(df, columns, **conditions).filter(
        "category IS NOT NULL"
    )
    ranked_df = with_running_totals(
        counts_df, ["category"], {"rank": "1L"}, by=["column_name"]
    )
    indexed_df = materialize(ranked_df.withColumns(column_map(position="rank - 1")))
    summary_df = indexed_df.groupBy("column_name").agg(
        *aliased_columns(size="count(*)", n_bytes=lookup_size_expr("category")),
        *aliased_columns(
            **{
                count_column: mode_expr("position", count_column)
                for count_column in conditions
            }
        ),
    )
    summaries = sorted(
        summary_df.collect(), key=lambda summary: columns.index(summary.column_name)
    )
    vocabulary = Vocabulary(
        indexed_df.select("column_name", "category", "position"),
        sizes={summary.column_name: summary.size for summary in summaries},
        n_bytes=sum(summary.n_bytes for summary in summaries),
    )
    return vocabulary, [
        {
            summary.column_name: summary[count_column]
            for summary in summaries
            if summary[count_column] is not None
        }
        for count_column in conditions
    ]
