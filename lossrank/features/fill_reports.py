"""Reports on the imputation values and categories fitted on the training set, and their effect on the test set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from lossrank.cohort.splits import Split
from lossrank.features.encoder import category_counts, mode_expr, compute_medians
from lossrank.functions.numbers import finite
from lossrank.functions.text import (
    inline_rows,
    column_map,
    literal,
    aliased_columns,
    quoted,
)
from lossrank.operators.running_totals import with_running_totals
from lossrank.runtime import materialize, create_small_df


def median_imputation_report(split: Split, columns: Sequence[str]) -> DataFrame:
    """Report each numeric column's training median, missing counts per split, and test mean after imputation."""
    [medians] = compute_medians(split.train, columns)

    def build_summary_exprs(name: str) -> dict[str, str]:
        value_expr = finite(quoted(name))
        fill_expr = f"double({literal(medians.get(name))})"
        imputed_expr = (
            f"coalesce({value_expr}, {fill_expr})" if name in medians else fill_expr
        )
        return {
            "column_name": literal(name),
            "fill_value": fill_expr,
            "dropped": literal(name not in medians),
            "train_gaps": f"count_if(NOT _is_test AND {value_expr} IS NULL)",
            "test_gaps": f"count_if(_is_test AND {value_expr} IS NULL)",
            "test_mean": f"avg(if(_is_test, {imputed_expr}, NULL))",
        }

    return split.cohort.withColumns(column_map(_is_test=split.is_test)).selectExpr(
        inline_rows(map(build_summary_exprs, columns))
    )


def mode_imputation_report(split: Split, columns: Sequence[str]) -> DataFrame:
    """Report each categorical column's training mode and its null counts in the training and test sets."""
    columns_df = create_small_df(
        split.cohort.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return _compute_modes(
        _category_counts_by_split(split, columns).unionByName(
            columns_df, allowMissingColumns=True
        )
    )


def category_report(split: Split, columns: Sequence[str]) -> DataFrame:
    """Report each category's row counts after imputation and its ``position`` (null if unseen in training)."""
    counts_df = materialize(_category_counts_by_split(split, columns))
    modes_df = broadcast(_compute_modes(counts_df).filter("fill_value IS NOT NULL"))
    imputed_counts_df = (
        counts_df.filter("category IS NOT NULL")
        .join(modes_df, "column_name")
        .selectExpr(
            "column_name",
            "category",
            "n_train + if(category = fill_value, train_gaps, 0) AS n_train",
            "n_test + if(category = fill_value, test_gaps, 0) AS n_test",
        )
    )
    return with_running_totals(
        imputed_counts_df,
        ["category"],
        {"n_known": "bigint(n_train > 0)"},
        by=["column_name"],
    ).selectExpr(
        "column_name",
        "category",
        "if(n_train > 0, n_known - 1, NULL) AS position",
        "n_train",
        "n_test",
    )


def _category_counts_by_split(split: Split, columns: Sequence[str]) -> DataFrame:
    counts_df = category_counts(
        split.cohort, columns, n_train=f"NOT ({split.is_test})", n_test=split.is_test
    )
    return counts_df.filter("n_train + n_test > 0")


def _compute_modes(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("column_name").agg(
        *aliased_columns(
            fill_value=mode_expr("category", "n_train"),
            mode_count="coalesce(max(n_train) FILTER (WHERE category IS NOT NULL), 0)",
            train_gaps="coalesce(sum(n_train) FILTER (WHERE category IS NULL), 0)",
            test_gaps="coalesce(sum(n_test) FILTER (WHERE category IS NULL), 0)",
        )
    )
