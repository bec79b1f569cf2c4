"""Feature diagnostics for distribution drift and target leakage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import BooleanType

from lossrank.cohort.splits import Split
from lossrank.config import LAYOUT, LoanLayout
from lossrank.evaluation.curves import curve_metrics
from lossrank.features.roles import Features, column_roles
from lossrank.functions.numbers import is_numeric_or_boolean, finite_column
from lossrank.functions.text import (
    array_of,
    inline_rows,
    literal,
    name_at,
    aliased_columns,
    number_array,
    quoted,
)
from lossrank.operators.order_statistics import order_statistics
from lossrank.runtime import create_small_df

N_DRIFT_BINS = 10

# Lower bound on a bin's share, which keeps the PSI finite when the bin is empty in the training or test set.
MIN_BIN_SHARE = 0.0001

# The rank error of an approximate quantile is at most n_values / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4_000


def population_stability(split: Split, features: Features) -> DataFrame:
    """Compute the population stability index (``psi``) of each usable feature between the training and test sets.

    Numeric features are binned by their exact training deciles. Each string or boolean value gets its own
    bin, and missing values share one bin.
    """
    cohort_df = split.cohort
    numeric_columns = [
        name
        for name in features.numeric
        if not isinstance(cohort_df.schema[name].dataType, BooleanType)
    ]
    categorical_columns = [
        name for name in features.names if name not in numeric_columns
    ]
    value_exprs = [finite_column(cohort_df, name) for name in numeric_columns]
    [deciles] = order_statistics(
        split.train,
        value_exprs,
        lambda _, n: [
            (n * step - 1) // N_DRIFT_BINS for step in range(1, N_DRIFT_BINS)
        ],
    )
    n_edges = N_DRIFT_BINS - 1
    bin_edges = number_array(
        edge
        for stats in deciles
        for edge in [decile.value for decile in stats.picks] or [0] * n_edges
    )
    decile_expr = " + ".join(
        f"int(get({bin_edges}, feature * {n_edges} + {edge}) < number)"
        for edge in range(n_edges)
    )
    numeric_array = array_of(
        value_exprs + ["NULL"] * len(categorical_columns), "double"
    )
    category_array = array_of(
        (f"string({quoted(name)})" for name in categorical_columns), "string"
    )

    train_share = f"greatest(try_divide(n_train, {split.n_train}), {MIN_BIN_SHARE}D)"
    test_share = f"greatest(try_divide(n_test, {split.n_test}), {MIN_BIN_SHARE}D)"
    return (
        cohort_df.select(
            *aliased_columns(
                is_test=split.is_test, numbers=numeric_array, texts=category_array
            )
        )
        .selectExpr(
            "is_test", "texts", "posexplode_outer(numbers) AS (feature, number)"
        )
        .groupBy(
            "feature",
            *aliased_columns(
                decile=decile_expr, text=f"get(texts, feature - {len(numeric_columns)})"
            ),
        )
        .agg(
            *aliased_columns(
                n_train="count_if(NOT is_test)", n_test="count_if(is_test)"
            )
        )
        .filter("n_train + n_test > 0")
        .groupBy("feature")
        .agg(
            *aliased_columns(
                n_bins="count(*)",
                psi=f"sum(({train_share} - {test_share}) * ln({train_share} / {test_share}))",
                usable="bool_or((decile IS NOT NULL OR text IS NOT NULL) AND n_train > 0)",
            )
        )
        .filter("usable")
        .select(
            *aliased_columns(
                column_name=name_at("feature", numeric_columns + categorical_columns)
            ),
            "n_bins",
            "psi",
        )
    )


def single_column_auc(train_df: DataFrame, layout: LoanLayout = LAYOUT) -> DataFrame:
    """Compute each numeric column's univariate AUC for defaults, and flag whether the layout excludes it.

    An AUC near 0 or 1 on a column that is not excluded suggests target leakage.
    """
    roles = {
        name: role
        for name, role in column_roles(train_df, layout).items()
        if role != "id" and is_numeric_or_boolean(train_df.schema[name].dataType)
    }
    value_array = array_of((finite_column(train_df, name) for name in roles), "double")
    unpivoted_df = train_df.selectExpr(
        "y_pd", f"posexplode({value_array}) AS (feature, value)"
    ).filter("value IS NOT NULL")
    columns_df = create_small_df(
        train_df.sparkSession,
        [
            (index, name, role in ("leakage", "snapshot"))
            for index, (name, role) in enumerate(roles.items())
        ],
        "feature int, column_name string, excluded boolean",
    )
    column_metrics_df = broadcast(
        curve_metrics(unpivoted_df, by=["feature"], score="value")
    )
    return columns_df.join(column_metrics_df, "feature", "left").selectExpr(
        "column_name",
        "excluded",
        "coalesce(n_rows, 0) AS n_values",
        "coalesce(n_defaults, 0) AS n_defaults",
        "auc",
    )


def estimate_quantiles(
    train_df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Compute approximate quantiles of numeric columns in a single pass, using one sketch per column."""
    fractions = array_of((literal(percent / 100) for percent in percents), "double")
    quantiles_expr = inline_rows(
        {
            "column_name": literal(name),
            "n_values": f"count({finite_column(train_df, name)})",
            "estimates": f"approx_percentile({finite_column(train_df, name)}, {fractions}, {SKETCH_ACCURACY})",
        }
        for name in columns
    )
    return (
        train_df.selectExpr(quantiles_expr)
        .selectExpr(
            "*",
            f"posexplode({array_of(map(literal, percents), 'bigint')}) AS (index, percent)",
        )
        .selectExpr(
            "column_name", "percent", "n_values", "get(estimates, index) AS estimate"
        )
    )
