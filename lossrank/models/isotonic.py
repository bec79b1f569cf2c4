"""Isotonic regression for calibrating scores against observed default rates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame

from lossrank.functions.text import array_of, aliased_columns, number_array
from lossrank.runtime import run_concurrently, materialize


@dataclass(frozen=True)
class IsotonicCurve:
    """Default rates at ascending scores, with linear interpolation and constant extrapolation."""

    scores: list[float]
    rates: list[float]

    def at(self, score_col: str) -> str:
        """Return SQL that evaluates the curve at ``score_col`` by binary search, or NULL for an empty curve."""
        if not self.scores:
            return "double(NULL)"
        scores = number_array(self.scores)
        rates = number_array(self.rates)
        strides = array_of(
            (str(1 << bit) for bit in reversed(range(len(self.scores).bit_length()))),
            "int",
        )
        fraction = f"try_divide({score_col} - get({scores}, knot), get({scores}, knot + 1) - get({scores}, knot))"
        rate_delta = f"coalesce(greatest({fraction}, 0D) * (get({rates}, knot + 1) - get({rates}, knot)), 0D)"
        return f"""aggregate(
            {strides}, 0,
            (knot, stride) -> if(get({scores}, knot + stride) <= {score_col}, knot + stride, knot),
            knot -> least(get({rates}, knot) + {rate_delta}, get({rates}, knot + 1), 1D))"""


def fit_isotonic(df: DataFrame, score_expr: str) -> IsotonicCurve:
    """Fit an isotonic regression of ``y_pd`` on a non-null score expression."""
    return fit_isotonic_by(df, score_expr, "0", [0])[0]


def fit_isotonic_by(
    df: DataFrame, score_expr: str, group_expr: str, groups: Sequence[int]
) -> dict[int, IsotonicCurve]:
    """Fit one isotonic curve for each of ``groups``, grouping rows by the integer ``group_expr``.

    Rows are pre-aggregated by score, so a frequent score becomes a single weighted point. MLlib then fits
    score ranges in parallel and only needs their breakpoints for the final merge.
    """
    grouped = df.groupBy(
        *aliased_columns(key=f"int({group_expr})", score=f"double({score_expr})")
    )
    points_df = materialize(
        grouped.agg(*aliased_columns(rate="avg(y_pd)", n_rows="count(*)"))
    )

    def fit_group(group: int) -> IsotonicCurve:
        regression = IsotonicRegression(
            featuresCol="score", labelCol="rate", weightCol="n_rows"
        )
        model = regression.fit(points_df.filter(f"key = {group}"))
        return IsotonicCurve(
            model.boundaries.toArray().tolist(), model.predictions.toArray().tolist()
        )

    return dict(
        zip(
            groups,
            run_concurrently(
                df.sparkSession, [partial(fit_group, group) for group in groups]
            ),
            strict=True,
        )
    )
