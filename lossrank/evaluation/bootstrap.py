"""Bootstrap confidence intervals for test set metrics, to distinguish real differences from sampling noise.

Rows are sorted once and never replicated: each task applies the weights of every resample and returns
small partial aggregates.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from lossrank.config import DAILY_CAPACITY, LAYOUT, SEED, LoanLayout
from lossrank.evaluation import resampling
from lossrank.evaluation.capture import evaluate
from lossrank.evaluation.curves import CONCORDANT_PAIRS, PAIRS
from lossrank.evaluation.resampling import RUNS_SCHEMA, draw_counts, summarize_runs
from lossrank.functions.text import column_map, aliased_columns, quoted
from lossrank.operators.running_totals import with_running_totals
from lossrank.operators.top_k import Order, top_k
from lossrank.runtime import run_concurrently, create_small_df

# Pickle the resampling module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(resampling)

N_RESAMPLES = 400
INTERVAL_PERCENTILES = (2.5, 97.5)


def bootstrap_intervals(
    scored_df: DataFrame,
    order: Order,
    k: int = DAILY_CAPACITY,
    n_resamples: int = N_RESAMPLES,
    seed: int = SEED,
    layout: LoanLayout = LAYOUT,
) -> DataFrame:
    """Return the exact ``estimate`` and a 95% confidence interval for AUC, Brier score and capture at K.

    Sampling depends only on the seed and the row IDs, so the intervals are reproducible.
    """
    spark = scored_df.sparkSession
    hashed_df = scored_df.withColumns(
        column_map(row_hash=f"xxhash64({seed}, {quoted(layout.row_id)})")
    )
    point_estimates, resamples = run_concurrently(
        spark,
        [
            lambda: evaluate(hashed_df, order, k).first(),
            lambda: resampled_totals(hashed_df, n_resamples),
        ],
    )
    resamples["capture_at_k"] = _resampled_capture(
        hashed_df, order, k, point_estimates.n_rows, resamples
    )

    def compute_interval(metric: str) -> list[float | None]:
        values = resamples[metric].dropna()
        if point_estimates[metric] is None or values.empty:
            return [point_estimates[metric]] * 2
        return np.percentile(values, INTERVAL_PERCENTILES).tolist()

    return create_small_df(
        spark,
        [
            (metric, point_estimates[metric], *compute_interval(metric))
            for metric in ("auc", "brier", "capture_at_k")
        ],
        "metric string, estimate double, low double, high double",
    )


def resampled_totals(df: DataFrame, n_resamples: int) -> pd.DataFrame:
    """Compute ``n_rows``, ``auc``, ``brier`` and ``total_loss``, with one row per ``resample``."""
    runs_df = (
        df.select("pd_pred", "y_pd", "y_el", "row_hash")
        .repartitionByRange("pd_pred", "row_hash")
        .sortWithinPartitions("pd_pred")
        .mapInArrow(partial(summarize_runs, n_resamples), RUNS_SCHEMA)
        .groupBy("resample", "threshold")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("pos", "neg", "extra_pairs", "squared_error", "loss")
            )
        )
    )
    agg_columns = aliased_columns(
        n_rows="sum(pos + neg)",
        auc=f"try_divide({CONCORDANT_PAIRS} + sum(extra_pairs), {PAIRS})",
        brier="try_divide(sum(squared_error), sum(pos + neg))",
        total_loss="sum(loss)",
    )
    points_df = with_running_totals(
        runs_df, [desc("threshold")], {"tp": "pos"}, by=["resample"]
    )
    return points_df.groupBy("resample").agg(*agg_columns).toArrow().to_pandas()


def _resampled_capture(
    df: DataFrame, order: Order, k: int, n_rows: int, resamples: pd.DataFrame
) -> list[float]:
    """Compute capture at K per resample, collecting only enough top-ranked rows to fill every worklist.

    Poisson resamples vary in size, so each worklist is scaled to the fraction ``k / n_rows`` of its resample.
    """
    capacities = {
        row.resample: int(k * row.n_rows / n_rows + 0.5)
        for row in resamples.itertuples()
    }
    row_limit = 2 * k + 100
    while True:
        top_rows = (
            top_k(df, order, row_limit)
            .select("rank", "row_hash", "y_el")
            .toArrow()
            .sort_by("rank")
        )
        cum_counts = {
            resample: draw_counts(top_rows["row_hash"].to_numpy(), resample).cumsum()
            for resample in capacities
        }
        if row_limit >= n_rows or all(
            cum_counts[resample][-1] >= capacity
            for resample, capacity in capacities.items()
        ):
            break
        row_limit *= 2

    def compute_capture(resample: int, total_loss: float) -> float:
        contact_counts = np.diff(
            np.minimum(cum_counts[resample], capacities[resample]), prepend=0
        )
        return (
            contact_counts @ top_rows["y_el"].to_numpy() / total_loss
            if total_loss > 0
            else np.nan
        )

    return [
        compute_capture(row.resample, row.total_loss) for row in resamples.itertuples()
    ]
