"""The design matrix: training rows encoded once and reused across all fits and passes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrank.features.encoder import Encoder
from lossrank.functions.numbers import finite_column
from lossrank.functions.text import quoted
from lossrank.models import partial_sums
from lossrank.models.logistic import LogisticModel, LogisticProblem
from lossrank.models.partial_sums import (
    BLOCKS_SCHEMA,
    MISSING_INDEX,
    SUMS_SCHEMA,
    EvaluationPoint,
    pack,
    score_held_out,
    sum_partition,
)
from lossrank.runtime import (
    get_cluster_parallelism,
    limit_arrow_batch_size,
    partition_for_iteration,
)

# Pickle the task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(partial_sums)

# Partial sums that could exceed this many cells are aggregated on the cluster before being collected.
MAX_FETCHED_CELLS = 12_000_000

# Maximum slots in a fit's core (its exact Hessian block). Categorical features are added lowest cardinality first.
CORE_SLOTS = 2_048


class AggregationRequest(NamedTuple):
    """A request for all sums at ``coefficients``, or only the Hessian-vector product if ``direction`` is set."""

    coefficients: np.ndarray
    direction: np.ndarray | None = None


class DesignMatrix:
    """Encoded rows for problems that share a vocabulary, cached for the duration of a ``with`` block.

    Each row holds its numeric values and one index per categorical feature. Missing values are not imputed here,
    since each problem has its own fill values. The ``kept`` columns are passed through so that held-out rows can be
    scored and evaluated without rescanning the source. ``n_rows`` is only used to size the partitions.
    """

    def __init__(
        self,
        df: DataFrame,
        problems: Sequence[LogisticProblem],
        n_rows: int,
        kept: Sequence[str] = (),
    ) -> None:
        vocabulary = problems[0].encoder.vocabulary
        values = {
            name: finite_column(df, name)
            for problem in problems
            for name in problem.encoder.medians
        }
        values |= {
            name: vocabulary.position(name, MISSING_INDEX)
            for problem in problems
            for name in problem.encoder.modes
        }
        targets = dict.fromkeys(
            target
            for problem in problems
            for target in (problem.label, problem.weight, problem.held_out)
        )
        self.problems, self._kept = problems, list(kept)
        self._features = {
            name: f"_feature_{index}" for index, name in enumerate(values)
        }
        self._targets = {
            target: f"_target_{index}" for index, target in enumerate(targets)
        }
        self.table = vocabulary.look_up(df).selectExpr(
            *(f"{values[name]} AS {alias}" for name, alias in self._features.items()),
            *(
                f"double({target}) AS {alias}"
                for target, alias in self._targets.items()
            ),
            *map(quoted, kept),
        )
        # Partition rows before packing them into blocks. Block membership depends on row order, so shuffling
        # blocks could give a partition different rows when it is recomputed after an executor is lost.
        partitioned, self._n_partitions = partition_for_iteration(self.table, n_rows)
        self._blocks = partitioned.mapInArrow(pack, BLOCKS_SCHEMA)

    def __enter__(self) -> DesignMatrix:
        # Spark sees each block as one row, so an Arrow batch limited by row count would hold an entire partition.
        limit_arrow_batch_size(self.table.sparkSession)
        self._blocks.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def point(
        self,
        fit: int,
        coefficients: Sequence[float] = (),
        direction: np.ndarray | None = None,
    ) -> EvaluationPoint:
        """Build the evaluation point for the problem at index ``fit``, using this table's column names."""
        problem = self.problems[fit]
        encoder = problem.encoder
        by_size = sorted(encoder.modes, key=encoder.vocabulary.sizes.get)
        cumulative_sizes = accumulate(map(encoder.vocabulary.sizes.get, by_size))
        return EvaluationPoint(
            self._targets[problem.label],
            self._targets[problem.weight],
            self._targets[problem.held_out],
            {self._features[name]: median for name, median in encoder.medians.items()},
            {
                self._features[name]: (block, encoder.modes[name])
                for name, block in encoder.blocks.items()
            },
            {
                self._features[name]
                for name, total in zip(by_size, cumulative_sizes)
                if len(encoder.medians) + total < CORE_SLOTS
            },
            np.asarray(coefficients),
            direction,
        )

    def sums(self, requests: Mapping[int, AggregationRequest]) -> dict[int, np.ndarray]:
        """Compute the requested sums for each fit in a single pass over the data."""
        points = {fit: self.point(fit, *request) for fit, request in requests.items()}
        sizes = {fit: point.n_sums() for fit, point in points.items()}
        n_tasks = min(
            self._n_partitions, get_cluster_parallelism(self.table.sparkSession)
        )
        sums = self._blocks.coalesce(n_tasks).mapInArrow(
            partial(sum_partition, points), SUMS_SCHEMA
        )
        if n_tasks * sum(sizes.values()) // 2 > MAX_FETCHED_CELLS:
            sums = sums.groupBy("fit", "cell").agg(F.sum("value"))
        fits, cells, values = (column.to_numpy() for column in sums.toArrow().columns)
        return {
            fit: np.bincount(cells[fits == fit], values[fits == fit], size)
            for fit, size in sizes.items()
        }

    def held_out_scores(self, models: Sequence[LogisticModel]) -> DataFrame:
        """Score each problem's held-out rows, returning the ``kept`` columns, ``fit`` (its index) and ``log_odds``."""
        points = {
            fit: self.point(
                fit,
                [
                    model.intercept + centring_offset(model.encoder, model.weights),
                    *model.weights,
                ],
            )
            for fit, model in enumerate(models)
        }
        schema = self.table.selectExpr(
            *map(quoted, self._kept), "0S AS fit", "0D AS log_odds"
        ).schema
        return self._blocks.mapInArrow(
            partial(score_held_out, points, self._kept), schema
        )


def centring_offset(encoder: Encoder, weights: Sequence[float]) -> float:
    """Return the offset added to the intercept when numeric features are median-centred, as they are in tasks."""
    return float(
        sum(
            median * weight for median, weight in zip(encoder.medians.values(), weights)
        )
    )
