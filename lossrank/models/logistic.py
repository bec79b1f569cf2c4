"""Logistic regression on unscaled features: problem definition, fitted model and scorecard."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from lossrank.features.encoder import Encoder
from lossrank.functions.text import literal, quoted
from lossrank.runtime import materialize, create_small_df


@dataclass(frozen=True)
class LogisticProblem:
    """Minimize the weighted log loss plus ``penalty / 2`` times the squared weights; the intercept is not penalized.

    ``label`` lies in [0, 1], and rows whose ``weight`` is 0, false or null are excluded. ``base_rate`` is
    the approximate mean label used to initialize the solver and must lie strictly between 0 and 1.
    ``held_out`` selects the rows used for evaluation or calibration.
    """

    encoder: Encoder
    base_rate: float
    label: str = "y_pd"
    weight: str = "1"
    penalty: float = 1.0
    held_out: str = "false"


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with one weight per feature vector slot and its final objective value."""

    encoder: Encoder
    intercept: float
    weights: list[float]
    objective: float


@dataclass(frozen=True)
class Scorecard:
    """A fitted model whose category weights are stored in the vocabulary table at ``weights[index]``.

    Scoring already joins that table, so query plans and saved parameters do not grow with cardinality.
    ``gap_weights`` holds the weight of each feature's mode, which is applied to missing values.
    """

    encoder: Encoder
    index: int
    intercept: float
    number_weights: list[float]
    gap_weights: list[float]
    objective: float

    def terms(self, numeric_exprs: Sequence[str]) -> list[str]:
        """Return SQL for each feature's log-odds contribution after the vocabulary join. Unseen categories add 0."""
        get_lookup_col = self.encoder.vocabulary.found
        return [
            f"{expr} * {literal(weight)}"
            for expr, weight in zip(numeric_exprs, self.number_weights)
        ] + [
            f"if({quoted(name)} IS NULL, {literal(mode_weight)}, coalesce({get_lookup_col(name)}[{self.index}], 0D))"
            for name, mode_weight in zip(
                self.encoder.modes, self.gap_weights, strict=True
            )
        ]

    def typical_terms(self) -> list[float]:
        """Return the feature contributions for a baseline loan built from the training medians and modes."""
        return [
            *np.multiply(
                list(self.encoder.medians.values()), self.number_weights
            ).tolist(),
            *self.gap_weights,
        ]

    def log_odds(self, numeric_exprs: Sequence[str]) -> str:
        return " + ".join([literal(self.intercept), *self.terms(numeric_exprs)])

    def weight_table(self) -> DataFrame:
        """Return a DataFrame of ``slot``, ``column_name``, ``category`` and ``weight``; the intercept is slot -1."""
        vocabulary_df = self.encoder.vocabulary.table
        spark = vocabulary_df.sparkSession
        schema = "slot bigint, column_name string"
        dense_weights = enumerate(
            zip([None, *self.encoder.medians], [self.intercept, *self.number_weights]),
            start=-1,
        )
        dense_rows = [
            (slot, name, None, weight) for slot, (name, weight) in dense_weights
        ]
        offsets_df = create_small_df(
            spark,
            [(block.start, name) for name, block in self.encoder.blocks.items()],
            schema,
        )
        categories_df = vocabulary_df.join(
            broadcast(offsets_df), "column_name"
        ).selectExpr(
            "slot + position", "column_name", "category", f"weights[{self.index}]"
        )
        return create_small_df(
            spark, dense_rows, f"{schema}, category string, weight double"
        ).union(categories_df)


def build_scorecards(models: Sequence[LogisticModel]) -> list[Scorecard]:
    """Build scorecards for models that share a vocabulary, storing their category weights in one table."""
    vocabulary = models[0].encoder.vocabulary
    sizes = np.array(list(vocabulary.sizes.values()), int)
    offsets = dict(zip(vocabulary.sizes, sizes.cumsum() - sizes))
    weights = np.zeros((sizes.sum(), len(models)))
    for index, model in enumerate(models):
        for name, block in model.encoder.blocks.items():
            weights[offsets[name] : offsets[name] + len(block), index] = model.weights[
                block.start : block.stop
            ]
    columns = {
        "column_name": pa.array(list(offsets), pa.string()).take(
            np.repeat(np.arange(len(sizes)), sizes)
        ),
        "position": np.arange(len(weights)) - np.repeat(sizes.cumsum() - sizes, sizes),
        "weights": pa.FixedSizeListArray.from_arrays(weights.ravel(), len(models)).cast(
            pa.list_(pa.float64())
        ),
    }
    weights_df = vocabulary.table.sparkSession.createDataFrame(pa.table(columns))
    weighted_vocabulary = replace(
        vocabulary,
        table=materialize(
            vocabulary.table.join(weights_df, ["column_name", "position"])
        ),
        n_bytes=vocabulary.n_bytes + weights.nbytes,
    )
    return [
        Scorecard(
            replace(model.encoder, vocabulary=weighted_vocabulary),
            index,
            model.intercept,
            model.weights[: len(model.encoder.medians)],
            [
                model.weights[block[model.encoder.modes[name]]]
                for name, block in model.encoder.blocks.items()
            ],
            model.objective,
        )
        for index, model in enumerate(models)
    ]
