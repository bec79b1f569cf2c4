"""Probability of default (PD) models: a single logistic regression, or a calibrated ensemble of three."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lossrank.cohort.folds import N_FOLDS
from lossrank.cohort.outcomes import OutcomeTotals
from lossrank.features.encoder import Encoder, Vocabulary
from lossrank.functions.numbers import sigmoid
from lossrank.functions.text import aliased_columns, quoted
from lossrank.models.design import DesignMatrix
from lossrank.models.fitting import solve
from lossrank.models.isotonic import IsotonicCurve, fit_isotonic_by
from lossrank.models.logistic import (
    LogisticModel,
    LogisticProblem,
    Scorecard,
    build_scorecards,
)
from lossrank.operators.barrier import compiled_apart
from lossrank.runtime import run_concurrently

_VOCABULARY_SCHEMA = (
    "column_name string, category string, position bigint, weights array<double>"
)


@dataclass(frozen=True)
class EnsembleMember:
    """A logistic model with an optional calibration curve that maps its log-odds to a probability."""

    logistic: Scorecard
    curve: IsotonicCurve | None = None


@dataclass(frozen=True)
class DefaultModel:
    """An ensemble that averages the predicted probabilities of its members, which share an encoder."""

    members: list[EnsembleMember]

    @property
    def encoder(self) -> Encoder:
        return self.members[0].logistic.encoder

    @property
    def columns(self) -> list[str]:
        return [*self.encoder.medians, *self.encoder.vocabulary.sizes]

    def predict(self, df: DataFrame, output_column: str) -> DataFrame:
        return predict(df, {output_column: self})

    def save(self, path: str) -> dict[str, Any]:
        """Write the categories and their weights to a new directory, and return the remaining parameters."""
        vocabulary = self.encoder.vocabulary
        vocabulary.table.write.parquet(f"{path}/vocabulary")
        return {
            "medians": self.encoder.medians,
            "modes": self.encoder.modes,
            "vocabulary": {"sizes": vocabulary.sizes, "n_bytes": vocabulary.n_bytes},
            "members": [
                {
                    "logistic": {
                        name: value
                        for name, value in vars(member.logistic).items()
                        if name != "encoder"
                    },
                    "curve": member.curve and asdict(member.curve),
                }
                for member in self.members
            ],
        }

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, params: dict[str, Any]
    ) -> DefaultModel:
        categories = spark.read.schema(_VOCABULARY_SCHEMA).parquet(f"{path}/vocabulary")
        encoder = Encoder(
            params["medians"],
            params["modes"],
            Vocabulary(categories, **params["vocabulary"]),
        )
        return cls(
            [
                EnsembleMember(
                    Scorecard(encoder, **member["logistic"]),
                    member["curve"] and IsotonicCurve(**member["curve"]),
                )
                for member in params["members"]
            ]
        )


def predict(df: DataFrame, models: Mapping[str, DefaultModel]) -> DataFrame:
    """Add one probability column per model, named after its key. The models must share a vocabulary.

    Scoring is plain column arithmetic after the category lookups, so it runs in the JVM.
    """
    vocabulary = next(iter(models.values())).encoder.vocabulary
    input_aliases: dict[str, str] = {}

    def register_inputs(expressions: Sequence[str]) -> list[str]:
        return [
            input_aliases.setdefault(expression, f"_input_{len(input_aliases)}")
            for expression in expressions
        ]

    log_odds, probabilities = {}, {}
    for name, model in models.items():
        numeric_inputs = register_inputs(model.encoder.numbers(df))
        member_probabilities = []
        for member in model.members:
            column = f"_log_odds_{len(log_odds)}"
            # The codegen stage containing the lookups can only fit one member's log-odds sum.
            first_input = (
                map(compiled_apart, numeric_inputs[:1])
                if len(log_odds) == 1
                else numeric_inputs[:1]
            )
            log_odds[column] = member.logistic.log_odds(
                [*first_input, *numeric_inputs[1:]]
            )
            member_probabilities.append(
                member.curve.at(column) if member.curve else sigmoid(column)
            )
        probabilities[name] = (
            f"({' + '.join(member_probabilities)}) / {len(member_probabilities)}"
        )

    passthrough_columns = [quoted(name) for name in df.columns if name not in models]
    return (
        vocabulary.look_up(df, "weights")
        .selectExpr(
            "*",
            *(
                f"{expression} AS {alias}"
                for expression, alias in input_aliases.items()
            ),
        )
        .select(*passthrough_columns, *aliased_columns(**log_odds))
        .select(*passthrough_columns, *aliased_columns(**probabilities))
    )


def fit_default_models(
    train: DataFrame, outcomes: OutcomeTotals, variants: Sequence[tuple[Encoder, bool]]
) -> list[DefaultModel]:
    """Fit one model per ``(encoder, calibrated)`` variant, sharing the passes over ``train``.

    A calibrated variant has one member per ``calibration_fold`` value: a logistic model fitted on the
    other folds, and an isotonic calibration curve fitted on the held-out fold.
    """
    ensembles = [
        _build_problems(LogisticProblem(encoder, outcomes.default_rate), calibrated)
        for encoder, calibrated in variants
    ]
    problems = [problem for ensemble in ensembles for problem in ensemble]
    calibrated_fits = [
        fit
        for fit, problem in enumerate(problems)
        if problem.held_out != LogisticProblem.held_out
    ]
    with DesignMatrix(train, problems, outcomes.n_rows, kept=["y_pd"]) as design:
        models = solve(design)

        def calibrate() -> dict[int, IsotonicCurve]:
            return (
                fit_isotonic_by(
                    design.held_out_scores(models), "log_odds", "fit", calibrated_fits
                )
                if calibrated_fits
                else {}
            )

        scorecards, curves = run_concurrently(
            train.sparkSession, [lambda: build_scorecards(models), calibrate]
        )
    members = (
        EnsembleMember(scorecard, curves.get(fit))
        for fit, scorecard in enumerate(scorecards)
    )
    return [DefaultModel([next(members) for _ in ensemble]) for ensemble in ensembles]


def constant_model(encoder: Encoder, always: bool) -> DefaultModel:
    """Build a model that predicts 1 for every row if ``always`` is true, else 0, for single-class training data."""
    [scorecard] = build_scorecards(
        [
            LogisticModel(
                encoder, math.inf if always else -math.inf, [0.0] * encoder.n_slots, 0.0
            )
        ]
    )
    return DefaultModel([EnsembleMember(scorecard)])


def _build_problems(
    base_problem: LogisticProblem, calibrated: bool
) -> list[LogisticProblem]:
    if not calibrated:
        return [base_problem]
    fold_conditions = (f"calibration_fold = {fold}" for fold in range(N_FOLDS))
    return [
        replace(base_problem, weight=f"NOT {condition}", held_out=condition)
        for condition in fold_conditions
    ]
