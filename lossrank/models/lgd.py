"""Segment-level and loan-level estimates of loss given default (LGD)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lossrank.cohort.outcomes import OutcomeTotals, mean_lgd
from lossrank.cohort.splits import Split
from lossrank.config import LAYOUT, SEED, LoanLayout
from lossrank.features.encoder import fit_encoder
from lossrank.features.roles import select_features
from lossrank.functions.numbers import sigmoid
from lossrank.functions.text import column_map, literal, aliased_columns, quoted
from lossrank.models.default_model import DefaultModel, EnsembleMember
from lossrank.models.design import DesignMatrix
from lossrank.models.fitting import solve
from lossrank.models.logistic import LogisticProblem, build_scorecards
from lossrank.operators.lookup import lookup_join, lookup_size_expr
from lossrank.runtime import materialize

# Minimum number of training defaults required for a segment-level LGD.
MIN_SEGMENT_DEFAULTS = 200

# Candidate L2 penalties for the loan-level model, validated on about 1 in VALIDATION_MODULUS training defaults.
PENALTIES = (3.0, 30.0, 300.0)
VALIDATION_MODULUS = 4


def lgd_by_segment(
    split: Split, segment_cols: Sequence[str], min_defaults: int = MIN_SEGMENT_DEFAULTS
) -> DataFrame:
    """Return train, test and predicted LGD per segment, predicting the portfolio LGD where defaults are sparse."""
    group_cols = [quoted(name) for name in segment_cols]
    is_sparse = f"train_defaults < {min_defaults}"
    return (
        split.rows.groupBy(*group_cols)
        .agg(
            *aliased_columns(
                train_defaults="count_if(y_pd = 1 AND side = 'train')",
                train_lgd=mean_lgd("side = 'train'"),
                test_defaults="count_if(y_pd = 1 AND side = 'test')",
                test_lgd=mean_lgd("side = 'test'"),
            )
        )
        .withColumns(
            column_map(
                lgd_pred=f"if({is_sparse}, {literal(split.outcomes.lgd)}, train_lgd)",
                used_fallback=is_sparse,
            )
        )
        .select(
            *group_cols,
            "train_defaults",
            "train_lgd",
            "lgd_pred",
            "used_fallback",
            "test_defaults",
            "test_lgd",
        )
    )


@dataclass(frozen=True)
class SegmentLgd:
    """Mean training LGD per segment. Sparse and unseen segments fall back to the portfolio LGD."""

    columns: list[str]
    portfolio_lgd: float
    table_bytes: int
    table: DataFrame

    @classmethod
    def learn(
        cls,
        train_df: DataFrame,
        outcomes: OutcomeTotals,
        segment_cols: Sequence[str],
        min_defaults: int = MIN_SEGMENT_DEFAULTS,
    ) -> SegmentLgd:
        grouped = train_df.filter("y_pd = 1").groupBy(
            *aliased_columns(_segment=_segment_key(segment_cols))
        )
        lookup_df = materialize(
            grouped.agg(
                *aliased_columns(
                    _lgd=f"if(count(*) >= {min_defaults}, avg(y_lgd), NULL)"
                )
            ).dropna()
        )
        return cls(
            list(segment_cols),
            outcomes.lgd,
            lookup_df.selectExpr(lookup_size_expr("_segment")).first()[0],
            lookup_df,
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        joined_df = lookup_join(
            df,
            _segment_key(self.columns),
            self.table,
            "_segment",
            lookup_bytes=self.table_bytes,
        )
        lgd_expr = f"coalesce(_lgd, {literal(self.portfolio_lgd)})"
        return joined_df.withColumns(column_map(**{output_col: lgd_expr})).drop(
            "_segment", "_lgd"
        )

    def save(self, path: str) -> dict[str, Any]:
        self.table.write.parquet(f"{path}/segments")
        return {name: value for name, value in vars(self).items() if name != "table"}

    @classmethod
    def load(cls, spark: SparkSession, path: str, params: dict[str, Any]) -> SegmentLgd:
        return cls(**params, table=spark.read.parquet(f"{path}/segments"))


def _segment_key(segment_cols: Sequence[str]) -> str:
    """Return SQL for a composite string key that treats null as a distinct value."""
    return f"to_json(array({', '.join(f'string({quoted(name)})' for name in segment_cols)}))"


def with_loan_lgd(
    train_df: DataFrame,
    outcomes: OutcomeTotals,
    loans_df: DataFrame,
    layout: LoanLayout = LAYOUT,
) -> DataFrame:
    """Add ``portfolio_lgd`` and a loan-level ``lgd_pred``, both estimated from the defaults in ``train_df``."""
    model = fit_loan_lgd(train_df, outcomes, layout)
    loans_df = loans_df.withColumns(
        column_map(portfolio_lgd=literal(outcomes.lgd), lgd_pred=literal(outcomes.lgd))
    )
    return model.predict(loans_df, "lgd_pred") if model else loans_df


def fit_loan_lgd(
    train_df: DataFrame, outcomes: OutcomeTotals, layout: LoanLayout = LAYOUT
) -> DefaultModel | None:
    """Fit ``y_lgd`` on the training defaults. Return None if there are none or the portfolio LGD is 0 or 1.

    The model is a fractional logit, so predictions always lie in [0, 1]. Defaults are rare and their
    losses noisy, so the penalty is tuned on a validation set. Each candidate is fitted with and without
    the validation rows in the same data passes, and the best candidate's full-data fit is returned.
    """
    if outcomes.n_defaults == 0 or outcomes.lgd in (0, 1):
        return None

    defaults_df = train_df.filter("y_pd = 1")
    encoder = fit_encoder(defaults_df, select_features(train_df, layout=layout))
    is_held_out = (
        f"pmod(xxhash64({SEED}, {quoted(layout.row_id)}), {VALIDATION_MODULUS}) = 0"
    )
    full_problems = [
        LogisticProblem(encoder, outcomes.lgd, "y_lgd", penalty=penalty)
        for penalty in PENALTIES
    ]
    # A tiny weight on the held-out rows keeps each tuning problem solvable even if few other rows remain.
    tuning_problems = [
        replace(problem, weight=f"if({is_held_out}, 1e-6, 1)", held_out=is_held_out)
        for problem in full_problems
    ]
    with DesignMatrix(
        defaults_df,
        tuning_problems + full_problems,
        outcomes.n_defaults,
        kept=["y_lgd"],
    ) as design:
        models = solve(design)
        squared_error = aliased_columns(
            error=f"sum(pow({sigmoid('log_odds')} - y_lgd, 2))"
        )
        errors = dict(
            design.held_out_scores(models).groupBy("fit").agg(*squared_error).collect()
        )
    best_index = min(
        range(len(PENALTIES)),
        key=lambda index: (errors.get(index, 0), -PENALTIES[index]),
    )
    return DefaultModel(
        [EnsembleMember(*build_scorecards([models[len(tuning_problems) + best_index]]))]
    )
