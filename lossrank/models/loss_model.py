"""The deployable model: expected loss = probability of default x loss given default x exposure."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lossrank.cohort.folds import training_rows_with_folds
from lossrank.cohort.labels import exposure
from lossrank.cohort.splits import Split
from lossrank.config import LAYOUT, OPTIONS, LoanLayout, RunOptions
from lossrank.features.encoder import fit_encoder
from lossrank.features.roles import select_features
from lossrank.functions.numbers import finite_column, probability
from lossrank.functions.text import column_map, literal
from lossrank.models.boosted import BoostedModel
from lossrank.models.default_model import DefaultModel, fit_default_models
from lossrank.models.lgd import SegmentLgd
from lossrank.operators.barrier import compiled_apart
from lossrank.runtime import run_concurrently
from lossrank.sources.tables import (
    latest_version,
    next_version_path,
    read_document,
    write_document,
)

# Registry of PD and LGD predictors. Each implements ``columns``, ``predict``, ``save`` and ``load``.
_PREDICTORS = {
    predictor_cls.__name__: predictor_cls
    for predictor_cls in (DefaultModel, BoostedModel, SegmentLgd)
}


def with_expected_loss(scored_df: DataFrame, lgd: float) -> DataFrame:
    """Add ``lgd_pred`` and ``el_pred`` to a DataFrame that has ``pd_pred`` and ``ead``."""
    return scored_df.withColumns(
        column_map(lgd_pred=literal(lgd), el_pred=f"pd_pred * {literal(lgd)} * ead")
    )


def with_provided_pd(loans_df: DataFrame, layout: LoanLayout = LAYOUT) -> DataFrame:
    """Add ``ead`` and the lender-provided PD as ``pd_pred``. PDs outside [0, 1] become null."""
    provided_pd = probability(finite_column(loans_df, layout.given_pd))
    return loans_df.withColumns(
        column_map(pd_pred=provided_pd, ead=exposure(loans_df, layout))
    )


def save_lgd(spark: SparkSession, lgd: float, model_dir: str) -> None:
    """Save a new version of the standalone LGD for scoring runs that use externally provided PDs."""
    write_document(spark, {"lgd": lgd}, next_version_path(spark, f"{model_dir}/lgd"))


def load_lgd(spark: SparkSession, model_dir: str) -> float:
    return read_document(spark, latest_version(spark, f"{model_dir}/lgd"))["lgd"]


@dataclass(frozen=True)
class LossModel:
    """A PD model, an LGD estimate and the metadata needed to parse inputs consistently with training.

    ``lgd`` is the portfolio LGD, used when ``lgd_model`` is not set. ``layout.exposures`` lists only the
    training table's exposure column, and ``types`` holds that table's column types.
    """

    default_model: DefaultModel | BoostedModel
    lgd: float
    layout: LoanLayout
    types: dict[str, str]
    lgd_model: DefaultModel | SegmentLgd | None = None

    @classmethod
    def trained_on(
        cls,
        df: DataFrame,
        default_model: DefaultModel | BoostedModel,
        lgd: float,
        layout: LoanLayout,
    ) -> LossModel:
        resolved_layout = replace(
            layout, exposures=(layout.exposure_column(df.columns),)
        )
        return cls(default_model, lgd, resolved_layout, dict(df.dtypes))

    @property
    def columns(self) -> list[str]:
        """The input columns required for scoring."""
        lgd_cols = self.lgd_model.columns if self.lgd_model else []
        return list(
            dict.fromkeys(
                [*self.layout.exposures, *self.default_model.columns, *lgd_cols]
            )
        )

    def score(self, loans_df: DataFrame) -> DataFrame:
        """Add ``pd_pred``, ``lgd_pred``, ``ead`` and ``el_pred`` to loans. Labels are not required."""
        if missing_cols := [
            name for name in self.columns if name not in loans_df.columns
        ]:
            raise ValueError(
                f"The loans lack columns that the model needs: {', '.join(missing_cols)}."
            )
        scored_df = self.default_model.predict(
            loans_df.withColumns(column_map(ead=exposure(loans_df, self.layout))),
            "pd_pred",
        )
        if self.lgd_model is None:
            return with_expected_loss(scored_df, self.lgd)
        # Whole-stage codegen would fuse the prediction and the LGD lookups into a method too large for the JVM to compile.
        scored_df = scored_df.withColumns(column_map(pd_pred=compiled_apart("pd_pred")))
        return self.lgd_model.predict(scored_df, "lgd_pred").withColumns(
            column_map(el_pred="pd_pred * lgd_pred * ead")
        )

    def save(self, model_dir: str) -> None:
        """Save the model as the new latest version in ``model_dir``.

        ``parameters`` is written last, so an interrupted save leaves the previous version active.
        """
        spark = SparkSession.active()
        version_path = next_version_path(spark, model_dir)
        predictors = {
            name: predictor
            for name in ("default_model", "lgd_model")
            if (predictor := getattr(self, name))
        }
        predictor_params = run_concurrently(
            spark,
            [
                partial(predictor.save, f"{version_path}/{name}")
                for name, predictor in predictors.items()
            ],
        )
        model_params = {
            "lgd": self.lgd,
            "layout": asdict(self.layout),
            "types": self.types,
            "parts": {
                name: [type(predictor).__name__, params]
                for (name, predictor), params in zip(
                    predictors.items(), predictor_params
                )
            },
        }
        write_document(spark, model_params, f"{version_path}/parameters")
        save_lgd(spark, self.lgd, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LossModel:
        """Load the latest complete version. Versions are immutable, so later saves do not affect it."""
        version_path = latest_version(spark, model_dir, last_part="parameters")
        model_params = read_document(spark, f"{version_path}/parameters")
        predictors = {
            name: _PREDICTORS[class_name].load(spark, f"{version_path}/{name}", params)
            for name, (class_name, params) in model_params["parts"].items()
        }
        return cls(
            lgd=model_params["lgd"],
            layout=LoanLayout.from_json(model_params["layout"]),
            types=model_params["types"],
            **predictors,
        )


def train_loss_model(
    split: Split, options: RunOptions = OPTIONS, layout: LoanLayout = LAYOUT
) -> LossModel:
    """Fit preprocessing, the PD model and the LGD using only the training set of ``split``."""
    return train_loss_models(split, [options], layout)[0]


def train_loss_models(
    split: Split, variants: Sequence[RunOptions], layout: LoanLayout = LAYOUT
) -> list[LossModel]:
    """Train ``snapshot`` and ``calibrate`` variants together, in about as many data passes as a single model."""
    features = select_features(
        split.cohort, any(variant.snapshot for variant in variants), layout
    )
    needs_calibration = any(variant.calibrate for variant in variants)
    encoder, train_df = run_concurrently(
        split.cohort.sparkSession,
        [
            lambda: fit_encoder(split.train, features),
            lambda: (
                training_rows_with_folds(split, layout)
                if needs_calibration
                else split.train
            ),
        ],
    )
    model_specs = [
        (
            encoder.without(() if variant.snapshot else layout.snapshot),
            variant.calibrate,
        )
        for variant in variants
    ]
    models = fit_default_models(train_df, split.outcomes, model_specs)
    return [
        LossModel.trained_on(split.cohort, model, split.outcomes.lgd, layout)
        for model in models
    ]
