"""A gradient-boosted default model, used as a challenger to the logistic model."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lossrank.cohort.outcomes import OutcomeTotals
from lossrank.config import LAYOUT, SEED, LoanLayout
from lossrank.features.encoder import category_counts, compute_medians
from lossrank.features.roles import Features, select_features
from lossrank.functions.numbers import finite_column
from lossrank.functions.text import array_of, literal, quoted
from lossrank.operators.lookup import lookup_join, lookup_size_expr
from lossrank.runtime import cached, run_concurrently, materialize, repartition_evenly

# Weight of the prior, in rows, when smoothing each category's default rate towards the overall rate.
SMOOTHING_ROWS = 100

# Number of folds for out-of-fold target encoding of the training rows.
N_ENCODING_FOLDS = 5


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Each tree level costs a pass over the training data, so trees are few and shallow."""

    n_trees: int = 24
    depth: int = 3
    step: float = 0.25
    min_leaf_rows: int = 50


DEFAULT_BOOSTING = BoostingSettings()


@dataclass(frozen=True)
class TargetEncoder:
    """Builds dense vectors for trees from imputed numeric features and smoothed per-category training default rates.

    Trees then need no bin per category, regardless of cardinality. Each category's ``rates`` holds one out-of-fold
    rate per fold, to prevent target leakage in training, followed by the rate over all rows, used for scoring.
    Missing values and unseen categories fall back to the overall rate.
    """

    medians: dict[str, float]
    categorical: list[str]
    table_bytes: int
    base_rate: float
    table: DataFrame

    @classmethod
    def learn(
        cls, train: DataFrame, features: Features, base_rate: float, fold: str
    ) -> TargetEncoder:
        subsets, rates = {}, []
        for held_out in range(N_ENCODING_FOLDS + 1):
            subsets[f"n_{held_out}"] = f"{fold} != {held_out}"
            subsets[f"bad_{held_out}"] = f"{fold} != {held_out} AND y_pd = 1"
            rates.append(
                f"(bad_{held_out} + {literal(SMOOTHING_ROWS * base_rate)}) / (n_{held_out} + {SMOOTHING_ROWS})"
            )
        category_rates = (
            category_counts(train, features.categorical, **subsets)
            .filter("category IS NOT NULL")
            .selectExpr(
                "column_name", "category", f"{array_of(rates, 'double')} AS rates"
            )
        )
        [medians], table = run_concurrently(
            train.sparkSession,
            [
                lambda: compute_medians(train, features.numeric),
                lambda: materialize(category_rates),
            ],
        )
        table_bytes = table.selectExpr(lookup_size_expr("category")).first()[0]
        return cls(medians, list(features.categorical), table_bytes, base_rate, table)

    def with_vectors(
        self, df: DataFrame, fold: str = str(N_ENCODING_FOLDS)
    ) -> DataFrame:
        values = [
            f"coalesce({finite_column(df, name)}, {literal(median)})"
            for name, median in self.medians.items()
        ]
        for index, name in enumerate(self.categorical):
            key = f"_category_{index}"
            rates = f"_rates_{index}"
            lookup_df = (
                self.table.filter(f"column_name = {literal(name)}")
                .select("category", "rates")
                .toDF(key, rates)
            )
            df = lookup_join(
                df,
                f"string({quoted(name)})",
                lookup_df,
                key,
                lookup_bytes=self.table_bytes,
            )
            values.append(f"coalesce({rates}[{fold}], {literal(self.base_rate)})")
        return df.withColumn(
            "_vector", array_to_vector(expr(array_of(values, "double")))
        )


@dataclass(frozen=True)
class BoostedModel:
    """Gradient-boosted trees and their target encoder."""

    encoder: TargetEncoder
    trees: GBTClassificationModel

    @classmethod
    def learn(
        cls,
        train: DataFrame,
        outcomes: OutcomeTotals,
        layout: LoanLayout = LAYOUT,
        settings: BoostingSettings = DEFAULT_BOOSTING,
    ) -> BoostedModel:
        fold = f"pmod(hash({SEED}, {quoted(layout.row_id)}), {N_ENCODING_FOLDS})"
        encoder = TargetEncoder.learn(
            train, select_features(train, layout=layout), outcomes.default_rate, fold
        )
        booster = GBTClassifier(
            featuresCol="_vector",
            labelCol="y_pd",
            predictionCol="",
            maxIter=settings.n_trees,
            maxDepth=settings.depth,
            stepSize=settings.step,
            minInstancesPerNode=settings.min_leaf_rows,
            seed=SEED,
        )
        examples = repartition_evenly(
            encoder.with_vectors(train, fold).select("_vector", "y_pd"), outcomes.n_rows
        )
        with cached(examples):
            return cls(
                encoder,
                booster.fit(examples)
                .setRawPredictionCol("")
                .setProbabilityCol("_chances"),
            )

    @property
    def columns(self) -> list[str]:
        return [*self.encoder.medians, *self.encoder.categorical]

    def predict(self, df: DataFrame, output_column: str) -> DataFrame:
        scored = self.trees.transform(self.encoder.with_vectors(df))
        return scored.select(
            *map(quoted, df.drop(output_column).columns),
            vector_to_array("_chances")[1].alias(output_column),
        )

    def save(self, path: str) -> dict[str, Any]:
        self.encoder.table.write.parquet(f"{path}/rates")
        self.trees.save(f"{path}/trees")
        return {
            name: value for name, value in vars(self.encoder).items() if name != "table"
        }

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, params: dict[str, Any]
    ) -> BoostedModel:
        encoder = TargetEncoder(**params, table=spark.read.parquet(f"{path}/rates"))
        return cls(encoder, GBTClassificationModel.load(f"{path}/trees"))
