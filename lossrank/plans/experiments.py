"""Model comparison experiments. Each one fits all its models in shared passes and scores them in a single scan."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from lossrank.cohort.outcomes import OUTCOME_AGGREGATES, OutcomeTotals
from lossrank.cohort.splits import MIN_SIDE_ROWS, Split, split_with_fallback
from lossrank.config import DAILY_CAPACITY, LAYOUT, OPTIONS, LoanLayout, RunOptions
from lossrank.evaluation.capture import METRICS, evaluate
from lossrank.features.encoder import fit_encoder, fit_encoders
from lossrank.features.roles import modelling_cohort, select_features
from lossrank.functions.numbers import sigmoid
from lossrank.functions.text import column_map, literal, aliased_columns, quoted
from lossrank.models.default_model import DefaultModel, fit_default_models, predict
from lossrank.models.design import DesignMatrix
from lossrank.models.fitting import solve
from lossrank.models.logistic import LogisticProblem
from lossrank.models.loss_model import train_loss_models, with_expected_loss
from lossrank.operators.barrier import with_pushdown_barrier
from lossrank.outreach.worklists import contact_order, export_worklist, worklist_columns
from lossrank.runtime import run_concurrently, materialize, create_small_df
from lossrank.sources.tables import overwrite_partitions

# Variant name for each combination of the (snapshot, calibrate) flags.
VARIANT_NAMES = {
    (False, False): "baseline",
    (False, True): "calibrated",
    (True, False): "snapshot",
    (True, True): "snapshot-calibrated",
}


def compare_variants(
    loans_df: DataFrame,
    out_dir: str,
    variants: Sequence[tuple[bool, bool]] = tuple(VARIANT_NAMES),
    options: RunOptions = OPTIONS,
    layout: LoanLayout = LAYOUT,
) -> DataFrame:
    """Run ``(snapshot, calibrated)`` variants of the ranking job on one split, and return the results table.

    Each variant's model and worklist are saved under ``variants/<name>``. The ``results`` table is
    partitioned by variant, so rerunning a variant overwrites only its own row.
    """
    spark = loans_df.sparkSession
    runs = [
        replace(options, snapshot=snapshot, calibrate=calibrate)
        for snapshot, calibrate in variants
    ]
    names = [VARIANT_NAMES[variant] for variant in variants]
    cohort_df = modelling_cohort(loans_df, any(run.snapshot for run in runs), layout)
    split = split_with_fallback(cohort_df, options.test_share, options.seed, layout)
    models = train_loss_models(split, runs, layout)
    scored_df = _score_with_models(
        split.test,
        [model.default_model for model in models],
        split.outcomes.lgd,
        layout,
    )
    order = contact_order(layout=layout)

    def write_results() -> DataFrame:
        variants_df = create_small_df(
            spark,
            [
                (index, VARIANT_NAMES[variant], *variant)
                for index, variant in enumerate(variants)
            ],
            "model int, variant string, snapshot boolean, calibrated boolean",
        )
        run_metadata = {
            "test_share": options.test_share,
            "k": options.k,
            "split_method": split.method,
        }
        run_metadata |= {
            "n_train": split.n_train,
            "n_test": split.n_test,
            "lgd_pred": split.outcomes.lgd,
        }
        metadata_columns = aliased_columns(
            **{name: literal(value) for name, value in run_metadata.items()}
        )
        results_df = (
            evaluate(scored_df, order, options.k, by=["model"])
            .join(broadcast(variants_df), "model")
            .select(
                "variant",
                "snapshot",
                "calibrated",
                *metadata_columns,
                "total_loss",
                *METRICS,
            )
        )
        return overwrite_partitions(results_df, f"{out_dir}/results", "variant")

    jobs = [write_results]
    for index, (name, model) in enumerate(zip(names, models, strict=True)):
        variant_dir = f"{out_dir}/variants/{name}"
        jobs.append(partial(model.save, f"{variant_dir}/model"))
        jobs.append(
            partial(
                export_worklist,
                scored_df.filter(f"model = {index}"),
                order,
                variant_dir,
                options.k,
                layout,
            )
        )
    return run_concurrently(spark, jobs)[0]


def ablate_features(
    split: Split,
    feature_groups: Mapping[str, Collection[str]],
    k: int = DAILY_CAPACITY,
    layout: LoanLayout = LAYOUT,
) -> DataFrame:
    """Return held-out metrics for the full model (``dropped_group`` is ``none``) and a refit without each group."""
    full_encoder = fit_encoder(
        split.train, select_features(split.cohort, layout=layout)
    )
    encoders = {"none": full_encoder} | {
        group: full_encoder.without(columns)
        for group, columns in feature_groups.items()
    }
    models = fit_default_models(
        split.train, split.outcomes, [(encoder, False) for encoder in encoders.values()]
    )
    model_metadata_df = create_small_df(
        split.cohort.sparkSession,
        [
            (index, group, encoder.n_slots)
            for index, (group, encoder) in enumerate(encoders.items())
        ],
        "model int, dropped_group string, n_slots bigint",
    )
    scored_df = _score_with_models(split.test, models, split.outcomes.lgd, layout)
    return (
        evaluate(scored_df, contact_order(layout=layout), k, by=["model"])
        .join(broadcast(model_metadata_df), "model")
        .selectExpr("dropped_group", "n_slots", "n_rows AS n_test", *METRICS)
    )


def backtest_by_year(
    cohort_df: DataFrame, k: int = DAILY_CAPACITY, layout: LoanLayout = LAYOUT
) -> DataFrame:
    """Backtest each listing year, fitting imputation values, categories, coefficients and LGD on prior years.

    A year is included only if its train and test sets are large enough and the training set contains both classes.
    """
    dated_df = with_pushdown_barrier(cohort_df, _year="year(listed_at)").filter(
        "_year IS NOT NULL"
    )
    train_outcomes = _training_outcomes_by_year(dated_df)
    passthrough_columns = [layout.row_id, "y_pd", "y_el", "ead"]
    if train_outcomes:
        train_filters = [f"_year < {year}" for year in train_outcomes]
        encoders = fit_encoders(
            dated_df, select_features(cohort_df, layout=layout), train_filters
        )
        problems = [
            LogisticProblem(
                encoder,
                outcomes.default_rate,
                weight=train_filter,
                held_out=f"_year = {year}",
            )
            for encoder, train_filter, (year, outcomes) in zip(
                encoders, train_filters, train_outcomes.items(), strict=True
            )
        ]
        with DesignMatrix(
            dated_df,
            problems,
            train_outcomes[max(train_outcomes)].n_rows,
            passthrough_columns,
        ) as design:
            test_scores_df = materialize(design.held_out_scores(solve(design)))
    else:
        test_scores_df = dated_df.filter("false").selectExpr(
            *map(quoted, passthrough_columns), "0 AS fit", "0D AS log_odds"
        )

    folds_df = create_small_df(
        cohort_df.sparkSession,
        [
            (fit_index, year, outcomes.n_rows, outcomes.lgd)
            for fit_index, (year, outcomes) in enumerate(train_outcomes.items())
        ],
        "fit int, test_year bigint, n_train bigint, lgd_pred double",
    )
    scored_df = (
        test_scores_df.join(broadcast(folds_df), "fit")
        .withColumns(column_map(pd_pred=sigmoid("log_odds")))
        .withColumns(column_map(el_pred="pd_pred * lgd_pred * ead"))
    )
    yearly_totals_df = scored_df.groupBy(*folds_df.columns).agg(
        *aliased_columns(predicted_loss="sum(el_pred)")
    )
    return (
        evaluate(scored_df, contact_order(layout=layout), k, by=["test_year"])
        .join(broadcast(yearly_totals_df), "test_year")
        .withColumnsRenamed({"n_rows": "n_test", "total_loss": "realized_loss"})
        .select(
            "test_year",
            "n_train",
            "n_test",
            "lgd_pred",
            "realized_loss",
            "predicted_loss",
            *METRICS,
        )
    )


def _training_outcomes_by_year(dated_df: DataFrame) -> dict[int, OutcomeTotals]:
    """Map each eligible test year to the cumulative outcome totals of all prior years."""
    yearly_totals = (
        dated_df.groupBy("_year").agg(*aliased_columns(**OUTCOME_AGGREGATES)).collect()
    )
    train_outcomes, prior_totals = {}, OutcomeTotals()
    for year, *sums in sorted(yearly_totals):
        current_totals = OutcomeTotals(*sums)
        if (
            min(prior_totals.n_rows, current_totals.n_rows) >= MIN_SIDE_ROWS
            and min(prior_totals.class_sizes) > 0
        ):
            train_outcomes[year] = prior_totals
        prior_totals += current_totals
    return train_outcomes


def _score_with_models(
    test_df: DataFrame, models: Sequence[DefaultModel], lgd: float, layout: LoanLayout
) -> DataFrame:
    """Return scores in long format, with one row per test row and ``model`` index."""
    models_by_column = {f"_pd_{index}": model for index, model in enumerate(models)}
    scores_df = predict(test_df, models_by_column).selectExpr(
        *map(quoted, [layout.row_id, *worklist_columns(test_df, layout)]),
        f"posexplode(array({', '.join(models_by_column)})) AS (model, pd_pred)",
    )
    return materialize(with_expected_loss(scores_df, lgd))
