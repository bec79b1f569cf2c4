"""Tests for preprocessing, model fitting and model persistence on small synthetic datasets."""

import math
import shutil
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, when

from lossrank import LossModel, RunOptions
from lossrank.cohort.labels import label_cohort
from lossrank.cohort.outcomes import OutcomeTotals
from lossrank.cohort.splits import temporal_split
from lossrank.features.encoder import fit_encoder
from lossrank.features.roles import Features, select_features
from lossrank.models import design, fitting
from lossrank.models.boosted import TargetEncoder
from lossrank.models.fitting import fit_logistic
from lossrank.models.isotonic import fit_isotonic
from lossrank.models.lgd import with_loan_lgd
from lossrank.models.logistic import LogisticProblem
from lossrank.models.loss_model import load_lgd, train_loss_model
from lossrank.models.reasons import with_reason_codes
from lossrank.models.survival import with_default_horizons
from lossrank.operators import lookup
from lossrank.runtime import materialize, create_small_df
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_synthetic_loans,
    physical_plan,
    to_pandas,
)


@pytest.fixture(scope="module")
def split(spark):
    return temporal_split(label_cohort(make_synthetic_loans(spark)))


@pytest.fixture(scope="module")
def calibrated_model(split):
    return train_loss_model(split, RunOptions(calibrate=True))


def test_encoding_uses_training_statistics_only(spark):
    schema = (
        "x double, empty double, flag boolean, c string, blank string, single string"
    )
    numbers = [1.0, 2.0, 3.0, 10.0, math.nan, math.inf]
    categories = ["b", "a", "b", "a", "c", None]
    train_df = create_small_df(
        spark,
        [(x, None, True, c, None, "only") for x, c in zip(numbers, categories)],
        schema,
    )
    encoder = fit_encoder(train_df, select_features(train_df))
    assert (encoder.medians, list(encoder.modes), encoder.n_slots) == (
        {"x": 2.5, "flag": 1.0},
        ["c", "single"],
        6,
    )

    null_row = (None, 5.0, None, None, "z", "only")
    zero_row = (-0.0, 5.0, False, "unseen", "z", "other")
    test_df = create_small_df(spark, [null_row, zero_row], schema)
    vectors = (
        encoder.sparse_vectors(test_df)
        .orderBy("single")
        .select("slots", "slot_values")
        .collect()
    )
    assert [tuple(vector) for vector in vectors] == [
        ([0, 1, 2, 5], [2.5, 1.0, 1.0, 1.0]),
        ([], []),
    ]


@pytest.mark.parametrize(
    "limits",
    [
        [],
        [(design, "MAX_FETCHED_CELLS", 0), (lookup, "BROADCAST_BYTES", 0)],
        [(fitting, "MAX_CELLS_PER_PASS", 0)],
        [(design, "CORE_SLOTS", 15)],
    ],
    ids=[
        "small",
        "summed and joined on the cluster",
        "one problem at a time",
        "a feature outside the core",
    ],
)
def test_all_fitting_strategies_reach_same_optimum(
    split, like_a_cluster, monkeypatch, limits
):
    for limit in limits:
        monkeypatch.setattr(*limit)
    features = select_features(split.cohort)
    train_pdf = to_pandas(split.train)
    encoder = fit_encoder(split.train, features)
    vectors = brute_force.dense_vectors(
        train_pdf, train_pdf, features.numeric, features.categorical
    )
    problems = [
        LogisticProblem(encoder, 0.3),
        LogisticProblem(encoder, 0.5, label="y_lgd", weight="y_pd = 1", penalty=5.0),
    ]
    masks = [np.ones(len(train_pdf), bool), (train_pdf.y_pd == 1).to_numpy()]
    for problem, mask, model in zip(
        problems,
        masks,
        fit_logistic(split.train, problems, len(train_pdf)),
        strict=True,
    ):
        labels = train_pdf[problem.label].to_numpy()[mask]
        intercept, weights = brute_force.fit_logistic(
            vectors[mask], labels, problem.penalty
        )
        min_objective = brute_force.objective(
            vectors[mask], labels, intercept, weights, problem.penalty
        )
        assert model.objective == pytest.approx(min_objective, rel=1e-6)
        log_odds = model.intercept + vectors @ model.weights
        np.testing.assert_allclose(log_odds, intercept + vectors @ weights, atol=1e-7)


@pytest.mark.parametrize(
    "feature",
    [
        "y_pd * 1e4",
        "if(row_id = 7, 1e15, row_id % 5)",
        "1e12 + row_id % 9 + y_pd",
        "3D",
    ],
    ids=["separates the classes", "huge outlier", "huge offset", "constant"],
)
def test_ill_conditioned_features_converge(split, feature):
    train_df = split.train.selectExpr("y_pd", f"double({feature}) AS x")
    [model] = fit_logistic(
        train_df,
        [LogisticProblem(fit_encoder(train_df, Features(("x",), ())), 0.3)],
        split.n_train,
    )
    train_pdf = to_pandas(train_df)
    centred = (train_pdf[["x"]] - train_pdf.x.median()).to_numpy()
    labels = train_pdf.y_pd.to_numpy()
    min_objective = brute_force.objective(
        centred, labels, *brute_force.fit_logistic(centred, labels)
    )
    assert model.objective <= min_objective * 1.0001


def test_ill_conditioned_features_converge_with_high_cardinality_categorical(spark):
    feature_exprs = {
        "separating": "y_pd * 1e4",
        "outlier": "if(row_id = 7, 1e15, row_id % 5)",
        "offset": "1e12 + row_id % 9 + y_pd",
        "constant": "3D",
        "huge_income": "if(row_id = min(if(y_pd = 0, row_id, NULL)) OVER (), 1e13, income)",
        "sure_default": "if(row_id = min(if(y_pd = 1, row_id, NULL)) OVER (), 1e10, row_id % 4 + y_pd)",
    }
    columns = (f"double({expr}) AS {name}" for name, expr in feature_exprs.items())
    cohort_df = label_cohort(make_synthetic_loans(spark, 5300))
    train_df = materialize(
        cohort_df.selectExpr("y_pd", "risk_grade", "string(row_id) AS club", *columns)
    )
    encoder = fit_encoder(train_df, select_features(train_df))
    train_pdf = to_pandas(train_df)
    assert encoder.n_slots > 4_096

    problems = [
        LogisticProblem(encoder.without(set(feature_exprs) - {name}), 0.3)
        for name in feature_exprs
    ]
    for name, model in zip(
        feature_exprs, fit_logistic(train_df, problems, len(train_pdf)), strict=True
    ):
        centred_pdf = train_pdf.assign(
            **{name: train_pdf[name] - train_pdf[name].median()}
        )
        vectors = brute_force.dense_vectors(
            centred_pdf, centred_pdf, [name], ["risk_grade"]
        )
        min_objective = brute_force.min_objective_with_row_indicators(
            vectors, train_pdf.y_pd.to_numpy()
        )
        assert model.objective == pytest.approx(min_objective, rel=1e-6), name


@pytest.mark.parametrize("limit", ["MAX_NEWTON_STEPS", "MAX_CG_STEPS"])
def test_fit_raises_on_non_convergence(split, calibrated_model, monkeypatch, limit):
    monkeypatch.setattr(design, "CORE_SLOTS", 0)
    monkeypatch.setattr(fitting, limit, 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_logistic(
            split.train,
            [LogisticProblem(calibrated_model.default_model.encoder, 0.3)],
            split.n_train,
        )


def test_aggregation_processes_large_partition_in_small_batches(spark, monkeypatch):
    def emit_batch_sizes(_, batches):
        for index, batch in enumerate(batches):
            yield pa.record_batch(
                {
                    "fit": np.int16([0]),
                    "cell": np.int32([index]),
                    "value": [float(batch.nbytes)],
                }
            )

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    monkeypatch.setattr(design, "sum_partition", emit_batch_sizes)
    columns = tuple(f"x{index}" for index in range(10))
    df = spark.range(300_000).selectExpr(
        "id % 2 AS y_pd", *(f"double(id % 7) AS {name}" for name in columns)
    )
    with design.DesignMatrix(
        df, [LogisticProblem(fit_encoder(df, Features(columns, ())), 0.5)], n_rows=1
    ) as single_partition:
        batch_sizes = single_partition.sums(
            {0: design.AggregationRequest(np.zeros(11))}
        )[0]
    assert batch_sizes.sum() > 24 << 20
    assert batch_sizes.max() < 6 << 20


def test_target_encoder_encodes_rare_categories_without_label_leakage(spark):
    df = create_small_df(
        spark,
        [(0, "once", 1), (0, "twice", 1), (1, "twice", 0)],
        "fold int, kind string, y_pd long",
    )
    encoder = TargetEncoder.learn(df, Features((), ("kind",)), 0.2, "fold")

    def get_encoded_rates(*fold_args):
        return [
            row._vector[0]
            for row in encoder.with_vectors(df, *fold_args)
            .orderBy("kind", "fold")
            .collect()
        ]

    assert get_encoded_rates() == pytest.approx([21 / 101, 21 / 102, 21 / 102])
    assert get_encoded_rates("fold") == pytest.approx([0.2, 20 / 101, 21 / 101])


def test_outlier_does_not_mask_feature_signal(split):
    def compute_objective(train_df):
        return fit_logistic(
            train_df,
            [LogisticProblem(fit_encoder(train_df, Features(("x",), ())), 0.3)],
            1,
        )[0].objective

    baseline_df = split.train.selectExpr("y_pd", "double(row_id % 4 + y_pd) AS x")
    outlier_df = baseline_df.limit(1).selectExpr("1L", "1e10")
    assert compute_objective(baseline_df.union(outlier_df)) == pytest.approx(
        compute_objective(baseline_df)
    )


def test_isotonic_curve_pools_ties_interpolates_and_clips(spark):
    train_df = create_small_df(
        spark,
        [(1.0, 0), (2.0, 1), (2.0, 0), (3.0, 0), (4.0, 1)],
        "score double, y_pd bigint",
    )
    test_df = create_small_df(
        spark, [(0.0,), (1.5,), (2.5,), (3.5,), (4.0,), (9.0,)], "score double"
    )

    def fit_and_predict(df):
        return [
            row[0]
            for row in test_df.selectExpr(
                fit_isotonic(df, "score").at("score")
            ).collect()
        ]

    assert fit_and_predict(train_df) == pytest.approx([0, 1 / 6, 1 / 3, 2 / 3, 1, 1])
    assert fit_and_predict(train_df.where("score = 2")) == [0.5] * 6
    assert fit_and_predict(train_df.where("false")) == [None] * 6


def test_training_requires_minimum_rows_per_class(spark):
    loans_df = make_synthetic_loans(spark)
    with pytest.raises(ValueError, match="both classes"):
        train_loss_model(
            temporal_split(label_cohort(loans_df.where("loan_status = 'Completed'")))
        )
    two_defaults_df = loans_df.where("loan_status = 'Completed'").union(
        loans_df.where("loan_status = 'Defaulted'").limit(2)
    )
    with pytest.raises(ValueError, match="3 training rows of each class"):
        train_loss_model(
            temporal_split(label_cohort(two_defaults_df)), RunOptions(calibrate=True)
        )


def test_reloaded_model_scores_unlabelled_loans_identically(
    spark, calibrated_model, tmp_path
):
    loans_df = make_synthetic_loans(spark).drop("loan_status", "lp_net_principal_loss")
    calibrated_model.save(str(tmp_path))
    loaded_model = LossModel.load(spark, str(tmp_path))
    assert_same_rows(
        loaded_model.score(loans_df), calibrated_model.score(loans_df), tolerance=0
    )
    assert load_lgd(spark, str(tmp_path)) == calibrated_model.lgd
    with pytest.raises(ValueError, match="risk_grade"):
        loaded_model.score(loans_df.drop("risk_grade"))
    with pytest.raises(ValueError, match="principal_borrowed"):
        loaded_model.score(
            loans_df.withColumnRenamed("principal_borrowed", "loan_original_amount")
        )


def test_load_ignores_uncommitted_model_version(spark, calibrated_model, tmp_path):
    calibrated_model.save(str(tmp_path / "models"))
    replace(calibrated_model, lgd=0.01).save(str(tmp_path / "other"))
    ignore_success_marker = shutil.ignore_patterns("_SUCCESS")
    shutil.copytree(
        tmp_path / "other" / "version=1",
        tmp_path / "models" / "version=2",
        ignore=ignore_success_marker,
    )
    assert LossModel.load(spark, str(tmp_path / "models")).lgd == calibrated_model.lgd
    replace(calibrated_model, lgd=0.02).save(str(tmp_path / "models"))
    assert LossModel.load(spark, str(tmp_path / "models")).lgd == 0.02


def test_scoring_plan_has_no_shuffle_or_python_udf(
    split, calibrated_model, like_a_cluster
):
    plan = physical_plan(calibrated_model.score(split.test))
    assert not any(
        node in plan for node in ("Exchange hashpartitioning", "Python", "Arrow")
    )


def test_reason_codes_match_log_odds_change_when_feature_is_imputed(split):
    model = train_loss_model(split)
    features = model.default_model.encoder.columns

    def predict_log_odds(loans_df):
        return (
            to_pandas(model.score(loans_df))
            .set_index("row_id")
            .eval("log(pd_pred / (1 - pd_pred))")
        )

    nulled_dfs = {
        name: split.test.withColumn(name, when(lit(False), split.test[name]))
        for name in features
    }
    original_log_odds = predict_log_odds(split.test)
    contributions = pd.DataFrame(
        {
            name: original_log_odds - predict_log_odds(df)
            for name, df in nulled_dfs.items()
        }
    )
    reasons_pdf = to_pandas(
        with_reason_codes(split.test, model.default_model, n_reasons=2)
    ).sort_values("reason_no")
    assert set(reasons_pdf.row_id) == set(contributions.index)
    for row_id, loan_reasons in reasons_pdf.groupby("row_id"):
        expected = (
            contributions.loc[row_id]
            .nlargest(2)
            .loc[lambda contribution: contribution > 1e-12]
        )
        assert list(loan_reasons.feature.dropna()) == list(expected.index)
        assert list(loan_reasons.log_odds_added.dropna()) == pytest.approx(
            list(expected)
        )


def test_loan_level_lgd_uses_fallback_without_defaults(split):
    scored_df = with_loan_lgd(
        split.train.where("y_pd = 0"), OutcomeTotals(n_rows=5), split.test
    )
    assert scored_df.select("portfolio_lgd", "lgd_pred").distinct().collect() == [
        (0.45, 0.45)
    ]


def test_hazards_weight_censored_loans_by_time_at_risk(spark):
    lifetimes = (
        [(100, True)] * 10
        + [(73, False)] * 50
        + [(400, True)] * 20
        + [(730, False)] * 60
    )
    train_df = create_small_df(
        spark, lifetimes, "days bigint, defaulted boolean"
    ).selectExpr("*", "1D AS x")
    probs = (
        with_default_horizons(train_df, train_df, Features(("x",), ()))
        .select("pd_365", "pd_730", "pd_1095")
        .first()
    )
    assert tuple(probs) == pytest.approx((0.1, 1 - 0.9 * 0.75, 1 - 0.9 * 0.75))
