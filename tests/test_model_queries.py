"""Tests for models against dense single-node reference fits, or holdout accuracy where no exact reference exists."""

import numpy as np
import pandas as pd
import pytest

from lossrank.definitions import sql_definition
from lossrank.features.queries import economy_at_listing
from lossrank.functions.text import column_map
from lossrank.models import queries
from lossrank.sources.tables import loan_book
from tests import brute_force
from tests.support import run_sql, to_pandas


@pytest.fixture(scope="module")
def sides(data_dir):
    return brute_force.time_split(data_dir)


def assert_scores_match(result, expected, tolerance=1e-4):
    result = to_pandas(result).set_index("row_id")
    assert sorted(result.index) == sorted(expected.row_id)
    result = result.loc[expected.row_id]
    assert (
        np.abs(result.pd_pred.to_numpy() - expected.pd_pred.to_numpy()).mean()
        < tolerance
    )
    assert result.pd_pred.between(0, 1).all()
    for name in ("y_pd", "ead", "lgd_pred"):
        np.testing.assert_allclose(result[name], expected[name])
    np.testing.assert_allclose(
        result.el_pred, result.pd_pred * result.lgd_pred * result.ead
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_fitted_weights_minimize_objective(spark, request, folder):
    folder = request.getfixturevalue(folder)
    train, _ = brute_force.time_split(folder)
    vectors = brute_force.dense_vectors(train, train)
    labels = train.y_pd.to_numpy()
    weights = to_pandas(queries.pd_model_fit(spark, folder)).sort_values("slot")

    assert list(weights.slot) == list(range(-1, vectors.shape[1]))
    grade_weights = weights[weights.column_name == "risk_grade"]
    assert list(grade_weights.category) == sorted(set(train.risk_grade.dropna()))
    fitted_objective = brute_force.objective(
        vectors, labels, weights.weight.iloc[0], weights.weight.to_numpy()[1:]
    )
    assert list(weights.objective) == pytest.approx(
        [fitted_objective] * len(weights), rel=1e-10
    )
    min_objective = brute_force.objective(
        vectors, labels, *brute_force.fit_logistic(vectors, labels)
    )
    assert fitted_objective == pytest.approx(min_objective, rel=1e-8)


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
@pytest.mark.parametrize(
    "query, calibrate",
    [(queries.pd_scores, False), (queries.pd_scores_calibrated, True)],
)
def test_holdout_scores_match_reference(spark, request, folder, query, calibrate):
    folder = request.getfixturevalue(folder)
    assert_scores_match(
        query(spark, folder),
        brute_force.score_loans(*brute_force.time_split(folder), calibrate=calibrate),
    )


def test_scores_with_macroeconomic_features_match_reference(spark, data_dir, sides):
    indicators = ["unemployment_rate", "house_price_change"]
    macro_features = pd.DataFrame(
        run_sql(data_dir, sql_definition(economy_at_listing))
    )[["row_id", *indicators]]
    train, test = (subset.merge(macro_features, on="row_id") for subset in sides)
    expected = brute_force.score_loans(
        train, test, numeric=brute_force.NUMERIC + indicators
    )
    assert_scores_match(queries.pd_with_economy(spark, data_dir), expected)


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_isotonic_calibration_of_existing_score_matches_reference(
    spark, request, like_a_cluster, folder
):
    folder = request.getfixturevalue(folder)
    train, test = (
        subset.dropna(subset="pd_pred") for subset in brute_force.time_split(folder)
    )
    result = to_pandas(queries.isotonic_calibration(spark, folder)).sort_values("score")
    assert sorted(result.row_id) == sorted(test.row_id)
    assert result.pd_calibrated.is_monotonic_increasing
    expected = brute_force.predict_isotonic(train.pd_pred, train.y_pd, result.score)
    np.testing.assert_allclose(result.pd_calibrated, expected, atol=1e-12)


def test_boosted_trees_perform_comparably_to_logistic_baseline(spark, data_dir, sides):
    train, test = sides
    result = to_pandas(queries.pd_boosted(spark, data_dir))
    assert sorted(result.row_id) == sorted(test.row_id)
    assert result.pd_pred.between(0, 1).all()
    baseline_auc = brute_force.auc(
        test.y_pd, brute_force.predict_default_probabilities(train, test)
    )
    assert brute_force.auc(result.y_pd, result.pd_pred) > baseline_auc - 0.02
    assert np.mean((result.pd_pred - result.y_pd) ** 2) < np.mean(
        (train.y_pd.mean() - result.y_pd) ** 2
    )


def test_loan_level_lgd_has_lower_mse_than_portfolio_lgd(spark, data_dir, sides):
    result = to_pandas(queries.lgd_model(spark, data_dir))
    assert sorted(result.row_id) == sorted(sides[1].row_id)
    assert result.lgd_pred.between(0, 1).all()
    defaults = result[result.y_pd == 1]
    assert np.mean((defaults.lgd_pred - defaults.y_lgd) ** 2) < np.mean(
        (defaults.portfolio_lgd - defaults.y_lgd) ** 2
    )


def test_default_timing_model_is_monotonic_calibrated_and_discriminative(
    spark, data_dir
):
    loans = to_pandas(queries.default_timing_model(spark, data_dir))
    assert loans.eval("0 <= pd_365 <= pd_730 <= pd_1095 <= 1").all()
    hazards = [
        (loans.defaulted & (loans.days == day)).sum() / (loans.days >= day).sum()
        for day in range(1, 366)
    ]
    assert loans.pd_365.mean() == pytest.approx(
        1 - np.prod(1 - np.array(hazards)), abs=0.05
    )
    uncensored = loans[loans.defaulted | (loans.days > 365)]
    assert (
        brute_force.auc(
            uncensored.defaulted & (uncensored.days <= 365), uncensored.pd_365
        )
        >= 0.6
    )


@pytest.mark.parametrize(
    "query, prediction",
    [
        (queries.pd_boosted, "pd_pred"),
        (queries.lgd_model, "lgd_pred"),
        (queries.default_timing_model, "pd_1095"),
    ],
)
def test_predictions_ignore_non_feature_columns_on_edge_case_data(
    spark, awkward_dir, tmp_path, query, prediction
):
    loans = loan_book(spark, awkward_dir)
    modified_copies = loans.withColumns(
        column_map(row_id="-row_id", estimated_loss="0.5D", amount_delinquent="1D")
    )
    loans.union(modified_copies).write.parquet(str(tmp_path / "loan_book.parquet"))
    result = to_pandas(query(spark, str(tmp_path)))
    assert result[prediction].between(0, 1).all()
    pairs = result.groupby(result.row_id.abs())[prediction]
    assert set(zip(pairs.size(), pairs.nunique())) == {(2, 1)}
