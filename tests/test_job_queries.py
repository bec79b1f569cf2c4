"""End-to-end job tests on the sample tables, checked against a dense single-node reference implementation."""

import csv
import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from lossrank.definitions import sql_definition
from lossrank.plans import queries
from lossrank.sources.queries import csv_column_types
from tests import brute_force
from tests.brute_force import CATEGORICAL, NUMERIC, SNAPSHOT
from tests.support import assert_worklist_matches, run_sql, to_pandas


@pytest.fixture(scope="module")
def sides(data_dir):
    return brute_force.time_split(data_dir)


def get_single_file(output_dir):
    [path] = Path(output_dir).glob("version=*/part-*")
    return path


def assert_metrics_match(actual, expected):
    for name in set(actual) & set(expected):
        assert actual[name] == pytest.approx(expected[name], rel=1e-3), name


@pytest.mark.parametrize(
    "query, model",
    [
        (queries.rank_accounts, {}),
        (queries.rank_accounts_calibrated, {"calibrate": True}),
        (queries.rank_accounts_snapshot, {"numeric": NUMERIC + SNAPSHOT}),
    ],
)
def test_ranking_job_outputs_match_reference(
    spark, data_dir, sides, tmp_path, query, model
):
    expected = brute_force.score_loans(*sides, **model)
    worklist = to_pandas(query(spark, data_dir, str(tmp_path))).sort_values("rank")
    assert_worklist_matches(worklist, expected)

    with get_single_file(tmp_path / "top_500_ranked_accounts").open() as file:
        exported = list(csv.DictReader(file))
    assert list(exported[0]) == list(worklist.columns[2:])
    assert [float(record["el_pred"]) for record in exported] == list(worklist.el_pred)

    report = json.loads(get_single_file(tmp_path / "run_report").read_text())
    cohort = brute_force.query_to_pandas(data_dir, "SELECT loan_status FROM cohort")
    assert report["status_counts"] == cohort.loan_status.value_counts().to_dict()
    assert (report["n_cohort"], report["n_train"], report["n_test"]) == (
        len(cohort),
        *map(len, sides),
    )
    assert (report["split_method"], report["exposure_column"]) == (
        "temporal",
        "principal_borrowed",
    )
    assert report["metrics"] == pytest.approx(brute_force.metrics(expected), rel=1e-3)


def test_ranking_from_csv_treats_dirty_numeric_columns_as_categorical(spark, data_dir):
    column_types = run_sql(data_dir, sql_definition(csv_column_types))
    templates = {
        "text": "fields[{}]",
        "numeric": "numbers[{}]",
        "boolean": "lower(fields[{}]) = 'true'",
    }
    projection = ", ".join(
        f"{templates[row['kind']].format(row['position'])} AS {row['column_name']}"
        for row in column_types
    )
    loans = brute_force.query_to_pandas(
        data_dir,
        f"""SELECT line_id AS row_id, {projection}, numbers[9] AS ead, numbers[39] AS loss, parsed AS listed_at
        FROM export_records JOIN times ON written = fields[6] AND parsed IS NOT NULL ORDER BY parsed""",
    )
    cohort = brute_force.build_labelled_cohort(loans)
    is_test = cohort.listed_at >= cohort.listed_at.iloc[int(len(cohort) * 0.8)]
    text_cols = {row["column_name"] for row in column_types if row["kind"] == "text"}
    assert "principal_borrowed" in text_cols
    train = cohort[~is_test]
    test = cohort[is_test]
    features = set(NUMERIC + CATEGORICAL)
    expected = brute_force.score_loans(
        train, test, numeric=features - text_cols, categorical=features & text_cols
    )

    worklist = to_pandas(queries.rank_accounts_from_csv(spark, data_dir)).rename(
        columns={"line_id": "row_id"}
    )
    assert_worklist_matches(worklist, expected)
    assert set(zip(worklist.split_method, worklist.n_train, worklist.n_test)) == {
        ("temporal", len(train), len(test))
    }


def test_variants_match_separate_runs(spark, data_dir, sides, tmp_path):
    rows = to_pandas(
        queries.compare_model_variants(spark, data_dir, str(tmp_path))
    ).to_dict("records")
    assert len({(row["snapshot"], row["calibrated"]) for row in rows}) == len(rows) == 4
    for row in rows:
        expected = brute_force.score_loans(
            *sides,
            numeric=NUMERIC + SNAPSHOT * row["snapshot"],
            calibrate=row["calibrated"],
        )
        totals = {
            "n_train": len(sides[0]),
            "n_test": len(expected),
            "total_loss": expected.y_el.sum(),
        }
        assert_metrics_match(row, brute_force.metrics(expected) | totals)
    assert len(list(tmp_path.glob("variants/*/model/version=1/parameters"))) == 4
    assert len(list(tmp_path.glob("variants/*/top_500_ranked_accounts"))) == 4


def test_ablation_matches_separate_fits(spark, data_dir, sides):
    rows = to_pandas(queries.feature_ablation(spark, data_dir)).to_dict("records")
    assert sorted(row["dropped_group"] for row in rows) == [
        "borrower",
        "credit",
        "loan",
        "none",
    ]
    for row in rows:
        dropped_cols = set(queries.SIGNAL_GROUPS.get(row["dropped_group"], ()))
        features = {
            "numeric": set(NUMERIC) - dropped_cols,
            "categorical": set(CATEGORICAL) - dropped_cols,
        }
        assert (row["n_test"], row["n_slots"]) == brute_force.dense_vectors(
            *sides, **features
        ).shape
        assert_metrics_match(
            row, brute_force.metrics(brute_force.score_loans(*sides, **features))
        )


def test_backtest_matches_separate_fit_per_year(spark, data_dir, sides):
    dated_loans = pd.concat(sides)
    years = dated_loans.listed_at.dt.year
    rows = to_pandas(queries.rolling_backtest(spark, data_dir)).to_dict("records")
    eligible_years = [
        year
        for year in sorted(set(years))
        if min(sum(years < year), sum(years == year)) >= 100
    ]
    assert sorted(row["test_year"] for row in rows) == eligible_years
    for row in rows:
        train = dated_loans[years < row["test_year"]]
        test = brute_force.score_loans(train, dated_loans[years == row["test_year"]])
        assert (row["n_train"], row["n_test"]) == (len(train), len(test))
        assert row["lgd_pred"] == pytest.approx(test.lgd_pred.mean())
        losses = {
            "realized_loss": test.y_el.sum(),
            "predicted_loss": test.el_pred.sum(),
        }
        assert_metrics_match(row, brute_force.metrics(test) | losses)


def test_backtest_is_empty_when_no_year_has_enough_rows(spark, tiny_dir):
    assert queries.rolling_backtest(spark, tiny_dir).collect() == []


def test_saved_model_scores_every_open_loan(spark, data_dir, sides):
    open_loans = brute_force.query_to_pandas(
        data_dir, "SELECT * FROM loans WHERE is_open ORDER BY row_id"
    )
    expected = brute_force.score_loans(sides[0], open_loans)
    result = to_pandas(queries.score_with_saved_model(spark, data_dir)).sort_values(
        "row_id"
    )
    assert list(result.row_id) == list(expected.row_id)
    np.testing.assert_allclose(result.pd_pred, expected.pd_pred, atol=1e-3)
    np.testing.assert_allclose(
        result.el_pred, result.pd_pred * expected.lgd_pred[0] * expected.ead.to_numpy()
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_daily_refresh_ranks_open_loans_after_upsert(spark, request, folder):
    folder = request.getfixturevalue(folder)
    loans = brute_force.query_to_pandas(
        folder,
        """SELECT *, principal_borrowed AS ead, lp_net_principal_loss AS loss FROM (
            SELECT * FROM loan_book ANTI JOIN latest_updates USING (listing_key)
            UNION ALL BY NAME
            SELECT row_id, latest_updates.* FROM latest_updates LEFT JOIN loan_book USING (listing_key)
        ) WHERE isfinite(principal_borrowed) AND loan_status IS NOT NULL""",
    )
    train = brute_force.build_labelled_cohort(loans)
    open_loans = loans[loans.loan_status.str.fullmatch("Current|Past Due.*")]
    worklist = to_pandas(queries.refresh_and_rank_open(spark, folder))
    assert_worklist_matches(worklist, brute_force.score_loans(train, open_loans))
    assert set(zip(worklist.n_train, worklist.n_open)) == {
        (len(train), len(open_loans))
    }


def test_ranking_and_reasons_on_skewed_and_edge_case_data(
    spark, awkward_dir, like_a_cluster
):
    train, test = brute_force.time_split(awkward_dir)
    assert_worklist_matches(
        to_pandas(queries.rank_accounts(spark, awkward_dir)),
        brute_force.score_loans(train, test),
    )

    open_loans = brute_force.query_to_pandas(
        awkward_dir, "SELECT * FROM loans WHERE is_open AND ead IS NOT NULL"
    )
    reasons = to_pandas(queries.worklist_reasons(spark, awkward_dir)).sort_values(
        ["rank", "reason_no"]
    )
    assert list(reasons.row_id.unique()) == list(
        brute_force.top_k_by_expected_loss(
            brute_force.score_loans(train, open_loans)
        ).row_id
    )
    assert set(reasons.feature.dropna()) <= {*NUMERIC, *CATEGORICAL}
