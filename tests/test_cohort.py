"""Tests for cohort labels and train/test splits on small tables with hand-computed expected values."""

import math

import pytest

from lossrank.cohort.folds import assign_folds, training_rows_with_folds
from lossrank.cohort.labels import label_cohort
from lossrank.cohort.outcomes import aggregate_outcomes
from lossrank.cohort.queries import split_stratified
from lossrank.cohort.split_reports import compare_cutoffs, plan_splits, estimate_cutoff
from lossrank.cohort.splits import (
    allocate_test_counts,
    split_with_fallback,
    stratified_split,
    temporal_split,
)
from lossrank.runtime import create_small_df
from tests.support import assert_same_rows, to_pandas

# Input: (status, raw preferred exposure, original amount, loss). Expected: (y_pd, y_lgd, y_el), or None if dropped.
LABEL_CASES = [
    (("Completed", "1000", 1000.0, 0.0), (0, 0, 0)),
    (("Completed", "1000", 1000.0, 200.0), (0, 0, 0)),
    (("Chargedoff", "1000", 2000.0, 400.0), (1, 0.4, 400)),
    (("Defaulted", "1000", 3000.0, 1500.0), (1, 1, 1000)),
    (("Chargedoff", "1000", 1000.0, -50.0), (1, 0, 0)),
    (("Defaulted", "0", 1000.0, 300.0), (1, 0, 0)),
    (("Chargedoff", "1000", 1000.0, math.nan), (1, 0, 0)),
    (("Chargedoff", None, 5000.0, 2500.0), None),
    (("Defaulted", "abc", 1000.0, 100.0), None),
    (("Current", "1000", 1000.0, 0.0), None),
    (("chargedoff", "1000", 1000.0, 500.0), None),
    ((None, "1000", 1000.0, 0.0), None),
]


@pytest.fixture
def loans(spark):
    schema = "loan_status string, principal_borrowed string, loan_original_amount double, lp_net_principal_loss double"
    return create_small_df(spark, [loan for loan, _ in LABEL_CASES], schema)


def make_cohort(spark, n_rows, day="id", y_pd="id % 4 = 0"):
    """Build a labelled cohort from SQL expressions over ``id``.

    ``day`` gives the listing date in epoch days. Every fourth loan is defaulted unless ``y_pd`` is overridden.
    """
    loans = spark.range(n_rows).selectExpr(
        "id AS row_id",
        f"if({y_pd}, 'Defaulted', 'Completed') AS loan_status",
        "100D AS principal_borrowed",
        "double(id % 97) AS lp_net_principal_loss",
        "'north' AS region",
        *([f"date_from_unix_date(int({day})) AS listing_creation_date"] if day else []),
    )
    return label_cohort(loans)


def test_label_cohort_derives_expected_labels(loans):
    labels = label_cohort(loans).select("y_pd", "y_lgd", "y_el").collect()
    assert [tuple(row) for row in labels] == [
        expected for _, expected in LABEL_CASES if expected
    ]


def test_lgd_is_mean_over_defaults_or_fallback_without_defaults(loans):
    assert aggregate_outcomes(label_cohort(loans)).lgd == pytest.approx(0.28)
    assert (
        aggregate_outcomes(label_cohort(loans.where("loan_status = 'Completed'"))).lgd
        == 0.45
    )


def test_exposure_falls_back_to_original_amount_when_preferred_column_is_missing(loans):
    outcomes = aggregate_outcomes(label_cohort(loans.drop("principal_borrowed")))
    assert (outcomes.n_rows, outcomes.lgd) == (9, pytest.approx(1.6 / 7))


@pytest.mark.parametrize(
    "absent",
    [
        ["loan_status"],
        ["lp_net_principal_loss"],
        ["principal_borrowed", "loan_original_amount"],
    ],
)
def test_missing_required_columns_raise(loans, absent):
    with pytest.raises(ValueError, match=" or ".join(absent)):
        label_cohort(loans.drop(*absent))


@pytest.mark.parametrize(
    "n_rows, day, share, expected",
    [
        (1000, "id", 0.2, ("temporal", 800, 200)),
        (1050, "if(id < 1000, id, NULL)", 0.2, ("temporal", 800, 200)),
        (1000, "if(id BETWEEN 750 AND 849, 750, id)", 0.2, ("temporal", 750, 250)),
        (700, "id", 0.3, ("temporal", 489, 211)),
        (496, "id", 0.2, ("temporal", 396, 100)),
        (495, "id", 0.2, ("stratified", 396, 99)),
        (1000, "if(id < 199, id, NULL)", 0.2, ("stratified", 800, 200)),
        (1000, "1", 0.2, ("stratified", 800, 200)),
        (1000, None, 0.2, ("stratified", 800, 200)),
    ],
)
def test_split_with_fallback_matches_split_plan(spark, n_rows, day, share, expected):
    cohort = make_cohort(spark, n_rows, day)
    split = split_with_fallback(cohort, share)
    totals = aggregate_outcomes(split.train)
    assert (
        (split.method, split.n_train, split.n_test)
        == (split.method, totals.n_rows, split.test.count())
        == expected
    )
    assert (split.outcomes.n_defaults, split.outcomes.lgd) == (
        totals.n_defaults,
        pytest.approx(totals.lgd),
    )
    plans = (
        plan_splits(cohort, "region", "region", share)
        .select("method", "n_train", "n_test", "cutoff")
        .collect()
    )
    assert [tuple(plan) for plan in plans] == [(*expected, split.cutoff)] * 2


@pytest.mark.parametrize("n_rows", [0, 1])
def test_temporal_split_is_empty_with_fewer_than_two_dated_rows(spark, n_rows):
    cohort = make_cohort(spark, n_rows)
    assert (
        temporal_split(cohort).rows.collect() == compare_cutoffs(cohort).collect() == []
    )
    estimate = estimate_cutoff(cohort).first()
    assert (estimate.n_dated, estimate.n_train, estimate.n_test) == (n_rows, 0, n_rows)


@pytest.mark.parametrize(
    "sizes, quotas",
    [
        ((750, 250), (150, 50)),
        ((2, 2), (0, 1)),
        ((12, 3), (2, 1)),
        ((13, 2), (3, 0)),
        ((5, 0), (1, 0)),
    ],
)
def test_allocation_uses_largest_remainder_and_prefers_defaults_on_ties(sizes, quotas):
    assert allocate_test_counts(sizes, 0.2) == quotas


def test_stratified_split_rejects_single_row_class(spark):
    cohort = make_cohort(spark, 30, y_pd="id = 3")
    with pytest.raises(ValueError, match="single row"):
        stratified_split(cohort)
    assert (
        plan_splits(cohort, "region", "region").select("method", "n_train").collect()
        == [("refused", None)] * 2
    )


def test_plan_splits_returns_overall_row_for_empty_cohort(spark):
    plans = plan_splits(make_cohort(spark, 0), "region", "region")
    assert plans.collect() == [("all", None, 0, 0, "stratified", None, 0, 0)]


def test_stratified_split_depends_on_seed_not_partitioning(spark):
    cohort = make_cohort(spark, 1000)

    def get_test_ids(df, seed):
        return {row.row_id for row in stratified_split(df, seed=seed).test.collect()}

    assert (
        get_test_ids(cohort, 42)
        == get_test_ids(cohort.repartition(5), 42)
        != get_test_ids(cohort, 43)
    )


def test_stratified_split_of_loan_book_has_exact_counts_and_no_row_order_bias(
    spark, data_dir
):
    rows = to_pandas(split_stratified(spark, data_dir))
    test = rows[rows.side == "test"]
    assert len(test) == math.ceil(len(rows) / 5)
    assert (
        test.groupby("y_pd").size().to_dict()
        == rows.groupby("y_pd").class_quota.max().to_dict()
    )
    assert test.y_pd.mean() == pytest.approx(rows.y_pd.mean(), abs=1 / len(test))
    assert abs(rows.row_id.corr(rows.side == "test")) < 0.04


@pytest.mark.parametrize("make_split", [temporal_split, stratified_split])
def test_threshold_based_folds_match_rank_based_folds(
    spark, like_a_cluster, make_split
):
    split = make_split(make_cohort(spark, 1003, day="id * 7 % 10"))
    threshold_folds = training_rows_with_folds(split).selectExpr(
        "row_id", "calibration_fold AS fold"
    )
    assert_same_rows(threshold_folds, assign_folds(split).select("row_id", "fold"))
