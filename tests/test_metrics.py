"""Tests for evaluation metrics against hand-computed values for six accounts, including undefined cases."""

import pytest

from lossrank.evaluation.capture import (
    METRICS,
    capacity_needed,
    capture_curve,
    compare_rankings,
    evaluate,
    metrics_at_capacities,
)
from lossrank.evaluation.curves import full_curves
from lossrank.models.loss_model import with_expected_loss
from lossrank.outreach.worklists import contact_order
from lossrank.runtime import create_small_df

ACCOUNTS = [
    ("a", 0.9, 1000.0, 1, 600.0),
    ("b", 0.8, 2000.0, 0, 0.0),
    ("c", 0.8, 500.0, 1, 400.0),
    ("d", 0.4, 1500.0, 0, 0.0),
    ("e", 0.3, 4000.0, 1, 1000.0),
    ("f", 0.1, 1000.0, 0, 0.0),
]


@pytest.fixture
def scored(spark):
    schema = "row_id string, pd_pred double, ead double, y_pd bigint, y_el double"
    return with_expected_loss(create_small_df(spark, ACCOUNTS, schema), 0.5)


def compute_metrics(scored, k):
    return tuple(evaluate(scored, contact_order(), k).select(*METRICS).first())


@pytest.mark.parametrize(
    "k, at_k",
    [
        (0, (0, 0, None)),
        (2, (1000, 0.5, 1.5)),
        (3, (1600, 0.8, 1.6)),
        (500, (2000, 1, 1)),
    ],
)
def test_metrics_match_hand_computed_values(scored, k, at_k):
    assert compute_metrics(scored, k) == pytest.approx((13 / 18, 34 / 45, 0.225, *at_k))


def test_undefined_metrics_are_null_for_single_class_input(scored):
    repaid = scored.filter("y_pd = 0")
    assert compute_metrics(repaid, 2) == pytest.approx(
        (None, None, 0.27, 0, None, None)
    )
    assert compute_metrics(scored.filter("y_pd = 1"), 2)[:2] == (None, None)
    assert {row.recall for row in full_curves(repaid).collect()} == {None}
    assert {
        tuple(row)[1:] for row in capacity_needed(repaid, contact_order()).collect()
    } == {(None, None, None)}


def test_capacity_needed_treats_capture_target_as_inclusive(scored):
    assert [row.k for row in capacity_needed(scored, contact_order()).collect()] == [
        2,
        2,
        3,
        5,
    ]


def test_reports_preserve_shape_on_empty_input(scored):
    empty_df = scored.filter("ead < 0")
    order = contact_order()
    assert compute_metrics(empty_df, 2) == (None, None, None, 0, None, None)
    reports = {
        3: metrics_at_capacities(empty_df, order),
        6: compare_rankings(empty_df, {"expected_loss": order}),
        100: capture_curve(empty_df, order),
    }
    for n_rows, report in reports.items():
        assert (
            report.select("k", "loss_at_k", "capture_at_k", "lift_at_k").collect()
            == [(0, 0, None, None)] * n_rows
        )
