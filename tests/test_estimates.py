"""Tests that sketch, histogram and bootstrap estimates stay within their documented error bounds."""

import numpy as np
import pytest

from lossrank.cohort.queries import approx_time_cutoff
from lossrank.evaluation import queries as evaluation
from lossrank.evaluation.bootstrap import bootstrap_intervals, resampled_totals
from lossrank.evaluation.curves import yearly_curve_estimates
from lossrank.evaluation.resampling import draw_counts
from lossrank.features.queries import approx_quantiles
from lossrank.outreach.worklists import AMOUNT_AT_RISK, contact_order
from lossrank.profiling.queries import approx_cardinality
from tests import brute_force
from tests.support import assert_same_rows, to_pandas


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_cardinality_is_within_tolerance(spark, folder):
    exact = brute_force.query_to_pandas(
        folder,
        """SELECT column_name, count(cell) AS n, count(DISTINCT cell) AS n_distinct
        FROM loan_cells JOIN loan_columns USING (column_name) WHERE kind = 'text' GROUP BY column_name""",
    )
    result = to_pandas(approx_cardinality(spark, folder)).merge(exact, how="outer")
    assert (result.n_values == result.n).all()
    assert (
        (result.approx_distinct - result.n_distinct).abs()
        <= np.maximum(1, 0.05 * result.n_distinct)
    ).all()


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    train, _ = brute_force.time_split(folder)
    rows = approx_quantiles(spark, folder).collect()
    assert len(rows) == 5 * len(brute_force.NUMERIC)
    for row in rows:
        values = train[row.column_name].astype(float)
        values = values[np.isfinite(values)]
        assert row.n_values == len(values)
        if values.empty:
            assert row.estimate is None
            continue
        target_rank = len(values) * row.percent / 100
        tolerance = 0.001 * len(values) + 1
        assert row.estimate in set(values)
        assert (
            sum(values < row.estimate) + 1 - tolerance
            <= target_rank
            <= sum(values <= row.estimate) + tolerance
        )


def test_approx_time_cutoff_is_within_rank_tolerance(spark, folder):
    times = brute_force.query_to_pandas(folder, "SELECT listed_at FROM dated").listed_at
    row = approx_time_cutoff(spark, folder).first()
    assert (row.n_dated, row.n_train, row.n_test) == (
        len(times),
        sum(times < row.cutoff),
        sum(times >= row.cutoff),
    )
    tolerance = 0.001 * len(times) + 2
    assert (
        row.n_train - tolerance
        <= 0.8 * len(times)
        <= sum(times <= row.cutoff) - 1 + tolerance
    )


def test_yearly_auc_and_average_precision_are_within_tolerance(spark, folder):
    loans = brute_force.query_to_pandas(
        folder,
        "SELECT coalesce(year(listed_at), 0) AS y, * FROM cohort WHERE pd_pred >= 0",
    )
    rows = evaluation.approx_curve_metrics(spark, folder).collect()
    assert len(rows) == loans.y.nunique()
    for row in rows:
        year_loans = loans[loans.y == (row.listing_year or 0)].assign(el_pred=0, y_el=1)
        assert (row.n_rows, row.n_defaults) == (len(year_loans), year_loans.y_pd.sum())
        if year_loans.y_pd.nunique() == 1:
            assert (row.auc, row.ap) == (None, None)
            continue
        exact = brute_force.metrics(year_loans)
        assert row.auc == pytest.approx(exact["auc"], abs=0.005)
        assert row.ap == pytest.approx(exact["ap"], abs=0.01)


def test_yearly_metrics_are_exact_when_scores_share_one_bin(spark):
    single_bin_df = spark.range(100).selectExpr(
        "DATE'2020-01-01' AS listed_at",
        "0.3 + id * 1e-12 AS pd_pred",
        "id div 50 AS y_pd",
    )
    assert [tuple(row) for row in yearly_curve_estimates(single_bin_df).collect()] == [
        (2020, 100, 50, 1.0, 1.0)
    ]


def test_draw_counts_are_poisson_and_independent_across_resamples():
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 200_000)
    first = draw_counts(hashes, 0)
    second = draw_counts(hashes, 1)
    np.testing.assert_allclose(
        np.bincount(first)[:4] / len(hashes),
        np.exp(-1) / np.array([1, 1, 2, 6]),
        atol=0.004,
    )
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.01


def test_resampled_totals_match_explicit_row_replication(spark, like_a_cluster):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0.25D, id * 7 % 500 / 500) AS pd_pred",
        "bigint(id * 13 % 100 < pd_pred * 100) AS y_pd",
        "double(y_pd * id) AS y_el",
        "xxhash64(id) AS row_hash",
    )
    pdf = to_pandas(df)
    for totals in resampled_totals(df, n_resamples=5).itertuples():
        sample = pdf.loc[
            pdf.index.repeat(draw_counts(pdf.row_hash.to_numpy(), totals.resample))
        ]
        expected = (
            len(sample),
            brute_force.auc(sample.y_pd, sample.pd_pred),
            ((sample.pd_pred - sample.y_pd) ** 2).mean(),
        )
        assert (totals.n_rows, totals.auc, totals.brier) == pytest.approx(
            expected, rel=1e-12
        )
        assert totals.total_loss == sample.y_el.sum()


def test_confidence_intervals_are_close_to_reference_bootstrap(spark, folder):
    loans = brute_force.query_to_pandas(
        folder, "SELECT pd_pred, y_pd, y_el FROM held_out ORDER BY rank"
    )
    scores, labels, losses = loans.to_numpy().T

    def compute_metrics(idx):
        brier = np.mean((scores[idx] - labels[idx]) ** 2)
        return (
            brute_force.auc(labels[idx], scores[idx]),
            brier,
            losses[idx[:500]].sum() / losses[idx].sum(),
        )

    rng = np.random.default_rng(0)
    resampled_metrics = [
        compute_metrics(np.sort(rng.integers(len(loans), size=len(loans))))
        for _ in range(3000)
    ]
    expected = zip(
        compute_metrics(np.arange(len(loans))),
        *np.percentile(resampled_metrics, [2.5, 97.5], axis=0),
    )
    result = evaluation.metric_intervals(spark, folder)
    for row, (estimate, low, high) in zip(result.collect(), expected, strict=True):
        assert row.estimate == pytest.approx(estimate)
        assert (row.low, row.high) == pytest.approx(
            (low, high), abs=(high - low) / 4 + 1e-9
        )
    assert_same_rows(result, evaluation.metric_intervals(spark, folder))


@pytest.mark.parametrize("n_rows, defined", [(0, []), (5, ["brier"])])
def test_undefined_metrics_have_no_interval(spark, n_rows, defined):
    repaid = spark.range(n_rows).selectExpr(
        "id AS row_id", "id / 10 AS pd_pred", "1D AS ead", "0L AS y_pd", "0D AS y_el"
    )
    for metric, *values in bootstrap_intervals(
        repaid, contact_order(AMOUNT_AT_RISK)
    ).collect():
        assert [value is not None for value in values] == [metric in defined] * 3
