"""Tests for reports, using small datasets with hand-computed expected values."""

import math
from datetime import date, datetime, timezone

import pytest

from lossrank.cohort import audits
from lossrank.cohort.branch_cohort import label_branch_files
from lossrank.cohort.labels import label_cohort
from lossrank.cohort.outcomes import OutcomeTotals
from lossrank.cohort.splits import Split, temporal_split
from lossrank.evaluation import breakdowns
from lossrank.features.diagnostics import population_stability, single_column_auc
from lossrank.features.economy import with_economic_indicators
from lossrank.features.fill_reports import (
    category_report,
    median_imputation_report,
    mode_imputation_report,
)
from lossrank.features.roles import Features, role_report
from lossrank.models.lgd import SegmentLgd, lgd_by_segment
from lossrank.models.survival import survival_curves
from lossrank.outreach.portfolio import expected_loss_totals
from lossrank.outreach.worklists import build_borrower_worklist, contact_order
from lossrank.profiling.columns import profile_columns, profile_dates
from lossrank.profiling.files import inspect_files
from lossrank.profiling.report import (
    fill_rates_by_kind,
    profile_keyword_columns,
    audit_label_fields,
)
from lossrank.profiling.statuses import status_report
from lossrank.runtime import create_small_df
from lossrank.servicing.roll_rates import roll_rates
from lossrank.sources.branch_files import parse_files


def assert_rows(df, *expected):
    assert df.orderBy(*df.columns).collect() == [pytest.approx(row) for row in expected]


@pytest.fixture(scope="module")
def loans(spark):
    schema = (
        "listing_key string, listing_creation_date string, loan_status string, principal_borrowed double, "
        "loan_original_amount double, lp_net_principal_loss double"
    )
    rows = [
        ("a", "2020-01-01", "Completed", 100, 100, None),
        ("b", "2020-02-01", "Defaulted", 200, 100, 50),
        ("c", "2020-05-01", "Chargedoff", 100, 100, 300),
        ("b", "2021-01-01", "Defaulted", 200, 100, 50),
        ("d", "junk", "Defaulted", 0, None, 10),
        ("e", "2021-03-01", "Defaulted", None, 500, 70),
        ("f", "2021-04-01", "Charged off", 100, 100, 20),
    ]
    return create_small_df(spark, rows, schema)


@pytest.fixture(scope="module")
def split(loans):
    return temporal_split(label_cohort(loans))


@pytest.fixture(scope="module")
def scored(spark):
    schema = "row_id long, member_key string, risk_grade string, term_months int, pd_pred double, ead double, y_pd long"
    rows = [
        (1, "m", "A", 36, 0.1, 100, 0),
        (2, "m", "A", 60, 0.9, 100, 1),
        (3, "n", None, 36, 1.0, 95, 0),
    ]
    return create_small_df(spark, rows, schema).selectExpr(
        "*", "pd_pred * ead AS el_pred", "y_pd * ead / 2 AS y_el"
    )


def test_cohort_audits(loans, split):
    expected_counts = {
        "raw": 7,
        "resolved": 6,
        "with_exposure": 5,
        "dated": 4,
        "train": 3,
        "test": 1,
    }
    assert (
        dict(
            audits.build_cohort_funnel(loans, split).select("stage", "n_rows").collect()
        )
        == expected_counts
    )
    assert_rows(
        audits.summarize_loss_adjustments(split.cohort),
        ("above_one", 1, 100, 300, 100, 1),
        ("in_range", 2, 400, 100, 100, 0.25),
        ("zero_exposure", 1, 0, 10, 0, 0),
    )
    missing_exposure_df = audits.missing_exposure_by_year(loans)
    assert_rows(
        missing_exposure_df,
        (None, 1, 0, 0, 0, 0),
        (2020, 3, 0, 0, 0, 0),
        (2021, 2, 1, 1, 1, 70),
    )
    assert_rows(audits.summarize_duplicate_listings(split), ("both", 1, 1, 2, 50))


def test_status_report_flags_misspelled_status(loans):
    assert_rows(
        status_report(loans),
        ("Charged off", 1, 1 / 7, "excluded", True, 2),
        ("Chargedoff", 1, 1 / 7, "bad", False, 3),
        ("Completed", 1, 1 / 7, "good", False, 4),
        ("Defaulted", 4, 4 / 7, "bad", False, 1),
    )


def test_column_roles_and_leakage_detection(split):
    roles_df = role_report(split.train).filter("column_name LIKE '%principal%'")
    expected_loss_row = ("lp_net_principal_loss", "leakage", 2, False, False)
    assert_rows(
        roles_df, expected_loss_row, ("principal_borrowed", "numeric", 3, True, True)
    )
    assert_rows(
        single_column_auc(split.train),
        ("loan_original_amount", False, 3, 2, 0.5),
        ("lp_net_principal_loss", True, 2, 2, None),
        ("principal_borrowed", False, 3, 2, 0.75),
    )


def test_economic_indicators_use_latest_quarter_as_of_listing_date(spark):
    def make_timestamp(month):
        return datetime(2020, month, 1, tzinfo=timezone.utc)

    q1, q2 = date(2020, 1, 1), date(2020, 4, 1)
    releases_df = create_small_df(
        spark,
        [
            (1, "N", q1, make_timestamp(5), 5.0),
            (2, "N", q2, make_timestamp(8), 6.0),
            (3, "N", q1, make_timestamp(9), 9.0),
        ],
        "release_id long, borrower_region string, quarter_start date, published_at timestamp, rate double",
    )
    listings = [(month, "N", datetime(2020, month, 1)) for month in (4, 5, 7, 10)] + [
        (11, "S", datetime(2020, 11, 1))
    ]
    cohort_df = create_small_df(
        spark, listings, "month int, borrower_region string, listed_at timestamp_ntz"
    )
    enriched_df = with_economic_indicators(cohort_df, releases_df, ["rate"]).select(
        "month", "rate"
    )
    assert_rows(enriched_df, (4, None), (5, 5), (7, 5), (10, 6), (11, None))


def test_population_stability_measures_drift(spark):
    rows = [(False, "a", 1.0)] * 3 + [
        (False, None, 2.0),
        (True, "a", 1.0),
        (True, None, 1.0),
    ]
    cohort_df = create_small_df(spark, rows, "late boolean, kind string, x double")
    drift_df = population_stability(
        Split(cohort_df, "given", "late", "late", OutcomeTotals(4), 2),
        Features(("x",), ("kind",)),
    )
    psi_with_empty_bin = 0.25 * math.log(4 / 3) + 0.2499 * math.log(2500)
    assert_rows(drift_df, ("kind", 2, 0.25 * math.log(3)), ("x", 2, psi_with_empty_bin))


def test_survival_counts_loans_at_risk_until_censored(spark):
    rows = [("A", 30, True), ("A", 1, False), ("A", 31, True), ("A", 90, False)]
    curve_df = survival_curves(
        create_small_df(spark, rows, "grade string, days long, defaulted boolean"),
        "grade",
    )
    assert_rows(
        curve_df,
        ("A", 1, 4, 1, 1, 0.25, 0.75),
        ("A", 2, 2, 1, 0, 0.5, 0.375),
        ("A", 3, 1, 0, 1, 0, 0.375),
    )


def test_segment_lgd_requires_at_least_200_defaults(spark):
    rows = (
        [("A", 1, 0.2, False)] * 199
        + [(None, 1, 0.8, False)] * 200
        + [("A", 1, 1.0, True), ("B", 0, 0.0, True)]
    )
    cohort_df = create_small_df(
        spark, rows, "grade string, y_pd long, y_lgd double, late boolean"
    )
    manual_split = Split(
        cohort_df, "given", "late", "late", OutcomeTotals(399, 399, 199.8), 2
    )
    expected = (None, 0.8), ("A", 199.8 / 399), ("B", 199.8 / 399)
    assert_rows(
        lgd_by_segment(manual_split, ["grade"]).select("grade", "lgd_pred"), *expected
    )
    model = SegmentLgd.learn(manual_split.train, manual_split.outcomes, ["grade"])
    assert_rows(
        model.predict(cohort_df.select("grade").distinct(), "lgd_pred"), *expected
    )


def test_borrowers_are_ranked_by_total_expected_loss(scored):
    worklist_df = build_borrower_worklist(scored, contact_order(), k=1)
    assert_rows(
        worklist_df.select("row_id", "member_key", "member_el", "account_rank"),
        (1, "m", 100, 2),
        (2, "m", 100, 1),
    )


def test_breakdowns_and_totals(scored):
    assert_rows(
        breakdowns.calibration_by_band(scored),
        (1, 1, 0, 0.1, 0, 0.01, 10, 0),
        (9, 2, 1, 0.95, 0.5, 0.505, 185, 50),
    )
    segments_df = breakdowns.segment_metrics(
        scored, contact_order(), ["risk_grade"], k=1
    ).drop("dimension")
    assert_rows(
        segments_df,
        (None, 1, 0, None, None, 1, 0, 1, 0),
        ("A", 2, 1, 1, 1, 0.01, 50, 0, 0),
    )
    dated_df = scored.selectExpr(
        "*", "make_date(2020, int(row_id + 1), 9) AS listed_at", "y_el / ead AS y_lgd"
    )
    expected_vintages = (date(2020, 1, 1), 2, 200, 0.5, 0.5, 0.5, 100, 50), (
        date(2020, 4, 1),
        1,
        95,
        1,
        0,
        None,
        95,
        0,
    )
    assert_rows(breakdowns.losses_by_vintage(dated_df), *expected_vintages)
    totals_df = (
        expected_loss_totals(scored)
        .filter("level != 'segment'")
        .select("level", "risk_grade", "loss_rate")
    )
    assert_rows(
        totals_df, ("grade", None, 1), ("grade", "A", 0.5), ("total", None, 195 / 295)
    )


def test_roll_rates(spark):
    accounts = [(key, "Current", 10) for key in "abcd"]
    loan_book_df = create_small_df(
        spark,
        accounts,
        "listing_key string, loan_status string, principal_borrowed double",
    )
    updates = [
        ("a", "Defaulted", 2, 1),
        ("a", "Past Due 1-30", 1, 2),
        ("z", "Defaulted", 1, 3),
    ]
    updates_df = create_small_df(
        spark,
        updates,
        "listing_key string, loan_status string, updated_at long, update_id long",
    )
    assert_rows(
        roll_rates(loan_book_df, updates_df),
        ("Current", "Current", 3, 30, 0.75),
        ("Current", "Defaulted", 1, 10, 0.25),
    )


def test_branch_files(spark):
    # Synthetic files that include one record with too many fields and one truncated record.
    usable_csv = b'loan_status,loan_original_amount,lp_net_principal_loss\nCurrent,9\n1,2,3,4\nDefaulted,80,20\n"cut'
    files = [(1, "a.csv", usable_csv), (2, "b.csv", b"account_status\nCompleted\n")]
    parsed_files = parse_files(
        create_small_df(
            spark, files, "file_id long, file_name string, file_bytes binary"
        )
    )
    report_df = inspect_files(parsed_files).select(
        "file_id", "n_rows", "status_columns", "emptiest_column", "usable"
    )
    assert_rows(
        report_df,
        (1, 2, "loan_status", "lp_net_principal_loss", True),
        (2, 1, *["account_status"] * 2, False),
    )
    labelled_df = label_branch_files(parsed_files).select(
        "file_id", "record_no", "ead_source", "y_lgd"
    )
    assert_rows(labelled_df, (1, 2, "loan_original_amount", 0.25))


@pytest.fixture(scope="module")
def patchy(spark):
    schema = "principal_borrowed double, lp_net_principal_loss bigint, closed_date string, verified boolean"
    rows = [
        (0.0, 2**53, "2020-01-02T00:00:00+01:00", True),
        (-5.0, 2**53 + 1, "03/04/2021", True),
        (math.nan, 0, "", None),
        (None, 0, None, True),
    ]
    return create_small_df(spark, rows, schema)


def test_profile_treats_nan_as_missing_and_preserves_empty_strings_and_large_integers(
    patchy,
):
    assert_rows(
        profile_columns(patchy),
        ("closed_date", 3, "text", 1, 0.25, 3, 2),
        ("lp_net_principal_loss", 2, "numeric", 0, 0.0, 3, 4),
        ("principal_borrowed", 1, "numeric", 2, 0.5, 2, 1),
        ("verified", 4, "boolean", 1, 0.25, 1, 3),
    )
    assert_rows(
        fill_rates_by_kind(patchy),
        ("boolean", 1, 0.75, 0.75),
        ("numeric", 2, 0.75, 0.5),
        ("text", 1, 0.75, 0.75),
    )


def test_date_profile_uses_utc_and_separates_nulls_from_unparseable_values(patchy):
    earliest = datetime(2020, 1, 1, 23)
    latest = datetime(2021, 3, 4)
    assert profile_dates(patchy, ["closed_date"]).collect() == [
        ("closed_date", 1, 1, 0.5, earliest, latest)
    ]


def test_keyword_column_profile_and_label_field_audit(patchy):
    assert_rows(
        profile_keyword_columns(patchy),
        ("closed", "closed_date", "text", 3, 0.75),
        ("date", "closed_date", "text", 3, 0.75),
        ("loss", "lp_net_principal_loss", "numeric", 4, 1.0),
        ("principal", "lp_net_principal_loss", "numeric", 4, 1.0),
        ("principal", "principal_borrowed", "numeric", 2, 0.5),
    )
    assert_rows(
        audit_label_fields(patchy),
        ("loan_original_amount", False, 0, 0, 0),
        ("lp_net_principal_loss", True, 4, 2, 0),
        ("principal_borrowed", True, 2, 1, 1),
    )


@pytest.fixture(scope="module")
def split_with_gaps(spark):
    """Return a temporal split of eight training loans and two test loans, with missing values in both sets."""
    incomes = [10.0, 20.0, 40.0, 1000.0, None, math.nan, math.inf, None, 75.0, None]
    grades = ["B", "B", "A", "A", "C", None, None, None, "Z", None]
    rows = [
        (f"2020-01-{day:02}", *values)
        for day, values in enumerate(zip(incomes, grades), start=1)
    ]
    loans = create_small_df(
        spark, rows, "listing_creation_date string, income double, grade string"
    ).selectExpr(
        "*",
        "double(NULL) AS score",
        "string(NULL) AS club",
        "'Completed' AS loan_status",
        "100D AS principal_borrowed",
        "0D AS lp_net_principal_loss",
    )
    return temporal_split(label_cohort(loans))


def test_median_imputation_uses_finite_training_values(split_with_gaps):
    report_df = median_imputation_report(split_with_gaps, ["income", "score"])
    assert_rows(
        report_df,
        ("income", 30.0, False, 4, 1, 52.5),
        ("score", None, True, 8, 2, None),
    )


def test_mode_imputation_breaks_ties_alphabetically_and_unseen_category_has_no_index(
    split_with_gaps,
):
    assert_rows(
        mode_imputation_report(split_with_gaps, ["grade", "club"]),
        ("club", None, 0, 8, 2),
        ("grade", "A", 2, 3, 1),
    )
    assert_rows(
        category_report(split_with_gaps, ["grade", "club"]),
        ("grade", "A", 0, 5, 1),
        ("grade", "B", 1, 2, 0),
        ("grade", "C", 2, 1, 0),
        ("grade", "Z", None, 0, 1),
    )
