"""Tests comparing the early warning and campaign queries with single-node reference implementations."""

import re
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from lossrank.definitions import sql_definition
from lossrank.outreach.campaign import replay_campaign
from lossrank.outreach.queries import daily_worklists
from lossrank.plans import queries
from lossrank.sources.tables import loan_book, loan_updates
from tests import brute_force
from tests.brute_force import NUMERIC, SNAPSHOT
from tests.support import assert_same_rows, run_sql, to_pandas


@pytest.mark.parametrize("folder", ["data_dir", "tiny_dir"])
def test_early_warning_trains_on_point_in_time_snapshots(spark, request, folder):
    folder = request.getfixturevalue(folder)

    def get_snapshot(as_of_date):
        query = f"""
            WITH known AS (
                SELECT * EXCLUDE (updated_at, sent_at) FROM loan_updates
                WHERE listing_key IS NOT NULL AND updated_at IS NOT NULL AND make_timestamp(epoch_us(sent_at)) < '{as_of_date}'
                QUALIFY row_number() OVER (PARTITION BY listing_key ORDER BY updated_at DESC, update_id DESC) = 1
            )
            SELECT *, coalesce(row_id::TEXT, 'new ' || listing_key) AS account FROM (
                SELECT * FROM loan_book ANTI JOIN known USING (listing_key)
                UNION ALL BY NAME SELECT row_id, known.* FROM known LEFT JOIN loan_book USING (listing_key))"""
        return (
            brute_force.query_to_pandas(folder, query).set_index("account").sort_index()
        )

    snapshots = list(map(get_snapshot, queries.FEED_MONTHS))
    labelled_snapshots = []
    for pdf, next_pdf in zip(snapshots, snapshots[1:]):
        active_pdf = pdf[
            pdf.loan_status.str.fullmatch("Current|Past Due.*", na=False)
            & np.isfinite(pdf.principal_borrowed)
        ]
        labelled_snapshots.append(
            active_pdf.assign(
                y_pd=next_pdf.loan_status.isin(["Chargedoff", "Defaulted"]).astype(int)
            )
        )
    train_pdf = pd.concat(
        pdf.drop(columns="update_id") for pdf in labelled_snapshots[:2]
    )
    current_pdf = labelled_snapshots[2]
    expected = (
        brute_force.predict_default_probabilities(
            train_pdf, current_pdf, NUMERIC + SNAPSHOT
        )
        if train_pdf.y_pd.any()
        else 0
    )

    result = queries.early_warning_ranking(spark, folder)
    result = to_pandas(
        result.selectExpr(
            "*", "coalesce(string(row_id), 'new ' || listing_key) AS account"
        )
    )
    sorted_pdf = result.sort_values(
        ["el_pred", "row_id", "listing_key"], ascending=[False, True, True]
    )
    assert list(sorted_pdf["rank"]) == list(range(1, len(current_pdf) + 1))
    result = result.set_index("account").loc[current_pdf.index]
    assert (list(result.y_pd), set(result.n_train)) == (
        list(current_pdf.y_pd),
        {len(train_pdf)},
    )
    np.testing.assert_allclose(result.pd_pred, expected, atol=1e-6)


@pytest.mark.parametrize("capacity, days_between", [(3, 7), (500, 30)])
def test_campaign_matches_brute_force_daily_simulation(
    spark, awkward_dir, tmp_path, capacity, days_between
):
    candidates_pdf = pd.DataFrame(
        run_sql(
            awkward_dir,
            sql_definition(daily_worklists).replace("QUALIFY rank <= 500", ""),
        )
    )
    latest_sql = """SELECT listing_key, loan_status, principal_borrowed AS ead, lp_net_principal_loss AS loss
        FROM latest_updates"""
    losses = (
        brute_force.build_labelled_cohort(
            brute_force.query_to_pandas(awkward_dir, latest_sql)
        )
        .set_index("listing_key")
        .y_el
    )
    expected, contact_history = [], {}
    for work_date, daily_pdf in (
        candidates_pdf.dropna(subset="listing_key")
        .sort_values("rank")
        .groupby("work_date")
    ):
        cooldown_keys = [
            key
            for key, dates in contact_history.items()
            if work_date - dates[-1] < timedelta(days_between)
        ]
        eligible_pdf = (
            daily_pdf[~daily_pdf.listing_key.isin(cooldown_keys)]
            .drop_duplicates("listing_key")
            .head(capacity)
        )
        for rank, (key, el_pred) in enumerate(
            zip(eligible_pdf.listing_key, eligible_pdf.el_pred), start=1
        ):
            contact_history.setdefault(key, []).append(work_date)
            expected.append(
                (
                    work_date,
                    rank,
                    key,
                    len(contact_history[key]),
                    el_pred,
                    float(losses.get(key, 0)),
                )
            )

    lgd = float(
        brute_force.query_to_pandas(awkward_dir, "SELECT lgd FROM portfolio").lgd[0]
    )
    source_dfs = loan_book(spark, awkward_dir), loan_updates(spark, awkward_dir)
    contact_log_df = replay_campaign(
        *source_dfs, lgd, str(tmp_path), capacity, days_between
    )
    assert_same_rows(
        contact_log_df, [dict(zip(contact_log_df.columns, row)) for row in expected]
    )
    assert (
        tmp_path / "contact_log" / "version=1" / f"work_date={expected[0][0]}"
    ).is_dir()
