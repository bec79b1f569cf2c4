"""Worklist queries over the tables in a data directory, using lender-provided default probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossrank.config import DAILY_CAPACITY
from lossrank.evaluation.queries import held_out_losses
from lossrank.models.loss_model import with_expected_loss
from lossrank.models.queries import portfolio_lgd
from lossrank.outreach.campaign import replay_campaign
from lossrank.outreach.portfolio import expected_loss_totals
from lossrank.outreach.replay import replay_worklists, write_daily_worklists
from lossrank.outreach.worklists import (
    AMOUNT_AT_RISK,
    build_borrower_worklist,
    contact_order,
    contactable_accounts,
    export_worklist,
    build_outreach_plan,
    team_worklists,
)
from lossrank.runtime import run_concurrently, materialize, new_scratch_path
from lossrank.sources.tables import loan_book, loan_updates
from lossrank.sources.worklist_files import (
    read_worklist,
    worklist_path,
    write_team_worklists,
)

REGIONAL_CAPACITY = 200


def _score_open_loans(
    spark: SparkSession, sf_dir: str, *extra_columns: str
) -> DataFrame:
    loans_df = loan_book(spark, sf_dir)
    scored_df = with_expected_loss(
        contactable_accounts(loans_df), portfolio_lgd(loans_df)
    )
    return scored_df.select("row_id", "pd_pred", "ead", "el_pred", *extra_columns)


def worklist_export(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    k: int = DAILY_CAPACITY,
) -> DataFrame:
    """Export the top held-out accounts as a CSV worklist, then read the file back and return it."""
    out_dir = out_dir or new_scratch_path(spark, "worklist")
    ranked_df = export_worklist(
        held_out_losses(spark, sf_dir), contact_order(AMOUNT_AT_RISK), out_dir, k
    )
    return read_worklist(
        spark, worklist_path(out_dir, k), ranked_df.drop("rank", "row_id").schema
    )


def daily_outreach_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all contactable accounts and assign each a contact day based on the daily capacity."""
    plan_df = build_outreach_plan(
        _score_open_loans(spark, sf_dir, "listing_key"), contact_order(AMOUNT_AT_RISK)
    )
    return plan_df.select(
        "row_id", "listing_key", "rank", "day_no", "el_pred", "cumulative_el"
    )


def regional_worklists(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one CSV per region containing its open accounts with the highest expected loss."""
    accounts_df = _score_open_loans(spark, sf_dir, "listing_key", "borrower_region")
    ranked_df = team_worklists(
        accounts_df, contact_order(AMOUNT_AT_RISK), "borrower_region", REGIONAL_CAPACITY
    )
    worklists_df = materialize(
        ranked_df.selectExpr(
            "borrower_region",
            "rank",
            "row_id",
            "listing_key",
            "el_pred",
            "team_el AS region_el",
        )
    )
    write_team_worklists(
        worklists_df, "borrower_region", out_dir or new_scratch_path(spark, "regions")
    )
    return worklists_df


def member_worklist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all contactable accounts of the borrowers with the highest total expected loss."""
    worklist_df = build_borrower_worklist(
        _score_open_loans(spark, sf_dir, "member_key"), contact_order(AMOUNT_AT_RISK)
    )
    return worklist_df.select(
        "row_id",
        "member_key",
        "member_rank",
        "member_el",
        "n_accounts",
        "account_rank",
        "el_pred",
    )


def portfolio_expected_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the exposure and expected loss of open loans by grade and term, with subtotals."""
    return expected_loss_totals(
        _score_open_loans(spark, sf_dir, "risk_grade", "term_months")
    )


def daily_worklists(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the worklist for each day in the update feed, using the data as of the end of that day."""
    book_df = loan_book(spark, sf_dir)
    ranked_df, lgd = run_concurrently(
        spark,
        [
            lambda: replay_worklists(book_df, loan_updates(spark, sf_dir)),
            lambda: portfolio_lgd(book_df),
        ],
    )
    worklists_df = with_expected_loss(ranked_df, lgd).select(
        "work_date", "rank", "row_id", "listing_key", "update_id", "el_pred"
    )
    return write_daily_worklists(
        worklists_df, out_dir or new_scratch_path(spark, "replay")
    )


def outreach_campaign(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay a daily campaign with a 30-day contact cooldown and return its contact log with realized losses."""
    book_df = loan_book(spark, sf_dir)
    out_dir = out_dir or new_scratch_path(spark, "campaign")
    return replay_campaign(
        book_df, loan_updates(spark, sf_dir), portfolio_lgd(book_df), out_dir
    )
