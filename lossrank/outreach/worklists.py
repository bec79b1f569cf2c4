"""Contact worklists built from scored loans: overall, per day, per team and per borrower."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, expr

from lossrank.cohort.labels import is_open
from lossrank.config import DAILY_CAPACITY, LAYOUT, LoanLayout
from lossrank.functions.text import column_map, aliased_columns, quoted
from lossrank.models.loss_model import with_provided_pd
from lossrank.operators.running_totals import with_running_totals
from lossrank.operators.top_k import Order, top_k
from lossrank.runtime import materialize
from lossrank.sources.worklist_files import write_worklist

# Worklist columns that follow the listing key and status: predictions, then outcomes if available.
_SCORE_COLUMNS = ("pd_pred", "lgd_pred", "ead", "el_pred", "y_pd", "y_lgd", "y_el")

# With a constant LGD this gives the same ordering as expected loss, and it remains usable when LGD is 0.
AMOUNT_AT_RISK = "pd_pred * ead"


def contact_order(
    priority: str = "el_pred", *tie_breakers: str, layout: LoanLayout = LAYOUT
) -> Order:
    """Return sort keys: ``priority`` descending, row id ascending with nulls last, then ``tie_breakers``."""
    return [
        expr(priority).desc(),
        asc_nulls_last(quoted(layout.row_id)),
        *map(quoted, tie_breakers),
    ]


def is_contactable(layout: LoanLayout = LAYOUT) -> str:
    """Return a SQL predicate matching ``with_provided_pd`` rows that are open and have non-null PD and EAD."""
    return f"({is_open(layout)} AND pd_pred IS NOT NULL AND ead IS NOT NULL)"


def contactable_accounts(loans_df: DataFrame, layout: LoanLayout = LAYOUT) -> DataFrame:
    """Return open loans that have an exposure ``ead`` and a lender-provided default probability ``pd_pred``."""
    return with_provided_pd(loans_df, layout).filter(is_contactable(layout))


def worklist_columns(scored: DataFrame, layout: LoanLayout = LAYOUT) -> list[str]:
    """Return the worklist columns that are present in ``scored``."""
    return [
        name
        for name in (layout.listing_key, layout.status, *_SCORE_COLUMNS)
        if name in scored.columns
    ]


def export_worklist(
    scored: DataFrame,
    order: Order,
    out_dir: str,
    k: int = DAILY_CAPACITY,
    layout: LoanLayout = LAYOUT,
) -> DataFrame:
    """Write the top ``k`` loans as ``top_<k>_ranked_accounts``, and return them with rank and row id."""
    columns = worklist_columns(scored, layout)
    ranked_df = materialize(
        top_k(scored, order, k).select("rank", *map(quoted, [layout.row_id, *columns]))
    )
    write_worklist(ranked_df, columns, out_dir, k)
    return ranked_df


def build_outreach_plan(
    scored: DataFrame, order: Order, contacts_per_day: int = DAILY_CAPACITY
) -> DataFrame:
    """Add each account's ``rank``, contact day ``day_no`` and cumulative expected loss."""
    ranked_df = with_running_totals(
        scored, order, {"rank": "1L", "cumulative_el": "el_pred"}
    )
    return ranked_df.withColumns(
        column_map(day_no=f"(rank + {contacts_per_day - 1}) div {contacts_per_day}")
    )


def team_worklists(
    scored: DataFrame, order: Order, team_column: str, k: int
) -> DataFrame:
    """Return the top ``k`` accounts per team, with ``team_el`` summed over all of the team's accounts."""
    totals_df = scored.groupBy(*aliased_columns(_team=quoted(team_column))).agg(
        *aliased_columns(team_el="sum(el_pred)")
    )
    return (
        top_k(scored, order, k, by=[team_column])
        .join(totals_df, expr(f"{quoted(team_column)} <=> _team"))
        .drop("_team")
    )


def build_borrower_worklist(
    scored: DataFrame,
    order: Order,
    k: int = DAILY_CAPACITY,
    layout: LoanLayout = LAYOUT,
) -> DataFrame:
    """Return all accounts of the top ``k`` borrowers by expected loss, so each borrower needs only one contact.

    Totals are compared in whole cents so that floating-point summation order does not affect the ranking.
    Accounts are ranked with running totals to handle skew, since one broker may hold much of the loan book.
    """
    member_key = quoted(layout.member_key)
    totals_df = (
        scored.dropna(subset=member_key)
        .groupBy(member_key)
        .agg(*aliased_columns(member_el="sum(el_pred)", n_accounts="count(*)"))
    )
    top_borrowers_df = top_k(
        totals_df, [expr("round(member_el, 2)").desc(), member_key], k
    ).withColumnRenamed("rank", "member_rank")
    accounts_df = scored.join(broadcast(top_borrowers_df), layout.member_key)
    return with_running_totals(
        accounts_df, order, {"account_rank": "1L"}, by=["member_rank"]
    )
