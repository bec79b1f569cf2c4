"""Roll rates: status transitions of open accounts over a period of servicing updates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lossrank.cohort.labels import exposure, is_open
from lossrank.config import LAYOUT, LoanLayout
from lossrank.functions.text import aliased_columns, quoted
from lossrank.operators.lookup import lookup_join
from lossrank.runtime import materialize
from lossrank.servicing.updates import latest_updates


def roll_rates(
    book: DataFrame, updates: DataFrame, layout: LoanLayout = LAYOUT
) -> DataFrame:
    """Return the account count, exposure and roll rate for each ``from_status`` and ``to_status`` pair.

    The roll rate is the share of ``from_status`` accounts that made the transition. Accounts without an update
    keep their status. The rates show which delinquencies cure and which roll into default, and therefore
    where outreach can still change the outcome.
    """
    key = quoted(layout.listing_key)
    status = quoted(layout.status)
    open_accounts = book.filter(is_open(layout)).select(
        *aliased_columns(account=key, from_status=status, ead=exposure(book, layout))
    )
    new_statuses = latest_updates(updates, [layout.status], layout).select(
        *aliased_columns(updated=key, new_status=status)
    )
    transitions = materialize(
        lookup_join(open_accounts, "account", new_statuses, "updated")
        .groupBy(
            "from_status",
            *aliased_columns(to_status="if(updated IS NULL, from_status, new_status)"),
        )
        .agg(
            *aliased_columns(n_accounts="count(*)", total_ead="coalesce(sum(ead), 0D)")
        )
    )
    status_totals = transitions.groupBy("from_status").agg(
        *aliased_columns(n_before="sum(n_accounts)")
    )
    return transitions.join(status_totals, "from_status").selectExpr(
        *transitions.columns, "n_accounts / n_before AS roll_rate"
    )
