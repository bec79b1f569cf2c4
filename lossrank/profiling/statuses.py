"""Profiling of raw loan statuses, including misspelt outcomes that exact matching excludes from the cohort."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from lossrank.cohort.labels import is_default, is_resolved
from lossrank.config import LAYOUT, LoanLayout
from lossrank.functions.text import column_map, aliased_columns, quoted
from lossrank.operators.running_totals import with_running_totals


def count_statuses(loans: DataFrame, layout: LoanLayout = LAYOUT) -> DataFrame:
    return loans.groupBy(quoted(layout.status)).agg(*aliased_columns(n_rows="count(*)"))


def status_report(loans: DataFrame, layout: LoanLayout = LAYOUT) -> DataFrame:
    """Return the row count, share, outcome and rank of each status.

    ``near_miss`` flags an excluded status, such as ``Charged off``, that matches a resolved status when case
    and non-letter characters are ignored.
    """
    status = quoted(layout.status)
    resolved_pattern = "|".join(
        re.sub("[^A-Za-z]", "", outcome) for outcome in layout.resolved_statuses
    )
    matches_resolved = rf"regexp_replace({status}, '[^A-Za-z]', '') RLIKE r'(?i)\A(?:{resolved_pattern})\z'"
    outcome = f"CASE WHEN {is_default(layout)} THEN 'bad' WHEN {is_resolved(layout)} THEN 'good' ELSE 'excluded' END"
    return (
        with_running_totals(
            count_statuses(loans, layout), [desc("n_rows"), status], {"rank": "1L"}
        )
        .withColumns(column_map(share=f"n_rows / {loans.count()}", outcome=outcome))
        .withColumns(
            column_map(
                near_miss=f"coalesce(outcome = 'excluded' AND {matches_resolved}, false)"
            )
        )
        .select(status, "n_rows", "share", "outcome", "near_miss", "rank")
    )
