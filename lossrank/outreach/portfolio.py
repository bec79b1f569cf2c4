"""Portfolio-level exposure and expected loss, with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lossrank.functions.numbers import divide_if_positive
from lossrank.functions.text import aliased_columns, quoted


def expected_loss_totals(
    scored_df: DataFrame,
    grade_column: str = "risk_grade",
    term_column: str = "term_months",
) -> DataFrame:
    """Roll up totals by grade and term, by grade, and overall. ``level`` distinguishes subtotals from null keys."""
    aggregates = {
        "n_accounts": "count(*)",
        "total_ead": "sum(ead)",
        "total_el": "sum(el_pred)",
        "mean_pd": "avg(pd_pred)",
        "loss_rate": divide_if_positive("sum(el_pred)", "sum(ead)"),
    }
    level_expr = (
        "CASE grouping_id() WHEN 0 THEN 'segment' WHEN 1 THEN 'grade' ELSE 'total' END"
    )
    group_keys = [quoted(grade_column), quoted(term_column)]
    return (
        scored_df.rollup(*group_keys)
        .agg(*aliased_columns(level=level_expr, **aggregates))
        .select("level", *group_keys, *aggregates)
    )
