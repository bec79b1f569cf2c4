"""Cohort filters and default and loss labels for loans with a known outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lossrank.config import LAYOUT, LoanLayout
from lossrank.functions.dates import time_column
from lossrank.functions.numbers import clip_unit, finite_column
from lossrank.functions.text import column_map, is_in, literal, quoted

# Columns that the library adds to loans: labels, split assignments and scores.
DERIVED_COLUMNS = frozenset(
    {
        "listed_at",
        "y_pd",
        "ead",
        "y_loss",
        "y_lgd",
        "y_el",
        "side",
        "class_quota",
        "draw_order",
        "calibration_fold",
        "pd_pred",
        "lgd_pred",
        "el_pred",
    }
)


def is_resolved(layout: LoanLayout = LAYOUT) -> str:
    return is_in(quoted(layout.status), layout.resolved_statuses)


def is_default(layout: LoanLayout = LAYOUT) -> str:
    return is_in(quoted(layout.status), layout.bad_statuses)


def is_open(layout: LoanLayout = LAYOUT) -> str:
    status = quoted(layout.status)
    return f"({is_in(status, layout.current_statuses)} OR startswith({status}, {literal(layout.arrears_prefix)}))"


def exposure(loans: DataFrame, layout: LoanLayout = LAYOUT) -> str:
    """Return SQL for exposure at default from the table's preferred column. Nulls never fall back to another column."""
    return finite_column(loans, layout.exposure_column(loans.columns))


def in_cohort(layout: LoanLayout = LAYOUT) -> str:
    """Return a predicate for ``with_labels`` rows that are resolved and have an exposure, even if zero or negative."""
    return f"({is_resolved(layout)} AND ead IS NOT NULL)"


def with_labels(loans: DataFrame, layout: LoanLayout = LAYOUT) -> DataFrame:
    """Add the labels and ``listed_at`` to every row. They are only meaningful where ``in_cohort`` is true.

    - ``y_pd``: 1 for a default, else 0.
    - ``ead`` and ``y_loss``: exposure and booked loss, null unless finite.
    - ``y_lgd``: a default's loss divided by its exposure, clipped to [0, 1]; 0 where that ratio is undefined.
    - ``y_el``: the realized loss, which therefore never exceeds the exposure.
    """
    layout.require_label_columns(loans.columns)
    if conflicts := [name for name in loans.columns if name.lower() in DERIVED_COLUMNS]:
        raise ValueError(
            f"Labels or scores would overwrite these columns; rename them: {', '.join(conflicts)}."
        )
    base_columns = column_map(
        listed_at=time_column(loans, layout.listing_date),
        y_pd=f"if({is_default(layout)}, 1L, 0L)",
        ead=exposure(loans, layout),
        y_loss=finite_column(loans, layout.loss),
    )
    return (
        loans.withColumns(base_columns)
        .withColumns(
            column_map(
                y_lgd=f"if(y_pd = 1, coalesce({clip_unit('try_divide(y_loss, ead)')}, 0D), 0D)"
            )
        )
        .withColumns(column_map(y_el="y_lgd * ead + 0D"))
    )


def label_cohort(loans: DataFrame, layout: LoanLayout = LAYOUT) -> DataFrame:
    """Return the resolved loans that have an exposure, with all their columns and labels. Duplicates are retained."""
    return with_labels(loans, layout).filter(in_cohort(layout))
