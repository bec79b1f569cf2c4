"""Point-in-time join of regional economic indicators as of each loan's listing time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lossrank.functions.dates import to_utc_timestamp_ntz
from lossrank.functions.text import aliased_columns, quoted
from lossrank.operators.lookup import lookup_join, lookup_size_expr

INDICATORS = ("unemployment_rate", "house_price_change")


def with_economic_indicators(
    cohort_df: DataFrame,
    releases_df: DataFrame,
    columns: Sequence[str] = INDICATORS,
    region_column: str = "borrower_region",
) -> DataFrame:
    """Add ``columns`` from the latest release for the loan's region published at or before ``listed_at``.

    Releases are ordered by quarter, then publication time, then ID, so a late revision of an earlier
    quarter does not override a more recent quarter. Loans with no matching release get nulls.

    Releases are converted to non-overlapping validity intervals, so each loan matches at most one and
    the join output needs no deduplication.
    """
    region_window = "OVER (PARTITION BY _region ORDER BY _from)"
    release_struct = f"struct(quarter_start, published_at, release_id, struct({', '.join(map(quoted, columns))}) AS figures)"
    intervals_df = (
        releases_df.groupBy(
            *aliased_columns(
                _region=quoted(region_column),
                _from=to_utc_timestamp_ntz("published_at"),
            )
        )
        .agg(*aliased_columns(newest=f"max({release_struct})"))
        .select(
            "_region",
            "_from",
            *aliased_columns(
                _until=f"lead(_from) {region_window}",
                _known=f"max(newest) {region_window}",
            ),
        )
    )
    lookup_bytes = releases_df.selectExpr(
        lookup_size_expr(quoted(region_column))
    ).first()[0]
    range_condition = "listed_at >= _from AND (_until IS NULL OR listed_at < _until)"
    return lookup_join(
        cohort_df,
        quoted(region_column),
        intervals_df,
        "_region",
        range_condition,
        lookup_bytes=lookup_bytes,
    ).select(*map(quoted, cohort_df.columns), "_known.figures.*")
