"""Outcome statistics for resolved loans: class sizes and the empirical loss given default (LGD)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lossrank.config import FALLBACK_LGD
from lossrank.functions.text import aliased_columns

# Aggregate expressions over labelled rows, one per OutcomeTotals field.
OUTCOME_AGGREGATES = {
    "n_rows": "count(*)",
    "n_defaults": "count_if(y_pd = 1)",
    "lgd_sum": "coalesce(sum(y_lgd), 0D)",
}


@dataclass(frozen=True)
class OutcomeTotals:
    """Counts and the sum of ``y_lgd`` over labelled rows. Totals are additive across disjoint sets of rows."""

    n_rows: int = 0
    n_defaults: int = 0
    lgd_sum: float = 0.0

    def __add__(self, other: OutcomeTotals) -> OutcomeTotals:
        return OutcomeTotals(
            self.n_rows + other.n_rows,
            self.n_defaults + other.n_defaults,
            self.lgd_sum + other.lgd_sum,
        )

    @property
    def lgd(self) -> float:
        """The unweighted mean ``y_lgd`` of the defaults. ``FALLBACK_LGD`` is used only when there are none."""
        return self.lgd_sum / self.n_defaults if self.n_defaults else FALLBACK_LGD

    @property
    def class_sizes(self) -> tuple[int, int]:
        return self.n_rows - self.n_defaults, self.n_defaults

    @property
    def default_rate(self) -> float:
        """The fraction of rows that are defaults. Raises ``ValueError`` if a class is empty, as training needs both."""
        if 0 in self.class_sizes:
            raise ValueError(
                f"Training needs both classes, but {self.n_defaults} of its {self.n_rows} rows are defaults."
            )
        return self.n_defaults / self.n_rows


def mean_lgd(condition: str = "true") -> str:
    """Return a SQL aggregate for the unweighted mean ``y_lgd`` of the matching defaults; null if there are none."""
    return f"avg(y_lgd) FILTER (WHERE y_pd = 1 AND ({condition}))"


def aggregate_outcomes(df: DataFrame) -> OutcomeTotals:
    return OutcomeTotals(*df.agg(*aliased_columns(**OUTCOME_AGGREGATES)).first())
