"""Exact order statistics (medians, deciles, cutoffs) computed without a global sort.

The first pass builds a histogram with coarse cells (bins). Each subsequent pass subdivides only the cells
that contain a target position, until each of them holds a single distinct value. Every pass is a map-side
aggregation bounded by the number of cells, so its size does not depend on row count or data skew.
A search typically takes one to three passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from lossrank.functions.text import aliased_columns
from lossrank.runtime import create_small_df

# Cell budget shared by all ranges in a refinement pass, and the minimum number of cells per range.
CELLS_PER_PASS = 1 << 18
MIN_CELLS_PER_RANGE = 256


def magnitude_cell(value: str) -> str:
    """Return SQL that bins finite doubles into log-scale cells, each 0.1% wider (about 2,300 per power of ten)."""
    return (
        f"if({value} = 0, 0D, signum({value}) * floor((ln(abs({value})) + 750) * 1000))"
    )


def high_bits_cell(dropped_bits: int) -> Callable[[str], str]:
    """Return a SQL expression builder that bins integers into cells of width ``2 ** dropped_bits``."""
    return lambda value: f"shiftright({value}, {dropped_bits})"


@dataclass(frozen=True)
class RankedValue:
    """The value at a target position, with the row count and amount totals strictly below that value."""

    value: float | int
    n_below: int
    amounts_below: list[float]


@dataclass(frozen=True)
class OrderStatistics:
    """The non-null count and amount totals of a series, with one ranked value per target position."""

    n: int = 0
    amounts: list[float] = field(default_factory=list)
    picks: list[RankedValue] = field(default_factory=list)


def order_statistics(
    df: DataFrame,
    series: Sequence[str],
    positions: Callable[[int, int], Iterable[int]],
    subsets: Sequence[str] = ("true",),
    amounts: Sequence[str] = (),
    coarse_cell: Callable[[str], str] = magnitude_cell,
) -> list[list[OrderStatistics]]:
    """Compute exact order statistics for multiple expressions over possibly overlapping subsets.

    ``series`` must be all bigint or all finite double expressions; nulls are skipped. ``subsets`` are
    filter predicates, and ``amounts`` are non-null numeric expressions to sum. ``positions(index, n)``
    returns the 0-based target positions for the series at ``index`` when it has ``n > 0`` values. All
    searches share the same passes. The result is indexed by subset, then by series.
    """
    counter = _CellCounter(df, series, subsets, amounts)
    coarse_histograms = (
        counter.count(
            counter.points(range(len(series))), "series", coarse_cell("value")
        )
        if series
        else {}
    )
    totals, searches = {}, {}
    for index, histogram in coarse_histograms.items():
        for subset, cell_totals in enumerate(histogram.tallies):
            n, *sums = cell_totals.sum(axis=0).tolist()
            if n:
                totals[subset, index] = (int(n), sums)
                searches[subset, index] = [
                    _SearchRange(index, subset, position, histogram)
                    for position in positions(index, int(n))
                ]

    pending = [search for group in searches.values() for search in group]
    while pending := [search for search in pending if search.low != search.high]:
        fine_histograms = counter.count_within({search.span for search in pending})
        for search in pending:
            search.narrow(fine_histograms[search.span])

    results = [[OrderStatistics() for _ in series] for _ in subsets]
    for (subset, index), group in searches.items():
        results[subset][index] = OrderStatistics(
            *totals[subset, index], [search.pick() for search in group]
        )
    return results


@dataclass(frozen=True)
class _CellHistogram:
    """Non-empty cells in ascending order. ``tallies[subset, cell]`` holds the row count, then each amount total."""

    lows: np.ndarray
    highs: np.ndarray
    tallies: np.ndarray


class _SearchRange:
    """The value range containing a target position, with the row count and amount totals below that range."""

    def __init__(
        self, series: int, subset: int, position: int, histogram: _CellHistogram
    ) -> None:
        self.series = series
        self.subset = subset
        self.position = position
        self.below = np.zeros(histogram.tallies.shape[-1])
        self.narrow(histogram)

    @property
    def span(self) -> tuple:
        return self.series, self.low, self.high

    def narrow(self, histogram: _CellHistogram) -> None:
        cell_totals = histogram.tallies[self.subset]
        cell_index = np.searchsorted(
            cell_totals[:, 0].cumsum(), self.position - self.below[0], side="right"
        )
        self.below += cell_totals[:cell_index].sum(axis=0)
        self.low, self.high = (
            histogram.lows[cell_index].item(),
            histogram.highs[cell_index].item(),
        )

    def pick(self) -> RankedValue:
        return RankedValue(self.low, int(self.below[0]), self.below[1:].tolist())


@dataclass(frozen=True)
class _CellCounter:
    """Runs the histogram aggregation passes over the input DataFrame."""

    rows: DataFrame
    series: Sequence[str]
    subsets: Sequence[str]
    amounts: Sequence[str]

    def points(self, series_indices: Sequence[int]) -> DataFrame:
        """Unpivot only the selected series to one row per non-null value, renumbering ``series`` from 0."""
        passthrough = {
            f"in_{index}": f"({condition})"
            for index, condition in enumerate(self.subsets)
        }
        passthrough |= {
            f"amount_{index}": amount for index, amount in enumerate(self.amounts)
        }
        return (
            self.rows.select(
                *aliased_columns(
                    **passthrough,
                    candidates=f"array({', '.join(self.series[index] for index in series_indices)})",
                )
            )
            .selectExpr(*passthrough, "posexplode_outer(candidates) AS (series, value)")
            .where("value IS NOT NULL")
        )

    def count(
        self, values_df: DataFrame, group_key: str, cell_expr: str
    ) -> dict[int, _CellHistogram]:
        measures = ["1", *(f"amount_{index}" for index in range(len(self.amounts)))]
        aggregates = {
            f"sum_{subset}_{measure}": f"sum(if(in_{subset}, {measure}, 0))"
            for subset in range(len(self.subsets))
            for measure in measures
        }
        histogram_df = values_df.groupBy(
            group_key, *aliased_columns(cell=cell_expr)
        ).agg(*aliased_columns(low="min(value)", high="max(value)", **aggregates))

        def to_histogram(pdf: pd.DataFrame) -> _CellHistogram:
            cell_totals = (
                pdf[list(aggregates)]
                .to_numpy(float)
                .reshape(len(pdf), len(self.subsets), len(measures))
            )
            return _CellHistogram(
                pdf["low"].to_numpy(),
                pdf["high"].to_numpy(),
                cell_totals.swapaxes(0, 1),
            )

        sorted_pdf = histogram_df.drop("cell").toArrow().to_pandas().sort_values("low")
        return {
            int(group_id): to_histogram(pdf)
            for group_id, pdf in sorted_pdf.groupby(group_key)
        }

    def count_within(self, spans: Iterable[tuple]) -> dict[tuple, _CellHistogram]:
        """Build a fine-grained histogram for each ``(series, low, high)`` range."""
        spans = sorted(spans)
        series_indices = sorted({index for index, _, _ in spans})
        values_df = self.points(series_indices)
        value_type = values_df.schema["value"].dataType.simpleString()
        ranges_df = create_small_df(
            values_df.sparkSession,
            [
                (span_id, series_indices.index(index), low, high)
                for span_id, (index, low, high) in enumerate(spans)
            ],
            f"span int, span_series int, low {value_type}, high {value_type}",
        )
        in_range_df = values_df.join(
            broadcast(ranges_df),
            expr("series = span_series AND value >= low AND value <= high"),
        )
        n_cells = max(MIN_CELLS_PER_RANGE, CELLS_PER_PASS // len(spans))
        histograms = self.count(
            in_range_df, "span", f"floor((value - low) / (high - low) * {n_cells})"
        )
        return {spans[span_id]: histogram for span_id, histogram in histograms.items()}
