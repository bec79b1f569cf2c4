"""Unshuffled stratified calibration folds: contiguous blocks of the ordered training rows within each class."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from lossrank.cohort.splits import HASH_CELL, TIME_CELL, Split
from lossrank.config import LAYOUT, LoanLayout
from lossrank.functions.dates import epoch_micros
from lossrank.functions.text import column_map, literal, aliased_columns, quoted
from lossrank.operators.order_statistics import order_statistics
from lossrank.operators.running_totals import with_running_totals
from lossrank.runtime import cached

N_FOLDS = 3


class _FoldBoundary(NamedTuple):
    label: int
    sequence: str
    n_tied_before: int


def assign_folds(split: Split, layout: LoanLayout = LAYOUT) -> DataFrame:
    """Return ``row_id``, ``sequence``, ``y_pd``, ``class_position`` and ``fold`` for every training row."""
    train = split.rows.filter("side = 'train'")
    n_non_defaults, n_defaults = split.outcomes.class_sizes
    with cached(
        train.select(
            *aliased_columns(row_id=quoted(layout.row_id), sequence=split.sequence),
            "y_pd",
        )
    ) as keys:
        ranked = with_running_totals(
            keys, ["sequence", "row_id"], {"class_rank": "1L"}, by=["y_pd"]
        )
    position_columns = column_map(
        class_position="class_rank - 1",
        class_size=f"if(y_pd = 0, {n_non_defaults}L, {n_defaults}L)",
    )
    return ranked.withColumns(position_columns).withColumns(
        column_map(fold=f"{N_FOLDS} * class_position div class_size")
    )


def training_rows_with_folds(split: Split, layout: LoanLayout = LAYOUT) -> DataFrame:
    """Return the training set with a ``calibration_fold`` column.

    Each row is compared with the fold boundaries of its class. The four boundaries are found by counting,
    first on timestamp or sampling hash and then on row id to break ties, so no rows are sorted or shuffled.
    """
    class_sizes = split.outcomes.class_sizes
    if min(class_sizes) < N_FOLDS:
        raise ValueError(
            f"Calibration needs {N_FOLDS} training rows of each class, but there are {class_sizes}."
        )
    is_temporal = split.method == "temporal"
    sort_key = epoch_micros(split.sequence) if is_temporal else split.sequence
    row_id = quoted(layout.row_id)
    tie_breaker = f"coalesce(try_cast({row_id} AS bigint), xxhash64({row_id}))"

    def get_fold_starts(_: int, size: int) -> list[int]:
        return [-(-fold * size // N_FOLDS) for fold in range(1, N_FOLDS)]

    with cached(
        split.train.select("y_pd", *aliased_columns(sequence=sort_key, tie=tie_breaker))
    ) as keys:
        series = [f"if(y_pd = {label}, sequence, NULL)" for label in (0, 1)]
        [class_stats] = order_statistics(
            keys,
            series,
            get_fold_starts,
            coarse_cell=TIME_CELL if is_temporal else HASH_CELL,
        )
        boundaries = [
            _FoldBoundary(
                label, literal(ranked_value.value), position - ranked_value.n_below
            )
            for label, stats in enumerate(class_stats)
            for position, ranked_value in zip(
                get_fold_starts(label, stats.n), stats.picks, strict=True
            )
        ]
        tied_boundaries = [
            boundary for boundary in boundaries if boundary.n_tied_before
        ]
        series = [
            f"if(y_pd = {label} AND sequence = {value}, tie, NULL)"
            for label, value, _ in tied_boundaries
        ]
        [tie_stats] = order_statistics(
            keys, series, lambda index, _: [tied_boundaries[index].n_tied_before]
        )
    tie_conditions = {
        boundary: f"{tie_breaker} >= {literal(stats.picks[0].value)}"
        for boundary, stats in zip(tied_boundaries, tie_stats)
    }
    boundary_indicators = [
        f"int(y_pd = {boundary.label} AND "
        f"if({sort_key} = {boundary.sequence}, {tie_conditions.get(boundary, 'true')}, {sort_key} > {boundary.sequence}))"
        for boundary in boundaries
    ]
    return split.rows.filter("side = 'train'").withColumns(
        column_map(calibration_fold=" + ".join(boundary_indicators))
    )
