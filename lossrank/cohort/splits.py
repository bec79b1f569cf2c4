"""Train/test splits of a labelled cohort.

Every split is defined by a threshold that is computed without sorting or shuffling the rows. The train and
test sets are then plain filters over the cohort, so column pruning still applies.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lossrank.cohort.outcomes import OutcomeTotals, aggregate_outcomes
from lossrank.config import LAYOUT, SEED, TEST_SHARE, LoanLayout
from lossrank.functions.dates import epoch_micros, time_from_micros
from lossrank.functions.text import column_map, literal, quoted
from lossrank.operators.barrier import with_pushdown_barrier
from lossrank.operators.order_statistics import (
    OrderStatistics,
    high_bits_cell,
    order_statistics,
)
from lossrank.runtime import cached

# Minimum number of dated rows for a temporal split: in total, and in each of the train and test sets.
MIN_DATED_ROWS = 200
MIN_SIDE_ROWS = 100

# First-pass buckets: about 19 hours wide for microsecond timestamps, and 1/4,096 of the range for hashes.
TIME_CELL = high_bits_cell(36)
HASH_CELL = high_bits_cell(52)


@dataclass(frozen=True)
class Split:
    """A cohort, its split predicate, and the ``outcomes`` of its training set.

    ``is_test`` is true for test rows, false for training rows and null for rows in neither set. It
    references the cohort column named by ``sequence``, which is the split's sort key.
    """

    cohort: DataFrame
    method: str
    sequence: str
    is_test: str
    outcomes: OutcomeTotals
    n_test: int
    cutoff: datetime | None = None

    @property
    def n_train(self) -> int:
        return self.outcomes.n_rows

    @property
    def train(self) -> DataFrame:
        return self.cohort.filter(f"NOT ({self.is_test})")

    @property
    def test(self) -> DataFrame:
        return self.cohort.filter(self.is_test)

    @property
    def rows(self) -> DataFrame:
        """The rows of both sets, with a ``side`` column of ``train`` or ``test``."""
        df = with_pushdown_barrier(self.cohort, **{self.sequence: self.sequence})
        side = expr(f"if({self.is_test}, 'test', 'train')")
        return df.filter(f"({self.is_test}) IS NOT NULL").withColumn("side", side)


def cutoff_position(n_dated: int, test_share: float) -> int:
    """Return the 0-based position of the cutoff among the dated rows in chronological order."""
    return min(max(math.floor(n_dated * (1 - test_share)), 1), n_dated - 1)


def find_cutoffs(cohort: DataFrame, test_shares: Sequence[float]) -> OrderStatistics:
    """Find the exact cutoff for each test share, in microseconds; none with fewer than two dated rows.

    The summed amounts are ``y_pd`` and ``y_lgd``. The cohort is scanned, and its dates parsed, only once.
    """

    def get_positions(_: int, n_dated: int) -> list[int]:
        return (
            [cutoff_position(n_dated, share) for share in test_shares]
            if n_dated > 1
            else []
        )

    with cached(
        cohort.selectExpr(f"{epoch_micros('listed_at')} AS micros", "y_pd", "y_lgd")
    ) as timestamps:
        return order_statistics(
            timestamps,
            ["micros"],
            get_positions,
            amounts=["y_pd", "y_lgd"],
            coarse_cell=TIME_CELL,
        )[0][0]


def temporal_split(cohort: DataFrame, test_share: float = TEST_SHARE) -> Split:
    """Split by listing time: train before the cutoff, test at or after it. Undated rows are excluded."""
    cutoff_stats = find_cutoffs(cohort, [test_share])
    if not cutoff_stats.picks:
        return Split(
            cohort, "temporal", "listed_at", "boolean(NULL)", OutcomeTotals(), n_test=0
        )
    [first_test] = cutoff_stats.picks
    cutoff, (n_defaults, lgd_sum) = (
        time_from_micros(first_test.value),
        first_test.amounts_below,
    )
    train_outcomes = OutcomeTotals(first_test.n_below, int(n_defaults), lgd_sum)
    is_test = f"listed_at >= {literal(cutoff)}"
    return Split(
        cohort,
        "temporal",
        "listed_at",
        is_test,
        train_outcomes,
        cutoff_stats.n - train_outcomes.n_rows,
        cutoff,
    )


def allocate_test_counts(
    class_sizes: tuple[int, int], test_share: float
) -> tuple[int, int]:
    """Return test row counts per class, rounding the total up and allocating it by the largest remainder method.

    With two classes this rounds the count of defaults to the nearest integer, with ties rounded up.
    """
    if 1 in class_sizes:
        raise ValueError(
            "A class with a single row cannot be shared between training and test."
        )
    n_rows = sum(class_sizes)
    n_test = math.ceil(n_rows * Fraction(str(test_share)))
    n_test_defaults = math.floor(
        Fraction(n_test * class_sizes[1], max(n_rows, 1)) + Fraction(1, 2)
    )
    return n_test - n_test_defaults, n_test_defaults


def stratified_split(
    cohort: DataFrame,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    layout: LoanLayout = LAYOUT,
) -> Split:
    """Sample an exact number of test rows from each class, including undated rows.

    The rows with the lowest seeded hash of their id are selected, so the sample is independent of the table's
    physical layout. The hash maps distinct bigints to distinct values, which keeps the quotas exact.
    Adds the columns ``class_quota`` and ``draw_order`` to the cohort.
    """
    totals = aggregate_outcomes(cohort)
    quotas = allocate_test_counts(totals.class_sizes, test_share)
    hashed_cohort = cohort.withColumns(
        column_map(
            class_quota=f"if(y_pd = 0, {quotas[0]}L, {quotas[1]}L)",
            draw_order=f"xxhash64({literal(seed)}, {quoted(layout.row_id)})",
        )
    )
    [class_stats] = order_statistics(
        hashed_cohort,
        [f"if(y_pd = {label}, draw_order, NULL)" for label in (0, 1)],
        lambda label, n: [quotas[label]] if quotas[label] < n else [],
        amounts=["y_lgd"],
        coarse_cell=HASH_CELL,
    )
    non_default_is_test, default_is_test = (
        f"draw_order < {literal(stats.picks[0].value)}" if stats.picks else "true"
        for stats in class_stats
    )
    lgd_sum = sum(
        class_stats[1].amounts[0] - first_train.amounts_below[0]
        for first_train in class_stats[1].picks
    )
    train_outcomes = OutcomeTotals(
        totals.n_rows - sum(quotas), totals.n_defaults - quotas[1], lgd_sum
    )
    return Split(
        hashed_cohort,
        "stratified",
        "draw_order",
        f"if(y_pd = 0, {non_default_is_test}, {default_is_test})",
        train_outcomes,
        sum(quotas),
    )


def split_with_fallback(
    cohort: DataFrame,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    layout: LoanLayout = LAYOUT,
) -> Split:
    """Use a temporal split if it meets the minimum row counts; otherwise fall back to a stratified split."""
    if layout.listing_date in cohort.columns:
        split = temporal_split(cohort, test_share)
        split_sizes = (split.n_train, split.n_test)
        if sum(split_sizes) >= MIN_DATED_ROWS and min(split_sizes) >= MIN_SIDE_ROWS:
            return split
    return stratified_split(cohort, test_share, seed, layout)
