"""Executor-side aggregation for a Poisson bootstrap, which gives each row a Poisson(1) weight per resample."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

RUNS_SCHEMA = "resample int, threshold double, pos bigint, neg bigint, extra_pairs double, squared_error double, loss double"

# The Poisson(1) CDF at 0, 1, 2, ..., scaled to the uint32 range for inverse transform sampling.
_POISSON_BOUNDS = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]) * 2**32
).astype(np.uint32)


def draw_counts(row_hashes: np.ndarray, resample: int) -> np.ndarray:
    """Return how many times each row is drawn. For a given resample, this depends only on the row's hash.

    Uses the SplitMix64 generator (Steele, Lea and Flood, 2014), seeded with that hash.
    """
    state = row_hashes.view(np.uint64) + np.uint64(
        0x9E3779B97F4A7C15 * (resample + 1) % 2**64
    )
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    uniform = (state >> np.uint64(32)).astype(np.uint32)
    return (
        (uniform >= _POISSON_BOUNDS[:, None])
        .sum(axis=0, dtype=np.uint8)
        .astype(np.int64)
    )


def summarize_runs(
    n_resamples: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch, sorted by ascending score, into at most three contiguous runs per resample.

    The lowest and highest scores each get their own run because ties can span batch boundaries. The
    remaining rows are treated as one tied score, and ``extra_pairs`` corrects for this: it is their
    concordant pair count minus the half credit that tied pairs receive.
    """
    for batch in batches:
        scores, labels, losses, hashes = (
            batch[name].to_numpy() for name in ("pd_pred", "y_pd", "y_el", "row_hash")
        )
        tie_starts = np.flatnonzero(np.diff(scores, prepend=-np.inf))
        run_starts = np.unique(
            np.clip([0, 1, len(tie_starts) - 1], 0, len(tie_starts) - 1)
        )
        squared_errors = (scores - labels) ** 2
        summaries = []
        for resample in range(n_resamples):
            weights = draw_counts(hashes, resample)
            pos = np.add.reduceat(weights * labels, tie_starts)
            neg = np.add.reduceat(weights, tie_starts) - pos
            run_pos = np.add.reduceat(pos, run_starts)
            run_neg = np.add.reduceat(neg, run_starts)
            concordant_pairs = np.add.reduceat(
                pos * (neg.cumsum() - neg / 2), run_starts
            )
            summaries.append(
                {
                    "resample": np.full(len(run_starts), resample, np.int32),
                    "threshold": scores[tie_starts[run_starts]],
                    "pos": run_pos,
                    "neg": run_neg,
                    "extra_pairs": concordant_pairs
                    - run_pos * (run_neg.cumsum() - run_neg / 2),
                    "squared_error": np.add.reduceat(
                        weights * squared_errors, tie_starts[run_starts]
                    ),
                    "loss": np.add.reduceat(weights * losses, tie_starts[run_starts]),
                }
            )
        yield pa.record_batch(
            {
                name: np.concatenate([summary[name] for summary in summaries])
                for name in summaries[0]
            }
        )
