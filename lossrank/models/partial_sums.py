"""Per-partition log loss, gradient and Hessian sums for a Newton step, computed in NumPy.

Rows are sparse: only the numeric features and one indicator per categorical feature can be non-zero.
The aggregation exploits this, so the cost per row is independent of the number of categories.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCKS_SCHEMA = "block binary"
SUMS_SCHEMA = "fit smallint, cell int, value double"

# Sentinel for a null category in the design matrix.
MISSING_INDEX = -1


class EvaluationPoint(NamedTuple):
    """One model's design matrix columns and the coefficients at which to evaluate it.

    Coefficients are ordered as intercept, numeric features, then categories. Numeric features are
    median-centred, so missing values become 0 and large offsets stay out of the Hessian. ``categories``
    maps each categorical column to its slot range and mode index, and ``in_core`` lists those in the core,
    the Hessian block computed exactly. If ``direction`` is set, only the Hessian-vector product is computed.
    """

    label: str
    weight: str
    held_out: str
    medians: Mapping[str, float]
    categories: Mapping[str, tuple[range, int]]
    in_core: Collection[str]
    coefficients: np.ndarray
    direction: np.ndarray | None

    def core(self) -> np.ndarray:
        """Return the indices of the coefficients in the core Hessian block."""
        category_indices = (
            np.array(slot_range) + 1
            for name, (slot_range, _) in self.categories.items()
            if name in self.in_core
        )
        return np.concatenate([np.arange(len(self.medians) + 1), *category_indices])

    def n_sums(self) -> int:
        n_coefficients = (
            1
            + len(self.medians)
            + sum(len(slot_range) for slot_range, _ in self.categories.values())
        )
        return (
            1 + 2 * n_coefficients + len(self.core()) ** 2
            if self.direction is None
            else n_coefficients
        )


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch to one Arrow IPC binary value, so later passes avoid per-row conversion."""
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def sum_partition(
    points: Mapping[int, EvaluationPoint], blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero entries of each model's partial sums for one partition.

    The sums concatenate the loss, gradient, Hessian diagonal and lower triangle of the core Hessian block.
    If the point has a ``direction``, they hold the Hessian-vector product instead.
    """
    sums_by_fit = {fit_id: np.zeros(point.n_sums()) for fit_id, point in points.items()}
    for block in _deserialize_blocks(blocks):
        columns = _numeric_columns(block)
        for fit_id, point in points.items():
            _accumulate_partial_sums(sums_by_fit[fit_id], point, columns)
    for fit_id, sums in sums_by_fit.items():
        indices = np.flatnonzero(sums != 0).astype(np.int32)
        yield pa.record_batch(
            {
                "fit": np.full(len(indices), fit_id, np.int16),
                "cell": indices,
                "value": sums[indices],
            }
        )


def score_held_out(
    points: Mapping[int, EvaluationPoint],
    kept: Sequence[str],
    blocks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Score each model's held-out rows, yielding the ``kept`` columns followed by ``fit`` and ``log_odds``."""
    for block in _deserialize_blocks(blocks):
        columns = _numeric_columns(block)
        for fit_id, point in points.items():
            row_indices = np.flatnonzero(columns[point.held_out] > 0)
            *_, log_odds = _compute_features_and_logits(point, columns, row_indices)
            score_arrays = [np.full(len(row_indices), fit_id, np.int16), log_odds]
            yield pa.record_batch(
                [*block.select(kept).take(row_indices).columns, *score_arrays],
                [*kept, "fit", "log_odds"],
            )


def _deserialize_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        pa.ipc.open_stream(block.as_buffer()).read_next_batch()
        for batch in blocks
        for block in batch["block"]
    )


def _numeric_columns(block: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Return a block's features, labels, weights and holdout flags as NumPy arrays. Nulls become NaN."""
    names = (
        name
        for name in block.schema.names
        if name.startswith(("_feature_", "_target_"))
    )
    return {name: block[name].to_numpy(zero_copy_only=False) for name in names}


def _compute_features_and_logits(
    point: EvaluationPoint, columns: Mapping[str, np.ndarray], row_indices: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return the dense features (with intercept), category coefficient indices and log-odds of the given rows."""
    dense = np.array(
        [
            np.ones(len(row_indices)),
            *(
                columns[name][row_indices] - median
                for name, median in point.medians.items()
            ),
        ]
    )
    dense[np.isnan(dense)] = 0
    slots = []
    for name, (slot_range, mode) in point.categories.items():
        positions = columns[name][row_indices].astype(np.intp)
        slots.append(
            np.where(positions == MISSING_INDEX, mode, positions) + slot_range.start + 1
        )
    return dense, slots, _design_matvec(point.coefficients, dense, slots)


def _design_matvec(
    vector: np.ndarray, dense: np.ndarray, slots: list[np.ndarray]
) -> np.ndarray:
    # Sum term by term so identical rows get identical results regardless of their position in a block.
    return sum(factor * values for factor, values in zip(vector, dense)) + sum(
        vector[slot] for slot in slots
    )


def _accumulate_by_slot(
    totals: np.ndarray, amounts: np.ndarray, dense: np.ndarray, slots: list[np.ndarray]
) -> None:
    totals[: len(dense)] += dense @ amounts
    for slot in slots:
        np.add.at(totals, slot, amounts)


def _accumulate_partial_sums(
    sums: np.ndarray, point: EvaluationPoint, columns: Mapping[str, np.ndarray]
) -> None:
    row_indices = np.flatnonzero(columns[point.weight] > 0)
    weight = columns[point.weight][row_indices]
    label = columns[point.label][row_indices]
    dense, slots, log_odds = _compute_features_and_logits(point, columns, row_indices)

    # Compute both class probabilities separately to avoid losing precision near 0 or 1.
    positive_loss = np.logaddexp(0, -log_odds)
    negative_loss = np.logaddexp(0, log_odds)
    positive_prob = np.exp(-positive_loss)
    negative_prob = np.exp(-negative_loss)
    hessian_weights = weight * positive_prob * negative_prob
    if point.direction is not None:
        _accumulate_by_slot(
            sums,
            hessian_weights * _design_matvec(point.direction, dense, slots),
            dense,
            slots,
        )
        return

    n_coefficients = len(point.coefficients)
    core_indices = point.core()
    loss, gradient, hessian_diagonal, flat_hessian = np.split(
        sums, [1, 1 + n_coefficients, 1 + 2 * n_coefficients]
    )
    loss += weight @ (label * positive_loss + (1 - label) * negative_loss)
    _accumulate_by_slot(
        gradient,
        weight * ((1 - label) * positive_prob - label * negative_prob),
        dense,
        slots,
    )
    _accumulate_by_slot(hessian_diagonal, hessian_weights, dense**2, slots)

    hessian = flat_hessian.reshape(len(core_indices), -1)
    weighted_dense = dense * hessian_weights
    hessian[: len(dense), : len(dense)] += np.tril(weighted_dense @ dense.T)
    core_slots = [
        slot
        + (np.searchsorted(core_indices, slot_range.start + 1) - slot_range.start - 1)
        for slot, (name, (slot_range, _)) in zip(slots, point.categories.items())
        if name in point.in_core
    ]
    for index, core_slot in enumerate(core_slots):
        for column in range(len(dense)):
            hessian[:, column] += np.bincount(
                core_slot, weighted_dense[column], len(core_indices)
            )
        for other_slot in core_slots[:index]:
            np.add.at(
                flat_hessian,
                core_slot * len(core_indices) + other_slot,
                hessian_weights,
            )
