"""Helpers for the code that runs on Arrow batches inside tasks."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Send a module's code along with the tasks that use it, so that executors need not have this package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``limit`` bytes or list items in ``column``. No row is cut."""
    for batch in batches:
        values = batch[column]
        sizes = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        sizes = sizes.fill_null(0).to_numpy()
        part = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
        starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts or binaries end to end, and the offsets between them. A null has no bytes."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between ``offsets`` as binaries, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


register_pickle_by_value(__name__)
