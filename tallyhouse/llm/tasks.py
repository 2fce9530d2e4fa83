"""Array helpers for executor-side code that processes one Arrow batch at a time."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from types import ModuleType
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def get_process_singleton(name: str, factory: Callable[[], Any]) -> Any:
    """Return the named singleton, created on first use and reused by the worker's later tasks.

    Task code is pickled by value and gets fresh globals each time, so the object is cached in a
    separate module in ``sys.modules``.
    """
    module_name = "tallyhouse_worker_state"
    state = vars(sys.modules.setdefault(module_name, ModuleType(module_name)))
    if name not in state:
        state[name] = factory()
    return state[name]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_run_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def split_by_cost(
    batch: pa.RecordBatch, costs: np.ndarray, budget: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices that each cost less than ``budget``, excluding their last row."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(costs)[:-1] // budget, prepend=-1))
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def split_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``size`` bytes of ``column``, which must be non-null."""
    for batch in batches:
        yield from split_by_cost(
            batch, pc.binary_length(batch[column]).to_numpy(), size
        )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary array, with one row per pair of consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a non-null binary or string column. The inverse of :func:`to_binary`."""
    rows = column.cast(pa.large_binary())
    if isinstance(rows, pa.ChunkedArray):
        rows = rows.combine_chunks()
    _, byte_offsets, data = rows.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64, len(rows) + 1, 8 * rows.offset)
    values = np.frombuffer(data[byte_offsets[0] : byte_offsets[-1]], dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def as_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width`` (default: the max length)."""
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    values = list_array.flatten().to_numpy()
    matrix = np.zeros((len(list_array), max(lengths.max(), width or 0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]
