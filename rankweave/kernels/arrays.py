"""Conversions between Arrow batches and NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]


def flatten(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a one-dimensional NumPy array."""
    return pc.list_flatten(list_array).to_numpy(zero_copy_only=False)


def as_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return flatten(list_array).reshape(-1, width)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def group_into_lists(
    values: pa.Array | np.ndarray, row_idx: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into a list column by row index. ``row_idx`` must be sorted ascending."""
    offsets = np.searchsorted(row_idx, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def single_row_batch(**values) -> pa.RecordBatch:
    """Build a single-row record batch from column values."""
    return pa.record_batch({name: [value] for name, value in values.items()})


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield rows one at a time as dicts. Only suitable for a small number of large rows."""
    for row in slice_batches(batches, 1):
        yield from row.to_pylist()


def slice_batches(batches: Batches, max_rows: int) -> Batches:
    """Split batches into non-empty slices of at most ``max_rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def gather_tables(batches: Batches, min_rows: int) -> Iterator[pa.Table]:
    """Combine whole batches into tables of at least ``min_rows`` rows; the last may be smaller."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def split_by_keys(
    batches: Batches, *keys: str
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Split each sorted batch where the integer ``keys`` change; yield ``(key_values, slice)``."""
    for batch in batches:
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, batch.num_rows]):
            if end > start:
                yield key_values[start].tolist(), batch.slice(start, end - start)
