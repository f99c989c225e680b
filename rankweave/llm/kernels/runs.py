"""Index arithmetic on flat arrays of contiguous groups."""

from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa

from rankweave.kernels.arrays import Batches


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key changes."""
    starts = np.zeros(len(keys[0]), bool)
    starts[:1] = True
    for key in keys:
        starts[1:] |= key[1:] != key[:-1]
    return starts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each group, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split elements into slices that total under twice ``target_size`` or hold one element."""
    is_first = run_starts(lengths_to_offsets(sizes)[:-1] // target_size) | (
        sizes > target_size
    )
    return starmap(slice, pairwise([*np.flatnonzero(is_first).tolist(), len(sizes)]))


def count_per_group(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each group."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[1:] > ends[:-1]
    return starts[is_first], ends[np.roll(is_first, -1)]


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def gather_complete_groups(
    batches: Batches, keys: list[str], target_rows: int
) -> Iterator[pa.Table]:
    """Combine batches sorted by integer ``keys`` into tables of about ``target_rows`` rows.

    Groups are never split, so use this for groups of bounded size, such as one per document.
    """
    buffer, n_rows = [], 0
    for batch in batches:
        n_rows += batch.num_rows
        if n_rows >= target_rows and batch.num_rows:
            last_group_start = np.flatnonzero(
                run_starts(*(batch[key].to_numpy() for key in keys))
            )[-1]
            if last_group_start:
                yield pa.Table.from_batches([*buffer, batch.slice(0, last_group_start)])
                batch = batch.slice(last_group_start)
                buffer, n_rows = [], batch.num_rows
        buffer.append(batch)
    if n_rows:
        yield pa.Table.from_batches(buffer)


def gather_tables_by_bytes(batches: Batches, target_bytes: int) -> Iterator[pa.Table]:
    """Combine batches into tables, flushing whenever the buffer reaches ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
