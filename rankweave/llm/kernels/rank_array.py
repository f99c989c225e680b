"""Byte-pair encoding (BPE) merges on contiguous arrays of part boundaries and ranks.

A word starts as one part per byte. Each part's start boundary is stored alongside the rank of its
merge with the next part. Each step finds the lowest rank (leftmost on ties), deletes the boundary
between those two parts and recomputes the two adjacent ranks.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd

from rankweave.llm.kernels.runs import count_per_group

# Scanning is quadratic in word length, so longer words keep their ranks in a heap.
SHORT_WORD_BYTES = 256
NO_MERGE = 2**32 - 1
DELETED = -1


@dataclass(frozen=True)
class MergeTable:
    """Mergeable token id pairs and their merged ids, ordered by rank."""

    pairs: pd.Index
    merged: np.ndarray

    @classmethod
    def of(cls, merges: Iterable[tuple[int, int, int]]) -> MergeTable:
        """Build a table from ``(left, right, merged)`` ids in rank order.

        Duplicate pairs keep their last occurrence.
        """
        left, right, merged = np.array(list(merges), np.int64).reshape(-1, 3).T
        pairs = pd.Index(left << 32 | right)
        is_last = ~pairs.duplicated(keep="last")
        return cls(pairs[is_last], merged[is_last])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the rank of each id pair. Missing pairs give -1, which wraps to ``NO_MERGE``."""
        return self.pairs.get_indexer(left << 32 | right).astype(np.uint32)

    def rank(self, left: int, right: int) -> int:
        """Return the rank of a single pair, or ``NO_MERGE`` if it is missing."""
        return self._by_pair.get(left << 32 | right, NO_MERGE)

    @cached_property
    def _by_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}


def merge_words(
    tokens: np.ndarray, offsets: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges and return the resulting token ids and the token count per word.

    Input words must be non-empty and encoded as one id per byte.
    """
    tokens = tokens.astype(np.int64)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    ranks = table.ranks(tokens, np.roll(tokens, -1))
    ranks[offsets[1:] - 1] = NO_MERGE
    is_long = lengths > SHORT_WORD_BYTES
    _merge_short_words(tokens, ranks, starts[~is_long], lengths[~is_long], table)
    for word in map(slice, starts[is_long], offsets[1:][is_long]):
        tokens[word] = _merge_long_word(
            tokens[word].tolist(), ranks[word].tolist(), table
        )
    keep_mask = tokens != DELETED
    return tokens[keep_mask], count_per_group(keep_mask, offsets)


def _merge_short_words(
    tokens, initial_ranks, starts, lengths, table: MergeTable
) -> None:
    """Merge short words in place, batching words with the same part count as rows of a matrix.

    Each step reduces the part count by one, then adds the words that started with that count.
    """
    max_length = int(lengths.max(initial=1))
    boundaries = np.empty((0, max_length), np.int32)
    ranks = np.empty((0, max_length), np.uint32)
    for n_parts in range(max_length, 1, -1):
        new_rows = (starts[lengths == n_parts, None] + np.arange(n_parts)).astype(
            np.int32
        )
        boundaries = np.concatenate([boundaries, new_rows])
        ranks = np.concatenate([ranks, initial_ranks[new_rows]])

        columns = ranks.argmin(axis=1)
        min_indices = np.arange(len(ranks)) * n_parts + columns
        can_merge = ranks.take(min_indices) != NO_MERGE
        columns = columns[can_merge]
        min_indices = min_indices[can_merge]
        tokens[boundaries.take(min_indices)] = table.merged[ranks.take(min_indices)]
        tokens[boundaries.take(min_indices + 1)] = DELETED

        keep_mask = np.repeat(can_merge, n_parts)
        width = n_parts - 1
        keep_mask[min_indices + 1] = False
        boundaries = boundaries.ravel()[keep_mask]
        ranks = ranks.ravel()[keep_mask]
        merged = np.arange(len(columns)) * width + columns
        ranks[merged] = NO_MERGE
        stale = np.concatenate([merged[columns > 0] - 1, merged[columns < width - 1]])
        ranks[stale] = table.ranks(
            tokens[boundaries[stale]], tokens[boundaries[stale + 1]]
        )
        boundaries = boundaries.reshape(-1, width)
        ranks = ranks.reshape(-1, width)


def _merge_long_word(
    tokens: list[int], ranks: list[int], table: MergeTable
) -> list[int]:
    """Merge one word in the same order as the scan, using a heap and a linked boundary list."""
    size = len(tokens)
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    heap = [rank * size + start for start, rank in enumerate(ranks) if rank != NO_MERGE]
    heapify(heap)
    while heap:
        rank, start = divmod(heappop(heap), size)
        if ranks[start] != rank:
            continue
        right = next_start[start]
        tokens[start], tokens[right] = int(table.merged[rank]), DELETED
        ranks[start] = ranks[right] = NO_MERGE
        next_start[start] = next_start[right]
        prev_start[next_start[start]] = start
        for left in (prev_start[start], start):
            if left >= 0 and next_start[left] < size:
                ranks[left] = table.rank(tokens[left], tokens[next_start[left]])
                if ranks[left] != NO_MERGE:
                    heappush(heap, ranks[left] * size + left)
    return tokens
