"""Signature trees over token sets, with a similarity join by dual-tree traversal."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

FAN_OUT = 4
WORDS_PER_STEP = 2**17
PARITY_WORDS = 16
PAIRS_PER_STEP = 2**15


class TreeLevel(NamedTuple):
    """One tree level. Each node stores the OR of its sets' bitmaps and their size and label ranges.

    Sets with the same label are already in the same cluster and need no comparison.
    """

    bitmaps: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray
    min_label: np.ndarray
    max_label: np.ndarray

    @classmethod
    def leaves(
        cls,
        vocabulary: np.ndarray,
        tokens: np.ndarray,
        rows: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
    ) -> TreeLevel:
        """Build one leaf per set, with one bit per token of a sorted vocabulary.

        Bits never collide, so overlaps are exact if the vocabulary covers one side of the join.
        """
        n_words = len(vocabulary) // 64 + 1
        bits = np.searchsorted(vocabulary, tokens)
        in_vocabulary = vocabulary.take(bits, mode="clip") == tokens
        bits = bits[in_vocabulary]
        rows = rows[in_vocabulary]
        bitmaps = np.zeros(len(sizes) * n_words, np.uint64)
        masks = np.uint64(1) << (bits % 64).astype(np.uint64)
        np.bitwise_or.at(bitmaps, rows * n_words + bits // 64, masks)
        return cls(bitmaps.reshape(-1, n_words), sizes, sizes, labels, labels)

    def parents(self) -> TreeLevel:
        """Build the parent level by aggregating groups of ``FAN_OUT`` nodes."""
        starts = np.arange(0, len(self.bitmaps), FAN_OUT)
        reducers = np.bitwise_or, np.minimum, np.maximum, np.minimum, np.maximum
        return TreeLevel(
            *(
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self)
            )
        )


def find_similar_pairs(
    left: TreeLevel, right: TreeLevel, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return node pairs that may hold differently labelled sets with similarity >= ``threshold``.

    Only children of candidate pairs from the parent level are checked. The test is exact for leaves.
    """
    if len(left.bitmaps) == len(right.bitmaps) == 1:
        a = b = np.zeros(1, np.int64)
    else:
        parent_pairs = find_similar_pairs(left.parents(), right.parents(), threshold)
        children = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
        a, b = (
            (nodes[:, None] * FAN_OUT + child).ravel()
            for nodes, child in zip(parent_pairs, children)
        )
        in_bounds = (a < len(left.bitmaps)) & (b < len(right.bitmaps))
        a, b = a[in_bounds], b[in_bounds]

    def can_reach_threshold(overlap: np.ndarray) -> np.ndarray:
        sizes = np.maximum(left.min_size[a], overlap) + np.maximum(
            right.min_size[b], overlap
        )
        return (
            overlap * threshold.denominator >= (sizes - overlap) * threshold.numerator
        )

    labels_differ = (left.min_label[a] != right.max_label[b]) | (
        left.max_label[a] != right.min_label[b]
    )
    is_candidate = labels_differ & can_reach_threshold(
        np.minimum(left.max_size[a], right.max_size[b])
    )
    a, b = a[is_candidate], b[is_candidate]
    is_candidate = can_reach_threshold(_shared_bits(left.bitmaps, right.bitmaps, a, b))
    return a[is_candidate], b[is_candidate]


def parity_bitmaps(tokens: np.ndarray, rows: np.ndarray, n_sets: int) -> np.ndarray:
    """Build one bitmap per set by flipping one bit per token.

    The Hamming distance between two bitmaps is at most the size of their sets' symmetric difference.
    """
    bitmaps = np.zeros(n_sets * PARITY_WORDS, np.uint64)
    masks = np.uint64(1) << (tokens % 64).astype(np.uint64)
    np.bitwise_xor.at(bitmaps, rows * PARITY_WORDS + tokens // 64 % PARITY_WORDS, masks)
    return bitmaps.reshape(-1, PARITY_WORDS)


def find_pairs_within_hamming_distance(
    left: np.ndarray,
    right: np.ndarray,
    left_budgets: np.ndarray,
    right_budgets: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of parity bitmaps whose Hamming distance is within their combined budget.

    Unrelated bitmaps differ in half their bits, so bitmaps are XOR-folded to about four times the
    budget before comparison.
    """
    n_words = PARITY_WORDS
    while n_words > 1 and 8 * n_words >= left_budgets.max() + right_budgets.max():
        n_words //= 2
    left, right = (
        np.bitwise_xor.reduce(
            side.view(np.uint64).reshape(len(side), -1, n_words), axis=1
        ).T.copy()
        for side in (left, right)
    )
    batch_size = 1 + PAIRS_PER_STEP // right.shape[1]
    for start in range(0, left.shape[1], batch_size):
        slack = left_budgets[start : start + batch_size, None] + right_budgets
        for left_words, right_words in zip(left, right):
            slack -= np.bitwise_count(
                left_words[start : start + batch_size, None] ^ right_words
            )
        if slack.max() >= 0:
            rows, columns = np.nonzero(slack >= 0)
            yield start + rows, columns


def _shared_bits(
    left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    counts = np.empty(len(a), np.int64)
    batch_size = 1 + WORDS_PER_STEP // left.shape[1]
    for start in range(0, len(a), batch_size):
        pairs = slice(start, start + batch_size)
        counts[pairs] = np.bitwise_count(left[a[pairs]] & right[b[pairs]]).sum(axis=1)
    return counts
