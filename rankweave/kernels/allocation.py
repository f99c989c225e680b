"""Kernels that partition users and items into matching regions and allocate within a region."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

PAIRS_PER_STEP = 2048
# Each round sorts only about the top 1/N of the remaining pairs, using a sampled score threshold.
CANDIDATE_SORT_RATIO = 24
SAMPLED_PAIRS = 4096
ROWS_PER_BLOCK = 32
# Approximate fraction of the variance along a direction that remains after a median split.
RESIDUAL_VARIANCE_RATIO = 1 / 3
# Maximum relative perturbation added to projections so that identical vectors can be split.
JITTER = 1e-9


@dataclass(frozen=True)
class BisectionTree:
    """Binary tree with one split direction per level and node medians stored in heap order."""

    directions: np.ndarray
    medians: np.ndarray
    jitter: float

    @classmethod
    def of(cls, sample: np.ndarray, directions: np.ndarray) -> BisectionTree:
        """Build a tree by splitting a sample at the median along one direction per level.

        The sample must have at least one row per leaf.
        """
        projections = sample @ directions.T
        jitter = JITTER * (np.abs(projections).max(initial=0) or 1)
        projections += jitter * np.linspace(0, 1, len(sample))[:, None]
        medians, groups = [np.nan], [np.arange(len(sample))]
        for level_projections in projections.T:
            sorted_groups = (rows[level_projections[rows].argsort()] for rows in groups)
            groups = [
                half for rows in sorted_groups for half in np.array_split(rows, 2)
            ]
            medians += [level_projections[upper_half[0]] for upper_half in groups[1::2]]
        return cls(directions, np.array(medians), jitter)

    def locate(self, vectors: np.ndarray, tie_breakers: np.ndarray) -> np.ndarray:
        """Return the leaf index of each vector, given a per-vector tie-breaker between 0 and 1."""
        nodes = np.ones(len(vectors), np.int64)
        for direction in self.directions:
            projections = (vectors * direction).sum(axis=1) + self.jitter * tie_breakers
            nodes = 2 * nodes + (projections >= self.medians[nodes])
        return nodes - len(self.medians)


def build_aligned_trees(
    users: np.ndarray, items: np.ndarray, depth: int
) -> list[BisectionTree]:
    """Build user and item trees from samples so that leaves with the same index score well together.

    Excluding the means, which are independent of the pairing, a prediction is the sum over singular
    directions of the user's projection times the item's projection. The total is maximized by
    pairing high user projections with high item projections.
    """

    def compute_covariance_root(vectors: np.ndarray) -> np.ndarray:
        centered = vectors - vectors.mean(axis=0)
        eigenvalues, eigenvectors = np.linalg.eigh(centered.T @ centered / len(vectors))
        return eigenvectors * np.sqrt(eigenvalues.clip(min=0))

    user_root = compute_covariance_root(users)
    item_root = compute_covariance_root(items)
    u, singular_values, vt = np.linalg.svd(user_root.T @ item_root)
    split_axes = []
    for _ in range(depth):
        split_axes.append(singular_values.argmax())
        singular_values[split_axes[-1]] *= RESIDUAL_VARIANCE_RATIO
    return [
        BisectionTree.of(users, (vt @ item_root.T)[split_axes]),
        BisectionTree.of(items, (u.T @ user_root.T)[split_axes]),
    ]


def products(users: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Compute all user-item dot products, summed in factor order so equal vectors tie exactly."""
    scores = np.zeros((len(users), len(items)))
    item_factors = items.T.copy()
    for start in range(0, len(users), ROWS_PER_BLOCK):
        block = slice(start, start + ROWS_PER_BLOCK)
        for w, h in zip(users[block].T, item_factors):
            scores[block] += w[:, None] * h
    return scores


def allocate_greedily(
    scores: np.ndarray, row_capacity: np.ndarray, col_capacity: np.ndarray
) -> np.ndarray:
    """Greedily allocate positive-score pairs within capacity and return their flat indices.

    Pairs are processed by descending score, with ties broken by lowest index. For most pairs, the
    row or column is full before they are reached, so each round sorts only the top scores and the
    next round continues with the rows and columns that still have capacity.
    """
    row_capacity = row_capacity.copy()
    col_capacity = col_capacity.copy()
    allocated = []
    rows = np.flatnonzero(row_capacity > 0)
    columns = np.flatnonzero(col_capacity > 0)
    pending_scores = scores.take(rows, axis=0).take(columns, axis=1)
    while (top_indices := _top_score_indices(pending_scores.ravel())).size:
        pending_scores.flat[top_indices] = 0
        row_idx, col_idx = np.divmod(top_indices, len(columns))
        allocated += _allocate_in_order(
            rows[row_idx], columns[col_idx], row_capacity, col_capacity
        )
        row_mask = row_capacity[rows] > 0
        col_mask = col_capacity[columns] > 0
        pending_scores = pending_scores.compress(row_mask, axis=0).compress(
            col_mask, axis=1
        )
        rows, columns = rows[row_mask], columns[col_mask]
    return np.array(allocated, np.int64)


def _top_score_indices(scores: np.ndarray) -> np.ndarray:
    """Return the indices of all positive scores at or above a threshold, by descending score.

    The result is empty only if no positive scores remain.
    """
    is_candidate = scores > 0
    if np.count_nonzero(is_candidate) > SAMPLED_PAIRS:
        sample = scores[
            np.random.default_rng(0).integers(len(scores), size=SAMPLED_PAIRS)
        ]
        if (sample := np.sort(sample[sample > 0])).size:
            is_candidate = (
                scores
                >= sample[
                    -1 - min(SAMPLED_PAIRS // CANDIDATE_SORT_RATIO, len(sample) - 1)
                ]
            )
    indices = np.flatnonzero(is_candidate)
    return indices[np.argsort(-scores[indices], kind="stable")]


def _allocate_in_order(
    rows: np.ndarray,
    columns: np.ndarray,
    row_capacity: np.ndarray,
    col_capacity: np.ndarray,
) -> Iterator[int]:
    """Yield the flat index of each pair within capacity, decrementing the capacities in place."""
    for start in range(0, len(rows), PAIRS_PER_STEP):
        batch = slice(start, start + PAIRS_PER_STEP)
        eligible = (row_capacity[rows[batch]] > 0) & (col_capacity[columns[batch]] > 0)
        for row, column in zip(
            rows[batch][eligible].tolist(), columns[batch][eligible].tolist()
        ):
            if row_capacity[row] and col_capacity[column]:
                row_capacity[row] -= 1
                col_capacity[column] -= 1
                yield row * len(col_capacity) + column
