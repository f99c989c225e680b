"""Level scheduling of a segment's visits (SGD updates) so that most can be vectorized.

A visit depends only on the previous visits of its user and its item. Visits at the same dependency
depth share no vectors and form a *level*. A hot id with thousands of visits would force thousands
of narrow levels, so visits of the few hottest ids do not count towards the depth. They run
sequentially in *chains* between the levels.

A schedule is a sequence of *stages* that alternate between chains and levels, starting with a
chain. Chains may be empty.
"""

from typing import NamedTuple

import numpy as np

# Costs are relative to updating one factor for one visit in a chain.
LEVEL_COST = 70
VISIT_COST = 2


class Schedule(NamedTuple):
    """The execution order of the visits and the stage boundaries within that order."""

    order: np.ndarray
    bounds: np.ndarray


def schedule_visits(rows: np.ndarray, columns: np.ndarray, rank: int) -> Schedule:
    """Schedule visits that are sorted by row and then by column.

    The schedule is tuned for ``rank``, but gives the same weights as the input order at any rank.
    """
    visit_cost = VISIT_COST + rank
    is_chained = _select_hot_id_visits(rows, columns, visit_cost)
    depths = _dependency_depths(rows, columns, ~is_chained)
    widths = np.bincount(depths[~is_chained], minlength=depths.max() + 1)
    is_wide = widths * visit_cost > LEVEL_COST
    in_level = is_wide[depths] & ~is_chained
    stages = 2 * np.cumsum(is_wide)[depths] - in_level
    # Column-major order preserves the dependencies and lets a chain reuse the loaded item vector.
    order = np.argsort(
        (stages * (columns.max() + 1) + columns) * len(rows) + np.arange(len(rows))
    )
    return Schedule(order, np.append(0, np.cumsum(np.bincount(stages))))


def _select_hot_id_visits(
    rows: np.ndarray, columns: np.ndarray, visit_cost: int
) -> np.ndarray:
    """Flag the visits of hot ids that cost less to chain than the levels they would add."""
    row_counts = np.bincount(rows)
    column_counts = np.bincount(columns)
    counts = np.sort(np.concatenate([row_counts, column_counts, [0]]))[::-1]
    costs = LEVEL_COST * counts + visit_cost * (np.cumsum(counts) - counts)
    threshold = counts[costs.argmin()]
    return (row_counts > threshold)[rows] | (column_counts > threshold)[columns]


def _dependency_depths(
    rows: np.ndarray, columns: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the length of the longest dependency path ending at each visit.

    Only visits flagged in the boolean mask ``counts`` add to the length.
    """
    row_depth = [0] * (rows.max() + 1)
    column_depth = [0] * (columns.max() + 1)
    depths = []
    for i, j, increment in zip(
        rows.tolist(), columns.tolist(), counts.astype(int).tolist()
    ):
        left, above = row_depth[i], column_depth[j]
        row_depth[i] = column_depth[j] = depth = (
            above if above > left else left
        ) + increment
        depths.append(depth)
    return np.array(depths)
