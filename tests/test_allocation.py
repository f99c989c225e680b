"""Test that allocation respects both limits, is maximal, and scores close to sequential greedy."""

import math
from collections import Counter

import numpy as np
import pytest

from rankweave.kernels.allocation import build_aligned_trees, allocate_greedily
from rankweave.model import FactorModel
from rankweave.operators import allocation
from rankweave.plans.inputs import VIEWS
from rankweave.session import create_small_dataframe
from tests.compare import assert_same_rows, collect_rows, run_sql


def read_candidates(data_dir: str) -> tuple[list[tuple], int]:
    """Return the candidate user-item pairs and the default per-item limit."""
    unrated_sql = (
        "FROM products ANTI JOIN ratings USING (user_id, item_id) WHERE prediction > 0"
    )
    counts_sql = "SELECT (SELECT count(*) FROM users), (SELECT count(*) FROM items)"
    [(n_users, n_items)] = run_sql(f"{VIEWS} {counts_sql}", data_dir)[1]
    return run_sql(f"{VIEWS} {unrated_sql}", data_dir)[1], math.ceil(
        4 * n_users / max(1, n_items)
    )


def one_by_one(
    candidates: list[tuple], per_user: int, per_item: int, initial=()
) -> list[tuple]:
    """Greedily extend ``initial`` in descending prediction order, subject to both limits."""
    allocated = {row[:2]: row for row in initial}
    user_counts, item_counts = (
        Counter(row[side] for row in initial) for side in (0, 1)
    )
    for user, item, prediction in sorted(
        candidates, key=lambda row: (-row[2], row[:2])
    ):
        if (
            user_counts[user] < per_user
            and item_counts[item] < per_item
            and (user, item) not in allocated
        ):
            user_counts[user] += 1
            item_counts[item] += 1
            allocated[user, item] = user, item, prediction
    return list(allocated.values())


def assert_valid_allocation(
    allocated: list[tuple], candidates: list[tuple], per_user: int, per_item: int
) -> None:
    pairs = {row[:2] for row in allocated}
    assert_same_rows(allocated, [row for row in candidates if row[:2] in pairs])
    for side, limit in enumerate((per_user, per_item)):
        assert max(Counter(row[side] for row in allocated).values(), default=0) <= limit
    assert len(one_by_one(candidates, per_user, per_item, allocated)) == len(allocated)
    baseline = one_by_one(candidates, per_user, per_item)
    assert sum(row[2] for row in allocated) >= 0.97 * sum(row[2] for row in baseline)


@pytest.mark.parametrize("n_items, per_item", [(256, 19), (20, 240), (256, 6)])
def test_partitioned_allocation_approximates_sequential_greedy(
    spark, monkeypatch, n_items, per_item
):
    monkeypatch.setattr(allocation, "USERS_PER_MARKET", 300)
    monkeypatch.setattr(allocation, "ITEMS_PER_MARKET", 128)
    monkeypatch.setattr(allocation, "MIN_ITEMS_PER_REGION", 32)
    rng = np.random.default_rng(0)
    w, h = (rng.normal(0.7, 0.4, (n, 4)) for n in (1200, n_items))
    w[:400], w[-3:] = w[0], [[0] * 4, [-1] * 4, [-1, -1, -1, 2]]
    rated = {
        (int(u), int(rng.integers(n_items))) for u in rng.integers(1200, size=5000)
    }
    users = create_small_dataframe(
        spark, enumerate(w.tolist()), "user_id bigint, vec array<double>"
    )
    items = create_small_dataframe(
        spark, enumerate(h.tolist()), "item_id bigint, vec array<double>"
    )
    ratings = create_small_dataframe(
        spark, [*rated, *rated, (None, 0)], "user_id bigint, item_id bigint"
    )
    allocated = collect_rows(
        allocation.allocate(FactorModel(users, items, 4), ratings, 3, per_item)
    )
    scores = np.ndenumerate(w @ h.T)
    assert_valid_allocation(
        allocated,
        [(*pair, x) for pair, x in scores if x > 0 and pair not in rated],
        3,
        per_item,
    )


def test_regions_are_balanced_and_group_users_with_high_scoring_items():
    rng = np.random.default_rng(0)
    users, items = rng.normal(size=(2, 1600, 3))
    users[:800] = users[0]
    trees = build_aligned_trees(users, items, 3)
    draws = np.linspace(0, 1, 1600)
    regions = [
        tree.locate(vectors, draws) for tree, vectors in zip(trees, (users, items))
    ]
    assert all(abs(np.bincount(region_ids) - 200).max() <= 3 for region_ids in regions)
    scores = users @ items.T
    assert scores[regions[0][:, None] == regions[1]].mean() > scores.mean() + 0.5


@pytest.mark.parametrize("decimals", [1, 12])
def test_kernel_matches_sequential_greedy_without_full_sort(monkeypatch, decimals):
    rng = np.random.default_rng(0)
    scores = (rng.normal(0.5, 0.4, (600, 4)) @ rng.normal(0.5, 0.4, (4, 200))).round(
        decimals
    )
    row_capacity = rng.integers(0, 4, 600)
    column_capacity = rng.integers(0, 13, 200)
    expected = []
    remaining = [row_capacity.tolist(), column_capacity.tolist()]
    for flat_idx in np.argsort(-scores.ravel(), kind="stable").tolist():
        row, column = divmod(flat_idx, 200)
        if scores[row, column] > 0 and remaining[0][row] and remaining[1][column]:
            remaining[0][row] -= 1
            remaining[1][column] -= 1
            expected.append(flat_idx)
    argsort, sort_sizes = np.argsort, []
    monkeypatch.setattr(
        np,
        "argsort",
        lambda x, **kwargs: sort_sizes.append(len(x)) or argsort(x, **kwargs),
    )
    assert allocate_greedily(scores, row_capacity, column_capacity).tolist() == expected
    assert sum(sort_sizes) < scores.size / 3
