"""Scheduled segments match sequential SGD while vectorizing most updates."""

from collections import defaultdict
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankweave.kernels import schedule, sgd
from rankweave.kernels.segments import (
    Segment,
    model_column_slices,
    squared_errors,
    train_segment,
)
from rankweave.kernels.sgd import UpdateRule
from tests.brute_force import read_rating_triples

deterministic_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def sort_by_visit_order(users, items, ratings) -> list[np.ndarray]:
    order = np.lexsort((ratings, items, users))
    return [np.asarray(column)[order] for column in (users, items, ratings)]


def build_segment(visits: list[np.ndarray], rank: int) -> Segment:
    return Segment.from_bytes(
        Segment.build(*visits, np.arange(len(visits[0])), rank).to_bytes()
    )


def is_chained(segment: Segment) -> np.ndarray:
    return np.repeat(
        np.arange(len(segment.bounds) - 1) % 2 == 0, np.diff(segment.bounds)
    )


def run_sequential_updates(
    visits, segment: Segment, weights, counts, rule: UpdateRule
) -> np.ndarray:
    weights = weights.copy()
    lower_bound = 0 if rule.nonnegative else -np.inf
    rows = np.searchsorted(segment.users, visits[0])
    columns = np.searchsorted(segment.items, visits[1]) + len(segment.users)
    for step, (i, j, rating) in enumerate(zip(rows, columns, visits[2])):
        step_size = 2 * rule.rate(1, 7 + step)
        error = rating - weights[i] @ weights[j]
        for target, other in ((i, j), (j, i)):
            direction = (
                error * weights[other]
                - rule.reg_lambda * weights[target] / counts[target]
            )
            weights[target] = np.maximum(
                weights[target] + step_size * direction, lower_bound
            )
    return weights


@deterministic_settings
@given(seed=st.integers(0, 1000), nonnegative=st.booleans(), size=st.integers(1, 120))
def test_every_schedule_matches_sequential_updates(seed, nonnegative, size):
    rng = np.random.default_rng(seed)
    ids = (rng.zipf(1.2, (2, size)) * 7 + seed) % 23
    visits = sort_by_visit_order(*ids, rng.uniform(-1, 5, size))
    ranks = (1, 6)
    rule = UpdateRule(lambda epoch, steps: 0.5 / (20 + epoch + steps), 0.3, nonnegative)
    n_vectors = sum(len(set(side_ids)) for side_ids in ids)
    initial_weights = rng.normal(0.2, 0.3, (n_vectors, 7))
    counts = rng.integers(1, 9, n_vectors)
    for cost in (0, 12, 30, 10**9):
        with mock.patch.object(schedule, "LEVEL_COST", cost):
            segment, weights = build_segment(visits, rank=3), initial_weights.copy()
        train_segment(
            segment,
            weights,
            counts,
            [(cols, rule) for cols in model_column_slices(ranks)],
            1,
            7,
        )
        for cols in model_column_slices(ranks):
            expected = run_sequential_updates(
                visits, segment, initial_weights[:, cols], counts, rule
            )
            np.testing.assert_allclose(weights[:, cols], expected, atol=1e-12)


def test_only_hot_item_updates_run_sequentially_at_rank_three():
    users = np.arange(6000)
    items = np.where(users % 60 == 0, 0, users % 601)
    segment = build_segment([users, items, np.ones(6000)], rank=3)
    assert np.array_equal(is_chained(segment), segment.columns == 0)


def test_hot_user_updates_run_sequentially():
    users = np.maximum(np.arange(6000) - 500, 0)
    segment = build_segment([users, np.arange(6000) % 550, np.ones(6000)], rank=3)
    assert np.array_equal(is_chained(segment), segment.rows == 0)


def test_most_sample_ratings_run_in_wide_vectorized_levels(medium_dir):
    users, items, ratings = zip(*read_rating_triples(medium_dir))
    i, j = (np.unique(ids, return_inverse=True)[1] for ids in (users, items))
    n_levels = n_vectorized = n_low_degree = n_low_degree_vectorized = 0
    for block in range(4):
        mask = i % 2 * 2 + j % 2 == block
        segment = build_segment(
            sort_by_visit_order(i[mask], j[mask], np.array(ratings)[mask]), rank=3
        )
        counts = [np.bincount(ids)[ids] for ids in (segment.rows, segment.columns)]
        is_low_degree = np.maximum(*counts) < mask.sum() / 100
        is_vectorized = ~is_chained(segment)
        n_levels = n_levels + len(segment.bounds) // 2
        n_vectorized = n_vectorized + is_vectorized.sum()
        n_low_degree += is_low_degree.sum()
        n_low_degree_vectorized += (is_low_degree & is_vectorized).sum()
    assert n_vectorized > 20 * n_levels and n_vectorized > len(ratings) / 2
    assert n_low_degree_vectorized > 0.9 * n_low_degree


def test_item_update_uses_updated_user_vector_and_original_error():
    vectors = np.array([[1.0, 2.0], [3.0, 4.0]])
    visit = (0, 1, 5.0, 0.02, 1 - 0.02 / 1, 1 - 0.02 / 2)
    for bounds in ([0, 1], [0, 0, 1]):
        updated = vectors.copy()
        visits = sgd.Visits(*(np.array([value]) for value in visit))
        sgd.apply_updates(updated, visits, np.array(bounds), nonnegative=False)
        np.testing.assert_allclose(updated, [[0.62, 1.48], [2.8956, 3.7824]])


@pytest.mark.parametrize("n_segments", [1, 7, 200])
def test_squared_errors_handles_cells_spanning_segments(n_segments):
    rng = np.random.default_rng(0)
    visits = sort_by_visit_order(*rng.integers(0, 3, (2, 200)), rng.uniform(0, 5, 200))
    w, h = rng.normal(size=(2, 3, 5))
    parts = zip(*(np.array_split(column, n_segments) for column in visits))
    segments = (build_segment(part, 2) for part in parts)
    actual = squared_errors(
        ((seg, w[seg.users], h[seg.items]) for seg in segments), (2, 3)
    )

    cell_sums = defaultdict(float)
    for i, j, rating in zip(*visits):
        cell_sums[i, j] += rating
    for losses, cols in zip(actual, model_column_slices((2, 3))):
        errors = [
            np.array([cell_sums[i, j], v]) - w[i, cols] @ h[j, cols]
            for i, j, v in zip(*visits)
        ]
        np.testing.assert_allclose(losses, np.square(errors).sum(axis=0))
