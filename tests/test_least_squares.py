from collections import defaultdict

import numpy as np
import pytest

from rankweave.plans import solvers
from rankweave.plans.inputs import load_ratings, load_served_model
from tests.brute_force import (
    split_at_cutoff,
    solve_ridge,
    root_mean_square,
    read_served_vectors,
    read_start_vectors,
    read_rating_triples,
    to_weight_rows,
)
from tests.compare import assert_same_rows, collect_rows


def build_adjacency_lists(data_dir: str, side: str) -> dict[tuple, list[tuple]]:
    """Map each (side, id) key to a list of ((opposite side, id), rating) pairs."""
    adjacency = defaultdict(list)
    for user, item, rating in read_rating_triples(data_dir):
        key, neighbor = (("W", user), ("H", item))[:: 1 if side == "W" else -1]
        adjacency[key].append((neighbor, rating))
    return adjacency


def run_reference_als(data_dir: str) -> list[tuple]:
    vectors, solved = read_start_vectors(data_dir), {}
    for side in "WH" * 3:
        for key, ratings in build_adjacency_lists(data_dir, side).items():
            vectors[key] = solved[key] = solve_ridge(
                [(vectors[neighbor], r) for neighbor, r in ratings], 0.1
            )
    return to_weight_rows(solved)


def test_als_matches_reference(spark, any_dir):
    assert_same_rows(
        solvers.fit_alternating_least_squares(spark, any_dir),
        run_reference_als(any_dir),
    )


def test_als_with_salted_joins_matches_reference(spark, odd_dir, as_if_huge):
    assert_same_rows(
        solvers.fit_alternating_least_squares(spark, odd_dir),
        run_reference_als(odd_dir),
    )


@pytest.mark.parametrize("settings", [{"reg_lambda": 0.0}, {"sweeps": 0}])
def test_als_rejects_invalid_parameters(spark, odd_dir, settings):
    with pytest.raises(ValueError):
        solvers.fit_alternating_least_squares(spark, odd_dir, **settings)


def test_bias_baseline_matches_reference(spark, filled_dir):
    mean = float(np.mean([row[2] for row in read_rating_triples(filled_dir)]))
    biases = defaultdict(float)
    for side in "HW" * 5:
        for key, ratings in build_adjacency_lists(filled_dir, side).items():
            biases[key] = sum(
                r - mean - biases[neighbor] for neighbor, r in ratings
            ) / (len(ratings) + 3)
    expected = [(*key, bias, mean) for key, bias in biases.items()]
    assert_same_rows(solvers.fit_bias_baseline(spark, filled_dir), expected)


def test_fold_in_uses_only_stored_vectors(spark, any_dir):
    stored_vectors = read_served_vectors(any_dir)
    expected = []
    for key, ratings in (
        build_adjacency_lists(any_dir, "W") | build_adjacency_lists(any_dir, "H")
    ).items():
        matched = [
            (stored_vectors[neighbor], r)
            for neighbor, r in ratings
            if neighbor in stored_vectors
        ]
        if matched and key not in stored_vectors:
            expected += [
                (*row, len(matched))
                for row in to_weight_rows({key: solve_ridge(matched, 0.1)})
            ]
    assert_same_rows(solvers.fold_in_new_ids(spark, any_dir), expected)


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_biased_model_generalizes_and_factors_reduce_training_error(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    training, held_out = split_at_cutoff(data_dir)
    rows = collect_rows(solvers.fit_with_biases(spark, data_dir))
    mean = np.mean([rating[2] for rating in training])
    assert [row[2] for row in rows] == pytest.approx([mean] * len(rows))
    assert {row[:2] for row in rows} == {
        k for u, i, _ in training for k in (("W", u), ("H", i))
    }
    model = defaultdict(lambda: (0.0, [0.0] * 3), {row[:2]: row[3:] for row in rows})

    def compute_rmse(ratings: list[tuple], with_vectors: bool = True) -> float:
        samples = ((model["W", u], model["H", i], r) for u, i, r in ratings)
        return root_mean_square(
            r - mean - w[0] - h[0] - with_vectors * np.dot(w[1], h[1])
            for w, h, r in samples
        )

    assert compute_rmse(held_out) <= 0.93 * root_mean_square(
        r - mean for *_, r in held_out
    )
    assert compute_rmse(training) <= 0.95 * compute_rmse(training, with_vectors=False)


@pytest.mark.parametrize("query", [solvers.fit_bias_baseline, solvers.fit_with_biases])
def test_empty_input_returns_empty_model(spark, empty_dir, query):
    assert collect_rows(query(spark, empty_dir)) == []
