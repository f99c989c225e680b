"""Approximate and heuristic results stay within their documented bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from rankweave.operators import clustering
from rankweave.operators.ratings import estimated_shape
from rankweave.plans import blocks, factors, losses, matrix
from rankweave.sources.versions import VersionedFolder
from tests.brute_force import filter_by_side, read_served_vectors, read_rating_triples
from tests.compare import assert_same_rows, collect_rows
from tests.datasets import read_rows, write_tables


def residuals_by_item(data_dir: str) -> dict[int, list[float]]:
    vectors = read_served_vectors(data_dir)
    residuals = defaultdict(list)
    for user, item, rating in read_rating_triples(data_dir):
        if ("W", user) in vectors and ("H", item) in vectors:
            residuals[item].append(rating - vectors["W", user] @ vectors["H", item])
    return residuals


def test_shape_estimates_are_within_tolerance(spark, any_dir):
    ratings = read_rating_triples(any_dir)
    n_ratings, *estimates = matrix.approx_matrix_shape(spark, any_dir).first()
    assert n_ratings == len(ratings)
    for estimate, key_slice in zip(
        estimates, (slice(0, 1), slice(1, 2), slice(0, 2)), strict=True
    ):
        assert estimate == pytest.approx(
            len({r[key_slice] for r in ratings}), rel=0.05, abs=2
        )


def test_shape_estimates_ignore_duplicates_and_row_order(spark):
    ratings = spark.range(200_000).selectExpr(
        "id DIV 2 AS user_id", "id % 30011 AS item_id"
    )
    baseline = estimated_shape(ratings.coalesce(1)).first()[1:]
    assert baseline == pytest.approx((100_000, 30_011, 200_000), rel=0.05)
    assert (
        estimated_shape(ratings.union(ratings).repartition(5)).first()[1:] == baseline
    )


def test_sampled_loss_is_accurate_and_deterministic(spark, any_dir, configure):
    errors = np.array(
        [e for residuals in residuals_by_item(any_dir).values() for e in residuals]
    )
    estimate = losses.approx_loss(spark, any_dir).first()
    assert abs(estimate.n_sampled - len(errors) / 10) <= 1.5 * math.sqrt(len(errors))
    assert abs(estimate.row_loss - sum(errors**2)) <= 15 * math.sqrt(sum(errors**4))
    configure("spark.sql.files.maxPartitionBytes", "1000")
    assert_same_rows(losses.approx_loss(spark, any_dir), [estimate])


def test_duplicate_ratings_are_sampled_independently(spark, tmp_path):
    vectors = [(1, [1.0, *[0.0] * 7])]
    ratings = [(1, 1, 3.0, None)] * 10_000
    data_dir = write_tables(
        tmp_path, ratings=ratings, user_factors=vectors, item_factors=vectors
    )
    n, row_loss, standard_error = losses.approx_loss(spark, data_dir).first()
    assert abs(n - 1000) <= 150
    assert (row_loss, standard_error) == pytest.approx(
        (10 * 4 * n, math.sqrt(90 * 16 * n))
    )


def test_residual_quantiles_are_within_rank_error_bound(spark, any_dir):
    errors = {
        item: np.abs(residuals)
        for item, residuals in residuals_by_item(any_dir).items()
    }
    rows = collect_rows(losses.approx_residual_quantiles(spark, any_dir))
    assert_same_rows(
        [row[:2] for row in rows], [(item, len(e)) for item, e in errors.items()]
    )
    for item, n, *quantiles in rows:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = 1 + np.flatnonzero(np.sort(errors[item]) == value)
            assert np.abs(ranks - probability * n).min() <= 0.005 * n + 1


def test_blocks_are_balanced_and_independent_of_row_order(
    spark, any_dir, as_if_huge, tmp_path
):
    ratings = read_rating_triples(any_dir)
    counts = Counter(
        key for user, item, _ in ratings for key in (("W", user), ("H", item))
    )
    rows = collect_rows(blocks.balanced_blocks(spark, any_dir))
    assert_same_rows(
        [row[:3] for row in rows], [(*key, n) for key, n in counts.items()]
    )
    loads = defaultdict(list)
    for side, _, n, block in rows:
        loads[side, block].append(n)
    assert set(loads) == {
        (side, block) for side in "WH" for block in range(16) if ratings
    }
    assert all(sum(load) - min(load) <= len(ratings) / 16 for load in loads.values())
    reversed_dir = write_tables(tmp_path, ratings=read_rows(any_dir, "ratings")[::-1])
    assert_same_rows(blocks.balanced_blocks(spark, reversed_dir), rows)


def test_spectrum_matches_dense_svd(spark, filled_dir):
    w, h = (
        np.array(list(filter_by_side(read_served_vectors(filled_dir), s).values()))
        for s in "WH"
    )
    sigma = np.linalg.svd(w @ h.T, compute_uv=False)[:8]
    expected = zip(range(1, 9), sigma.tolist(), (sigma**2 / sum(sigma**2)).tolist())
    assert_same_rows(factors.model_spectrum(spark, filled_dir), expected)


def test_spectrum_of_degenerate_models(spark, empty_dir, tmp_path):
    zero_spectrum = [(component, 0.0, None) for component in range(1, 9)]
    assert_same_rows(factors.model_spectrum(spark, empty_dir), zero_spectrum)
    users = [(1, [0.3] * 8), (2, [0.4] * 8)]
    items = [(1, [0.25] * 8)]
    data_dir = write_tables(tmp_path, user_factors=users, item_factors=items)
    expected = [(1, 1.0, 1.0), *((component, 0.0, 0.0) for component in range(2, 9))]
    assert_same_rows(factors.model_spectrum(spark, data_dir), expected, tolerance=1e-12)


def check_spectral_start(spark, data_dir: str) -> None:
    ratings = read_rating_triples(data_dir)
    ratings_by_cell = defaultdict(list)
    user_index, item_index = (
        {key: i for i, key in enumerate({r[s] for r in ratings})} for s in (0, 1)
    )
    for user, item, value in ratings:
        ratings_by_cell[user_index[user], item_index[item]].append(value)
    mean = np.mean([r[2] for r in ratings])
    centered = np.zeros((len(user_index) + 3, len(item_index)))
    for cell, values in ratings_by_cell.items():
        centered[cell] = np.mean(values) - mean

    rank = min(3, len(item_index))
    basis = np.full((len(item_index), rank), np.nan)
    singular_values = np.zeros(rank)
    for item, factor, weight, value in collect_rows(
        factors.approx_spectral_start(spark, data_dir)
    ):
        basis[item_index[item], factor], singular_values[factor] = weight, value
    np.testing.assert_allclose(basis.T @ basis, np.eye(rank), atol=1e-6)
    np.testing.assert_allclose(
        singular_values, np.linalg.norm(centered @ basis, axis=0), atol=1e-6
    )
    np.testing.assert_allclose(
        singular_values, np.linalg.svd(centered)[1][:rank], rtol=0.05, atol=1e-6
    )


def test_spectral_initialization_approximates_svd(spark, filled_dir):
    check_spectral_start(spark, filled_dir)


@pytest.mark.parametrize(
    "ratings",
    [
        pytest.param([(user, user % 20, 3.0) for user in range(40)], id="constant"),
        pytest.param([(1, item, item % 5 + 0.5) for item in range(30)], id="one_user"),
        pytest.param([(1, 1, 1.0), (2, 1, 4.0), (2, 2, 5.0)], id="two_items"),
    ],
)
def test_spectral_initialization_handles_low_rank_matrices(spark, tmp_path, ratings):
    check_spectral_start(
        spark, write_tables(tmp_path, ratings=[(*r, None) for r in ratings])
    )


def check_segments(spark, data_dir: str, output_dir: str) -> float:
    """Validate the user clusters and return the ratio of within-cluster to total sum of squares."""
    user_vectors = filter_by_side(read_served_vectors(data_dir), "W")
    rows = collect_rows(factors.cluster_users(spark, data_dir, output_dir))
    user_ids, labels, distances = map(np.array, zip(*rows))
    assert sorted(user_ids) == sorted(user_vectors)
    points = np.array([user_vectors[user] for user in user_ids])
    n_distinct = len(np.unique(points, axis=0))
    assert len(np.unique(np.c_[points, labels], axis=0)) == n_distinct
    assert set(labels) <= set(range(16)) and len(set(labels)) == min(16, n_distinct)

    centroids = {
        label: points[labels == label].mean(axis=0) for label in set(labels.tolist())
    }
    stored_df = (
        VersionedFolder(spark, output_dir)
        .current()
        .read("segments")
        .select("segment", "mean")
    )
    assert_same_rows(
        stored_df, [(label, centroid.tolist()) for label, centroid in centroids.items()]
    )
    assigned_dist = np.linalg.norm(
        points - [centroids[label] for label in labels], axis=1
    )
    np.testing.assert_allclose(distances, assigned_dist, atol=1e-9)
    nearest_dist = np.min(
        [np.linalg.norm(points - centroid, axis=1) for centroid in centroids.values()],
        axis=0,
    )
    assert np.mean(assigned_dist <= nearest_dist + 1e-12) >= 0.95
    return sum(assigned_dist**2) / ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_user_clusters_have_low_within_cluster_variance(spark, request, folder, out):
    assert check_segments(spark, request.getfixturevalue(folder), out) <= 0.55


@pytest.mark.parametrize("n_rare", [3, 20])
def test_clustering_when_seed_sample_misses_rare_vectors(
    spark, tmp_path, out, monkeypatch, n_rare
):
    monkeypatch.setattr(clustering, "SEEDING_SAMPLE", 20)
    users = [(user, [0.1 + (user < n_rare) * (user + 1)] * 8) for user in range(600)]
    check_segments(spark, write_tables(tmp_path, user_factors=users), out)


@pytest.mark.parametrize(
    "query", [factors.approx_spectral_start, factors.cluster_users]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert collect_rows(query(spark, empty_dir)) == []
