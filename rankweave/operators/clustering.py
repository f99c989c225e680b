"""k-means over factor vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, expr

from rankweave.errors import NotConvergedError
from rankweave.functions.vectors import build_factor_array
from rankweave.kernels.arrays import as_matrix
from rankweave.operators.blockwise import sample_matrix, spread
from rankweave.session import create_small_dataframe
from rankweave.storage import materialize

SEEDING_SAMPLE = 8192
SEEDING_ITERATIONS = 15
SEGMENT_SCHEMA = "segment int, size bigint, mean array<double>"


def k_means(
    vectors: DataFrame,
    rank: int,
    k: int,
    seed: int,
    max_reassigned_fraction: float = 0.03,
    max_iterations: int = 100,
) -> tuple[DataFrame, DataFrame]:
    """Cluster a table consisting of an id column and ``vec``.

    Returns each id's ``segment`` and ``distance`` to its mean, and ``(segment, size, mean)``.
    Centers are seeded on a bounded sample and then refined on all vectors, until at most
    ``max_reassigned_fraction`` of them are closer to another segment's mean than to their own. No
    segment stays empty while another contains two distinct vectors. Raises
    :class:`NotConvergedError` if convergence takes more than ``max_iterations``.
    """
    key = vectors.columns[0]
    vectors = materialize(spread(vectors.toDF("id", "vec")))
    n_vectors = vectors.count()
    if not n_vectors:
        empty_assignments = vectors.selectExpr(
            f"id AS {key}", "0 AS segment", "0D AS distance"
        )
        return empty_assignments, create_small_dataframe(
            vectors.sparkSession, [], SEGMENT_SCHEMA
        )

    sample = sample_matrix(vectors, n_vectors, SEEDING_SAMPLE, rank)
    centers = _seed_centers(sample, k, np.random.default_rng(seed))
    means, sizes, _ = _assign_and_average(vectors, centers, centers)
    for _ in range(max_iterations):
        reseeded = (
            None if sizes.all() else _reseed_empty(vectors, centers, means, sizes)
        )
        next_centers = means if reseeded is None else reseeded
        next_means, next_sizes, n_reassigned = _assign_and_average(
            vectors, next_centers, centers
        )
        if reseeded is None and n_reassigned <= max_reassigned_fraction * n_vectors:
            break
        centers, means, sizes = next_centers, next_means, next_sizes
    else:
        raise NotConvergedError(
            f"segments still change after {max_iterations} iterations"
        )

    @arrow_udf("segment int, distance double")
    def assign_with_distance(column: pa.Array) -> pa.Array:
        points = as_matrix(column, rank)
        segments = _nearest_center(points, centers)
        distances = np.linalg.norm(points - means[segments], axis=1)
        return pa.StructArray.from_arrays(
            [segments, distances], ["segment", "distance"]
        )

    assignments = vectors.withColumn("placed", assign_with_distance("vec")).selectExpr(
        f"id AS {key}", "placed.*"
    )
    segments = [row for row in zip(range(k), sizes.tolist(), means.tolist()) if row[1]]
    return assignments, create_small_dataframe(
        vectors.sparkSession, segments, SEGMENT_SCHEMA
    )


def _assign_and_average(
    vectors: DataFrame, centers: np.ndarray, prev_centers: np.ndarray
):
    """Return segment means, sizes and the number of vectors reassigned since ``prev_centers``."""
    mean = build_factor_array("avg(vec[{f}])", centers.shape[1])
    summary = (
        vectors.withColumns(
            {
                "segment": _assign_segment(centers),
                "before": _assign_segment(prev_centers),
            }
        )
        .groupBy("segment")
        .agg(mean, count("*"), expr("count_if(segment != before)"))
    )
    means = centers.copy()
    sizes = np.zeros(len(centers), int)
    n_reassigned = 0
    for segment, center, size, n_new_members in summary.collect():
        means[segment], sizes[segment] = center, size
        n_reassigned += n_new_members
    return means, sizes, n_reassigned


def _reseed_empty(
    vectors: DataFrame, centers: np.ndarray, means: np.ndarray, sizes: np.ndarray
):
    """Reseed empty segments by splitting segments that contain distinct vectors.

    Returns the new centers, or None if no segment can be split.
    """
    extremes = (
        vectors.groupBy(_assign_segment(centers))
        .agg(F.min("vec"), F.max("vec"))
        .collect()
    )
    splittable = sorted(
        (row for row in extremes if row[1] != row[2]), key=lambda row: -sizes[row[0]]
    )
    reseeded = means.copy()
    for empty_segment, (segment, min_vec, max_vec) in zip(
        np.flatnonzero(sizes == 0), splittable
    ):
        reseeded[segment], reseeded[empty_segment] = min_vec, max_vec
    return reseeded if splittable else None


def _seed_centers(sample: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Initialize centers with k-means++ followed by a few Lloyd iterations."""
    centers = np.repeat(sample[[rng.integers(len(sample))]], k, axis=0)
    sq_distances = np.full(len(sample), np.inf)
    for i in range(1, k):
        sq_distances = np.minimum(
            sq_distances, ((sample - centers[i - 1]) ** 2).sum(axis=1)
        )
        if sq_distances.any():
            centers[i] = sample[
                rng.choice(len(sample), p=sq_distances / sq_distances.sum())
            ]
    for _ in range(SEEDING_ITERATIONS):
        segments = _nearest_center(sample, centers)
        for segment in np.unique(segments):
            centers[segment] = sample[segments == segment].mean(axis=0)
    return centers


def _assign_segment(centers: np.ndarray) -> Column:
    @arrow_udf("int")
    def find_nearest(column: pa.Array) -> pa.Array:
        return pa.array(_nearest_center(as_matrix(column, centers.shape[1]), centers))

    return find_nearest("vec")


def _nearest_center(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest center.

    Element-wise arithmetic, unlike a matrix product, gives identical points identical results.
    """
    distances = np.zeros((len(points), len(centers)))
    for point_values, center_values in zip(points.T, centers.T):
        distances += (point_values[:, None] - center_values) ** 2
    return distances.argmin(axis=1).astype(np.int32)
