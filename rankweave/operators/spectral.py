"""SVD of matrices too large to materialize, computed from small Gram matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, concat, expr, posexplode

from rankweave.errors import NotConvergedError
from rankweave.functions.vectors import (
    constant_array,
    build_factor_array,
    seeded_vector,
)
from rankweave.kernels.arrays import as_lists, as_matrix
from rankweave.kernels.lanes import Step
from rankweave.model import ITEMS, USERS, FactorModel
from rankweave.operators.alternation import RatingGraph
from rankweave.operators.joins import HotKeys
from rankweave.operators.lanes import UserLanes
from rankweave.operators.ratings import average_cells, mean_rating
from rankweave.session import create_small_dataframe
from rankweave.storage import Scratch, materialize

NEGLIGIBLE_SHARE = 1e-6
OVERSAMPLING_DIMS = 9
# A small diagonal shift of A^T A keeps the basis linearly independent when A has low rank.
SHIFT_SHARE = 1e-4


def gram_matrix(df: DataFrame, vector_expr: str, width: int) -> np.ndarray:
    """Compute X^T X, where the SQL expression ``vector_expr`` gives the rows of X."""

    def compute_partial_gram(batches):
        total = np.zeros((width, width))
        for batch in batches:
            matrix = as_matrix(batch[0], width)
            total += matrix.T @ matrix
        yield pa.record_batch({"entry": np.arange(total.size), "value": total.ravel()})

    partial_sums = df.selectExpr(vector_expr).mapInArrow(
        compute_partial_gram, "entry bigint, value double"
    )
    gram = np.zeros((width, width))
    for entry, value in partial_sums.groupBy("entry").sum("value").collect():
        gram.flat[entry] = value
    return gram


def product_spectrum(model: FactorModel) -> DataFrame:
    """Return the singular values of WH in descending order, with their shares of the total energy.

    They are computed from the product of the square roots of the user and item Gram matrices,
    which has the same singular values.
    """

    def gram_sqrt(factors: DataFrame) -> np.ndarray:
        eigenvalues, eigenvectors = np.linalg.eigh(
            gram_matrix(factors, "vec", model.rank)
        )
        return eigenvectors * np.sqrt(eigenvalues.clip(min=0))

    sigmas = np.linalg.svd(
        gram_sqrt(model.users).T @ gram_sqrt(model.items), compute_uv=False
    )
    sigmas[sigmas < NEGLIGIBLE_SHARE * sigmas[0]] = 0
    energy = float(sigmas @ sigmas)
    rows = [
        (component, sigma, sigma**2 / energy if energy else None)
        for component, sigma in enumerate(sigmas.tolist(), start=1)
    ]
    schema = "component int, singular_value double, energy_share double"
    return create_small_dataframe(model.users.sparkSession, rows, schema)


def leading_item_vectors(
    ratings: DataFrame,
    rank: int,
    seed: int,
    tolerance: float = 0.1,
    max_iterations: int = 100,
) -> DataFrame:
    """Compute the leading right singular vectors of the centered rating matrix A.

    Each entry of A is a pair's mean rating minus the global mean. The result has the columns
    ``(item_id, factor, weight, singular_value)``. Subspace iteration runs until
    ``||A^T A v - sigma^2 v|| <= tolerance * sigma^2`` for every vector v; the relative error of
    sigma is roughly the square of that tolerance.
    Raises :class:`NotConvergedError` if it does not converge within ``max_iterations``.
    """
    centered = col("rating") - mean_rating(ratings)
    entries = average_cells(ratings).withColumn("rating", centered)
    graph = RatingGraph(entries, HotKeys(ratings, "user_id", "item_id"))
    sq_norms = graph.ratings.groupBy("item_id").agg(
        expr("sum(rating * rating) AS mass")
    )
    sq_norms = materialize(sq_norms)
    n_items, mean_sq_norm = sq_norms.selectExpr("count(*)", "avg(mass)").first()
    if not n_items:
        schema = "item_id bigint, factor int, weight double, singular_value double"
        return create_small_dataframe(ratings.sparkSession, [], schema)
    width = min(rank + OVERSAMPLING_DIMS, n_items)
    rank = min(rank, n_items)

    # High-norm columns dominate the leading vectors, so upweighting them speeds up convergence.
    initial_vec = build_factor_array(
        f"(draws[{{f}}] - 0.5) * sqrt(1 + mass / {mean_sq_norm or 1.0}D)", width
    )
    seeded = sq_norms.withColumn(
        "draws", seeded_vector(seed, f"'{ITEMS}'", "item_id", width)
    )
    basis = seeded.select("item_id", initial_vec.alias("vec"))
    product_step = Step(width, width, terms=np.multiply, finish=np.asarray)
    with Scratch(ratings.sparkSession) as scratch, Scratch(
        ratings.sparkSession
    ) as lane_scratch:
        lanes = graph.in_lanes(product_step, n_items, lane_scratch)
        for _ in range(max_iterations):
            augmented = _with_gram_product(
                graph, lanes, scratch.keep_only(basis), width, scratch
            )
            estimate = _RitzEstimate(
                gram_matrix(augmented, "concat(vec, image)", 2 * width)
            )
            if estimate.is_within(tolerance)[:rank].all():
                break
            next_vec = _multiply_by_matrix(
                concat("vec", "image"), estimate.next_basis()
            )
            basis = augmented.select("item_id", next_vec.alias("vec"))
        else:
            raise NotConvergedError(
                f"the vectors still move after {max_iterations} iterations"
            )
        augmented = materialize(augmented)

    weights = posexplode(_multiply_by_matrix(col("vec"), estimate.vectors[:, :rank]))
    singular_value = constant_array(np.sqrt(estimate.squares), "double")[col("factor")]
    item_weights = augmented.select("item_id", weights.alias("factor", "weight"))
    return item_weights.withColumn("singular_value", singular_value)


class _RitzEstimate:
    """Rayleigh-Ritz approximation in a basis V, computed from the Gram matrix of [V, A^T A V].

    ``squares`` holds the squared singular values in descending order, and ``V @ vectors`` gives
    the singular vectors.
    """

    def __init__(self, gram: np.ndarray):
        self._gram, self._width = gram, len(gram) // 2
        basis_gram, cross_gram = np.hsplit(gram[: self._width], 2)
        whitening = _whitening_matrix(basis_gram)
        eigenvalues, eigenvectors = np.linalg.eigh(whitening.T @ cross_gram @ whitening)
        self.squares = eigenvalues[::-1].clip(min=0)
        self.vectors = whitening @ eigenvectors[:, ::-1]
        self._shift = SHIFT_SHARE * self.squares[0]

    def is_within(self, tolerance: float) -> np.ndarray:
        image_gram = self._gram[self._width :, self._width :]
        squared_residuals = (
            np.diag(self.vectors.T @ image_gram @ self.vectors) - self.squares**2
        )
        return squared_residuals <= (tolerance * (self.squares + self._shift)) ** 2

    def next_basis(self) -> np.ndarray:
        """Return the matrix that maps [V, A^T A V] to the next orthonormal basis."""
        step = np.vstack([self._shift * self.vectors, self.vectors]) / (
            self.squares + self._shift
        )
        return step @ _whitening_matrix(step.T @ self._gram @ step)


def _with_gram_product(
    graph: RatingGraph,
    lanes: UserLanes | None,
    basis: DataFrame,
    width: int,
    scratch: Scratch,
) -> DataFrame:
    """Add an ``image`` column with the product of A^T A and the item vectors."""
    if lanes:
        per_item = lanes.item_sums(basis).withColumnRenamed("sums", "image")
        return scratch.keep(per_item.join(basis, "item_id"))
    sums = build_factor_array("sum(rating * vec[{f}])", width)
    per_user = scratch.keep(graph.across(ITEMS, basis, width).agg(sums.alias("vec")))
    per_item = graph.across(USERS, per_user, width).agg(sums.alias("image"))
    return scratch.keep(basis.join(per_item, "item_id"))


def _whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Return the matrix that orthonormalizes columns with the given Gram matrix."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvectors / np.sqrt(eigenvalues)


def _multiply_by_matrix(vector: Column, matrix: np.ndarray) -> Column:
    @arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        return as_lists(as_matrix(vectors, len(matrix)) @ matrix)

    return multiply(vector)
