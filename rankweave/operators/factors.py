"""Build factor vectors and convert them to and from coordinate (COO) format."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, size, when

from rankweave.functions.vectors import (
    all_finite,
    all_zero,
    is_finite,
    coalesce_to_zeros,
    build_factor_array,
    seeded_vector,
)
from rankweave.model import ITEMS, USERS, FactorModel
from rankweave.operators.indexing import IdIndex
from rankweave.operators.ratings import count_ratings


def pack_cells(w_cells: DataFrame, h_cells: DataFrame, rank: int) -> FactorModel:
    """Build a model from ``(user_id, factor, weight)`` and ``(factor, item_id, weight)`` cells.

    Missing, null and non-finite weights become 0, out-of-range factors are ignored, and duplicate
    cells are deduplicated by keeping the maximum weight.
    """
    vector = build_factor_array(
        "coalesce(max(weight) FILTER (WHERE factor = {f}), 0D)", rank
    )

    def pack(cells: DataFrame, key: str) -> DataFrame:
        return (
            cells.filter(f"factor BETWEEN 0 AND {rank - 1}")
            .withColumn("weight", when(is_finite("weight"), col("weight")))
            .groupBy(key)
            .agg(vector.alias("vec"))
        )

    return FactorModel(pack(w_cells, "user_id"), pack(h_cells, "item_id"), rank)


def unpack_cells(model: FactorModel) -> DataFrame:
    """Return one ``(side, row_id, col_id, weight)`` row per vector element.

    Users are the rows of W and items are the columns of H.
    """

    def unpack(vectors: DataFrame, side: str, row: str, column: str) -> DataFrame:
        return vectors.selectExpr(
            "*", "posexplode(vec) AS (factor, weight)"
        ).selectExpr(
            f"'{side}' AS side",
            f"bigint({row}) AS row_id",
            f"bigint({column}) AS col_id",
            "weight",
        )

    w_cells = unpack(model.users, USERS, "user_id", "factor")
    return w_cells.unionByName(unpack(model.items, ITEMS, "factor", "item_id"))


def random_vectors(index: IdIndex, rank: int, seed: int) -> DataFrame:
    """Add a ``vec`` of uniform values in [0, 1) to the index, deterministic for a given seed."""
    return index.ids.withColumn("vec", seeded_vector(seed, "side", "idx", rank))


def dense_vectors(index: IdIndex, model: FactorModel) -> DataFrame:
    """Left join the model's ``vec`` onto the index, filling missing vectors with zeros."""
    joined = index.ids.join(model.vectors(), ["side", "id"], "left")
    return joined.withColumn("vec", coalesce_to_zeros("vec", model.rank))


def audit_vectors(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Return ``(side, id, status, n_ratings)`` for every id in the model or the ratings.

    ``model`` may contain invalid vectors. The status is the id's first failed check, or ``ok``.
    """
    vector_status = (
        when(isnull("vec"), "null_vector")
        .when(size("vec") != model.rank, "wrong_length")
        .when(~all_finite("vec"), "not_finite")
        .when(all_zero("vec"), "all_zero")
        .otherwise("ok")
    )
    vectors = model.vectors().select("side", "id", vector_status.alias("condition"))
    return vectors.join(count_ratings(ratings), ["side", "id"], "full").selectExpr(
        "side",
        "id",
        """CASE WHEN condition IS NULL THEN 'missing'
                WHEN condition = 'ok' AND n_ratings IS NULL THEN 'unrated'
                ELSE condition END AS status""",
        "coalesce(n_ratings, 0) AS n_ratings",
    )
