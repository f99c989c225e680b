"""Generate "because you rated" explanations for predictions.

With the item vectors fixed, a user's least-squares vector is linear in their ratings, and so is any
prediction for them. Each rated item thus has an exact *contribution* (Hu, Koren and Volinsky, ICDM
2008): its summed ratings times ``h^T A^-1 q``, where ``h`` is its vector, ``A`` is the user's normal
matrix and ``q`` is the vector of the requested item.

A user's rated and requested items are split into bounded chunks, with one row for each pair of rated
and requested chunks. This avoids a Spark row per contribution and spreads skewed users, such as bots,
across many tasks. Item vectors are joined last, only for requested users, so they are shuffled once.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    first,
    row_number,
    sort_array,
    struct,
)

from rankweave.kernels.arrays import Batches, as_matrix
from rankweave.operators.joins import HotKeys, fits_broadcast
from rankweave.operators.ratings import sum_cells
from rankweave.session import estimate_task_count
from rankweave.storage import materialize
from rankweave.training.least_squares import normal_matrices, normal_sums

ITEMS_PER_CHUNK = 1024
CONTRIBUTIONS_PER_STEP = 2**16

PAIR_KEYS = ["user_id", "item_id"]
CHUNK_JOIN_KEYS = ["user_id", "rated_list", "wanted_list"]
OUTPUT_SCHEMA = "user_id long, item_id long, reason_item_id long, contribution double, prediction double"


def explain(
    pairs: DataFrame,
    ratings: DataFrame,
    items: DataFrame,
    rank: int,
    k: int,
    reg_lambda: float,
) -> DataFrame:
    """Return the top ``k`` rated items contributing to each user-item pair's prediction.

    The output columns are ``(user_id, item_id, place, reason_item_id, contribution, prediction)``.
    Each distinct pair is explained if its item is in ``items`` and its user has valid ``ratings``
    of such items. Reasons are ranked by descending contribution, with ties broken by ascending
    id. The contributions of all items a user has rated sum to the prediction.
    """
    if k < 1 or reg_lambda <= 0:
        raise ValueError("k must be at least 1, and reg_lambda positive")

    rating_hot_keys = HotKeys(ratings, *PAIR_KEYS)
    request_hot_keys = HotKeys(pairs, *PAIR_KEYS)
    requested = materialize(pairs.select(PAIR_KEYS).dropna().distinct())
    request_counts = materialize(requested.groupBy("user_id").count())
    rated = materialize(
        sum_cells(
            rating_hot_keys.join(ratings, request_counts.select("user_id"), "user_id")
        )
    )
    chunk_counts = materialize(
        _count_skewed_user_chunks(rated.groupBy("user_id").count(), request_counts)
    )
    can_broadcast = fits_broadcast(chunk_counts.count(), 3)

    def join_chunk_counts_and_vectors(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        with_counts = hot_keys.join(
            df, chunk_counts, "user_id", "left", small=can_broadcast
        )
        return hot_keys.join(
            with_counts.fillna(1, ["n_rated", "n_wanted"]), items, "item_id"
        )

    def assign_chunks(
        df: DataFrame, name: str, other_name: str, *fields: str
    ) -> DataFrame:
        chunk_id = expr(f"pmod(xxhash64(item_id), n_{name}) AS {name}_list")
        entry = struct("item_id", *fields, "vec").alias(name)
        return df.select("user_id", chunk_id, _explode_chunk_ids(other_name), entry)

    def build_normal_sums(prefix: str = "") -> Column:
        features = [f"{prefix}vec[{factor}]" for factor in range(rank)]
        return struct(
            *normal_sums(features, target=f"{prefix}rating", weight=f"{prefix}copies")
        )

    rated = join_chunk_counts_and_vectors(rated, rating_hot_keys)
    requested = join_chunk_counts_and_vectors(requested, request_hot_keys)
    # Pre-aggregate multi-chunk histories; single-chunk ones are summed in the groupBy below.
    totals = (
        rated.filter("n_rated > 1")
        .groupBy(chunk_counts.columns)
        .agg(build_normal_sums().alias("total"))
    )
    union_inputs = (
        assign_chunks(rated, "rated", "wanted", "rating", "copies"),
        assign_chunks(requested, "wanted", "rated"),
        totals.select(
            "user_id",
            _explode_chunk_ids("rated"),
            _explode_chunk_ids("wanted"),
            "total",
        ),
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), union_inputs
    )
    chunk_aggs = (
        sort_array(collect_list(name)).alias(name) for name in ("rated", "wanted")
    )
    chunk_pairs = (
        combined.repartition(estimate_task_count(ratings), *CHUNK_JOIN_KEYS)
        .groupBy(CHUNK_JOIN_KEYS)
        .agg(
            *chunk_aggs,
            coalesce(
                first("total", ignorenulls=True), build_normal_sums("rated.")
            ).alias("total"),
        )
        .filter("size(rated) > 0 AND size(wanted) > 0")
        .select("user_id", "rated", "wanted", "total.*")
    )
    candidates = chunk_pairs.mapInArrow(
        partial(_compute_top_contributions, rank=rank, k=k, reg_lambda=reg_lambda),
        OUTPUT_SCHEMA,
    )
    ranking_window = Window.partitionBy(PAIR_KEYS).orderBy(
        desc("contribution"), "reason_item_id"
    )
    ranked = candidates.withColumn("place", row_number().over(ranking_window)).filter(
        f"place <= {k}"
    )
    return ranked.select(
        *PAIR_KEYS, "place", "reason_item_id", "contribution", "prediction"
    )


def _count_skewed_user_chunks(
    rating_counts: DataFrame, request_counts: DataFrame
) -> DataFrame:
    """Return chunk counts for users whose rated or requested items need more than one chunk."""

    def count_chunks(counts: DataFrame, name: str) -> DataFrame:
        n_chunks = ceil(col("count") / ITEMS_PER_CHUNK).alias(name)
        return counts.select("user_id", n_chunks).filter(f"{name} > 1")

    return count_chunks(rating_counts, "n_rated").join(
        count_chunks(request_counts, "n_wanted"), "user_id", "full"
    )


def _explode_chunk_ids(name: str) -> Column:
    return expr(f"explode(sequence(0, n_{name} - 1)) AS {name}_list")


def _compute_top_contributions(
    batches: Batches, rank: int, k: int, reg_lambda: float
) -> Batches:
    """Yield the top ``k`` rated items by contribution for each request in each chunk pair."""
    for batch in batches:
        rated, requested = (
            pc.list_flatten(batch[name]) for name in ("rated", "wanted")
        )
        row_indices = pc.list_parent_indices(batch["wanted"]).to_numpy()
        queries = _extract_vectors(requested, rank)
        products = as_matrix(batch["products"], rank * (rank + 1) // 2)
        inverses = np.linalg.inv(
            normal_matrices(products, rank) + reg_lambda * np.eye(rank)
        )
        query_weights = sum(
            inverses[row_indices, factor] * queries[:, [factor]]
            for factor in range(rank)
        )
        predictions = (
            query_weights * as_matrix(batch["moments"], rank)[row_indices]
        ).sum(axis=1)

        rated_vectors, rating_sums = (
            _extract_vectors(rated, rank).T.copy(),
            rated.field("rating").to_numpy(),
        )
        lengths = pc.list_value_length(batch["rated"]).to_numpy()
        offsets = (np.cumsum(lengths) - lengths)[row_indices]
        lengths = lengths[row_indices]
        # Group requests by rated chunk length so each group can be processed as a dense matrix.
        for length in np.unique(lengths).tolist():
            group_indices = np.flatnonzero(lengths == length)
            for step_indices in np.array_split(
                group_indices, 1 + len(group_indices) * length // CONTRIBUTIONS_PER_STEP
            ):
                rated_indices = offsets[step_indices, None] + np.arange(length)
                terms = (
                    h[rated_indices] * weight[:, None]
                    for h, weight in zip(rated_vectors, query_weights[step_indices].T)
                )
                contributions = rating_sums[rated_indices] * sum(terms)
                top_indices = np.argsort(-contributions, kind="stable")[:, :k]
                request_indices = step_indices.repeat(top_indices.shape[1])
                reason_indices = offsets[request_indices] + top_indices.ravel()
                yield pa.record_batch(
                    {
                        "user_id": batch["user_id"].take(row_indices[request_indices]),
                        "item_id": requested.field("item_id").take(request_indices),
                        "reason_item_id": rated.field("item_id").take(reason_indices),
                        "contribution": np.take_along_axis(
                            contributions, top_indices, axis=1
                        ).ravel(),
                        "prediction": predictions[request_indices],
                    }
                )


def _extract_vectors(entries: pa.StructArray, rank: int) -> np.ndarray:
    return as_matrix(entries.field("vec"), rank)
