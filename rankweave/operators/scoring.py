"""Predictions, residuals and single-step SGD updates for given user-item pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from rankweave.functions.vectors import dot, coalesce_to_zeros
from rankweave.model import ITEMS, USERS, FactorModel, select_side
from rankweave.operators.joins import HotKeys, join_users_and_items
from rankweave.operators.numbering import rank_within
from rankweave.operators.ratings import count_ratings


def attach_vectors(
    pairs: DataFrame, model: FactorModel, how: str = "inner", hot: HotKeys | None = None
) -> DataFrame:
    """Add the user vector ``w``, the item vector ``h`` and their dot product ``prediction``.

    With ``how="left"``, pairs that the model cannot score are kept with a null prediction.
    """
    users = model.users.withColumnRenamed("vec", "w")
    items = model.items.withColumnRenamed("vec", "h")
    joined = join_users_and_items(pairs, users, items, how, hot)
    return joined.withColumn("prediction", dot("w", "h", model.rank))


def predict(
    pairs: DataFrame, model: FactorModel, how: str = "inner", hot: HotKeys | None = None
) -> DataFrame:
    """Add an unclipped ``prediction`` to each pair; see :func:`attach_vectors`."""
    return attach_vectors(pairs, model, how, hot).select(*pairs.columns, "prediction")


def with_residuals(
    ratings: DataFrame,
    model: FactorModel,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``prediction`` and ``residual`` (rating minus prediction) to each rating."""
    return predict(ratings, model, how, hot).selectExpr(
        "*", "rating - prediction AS residual"
    )


def get_candidate_pairs(requests: DataFrame) -> DataFrame:
    """Return each request's distinct candidates, keeping anonymous users (null ``user_id``)."""
    candidates = requests.filter("item_id IS NOT NULL")
    return candidates.select("request_id", "user_id", "item_id").distinct()


def rerank(requests: DataFrame, model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Rank each request's candidates by prediction, falling back to the item's mean rating."""
    hot = HotKeys(requests, "request_id", "user_id", "item_id")
    means = ratings.groupBy("item_id").agg(expr("avg(rating) AS item_mean"))
    with_means = FactorModel(
        model.users, model.items.join(means, "item_id", "full"), model.rank
    )
    scored = attach_vectors(
        get_candidate_pairs(requests), with_means, "left", hot
    ).selectExpr(
        "request_id",
        "item_id",
        "coalesce(prediction, item_mean) AS score",
        """CASE WHEN prediction IS NOT NULL THEN 'model'
                WHEN item_mean IS NOT NULL THEN 'item_mean'
                ELSE 'none' END AS basis""",
    )
    ranked = rank_within(scored, "request_id", [desc("score"), "item_id"], "ahead", hot)
    return ranked.selectExpr(
        "request_id", "item_id", "int(ahead + 1) AS place", "score", "basis"
    )


def compute_per_rating_updates(
    ratings: DataFrame, model: FactorModel, learning_rate: float, reg_lambda: float
) -> DataFrame:
    """Return ``w_new`` and ``h_new`` after one independent SGD step, per distinct rating and factor.

    Every update starts from the same model, with zero vectors for unknown ids. As in training, the
    item update uses the updated user vector and the original error.
    """
    ids = (
        count_ratings(ratings)
        .join(model.vectors(), ["side", "id"], "left")
        .withColumn("vec", coalesce_to_zeros("vec", model.rank))
    )
    model_with_counts = FactorModel(
        select_side(ids, USERS, "vec", "n_ratings AS n_i"),
        select_side(ids, ITEMS, "vec", "n_ratings AS n_j"),
        model.rank,
    )
    keys = ["user_id", "item_id", "rating"]
    hot = HotKeys(ratings, "user_id", "item_id")
    step_size = f"{2 * learning_rate}D"
    reg = f"{reg_lambda}D"
    return (
        attach_vectors(ratings.select(keys).distinct(), model_with_counts, hot=hot)
        .selectExpr("*", "rating - prediction AS error")
        .selectExpr("*", "posexplode(w) AS (factor, w_old)")
        .selectExpr(
            *keys,
            "factor",
            f"w_old + {step_size} * (error * h[factor] - {reg} * w_old / n_i) AS w_new",
            f"h[factor] + {step_size} * (error * w_new - {reg} * h[factor] / n_j) AS h_new",
        )
    )
