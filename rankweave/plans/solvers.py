"""Queries that fit models with direct solvers instead of gradient descent."""

from pyspark.sql import DataFrame, SparkSession

from rankweave.operators.joins import HotKeys
from rankweave.operators.neighborhood import predict_from_neighbors
from rankweave.operators.ratings import average_cells
from rankweave.plans.inputs import (
    HOLDOUT_START,
    REG_LAMBDA,
    SERVED_RANK,
    START_RANK,
    VIEWS,
    load_ratings,
    load_served_model,
    load_start_model,
    output_path,
    publish_table,
    linear_solve_sql,
)
from rankweave.sources.models import save_model
from rankweave.training import least_squares
from rankweave.training.blending import Blend, Member
from rankweave.training.validation import split_by_time

# Blend coefficients are fitted on the first holdout month, which the base models have not seen.
BLEND_MONTH_END = "2024-12-01T00:00:00Z"


def fit_alternating_least_squares(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = START_RANK,
    sweeps: int = 3,
    reg_lambda: float = REG_LAMBDA,
) -> DataFrame:
    """Minimize the SGD objective with alternating least squares (ALS), as a baseline for SGD."""
    ratings = load_ratings(spark, data_dir)
    items = load_start_model(spark, data_dir, rank).items
    model = least_squares.alternating_least_squares(
        ratings, items, rank, sweeps, reg_lambda
    )
    return model.weights()


def fit_implicit_feedback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rank: int = START_RANK,
    sweeps: int = 3,
    reg_lambda: float = REG_LAMBDA,
    confidence: float = 10.0,
) -> DataFrame:
    """Fit and publish an implicit ALS model, treating unrated pairs as low-confidence negatives."""
    ratings = load_ratings(spark, data_dir)
    items = load_start_model(spark, data_dir, rank).items
    model = least_squares.implicit_least_squares(
        ratings, items, rank, sweeps, reg_lambda, confidence
    )
    save_model(model, output_path(spark, out_dir))
    return model.weights()


def neighborhood_baseline(
    spark: SparkSession, data_dir: str, *, cutoff: str = HOLDOUT_START
) -> DataFrame:
    """Predict ratings from ``cutoff`` on with an item-based collaborative filtering baseline."""
    return predict_from_neighbors(*split_by_time(load_ratings(spark, data_dir), cutoff))


NEIGHBOR_PREDICTIONS_SQL = f"""{VIEWS}, pairs AS (
    SELECT user_id, item_id, rated_at < TIMESTAMPTZ '{HOLDOUT_START}' AS early,
           avg(rating) AS rating
    FROM usable GROUP BY ALL
), levels AS (
    SELECT item_id, avg(rating) AS level FROM pairs WHERE early GROUP BY item_id
), known AS MATERIALIZED (
    SELECT user_id, item_id, rating - level AS x FROM pairs JOIN levels USING (item_id) WHERE early
), similarities AS (
    SELECT a.item_id, b.item_id AS neighbor,
           sum(a.x * b.x) / sqrt((10 + sum(a.x * a.x)) * (10 + sum(b.x * b.x))) AS s
    FROM known a JOIN known b ON a.user_id = b.user_id AND a.item_id != b.item_id GROUP BY ALL
), votes AS (
    SELECT p.user_id, p.item_id, count(*) AS n, sum(s * x) / (0.5 + sum(abs(s))) AS pull
    FROM pairs p JOIN known k ON p.user_id = k.user_id
    JOIN similarities m ON m.item_id = p.item_id AND m.neighbor = k.item_id
    WHERE NOT early GROUP BY ALL
)
SELECT user_id, item_id, rating, coalesce(n, 0) AS n_neighbors,
       level + coalesce(pull, 0) AS prediction
FROM pairs JOIN levels USING (item_id) LEFT JOIN votes USING (user_id, item_id)
WHERE NOT early AND user_id IN (SELECT user_id FROM known)
"""


def fit_bias_baseline(
    spark: SparkSession, data_dir: str, *, sweeps: int = 5, damping: float = 3.0
) -> DataFrame:
    """Fit the global mean plus user and item biases, as a baseline for factor models."""
    return least_squares.fit_offsets(load_ratings(spark, data_dir), sweeps, damping)


def fit_with_biases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rank: int = START_RANK,
    cutoff: str = HOLDOUT_START,
) -> DataFrame:
    """Fit and publish a factor model with bias terms to handle sparse and cold-start ids.

    Only ratings before ``cutoff`` are used; the rest are held out for evaluation.
    """
    train_ratings, _ = split_by_time(load_ratings(spark, data_dir), cutoff)
    return publish_table(
        least_squares.fit_biased_factors(train_ratings, rank).rows(), "model", out_dir
    )


def blend_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: str = HOLDOUT_START,
    month_end: str = BLEND_MONTH_END,
) -> DataFrame:
    """Fit, publish and apply a blend of bias terms, the served model and the initial model.

    Biases are fitted on ratings before ``cutoff``, and blend coefficients on ratings from then to
    ``month_end``. Each user-item pair rated later is returned with its mean rating and prediction.
    """
    ratings = load_ratings(spark, data_dir)
    path = output_path(spark, out_dir)
    train_ratings, holdout_ratings = split_by_time(ratings, cutoff)
    validation_ratings, test_ratings = split_by_time(holdout_ratings, month_end)
    members = [
        Member("served_model", load_served_model(spark, data_dir)),
        Member(
            "start_model", load_start_model(spark, data_dir), falls_back_to_mean=False
        ),
    ]
    Blend.fit(members, train_ratings, validation_ratings).save(path)
    hot_keys = HotKeys(test_ratings, "user_id", "item_id")
    return Blend.load(spark, path, members).predict(
        average_cells(test_ratings), hot_keys
    )


BLENDED_PREDICTIONS_SQL = f"""{VIEWS}, history AS (
    SELECT * FROM usable WHERE rated_at < TIMESTAMPTZ '{HOLDOUT_START}'
), overall AS (
    SELECT coalesce(avg(rating), 0) AS m FROM history
), item_offsets AS (
    SELECT item_id, sum(rating - m) / (count(*) + 3) AS b FROM history, overall GROUP BY ALL
), user_offsets AS (
    SELECT user_id, sum(rating - m - b) / (count(*) + 3) AS a
    FROM history JOIN item_offsets USING (item_id), overall GROUP BY ALL
), unseen AS MATERIALIZED (
    SELECT user_id, item_id, rating, rated_at < TIMESTAMPTZ '{BLEND_MONTH_END}' AS in_month,
           [m, coalesce(b, 0), coalesce(a, 0), coalesce(list_dot_product(w, h), m),
            coalesce(list_dot_product(u.vec, t.vec), 0), rating] AS x
    FROM usable CROSS JOIN overall
    LEFT JOIN item_offsets USING (item_id) LEFT JOIN user_offsets USING (user_id)
    LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
    LEFT JOIN packed u ON u.side = 'W' AND u.id = user_id
    LEFT JOIN packed t ON t.side = 'H' AND t.id = item_id
    WHERE rated_at >= TIMESTAMPTZ '{HOLDOUT_START}'
), normal AS (
    SELECT r, c, coalesce(sum(x[r] * x[c]) FILTER (in_month), 0) + if(r = c, 0.1, 0) AS entry
    FROM unseen, range(1, 6) lines(r), range(1, 7) places(c) GROUP BY r, c
), equations AS (
    SELECT 0 AS system, r, list(entry ORDER BY c) AS entries FROM normal GROUP BY r
)
SELECT user_id, item_id, avg(rating) AS rating,
       any_value(list_dot_product(x[:5], solution)) AS prediction
FROM unseen, ({linear_solve_sql("equations", 5)}) WHERE NOT in_month GROUP BY ALL
"""


def fold_in_new_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = SERVED_RANK,
    reg_lambda: float = REG_LAMBDA,
) -> DataFrame:
    """Fold in users and items that lack a valid vector from their ratings, without retraining."""
    model = load_served_model(spark, data_dir, rank)
    vectors = least_squares.fold_in(load_ratings(spark, data_dir), model, reg_lambda)
    return vectors.selectExpr(
        "side", "id", "posexplode(vec) AS (factor, weight)", "n_ratings"
    )
