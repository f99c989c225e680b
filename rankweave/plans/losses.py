"""Overall and grouped error metrics for the served model on the rating log.

Metrics cover finite ratings whose user and item both have a valid vector, including duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rankweave.operators import evaluation
from rankweave.operators.scoring import with_residuals
from rankweave.plans.inputs import (
    REG_LAMBDA,
    SERVED_RANK,
    START_RANK,
    VIEWS,
    load_ratings,
    load_served_model,
    load_start_model,
)
from rankweave.sources.tables import read_table
from rankweave.training.config import DEFAULT_SEED


def residuals(
    spark: SparkSession, data_dir: str, *, rank: int = SERVED_RANK
) -> DataFrame:
    """Return each rating with its prediction and residual."""
    ratings = load_ratings(spark, data_dir).drop("rated_at")
    return with_residuals(ratings, load_served_model(spark, data_dir, rank))


RESIDUALS_SQL = (
    f"{VIEWS} SELECT user_id, item_id, rating, prediction, residual FROM scored"
)


def squared_loss(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = SERVED_RANK,
    reg_lambda: float = REG_LAMBDA,
) -> DataFrame:
    """Compute total squared error (per row and with duplicates summed) and the objective."""
    raw_ratings = read_table(spark, data_dir, "ratings")
    model = load_served_model(spark, data_dir, rank)
    return evaluation.total_loss(raw_ratings, model, reg_lambda).drop(
        "n_users", "n_items"
    )


SQUARED_LOSS_SQL = f"""{VIEWS}, used AS (
    SELECT h AS vec FROM items SEMI JOIN scored USING (item_id)
    UNION ALL
    SELECT w FROM users SEMI JOIN scored USING (user_id)
), totals AS (
    SELECT count(*) AS n_scored, (SELECT count(*) FROM ratings) - count(*) AS n_skipped,
           coalesce(sum((cell - prediction) ** 2), 0) AS loss,
           coalesce(sum(residual ** 2), 0) AS row_loss, sqrt(avg(residual ** 2)) AS rmse
    FROM (SELECT *, sum(rating) OVER (PARTITION BY user_id, item_id) AS cell FROM scored)
)
SELECT *, row_loss + 0.1 * (SELECT coalesce(sum(list_dot_product(vec, vec)), 0) FROM used)
    AS objective
FROM totals
"""


def approx_loss(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = SERVED_RANK,
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the squared error and its standard error from a deterministic rating sample."""
    ratings = load_ratings(spark, data_dir)
    model = load_served_model(spark, data_dir, rank)
    row_key_cols = ["_metadata.file_name", "_metadata.row_index", "user_id", "item_id"]
    return evaluation.sampled_loss(ratings, model, row_key_cols, fraction, seed)


def loss_by_id(
    spark: SparkSession, data_dir: str, *, rank: int = SERVED_RANK
) -> DataFrame:
    """Compute error metrics per user and per item to find those the model fits worst."""
    model = load_served_model(spark, data_dir, rank)
    return evaluation.errors_by_id(load_ratings(spark, data_dir), model)


ERRORS_BY_ID_SQL = f"""{VIEWS}
SELECT side, if(side = 'W', user_id, item_id) AS id, count(*) AS n_ratings,
       avg(residual) AS mean_residual, sqrt(avg(residual ** 2)) AS rmse,
       sum(residual ** 2) AS row_loss
FROM scored, (VALUES ('W'), ('H')) sides(side) GROUP BY ALL
"""


def loss_by_activity(
    spark: SparkSession, data_dir: str, *, rank: int = SERVED_RANK
) -> DataFrame:
    """Compute error metrics bucketed by user and item rating counts."""
    model = load_served_model(spark, data_dir, rank)
    return evaluation.errors_by_activity(load_ratings(spark, data_dir), model)


ERRORS_BY_ACTIVITY_SQL = f"""{VIEWS}
SELECT (4 ** floor(log(4, n_user + 0.5)))::BIGINT AS user_band,
       (4 ** floor(log(4, n_item + 0.5)))::BIGINT AS item_band,
       count(*) AS n_ratings, avg(residual) AS mean_residual, sqrt(avg(residual ** 2)) AS rmse
FROM (SELECT residual, count(*) OVER (PARTITION BY user_id) AS n_user,
             count(*) OVER (PARTITION BY item_id) AS n_item FROM scored)
GROUP BY ALL
"""


def loss_by_month(
    spark: SparkSession, data_dir: str, *, rank: int = SERVED_RANK
) -> DataFrame:
    """Compute monthly coverage and error metrics to help decide when to retrain."""
    model = load_served_model(spark, data_dir, rank)
    return evaluation.errors_by_month(load_ratings(spark, data_dir), model)


ERRORS_BY_MONTH_SQL = f"""{VIEWS}
SELECT coalesce(strftime(make_timestamp(epoch_us(rated_at)), '%Y-%m'), 'unknown') AS rated_month,
       count(*) - count(residual) AS n_ratings, count(residual) AS n_scored,
       avg(residual) AS mean_residual, sqrt(avg(residual ** 2)) AS rmse
FROM (SELECT rated_at, residual FROM scored UNION ALL SELECT rated_at, NULL FROM usable)
GROUP BY ALL
"""


def prediction_calibration(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = SERVED_RANK,
    bucket_width: float = 0.5,
) -> DataFrame:
    """Compare predicted and observed ratings per prediction bucket, including out-of-range ones."""
    model = load_served_model(spark, data_dir, rank)
    return evaluation.calibration(load_ratings(spark, data_dir), model, bucket_width)


CALIBRATION_SQL = f"""{VIEWS}
SELECT floor(prediction * 2) / 2 AS band, count(*) AS n_ratings,
       avg(prediction) AS mean_prediction, avg(rating) AS mean_rating
FROM scored GROUP BY ALL
"""


def approx_residual_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = SERVED_RANK,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate absolute error percentiles for each item, including hot items."""
    model = load_served_model(spark, data_dir, rank)
    return evaluation.error_quantiles_by_item(
        load_ratings(spark, data_dir), model, percentiles
    )


def objective_gradient(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = SERVED_RANK,
    reg_lambda: float = REG_LAMBDA,
) -> DataFrame:
    """Compute each vector's full-batch gradient norm to assess its fit to the current ratings."""
    model = load_served_model(spark, data_dir, rank)
    return evaluation.gradient_norms(load_ratings(spark, data_dir), model, reg_lambda)


GRADIENT_NORMS_SQL = f"""{VIEWS}, elements AS (
    SELECT side, id, count(*) AS n_ratings, 0.2 * own[f] - 2 * sum(residual * other[f]) AS slope
    FROM (SELECT 'W' AS side, user_id AS id, w AS own, h AS other, residual FROM scored
          UNION ALL SELECT 'H', item_id, h, w, residual FROM scored), range(1, 9) factors(f)
    GROUP BY side, id, f, own[f]
)
SELECT side, id, n_ratings, sqrt(sum(slope ** 2)) AS gradient_norm FROM elements GROUP BY ALL
"""


def compare_models(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = SERVED_RANK,
    other_rank: int = START_RANK,
) -> DataFrame:
    """Compare the served model with the initial model for each item."""
    served_model = load_served_model(spark, data_dir, rank)
    other_model = load_start_model(spark, data_dir, other_rank)
    return evaluation.compare_by_item(
        load_ratings(spark, data_dir), served_model, other_model
    )


MODEL_COMPARISON_SQL = f"""{VIEWS}
SELECT item_id, count(*) AS n_ratings, sqrt(avg(residual ** 2)) AS rmse_served,
       sqrt(avg((rating - list_dot_product(u.vec, t.vec)) ** 2)) AS rmse_other,
       avg(abs(prediction - list_dot_product(u.vec, t.vec))) AS mean_shift
FROM scored
JOIN dense u ON u.side = 'W' AND u.id = user_id
JOIN dense t ON t.side = 'H' AND t.id = item_id
GROUP BY item_id
"""
