"""Queries that train with stratified SGD from caller-supplied initial factors.

Each query has a default :class:`TrainingConfig`; keyword ``settings`` override its fields, as in
``fit_per_update(spark, data_dir, rank=5, num_blocks=8, epochs=10, beta=0.7, reg_lambda=1.0)``.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rankweave.jobs.factorize import export_factors, export_losses
from rankweave.model import FactorModel
from rankweave.operators.recommendation import best_items
from rankweave.operators.scoring import compute_per_rating_updates
from rankweave.plans.inputs import (
    REG_LAMBDA,
    START_RANK,
    VIEWS,
    load_ratings,
    load_start_model,
    output_path,
    publish_table,
)
from rankweave.plans.training_sql import (
    WEIGHT_COLUMNS_SQL,
    build_losses_sql,
    build_training_sql,
)
from rankweave.session import create_small_dataframe
from rankweave.sources.models import load_model, save_model
from rankweave.training import sgd
from rankweave.training.config import PER_EPOCH, TrainingConfig
from rankweave.training.replicas import RATINGS_PER_REPLICA, fit_with_replicas
from rankweave.training.resumable import SavedRun

PER_UPDATE_RUN = TrainingConfig(
    START_RANK, num_blocks=4, epochs=2, beta=0.6, reg_lambda=REG_LAMBDA
)
PER_EPOCH_RUN = replace(PER_UPDATE_RUN, schedule=PER_EPOCH, beta=1.1)


def fit_per_update(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Train with a learning rate that decays after every update; return the final weights."""
    return sgd.fit(*_run(spark, data_dir, PER_UPDATE_RUN, settings)).model().weights()


PER_UPDATE_WEIGHTS_SQL = (
    f"{VIEWS} SELECT {WEIGHT_COLUMNS_SQL} FROM ({build_training_sql(PER_UPDATE_RUN)})"
)


def fit_per_epoch(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Train with one learning rate per epoch; return the final weights."""
    return sgd.fit(*_run(spark, data_dir, PER_EPOCH_RUN, settings)).model().weights()


PER_EPOCH_WEIGHTS_SQL = (
    f"{VIEWS} SELECT {WEIGHT_COLUMNS_SQL} FROM ({build_training_sql(PER_EPOCH_RUN)})"
)


def fit_nonnegative(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Train with non-negative weights so factors can be interpreted as additive components."""
    return fit_per_epoch(spark, data_dir, nonnegative=True, **settings)


NONNEGATIVE_WEIGHTS_SQL = f"""{VIEWS}
SELECT {WEIGHT_COLUMNS_SQL} FROM ({build_training_sql(replace(PER_EPOCH_RUN, nonnegative=True))})
"""


def fit_split_hot_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    ratings_per_replica: int = RATINGS_PER_REPLICA,
    **settings,
) -> DataFrame:
    """Train with hot users and items split into averaged replicas to avoid straggler tasks."""
    training_args = _run(spark, data_dir, PER_EPOCH_RUN, settings)
    return fit_with_replicas(*training_args, ratings_per_replica).weights()


def train_stratum(
    spark: SparkSession, data_dir: str, *, epoch: int = 0, stratum: int = 1, **settings
) -> DataFrame:
    """Train one stratum's independent blocks; return all weights, including unchanged ones."""
    training_args = _run(spark, data_dir, PER_UPDATE_RUN, settings)
    return sgd.fit_stratum(*training_args, epoch, stratum).model().weights()


STRATUM_WEIGHTS_SQL = f"{VIEWS} SELECT {WEIGHT_COLUMNS_SQL} FROM ({build_training_sql(PER_UPDATE_RUN, range(1, 2))})"


def fit_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stop_after: int = 6,
    **settings,
) -> DataFrame:
    """Stop training after ``stop_after`` strata, then resume using only the saved checkpoint."""
    path = output_path(spark, out_dir)
    ratings, config, initial_model = _run(
        spark, data_dir, replace(PER_UPDATE_RUN, epochs=3), settings
    )
    SavedRun.begin(ratings, config, path, initial_model).advance(until=stop_after)
    return SavedRun.open(spark, config, path).advance().model().weights()


UNINTERRUPTED_WEIGHTS_SQL = f"""{VIEWS}
SELECT {WEIGHT_COLUMNS_SQL} FROM ({build_training_sql(replace(PER_UPDATE_RUN, epochs=3))})
"""


def fit_until_converged(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    loss_ratio: float = 0.9,
    **settings,
) -> DataFrame:
    """Train with early stopping on a loss plateau; publish the model and return per-epoch loss."""
    training_args = _run(spark, data_dir, replace(PER_EPOCH_RUN, epochs=10), settings)
    factors, history = sgd.fit_to_convergence(*training_args, loss_ratio)
    save_model(factors.model(), output_path(spark, out_dir))
    return create_small_dataframe(
        spark, history, "epoch int, row_loss double, converged boolean"
    )


def fit_adaptive_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    initial_rate: float = 0.05,
    **settings,
) -> DataFrame:
    """Train with an adaptive learning rate, rolling back rejected epochs; publish the model."""
    training_args = _run(spark, data_dir, replace(PER_EPOCH_RUN, epochs=6), settings)
    factors, history = sgd.fit_adaptively(*training_args, initial_rate)
    save_model(factors.model(), output_path(spark, out_dir))
    return create_small_dataframe(
        spark, history, "epoch int, rate double, accepted boolean, row_loss double"
    )


def factorize_with_loss_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **settings
) -> DataFrame:
    """Train, export W and H as dense CSV, and log and return the loss after every epoch."""
    path = output_path(spark, out_dir)
    ratings, config, initial_model = _run(
        spark, data_dir, replace(PER_UPDATE_RUN, epochs=3), settings
    )
    factors, losses, final_loss = sgd.fit_with_losses(ratings, config, initial_model)
    export_factors(factors, f"{path}/w", f"{path}/h")
    export_losses(factors, losses, final_loss, f"{path}/loss")
    rows = [(epoch, *loss) for epoch, loss in enumerate(losses)]
    return create_small_dataframe(
        spark, rows, "epoch int, loss double, row_loss double"
    )


EPOCH_LOSSES_SQL = VIEWS + build_losses_sql(
    "epoch",
    {
        epoch: build_training_sql(replace(PER_UPDATE_RUN, epochs=epoch + 1))
        for epoch in range(3)
    },
)


def train_and_recommend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = 5,
    **settings,
) -> DataFrame:
    """Train and publish a model, then publish each user's top ``k`` unrated items."""
    path = output_path(spark, out_dir)
    ratings, config, initial_model = _run(spark, data_dir, PER_EPOCH_RUN, settings)
    save_model(sgd.fit(ratings, config, initial_model).model(), f"{path}/model")
    recommendations = best_items(load_model(spark, f"{path}/model"), ratings, k)
    return publish_table(recommendations, "recommendations", f"{path}/recommendations")


def gradient_step(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = START_RANK,
    learning_rate: float = 0.01,
    reg_lambda: float = REG_LAMBDA,
) -> DataFrame:
    """Compute each rating's SGD update against fixed factors to measure its effect on them."""
    initial_model = load_start_model(spark, data_dir, rank)
    return compute_per_rating_updates(
        load_ratings(spark, data_dir), initial_model, learning_rate, reg_lambda
    )


SINGLE_UPDATES_SQL = f"""{VIEWS}, visits AS (
    SELECT DISTINCT user_id, item_id, rating, n_i, n_j, u.vec AS w, t.vec AS h,
           rating - list_dot_product(u.vec, t.vec) AS e
    FROM encoded
    JOIN dense u ON u.side = 'W' AND u.id = user_id
    JOIN dense t ON t.side = 'H' AND t.id = item_id
)
SELECT user_id, item_id, rating, (f - 1)::INT AS factor,
       w[f] + 0.02 * (e * h[f] - 0.1 * w[f] / n_i) AS w_new,
       h[f] + 0.02 * (e * w_new - 0.1 * h[f] / n_j) AS h_new
FROM visits, range(1, 4) factors(f)
"""


def _run(
    spark: SparkSession, data_dir: str, defaults: TrainingConfig, settings: dict
) -> tuple[DataFrame, TrainingConfig, FactorModel]:
    config = replace(defaults, **settings)
    return (
        load_ratings(spark, data_dir),
        config,
        load_start_model(spark, data_dir, config.rank),
    )
