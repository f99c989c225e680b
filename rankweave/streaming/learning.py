"""Streaming jobs that incrementally update a model from the rating change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rankweave.model import RATING_COLUMNS, FactorModel, explode_sides
from rankweave.operators.changes import new_ratings
from rankweave.operators.evaluation import rmse
from rankweave.operators.joins import skew_join
from rankweave.session import run_concurrently
from rankweave.sources.keyed_table import KeyedTable
from rankweave.sources.models import model_table, save_first_model, upsert_model
from rankweave.sources.versions import VersionedFolder
from rankweave.storage import materialize
from rankweave.streaming.job import StreamJob
from rankweave.training.least_squares import refit, typical_vectors
from rankweave.training.online import adapt_users


def stream_user_updates(
    events: DataFrame,
    model: FactorModel,
    path: str,
    learning_rate: float = 0.01,
    reg_lambda: float = 0.1,
) -> StreamJob:
    """Apply one gradient step to the user's vector per new rating, and upsert changed vectors.

    Steps are applied in ``event_id`` order regardless of arrival order. Events are deduplicated
    using streaming state, and every new event is logged. If a user's event arrives out of order,
    that user's events are replayed, which requires a scan of the log.
    """
    table = _users_table(events.sparkSession, path)

    def publish(batch_df: DataFrame, batch_id: int) -> None:
        events_to_apply = batch_df = materialize(batch_df)
        active_users = materialize(
            batch_df.groupBy("user_id").agg(expr("min(event_id) AS earliest"))
        )
        users = model.users.join(active_users, "user_id", "left_semi").selectExpr(
            "user_id", "vec", "0L AS n_events", "bigint(NULL) AS last_event_id"
        )
        if table.folder.latest():
            stored_users = materialize(
                table.read(only=active_users).join(active_users, "user_id")
            )
            in_order_users = stored_users.filter("earliest > last_event_id").drop(
                "earliest"
            )
            users_to_replay = stored_users.filter("earliest < last_event_id").select(
                "user_id"
            )
            users = users.join(in_order_users, "user_id", "left_anti").unionByName(
                in_order_users
            )
            if not users_to_replay.isEmpty():
                logged_events = skew_join(
                    table.folder.read_appended("events"), users_to_replay, "user_id"
                )
                events_to_apply = batch_df.unionByName(logged_events)
        updated_users = adapt_users(
            events_to_apply, users, model.items, model.rank, learning_rate, reg_lambda
        )
        table.upsert(updated_users, {"events": batch_df}, batch_id=batch_id)

    ratings = new_ratings(events).select("event_id", *RATING_COLUMNS)
    return StreamJob(ratings.dropDuplicates(["event_id"]), table.folder, publish)


def read_adapted_weights(spark: SparkSession, path: str) -> DataFrame:
    """Read the weights of every user updated by :func:`stream_user_updates`.

    Returns ``(user_id, factor, weight, n_events)`` rows.
    """
    users = _users_table(spark, path).read()
    return users.selectExpr(
        "user_id", "posexplode(vec) AS (factor, weight)", "n_events"
    )


def stream_model_updates(
    events: DataFrame, initial_model: FactorModel, path: str, anchor: float = 10.0
) -> StreamJob:
    """Refit the users and items in each batch of new ratings, and publish a model version.

    ``initial_model`` is saved first unless ``path`` already contains a model. New ids are
    initialized near the mean user or item vector. Each version records ``rmse_before``, the error
    on the batch before training on it, which gives a running out-of-sample estimate of accuracy.
    """
    table = model_table(events.sparkSession, path)
    save_first_model(initial_model, path)
    cold_start_vectors = typical_vectors(initial_model)

    def publish(batch_df: DataFrame, batch_id: int) -> None:
        ratings = materialize(batch_df.select("user_id", "item_id", "rating"))
        affected_vectors = materialize(
            table.read(only=explode_sides(ratings).distinct())
        )
        current_model = FactorModel.from_vectors(affected_vectors, initial_model.rank)
        updated_model, rmse_before = run_concurrently(
            batch_df.sparkSession,
            lambda: refit(
                ratings, current_model, anchor=anchor, newcomers=cold_start_vectors
            ),
            lambda: rmse(ratings, current_model),
        )
        upsert_model(updated_model, path, batch_id=batch_id, rmse_before=rmse_before)

    return StreamJob(
        new_ratings(events).dropDuplicates(["event_id"]), table.folder, publish
    )


def _users_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(VersionedFolder(spark, path), "users", ("user_id",))
