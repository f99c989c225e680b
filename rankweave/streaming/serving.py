"""Streaming jobs that score requests and monitor the prediction error of a fixed model.

Input is deduplicated by key in Spark's state store. Keys never expire because a duplicate can
arrive at any time, so the recommended session settings keep that state on disk.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.model import FactorModel
from rankweave.operators.changes import new_ratings
from rankweave.operators.scoring import predict, with_residuals
from rankweave.sources.versions import VersionedFolder
from rankweave.storage import materialize
from rankweave.streaming.job import StreamJob


def score_requests(requests: DataFrame, model: FactorModel, path: str) -> StreamJob:
    """Deduplicate and score requests, appending each to ``predictions`` or ``unscored``."""
    folder = VersionedFolder(requests.sparkSession, path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored = materialize(predict(materialize(batch_df), model, "left"))
        tables = {
            "predictions": scored.filter("prediction IS NOT NULL"),
            "unscored": scored.filter("prediction IS NULL").drop("prediction"),
        }
        folder.append(tables, batch_id=batch_id)

    pairs = requests.select("request_id", "item_id", "user_id", "requested_at")
    return StreamJob(
        pairs.dropDuplicates(["request_id", "item_id"]), folder, write_batch
    )


def stream_hourly_errors(events: DataFrame, model: FactorModel, path: str) -> StreamJob:
    """Incrementally aggregate the residuals of new ratings by event-time hour (UTC)."""
    folder = VersionedFolder(events.sparkSession, path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        errors = with_residuals(materialize(batch_df), model).selectExpr(
            "window(changed_at, '1 hour').start AS hour_start",
            "1L AS n_events",
            "residual AS total",
            "residual * residual AS squares",
        )
        if previous_version := folder.latest():
            errors = errors.unionByName(previous_version.read("hours"))
        sums = (F.sum(name).alias(name) for name in ("n_events", "total", "squares"))
        folder.publish(
            {"hours": errors.groupBy("hour_start").agg(*sums)}, batch_id=batch_id
        )

    timestamped_ratings = new_ratings(events).filter("changed_at IS NOT NULL")
    return StreamJob(
        timestamped_ratings.dropDuplicates(["event_id"]), folder, write_batch
    )


def read_hourly_errors(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(hour_start, n_events, mean_residual, rmse)`` for each hour.

    The metrics are computed from the aggregates written by :func:`stream_hourly_errors`.
    """
    hourly_totals = VersionedFolder(spark, path).current().read("hours")
    return hourly_totals.selectExpr(
        "hour_start",
        "n_events",
        "total / n_events AS mean_residual",
        "sqrt(squares / n_events) AS rmse",
    )
