"""Structured Streaming queries over the input tables.

Each query processes the files that have arrived since its last run on ``out_dir``, updates the
tables stored there, and returns them. To run one continuously, call ``start()`` on the job from
:mod:`rankweave.streaming` instead of ``catch_up()``.
"""

from pyspark.sql import DataFrame, SparkSession

from rankweave.plans.inputs import SERVED_RANK, VIEWS, load_served_model, output_path
from rankweave.sources.tables import stream_table
from rankweave.sources.versions import VersionedFolder
from rankweave.streaming import ratings, serving


def stream_upsert_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert user-item ratings from a change feed, handling late, duplicate and delete events."""
    path = output_path(spark, out_dir)
    ratings.stream_rating_changes(
        stream_table(spark, data_dir, "rating_events"), path
    ).catch_up()
    return ratings.read_current_ratings(spark, path)


CURRENT_RATINGS_SQL = f"""{VIEWS}
SELECT user_id, item_id, rating, changed_at, event_id FROM latest_changes WHERE change_kind = 'set'
"""


def stream_rating_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the per-user and per-item rating counts used for regularization."""
    path = output_path(spark, out_dir)
    ratings.stream_count_updates(
        stream_table(spark, data_dir, "ratings"), path
    ).catch_up()
    return ratings.read_current_counts(spark, path)


CURRENT_COUNTS_SQL = f"""{VIEWS}
SELECT side, id, count(*) AS n_ratings, avg(rating) AS mean_rating, max(rated_at) AS last_rated_at
FROM sided GROUP BY ALL
"""


def stream_predict_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rank: int = SERVED_RANK,
) -> DataFrame:
    """Score each streamed prediction request once; quarantine those the model cannot score."""
    path = output_path(spark, out_dir)
    model = load_served_model(spark, data_dir, rank)
    serving.score_requests(
        stream_table(spark, data_dir, "score_requests"), model, path
    ).catch_up()
    return VersionedFolder(spark, path).read_appended("predictions")


SCORED_REQUESTS_SQL = f"""{VIEWS}
SELECT DISTINCT request_id, item_id, user_id, requested_at, list_dot_product(w, h) AS prediction
FROM score_requests JOIN users USING (user_id) JOIN items USING (item_id)
"""


def stream_hourly_loss(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rank: int = SERVED_RANK,
) -> DataFrame:
    """Monitor the served model's error on incoming ratings in hourly event-time windows."""
    path = output_path(spark, out_dir)
    model = load_served_model(spark, data_dir, rank)
    serving.stream_hourly_errors(
        stream_table(spark, data_dir, "rating_events"), model, path
    ).catch_up()
    return serving.read_hourly_errors(spark, path)


HOURLY_ERRORS_SQL = f"""{VIEWS}, counted AS (
    SELECT DISTINCT event_id, changed_at, rating - list_dot_product(w, h) AS residual
    FROM rating_events JOIN users USING (user_id) JOIN items USING (item_id)
    WHERE change_kind = 'set' AND isfinite(rating) AND changed_at IS NOT NULL
)
SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start, count(*) AS n_events,
       avg(residual) AS mean_residual, sqrt(avg(residual ** 2)) AS rmse
FROM counted GROUP BY ALL
"""
