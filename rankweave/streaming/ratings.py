"""Streaming jobs that maintain ratings and the statistics and id mappings used in training.

None of these jobs uses a watermark, so late-arriving rows are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rankweave.model import explode_sides
from rankweave.operators.changes import CHANGE_ORDER, PAIR, latest_changes, split_events
from rankweave.operators.ratings import usable_ratings
from rankweave.sources.id_maps import append_ids
from rankweave.sources.keyed_table import KeyedTable
from rankweave.sources.lines import scan_text, with_row_ids
from rankweave.sources.rating_files import parse_lines
from rankweave.sources.versions import VersionedFolder
from rankweave.storage import Scratch
from rankweave.streaming.job import StreamJob

FILES_PER_BATCH = 10_000


def ingest_files(
    spark: SparkSession,
    landing_dir: str,
    reader: str,
    path: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamJob:
    """Ingest rating files from ``landing_dir`` into the ``ratings`` and ``quarantine`` tables.

    Files must arrive atomically, for example via a rename. Read the tables with
    :meth:`VersionedFolder.read_appended`. For many small files, configure the session with
    :data:`rankweave.session.SMALL_FILE_SETTINGS`.
    """
    stream_reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    folder = VersionedFolder(spark, path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(batch_df.sparkSession) as scratch:
            parsed = parse_lines(with_row_ids(batch_df), reader, scratch)
            folder.append(parsed.tables, batch_id=batch_id)

    return StreamJob(scan_text(stream_reader, landing_dir), folder, write_batch)


def summarize_ingested_by_file(spark: SparkSession, path: str) -> DataFrame:
    """Return the rating count, rejected line count and rating sum for each ingested file."""
    folder = VersionedFolder(spark, path)
    ratings = folder.read_appended("ratings")
    rejected = folder.read_appended("quarantine")
    return (
        ratings.unionByName(rejected, allowMissingColumns=True)
        .groupBy(expr("substring_index(file_name, '/', -1) AS file_name"))
        .agg(
            expr("count(rating) AS n_ratings"),
            expr("count(reason) AS n_bad"),
            expr("coalesce(sum(rating), 0) AS rating_sum"),
        )
    )


def summarize_ingested_by_item(spark: SparkSession, path: str) -> DataFrame:
    """Return the source file count, rating count and rating sum for each ingested item."""
    ratings = VersionedFolder(spark, path).read_appended("ratings")
    return ratings.groupBy("item_id").agg(
        expr("count(DISTINCT file_name) AS n_files"),
        expr("count(*) AS n_ratings"),
        expr("sum(rating) AS rating_sum"),
    )


def stream_rating_changes(events: DataFrame, path: str) -> StreamJob:
    """Upsert the latest change for each user-item pair and quarantine invalid events.

    Deletes are stored as tombstones, so an older ``set`` that arrives late cannot undo them.
    """
    table = _changes_table(events.sparkSession, path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid, invalid = split_events(batch_df)
        table.upsert(latest_changes(valid), {"quarantine": invalid}, batch_id=batch_id)

    return StreamJob(events, table.folder, write_batch)


def read_current_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read the ratings maintained by :func:`stream_rating_changes`, excluding deleted pairs."""
    return (
        _changes_table(spark, path)
        .read()
        .filter("change_kind = 'set'")
        .drop("change_kind")
    )


def stream_count_updates(rating_log: DataFrame, path: str) -> StreamJob:
    """Maintain the rating count, mean rating and latest rating time for each user and item."""
    table = _counts_table(rating_log.sparkSession, path)
    counts = (
        explode_sides(usable_ratings(rating_log), "rating", "rated_at")
        .groupBy("side", "id")
        .agg(
            expr("count(*) AS n_ratings"),
            expr("avg(rating) AS mean_rating"),
            expr("max(rated_at) AS last_rated_at"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, batch_id=batch_id)

    return StreamJob(counts, table.folder, write_batch, output_mode="update")


def read_current_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by :func:`stream_count_updates`."""
    return _counts_table(spark, path).read()


def stream_id_assignments(rating_log: DataFrame, path: str) -> StreamJob:
    """Assign the next available matrix index to each user and item on its first usable rating."""
    folder = VersionedFolder(rating_log.sparkSession, path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_ids(folder, explode_sides(batch_df).distinct(), batch_id=batch_id)

    return StreamJob(
        usable_ratings(rating_log).select("user_id", "item_id"), folder, write_batch
    )


def _changes_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        VersionedFolder(spark, path), "changes", PAIR, newest_by=CHANGE_ORDER
    )


def _counts_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(VersionedFolder(spark, path), "counts", ("side", "id"))
