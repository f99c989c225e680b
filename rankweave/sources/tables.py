"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "ratings": "user_id bigint, item_id bigint, rating double, rated_at timestamp",
    "rating_lines": "file_name string, line_no bigint, line_text string",
    "item_files": "file_name string, file_text string",
    "rating_events": (
        "event_id bigint, user_id bigint, item_id bigint, change_kind string, rating double, "
        "changed_at timestamp, received_at timestamp"
    ),
    "score_requests": "request_id bigint, user_id bigint, item_id bigint, requested_at timestamp",
    "user_factors": "user_id bigint, vec array<double>",
    "item_factors": "item_id bigint, vec array<double>",
    "w_cells": "user_id bigint, factor int, weight double",
    "h_cells": "factor int, item_id bigint, weight double",
    "training_runs": (
        "run_id bigint, rate_kind string, num_factors int, num_blocks int, num_epochs int, "
        "beta double, reg_lambda double"
    ),
    "panel_users": "user_id bigint, added_at timestamp",
}

DEFAULT_BATCH_BYTES = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream a table's existing and new files in micro-batches of about ``batch_bytes``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # A file stream requires a folder or a glob. The braces form a glob so single-file tables work.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
