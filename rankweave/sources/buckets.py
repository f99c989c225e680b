"""Bucketed tables that co-locate incoming rows with stored rows without shuffling the latter."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from rankweave.functions.vectors import constant_array
from rankweave.jvm import bind_to_session
from rankweave.session import SHUFFLE_CLEANUP_SETTING, with_settings
from rankweave.storage import materialize

BUCKET_KEY_COLUMN = "bucket_key"
# Enough candidate keys per bucket for at least one to hash to every bucket.
CANDIDATE_KEYS_PER_BUCKET = 40

BUCKET_SETTINGS = {
    "spark.sql.sources.bucketing.enabled": True,
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": False,
    "spark.sql.unionOutputPartitioning": True,
    SHUFFLE_CLEANUP_SETTING: True,
    # Discover partitions from storage so a table stays readable without its catalog entry.
    "spark.sql.hive.manageFilesourcePartitions": False,
}


@dataclass(frozen=True)
class BucketLayout:
    """Layout for bucketed Parquet tables with one bucket per column value in ``[0, size)``.

    Spark assigns rows to buckets by hash, so collisions would put several values in one bucket and
    leave others empty. To avoid this, each value is mapped to a key that hashes to its own bucket.

    Bucketing metadata exists only in the catalog. While a table is being written or opened, it is
    temporarily registered as an external table under a random name in the current database.
    """

    spark: SparkSession
    size: int
    key: Column

    @classmethod
    def by(cls, spark: SparkSession, column: str, size: int) -> BucketLayout:
        """Create a layout bucketed by ``column`` that reads its tables in a cloned session."""
        candidates_sql = f"sequence(0, {CANDIDATE_KEYS_PER_BUCKET * size})"
        bucket_ids_sql = f"transform({candidates_sql}, key -> pmod(hash(key), {size}))"
        (bucket_ids,) = spark.sql(f"SELECT {bucket_ids_sql} FROM VALUES (0)").first()
        key_by_bucket = {bucket: key for key, bucket in enumerate(bucket_ids)}
        keys = constant_array([key_by_bucket[bucket] for bucket in range(size)], "int")
        return cls(with_settings(spark, BUCKET_SETTINGS), size, keys[col(column)])

    def write(self, rows: DataFrame, path: str, partition_by: str, **options) -> None:
        """Write a bucketed table to a new folder, partitioned by the ``partition_by`` column."""
        spark = rows.sparkSession
        # Clone only when needed, because each cloned session starts its own Python workers.
        if spark is not self.spark:
            spark = with_settings(spark, BUCKET_SETTINGS)
        writer = (
            bind_to_session(rows, spark)
            .withColumn(BUCKET_KEY_COLUMN, self.key)
            .write.bucketBy(self.size, BUCKET_KEY_COLUMN)
        )
        with _temp_table_name(spark) as table_name:
            writer.saveAsTable(
                table_name, "parquet", partitionBy=partition_by, path=path, **options
            )

    def read(self, path: str, schema: str, partition_by: str) -> DataFrame:
        """Read a bucketed table written by :meth:`write`."""
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({BUCKET_KEY_COLUMN} int, {schema}) USING parquet "
                f"PARTITIONED BY ({partition_by}) CLUSTERED BY ({BUCKET_KEY_COLUMN}) INTO {self.size} BUCKETS "
                f"LOCATION '{escaped_path}'"
            )
            table = self.spark.table(table_name)
        # Strip the table qualifier from the columns, or a union would lose the partitioning.
        return table.toDF(*table.columns)

    def checkpoint(self, rows: DataFrame) -> DataFrame:
        """Checkpoint rows from :meth:`read`, keeping their bucketing, to outlive their files."""
        # A checkpoint loses its partitioning if the key's last alias has been optimized away.
        return materialize(
            rows.withColumnRenamed(BUCKET_KEY_COLUMN, "_key")
        ).withColumnRenamed("_key", BUCKET_KEY_COLUMN)

    def meet(self, stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Union both inputs into one partition per bucket, filling missing columns with null.

        Incoming rows from :meth:`read` are already bucketed and need no shuffle.
        """
        bucketed_df = incoming_df
        if BUCKET_KEY_COLUMN not in incoming_df.columns:
            bucketed_df = incoming_df.withColumn(
                BUCKET_KEY_COLUMN, self.key
            ).repartition(self.size, BUCKET_KEY_COLUMN)
        # The union already has this partitioning, so Spark plans no shuffle for the repartition.
        return stored_df.unionByName(bucketed_df, allowMissingColumns=True).repartition(
            self.size, BUCKET_KEY_COLUMN
        )

    def lead(self, incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Union like :meth:`meet`, with incoming rows first in each partition to avoid a sort."""
        keyed_df = bind_to_session(incoming_df, self.spark).withColumn(
            BUCKET_KEY_COLUMN, self.key
        )
        return (
            keyed_df.repartition(self.size, BUCKET_KEY_COLUMN)
            .unionByName(stored_df)
            .repartition(self.size, BUCKET_KEY_COLUMN)
        )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"rankweave_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
