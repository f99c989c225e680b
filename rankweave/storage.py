"""Shared storage: checkpoints, scratch tables and small files on any Hadoop file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from rankweave.jvm import bind_to_session, resolve
from rankweave.session import estimate_task_count, with_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which is shared by all executors and survives their loss.

    It must be configured except in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that the whole cluster shares"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="rankweave-"))
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary folder path on shared storage."""
    return f"{get_shared_folder(spark)}/rankweave/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the rows once and truncate their lineage with a checkpoint on shared storage."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Checkpoint rows partitioned and sorted by ``keys``.

    Later joins and aggregations on those keys need no shuffle or sort.
    """
    spark = rows.sparkSession
    partitioned_df = rows.repartition(
        estimate_task_count(rows), *keys
    ).sortWithinPartitions(*keys)
    # A checkpoint preserves its partitioning and sort order only if it is planned without AQE.
    non_aqe_session = with_settings(spark, {"spark.sql.adaptive.enabled": False})
    return bind_to_session(
        materialize(bind_to_session(partitioned_df, non_aqe_session)), spark
    )


class Scratch:
    """Context manager for intermediate Parquet tables in a temporary folder deleted on exit.

    Unlike checkpoints, these tables support column and partition pruning and give the optimizer
    accurate size statistics. The folder is created under ``parent``, or on shared storage by
    default.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self.spark = spark
        self._folder = new_temp_path(spark, "scratch")
        if parent is not None:
            self._folder = f"{parent}/_scratch-{uuid.uuid4().hex}"
        self._tables: list[str] = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        self._remove(self._folder)

    def new_path(self) -> str:
        """Allocate a unique path in the scratch folder."""
        self._tables.append(f"{self._folder}/{uuid.uuid4().hex}")
        return self._tables[-1]

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write the rows to a scratch table and return a DataFrame that reads from it."""
        path = self.new_path()
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def keep_by(self, rows: DataFrame, column: str) -> dict[int, str]:
        """Write rows partitioned by an integer column and return the partition paths by value."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        prefix = f"{column}="
        rows.write.parquet(path, partitionBy=column)
        names = (
            name for name in list_names(self.spark, path) if name.startswith(prefix)
        )
        partition_paths = {
            int(name.removeprefix(prefix)): f"{path}/{name}" for name in names
        }
        self._tables += partition_paths.values()
        return partition_paths

    def keep_only(self, rows: DataFrame) -> DataFrame:
        """Write rows with :meth:`keep`, then drop all earlier tables, such as old loop state."""
        persisted_df = self.keep(rows)
        for path in self._tables[:-1]:
            self.drop(path)
        return persisted_df

    def drop(self, path: str) -> None:
        """Delete a table early, raising ``ValueError`` if this instance does not own the path."""
        self._tables.remove(path)
        self._remove(path)

    def _remove(self, scratch_path: str) -> None:
        file_system, path = resolve(self.spark, scratch_path)
        file_system.delete(path, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = resolve(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in file_system.listStatus(path))


def read_small_file(spark: SparkSession, location: str) -> str | None:
    """Return the text of a small file, or None if it does not exist."""
    file_system, path = resolve(spark, location)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_small_file(spark: SparkSession, location: str, text: str) -> None:
    """Create a small file atomically, raising ``FileExistsError`` if it already exists."""
    file_system, path = resolve(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.tmp")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(location)


def overwrite_small_file(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small file. Fails if ``location`` is a folder."""
    file_system, path = resolve(spark, location)
    with closing(file_system.create(path, True)) as stream:
        stream.write(text.encode())


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is an existing folder."""
    file_system, path = resolve(spark, location)
    return file_system.isDirectory(path)
