"""SparkSession configuration and session-level utilities."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rankweave.jvm import clone_session, estimate_size_bytes

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 6
BYTES_PER_TASK = 4 * 2**20

# Deletes a query's shuffle files when it finishes instead of waiting for the next driver GC.
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Streams that never evict keys store their state on disk in RocksDB, with bounded memory usage.
DISK_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

RECOMMENDED_SETTINGS = DISK_STATE_SETTINGS | {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs plan hundreds of similar queries. These settings let them reuse generated code
    # and skip per-query diagnostics.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Most item files have only a few lines. By default, Spark would read just 32 files per task and
# launch one listing task per file.
SMALL_FILE_SETTINGS = {
    "spark.sql.files.openCostInBytes": 2**17,
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": 64,
}


def build_session(
    app_name: str = "rankweave", settings: dict | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``spark-submit`` sets the master."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


def with_settings(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Return a clone of the session with ``settings`` applied, leaving the original unchanged."""
    cloned_session = clone_session(spark)
    for name, value in settings.items():
        cloned_session.conf.set(name, value)
    return cloned_session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the partition count for compute-heavy work, with at least one partition per core."""
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    max_partitions = get_shuffle_partitions(spark)
    if max_partitions <= n_cores:
        return n_cores
    return max(n_cores, min(max_partitions, estimate_size_bytes(df) // BYTES_PER_TASK))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as one per epoch, without running a job."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item using :func:`run_concurrently`."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
