"""Wrappers around PySpark's private JVM handles, for operations that have no public API.

All such access lives in this module, so review it when changing Spark versions.
"""

from collections.abc import Sequence
from contextlib import suppress

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

COPY_BUFFER_BYTES = 2**20
HADOOP_PATH = "org.apache.hadoop.fs.Path"
RENAME_OPTION = "org.apache.hadoop.fs.Options$Rename"


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a new session with a copy of the given session's current configuration."""
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


def bind_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a DataFrame so it is planned with another session's config in the same application."""
    dataset_class = _java_class(spark, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, rows._jdf.logicalPlan()), spark
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: close for file scans, but far too high after joins."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = _java_class(spark, HADOOP_PATH)(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def java_paths(spark: SparkSession, locations: Sequence[str]) -> JavaObject:
    """Convert locations to a Java array of Hadoop paths."""
    return _java_array(
        spark, HADOOP_PATH, [*map(_java_class(spark, HADOOP_PATH), locations)]
    )


def rename_over(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, overwriting any existing target, atomically if the file system supports it."""
    (fs, src_path), (_, dst_path) = resolve(spark, source), resolve(spark, target)
    # Only local file systems overwrite on a plain rename; others return false or raise.
    with suppress(Py4JJavaError):
        if fs.rename(src_path, dst_path):
            return
    context_class = _java_class(spark, "org.apache.hadoop.fs.FileContext")
    overwrite = _java_array(
        spark, RENAME_OPTION, [_java_class(spark, RENAME_OPTION).OVERWRITE]
    )
    context_class.getFileContext(fs.getUri(), fs.getConf()).rename(
        src_path, dst_path, overwrite
    )


def copy_stream(spark: SparkSession, source: JavaObject, sink: JavaObject) -> None:
    """Copy one Java stream to another through a small buffer, and leave both open."""
    _java_class(spark, "org.apache.hadoop.io.IOUtils").copyBytes(
        source, sink, COPY_BUFFER_BYTES
    )


def _java_array(
    spark: SparkSession, class_name: str, values: Sequence[JavaObject]
) -> JavaObject:
    array = spark.sparkContext._gateway.new_array(
        _java_class(spark, class_name), len(values)
    )
    for index, value in enumerate(values):
        array[index] = value
    return array


def _java_class(spark: SparkSession, name: str) -> JavaClass:
    # Look up the fully qualified name to avoid a failed class lookup for each package segment.
    return getattr(spark._jvm, name)
