"""Crash-safe replacement of a group of files, so a failed job never leaves one partially written.

New contents are staged next to the target files. Once all are fully written, each is renamed to a
hidden *pending* file, and then over its target. The last pending file acts as the commit marker:
it appears only when all the others are in place and is renamed last, so
:func:`recover_pending_replacement` can complete a replacement interrupted by a crash.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager

from pyspark.sql import SparkSession

from rankweave.jvm import copy_stream, java_paths, rename_over, resolve
from rankweave.storage import Scratch, is_folder

CONCAT_CAPABILITY = "fs.capability.paths.concat"


@contextmanager
def replacing(spark: SparkSession, *locations: str) -> Iterator[list[str]]:
    """Yield a staging path for each target file, and replace the targets if the block succeeds."""
    if any(is_folder(spark, location) for location in locations):
        raise ValueError("a single file cannot take the place of a folder")
    recover_pending_replacement(spark, locations)
    with ExitStack() as stack:
        scratch_spaces = (
            Scratch(spark, _get_parent_path(spark, location)) for location in locations
        )
        staging_paths = [
            stack.enter_context(scratch).new_path() for scratch in scratch_spaces
        ]
        yield staging_paths
        for staging_path, location in zip(staging_paths, locations):
            rename_over(spark, staging_path, _get_pending_path(spark, location))
    recover_pending_replacement(spark, locations)


def recover_pending_replacement(spark: SparkSession, locations: Sequence[str]) -> None:
    """Complete a pending replacement of these files if its commit marker exists."""
    pending_paths = [_get_pending_path(spark, location) for location in locations]
    if _exists(spark, pending_paths[-1]):
        for pending_path, location in zip(pending_paths, locations):
            if _exists(spark, pending_path):
                rename_over(spark, pending_path, location)


@contextmanager
def joining(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a folder for part files, then concatenate them in name order into one new file.

    Uses the file system's native concat where supported, which on HDFS moves no data. Otherwise,
    the part files are streamed through the driver.
    """
    file_system, path = resolve(spark, location)
    supports_concat = file_system.hasPathCapability(path, CONCAT_CAPABILITY)
    with Scratch(
        spark, _get_parent_path(spark, location) if supports_concat else None
    ) as scratch:
        folder = scratch.new_path()
        yield folder
        (_concat_part_files if supports_concat else _copy_merge_part_files)(
            spark, folder, location
        )


def _concat_part_files(spark: SparkSession, folder: str, location: str) -> None:
    file_system, merged_path = resolve(spark, f"{folder}/joined")
    file_system.create(merged_path, False).close()
    if parts := _list_part_files(spark, folder):
        file_system.concat(merged_path, java_paths(spark, parts))
    rename_over(spark, f"{folder}/joined", location)


def _copy_merge_part_files(spark: SparkSession, folder: str, location: str) -> None:
    file_system, path = resolve(spark, location)
    with closing(file_system.create(path, False)) as sink:
        for part in _list_part_files(spark, folder):
            part_file_system, part_path = resolve(spark, part)
            with closing(part_file_system.open(part_path)) as source:
                copy_stream(spark, source, sink)


def _list_part_files(spark: SparkSession, folder: str) -> list[str]:
    file_system, path = resolve(spark, folder)
    non_empty_files = (
        entry.getPath().getName()
        for entry in file_system.listStatus(path)
        if entry.getLen()
    )
    return [
        f"{folder}/{name}"
        for name in sorted(non_empty_files)
        if name.startswith("part-")
    ]


def _get_parent_path(spark: SparkSession, location: str) -> str:
    file_system, path = resolve(spark, location)
    return file_system.makeQualified(path).getParent().toString().rstrip("/")


def _get_pending_path(spark: SparkSession, location: str) -> str:
    return f"{_get_parent_path(spark, location)}/.{resolve(spark, location)[1].getName()}.next"


def _exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve(spark, location)
    return file_system.exists(path)
