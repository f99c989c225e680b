"""Versioned output folders with atomic commits.

Every output of the library is a folder of versions: ``v000000``, ``v000001`` and so on. A version
is committed by writing its manifest last. As a result, a rerun replaces the previous output
atomically, a failed job leaves the previous output readable, and tables published together change
together. An incremental version references its base version through ``builds_on``.
Nothing is deleted automatically. The folder's owner can expire versions that are not among its
``layers``, oldest first. A folder supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import count, islice

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from rankweave.session import map_concurrently
from rankweave.storage import (
    is_folder,
    list_names,
    overwrite_small_file,
    read_small_file,
    write_small_file,
)

MANIFEST = "_manifest.json"
# Points to the latest version to avoid listing folders that have more than a few versions.
POINTER_FILE = "_recent"
FEW_VERSIONS = 8


@dataclass(frozen=True)
class Version:
    """A single version, containing named tables or files and JSON metadata in ``info``."""

    spark: SparkSession
    path: str
    number: int
    info: dict
    schemas: dict[str, str] = field(default_factory=dict)

    def location(self, name: str) -> str:
        """Return the path of a table or file in this version."""
        return f"{self.path}/{name}"

    def write(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Write a Parquet table to an uncommitted version."""
        rows.write.parquet(self.location(name), partitionBy=partition_by)
        self.schemas[name] = ", ".join(
            f"`{column}` {dtype}" for column, dtype in rows.dtypes
        )

    def read(self, name: str) -> DataFrame:
        """Read a table from this version."""
        return self.spark.read.schema(self.schemas[name]).parquet(self.location(name))


@dataclass(frozen=True)
class VersionedFolder:
    """A folder whose current contents are defined by its latest committed version."""

    spark: SparkSession
    root: str

    def history(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        return filter(
            None, map(self._if_complete, reversed(range(self._next_number())))
        )

    def version(self, number: int) -> Version:
        """Return the given version, raising ``FileNotFoundError`` if it is not committed."""
        version = self._if_complete(number)
        if version is None:
            raise FileNotFoundError(f"{self._path(number)} is not a complete version")
        return version

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.history(), None)

    def current(self) -> Version:
        """Return the latest committed version, raising ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return version

    def layers(self) -> list[Version]:
        """Return the latest committed version and its chain of base versions, newest first."""
        layers = list(islice(self.history(), 1))
        while layers and (base_number := layers[-1].info.get("builds_on")) is not None:
            layers.append(self.version(base_number))
        return layers

    def read_appended(self, name: str) -> DataFrame:
        """Read all rows that :meth:`append` has added to a table."""
        versions = [version for version in self.layers() if name in version.schemas]
        if not versions:
            raise FileNotFoundError(
                f"no table {name!r} has been published in {self.root}"
            )
        reader = self.spark.read.schema(versions[0].schemas[name])
        return reader.parquet(*(version.location(name) for version in versions))

    @contextmanager
    def draft(self, **info) -> Iterator[Version]:
        """Yield a new uncommitted version, and commit it if the block succeeds."""
        number = self._next_number()
        version = Version(self.spark, self._path(number), number, info)
        yield version
        manifest = json.dumps(
            {"info": version.info, "schemas": version.schemas}, indent=2
        )
        write_small_file(self.spark, version.location(MANIFEST), manifest)
        if number >= FEW_VERSIONS:
            overwrite_small_file(self.spark, f"{self.root}/{POINTER_FILE}", str(number))

    def publish(self, tables: Mapping[str, DataFrame], **info) -> Version:
        """Write tables and commit them atomically as the next version."""
        with self.draft(**info) as version:
            map_concurrently(
                self.spark, lambda name: version.write(name, tables[name]), tables
            )
        return version

    def append(
        self,
        tables: Mapping[str, DataFrame],
        merge_funcs: Mapping[str, Callable[[list[DataFrame]], DataFrame]] | None = None,
        fan_in: int = 8,
        **info,
    ) -> Version:
        """Append rows to the folder's tables as a new version, with tiered compaction.

        Whenever ``fan_in`` versions accumulate at one level, they are compacted into one at the
        next level, which limits read and write amplification. ``merge_funcs`` maps a table name to
        a function that combines its parts, passed newest first. The default is a union.
        """
        layers, level, n_to_compact = self.layers(), 0, fan_in - 1
        parts = defaultdict(list, {name: [df] for name, df in tables.items()})
        while [version.info.get("level") for version in layers[:n_to_compact]] == [
            level
        ] * n_to_compact:
            for version in layers[:n_to_compact]:
                for name in version.schemas:
                    parts[name].append(version.read(name))
            layers, level = layers[n_to_compact:], level + 1
        union = partial(reduce, DataFrame.unionByName)
        merged = {
            name: (merge_funcs or {}).get(name, union)(dfs)
            for name, dfs in parts.items()
        }
        base_number = layers[0].number if layers else None
        return self.publish(merged, level=level, builds_on=base_number, **info)

    def _if_complete(self, number: int) -> Version | None:
        path = self._path(number)
        manifest = read_small_file(self.spark, f"{path}/{MANIFEST}")
        return (
            Version(self.spark, path, number, **json.loads(manifest))
            if manifest
            else None
        )

    def _next_number(self) -> int:
        """Return the next version number after all existing versions, committed or not."""
        try:
            hint = int(read_small_file(self.spark, f"{self.root}/{POINTER_FILE}") or -1)
        except (Py4JJavaError, ValueError):
            # The writer may be updating the pointer. It is only a hint, so fall back to listing.
            hint = -1
        if hint >= 0 and is_folder(self.spark, self._path(hint)):
            return next(
                n for n in count(hint + 1) if not is_folder(self.spark, self._path(n))
            )
        names = filter(
            re.compile("v[0-9]{6,}").fullmatch, list_names(self.spark, self.root)
        )
        return max((int(name[1:]) for name in names), default=-1) + 1

    def _path(self, number: int) -> str:
        return f"{self.root.rstrip('/')}/v{number:06d}"
