"""A hierarchical timing wheel that buffers rows on shared storage until their scheduled wave.

Using one folder per target wave would create ``w`` folders per wave, and ``w ** 2`` per epoch of
``w`` waves. Instead, only the next few waves get their own bucket; later buckets cover 8 waves,
then 64, and so on (Varghese and Lauck, SOSP 1987). When a multi-wave bucket is reached, its rows
cascade into finer-grained buckets. Each wave then writes O(log w) folders, and each row is written
at most O(log w) times.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from rankweave.storage import Scratch

# Each level of the wheel splits a bucket of the level above into 2 ** LEVEL_BITS buckets.
LEVEL_BITS = 3


def bucket(due: str, now: str) -> Column:
    """Return the wave in ``[now, due]`` in which a row is next read, or its negative label."""
    low_bits = f"int((length(bin({due} ^ {now})) - 1) DIV {LEVEL_BITS} * {LEVEL_BITS})"
    return expr(f"if({due} < 0, {due}, {due} & shiftleft(-1L, {low_bits}))")


class TimingWheel:
    """Stores rows by their ``due`` column: a wave, or a negative label for finished rows."""

    def __init__(self, scratch: Scratch, schema: str):
        self._scratch, self._schema = scratch, schema
        self._folders: dict[int, list[str]] = defaultdict(list)
        self._opened: list[str] = []
        self._later: DataFrame | None = None

    def take(self, due: int) -> DataFrame | None:
        """Pop the rows for a wave or label, or return None if its bucket is empty.

        Waves must be taken in order, and one that returns rows must be followed by :meth:`file`.
        """
        if not (folders := self._folders.pop(due, None)):
            return None
        rows = self._scratch.spark.read.schema(self._schema).parquet(*folders)
        if due >= 0:
            is_multi_wave = due % 2**LEVEL_BITS == 0
            self._opened, self._later = folders, (
                rows.filter(f"due > {due}") if is_multi_wave else None
            )
        return rows.filter(f"due = {due}")

    def file(self, rows: DataFrame, next_wave: int) -> None:
        """Write ``rows`` and the last bucket's pending rows, rebalanced to avoid small files."""
        if self._later is not None:
            rows = rows.unionByName(self._later)
        bucketed = rows.withColumn("bucket", bucket("due", f"{next_wave}L"))
        written = self._scratch.keep_by(bucketed.hint("rebalance", "bucket"), "bucket")
        for label, folder in written.items():
            self._folders[label].append(folder)
        for folder in self._opened:
            self._scratch.drop(folder)
        self._opened, self._later = [], None
