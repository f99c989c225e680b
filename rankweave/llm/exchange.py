"""Packed shuffle of hashed entries by key, for when one row per entry would be too expensive.

An entry is a NumPy record with a ``key``. Each task runs a map-side combine, then emits one binary
value per key bucket. The bucket count grows with the corpus, so buckets stay small, and even a hot
key adds at most one entry to its bucket per flush.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from rankweave.kernels.arrays import Batches, split_by_keys
from rankweave.llm.corpus import DOC_KEY, choose_task_count
from rankweave.llm.kernels.runs import run_starts, scramble
from rankweave.llm.kernels.text import Texts, split_batches_by_text_size

BYTES_PER_FLUSH = 2**24
BYTES_PER_BUCKET = 2**24
MIN_ENTRIES_PER_TASK = 2**13

Entries = Iterator[np.ndarray]
Emit = Callable[[pa.RecordBatch], np.ndarray]
Combine = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def make_entries(entry_type: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field; omitted fields are zero."""
    entries = np.zeros(len(fields["key"]), entry_type)
    for name, values in fields.items():
        entries[name] = values
    return entries


@dataclass(frozen=True)
class Exchange:
    """A single shuffle of entries into hash buckets.

    ``combine`` returns the entries to shuffle and the partition key that selects each one's bucket.
    """

    entry_type: np.dtype
    combine: Combine
    n_tasks: int
    n_buckets: int

    @classmethod
    def sized(
        cls, spark: SparkSession, entry_type: np.dtype, n_entries: int, combine: Combine
    ) -> Exchange:
        """Create an exchange sized for about ``n_entries`` entries."""
        n_tasks = choose_task_count(spark, n_entries // MIN_ENTRIES_PER_TASK)
        buckets_per_task = 1 + n_entries * entry_type.itemsize // (
            n_tasks * BYTES_PER_BUCKET
        )
        return cls(entry_type, combine, n_tasks, n_tasks * buckets_per_task)

    def send(
        self, df: DataFrame, map_partition: Callable[[Batches], Entries]
    ) -> DataFrame:
        """Shuffle the entries that ``map_partition`` produces from each partition of ``df``."""

        def pack(batches: Batches) -> Batches:
            for buffered in _buffer_entries(map_partition(batches)):
                entries, partition_keys = self.combine(buffered)
                buckets = scramble(partition_keys.astype(np.uint64)) % self.n_buckets
                yield _pack_by_bucket(entries, buckets.astype(np.int32))

        packed = df.mapInArrow(pack, "bucket int, entries binary")
        return packed.repartitionById(self.n_tasks, col("bucket")).sortWithinPartitions(
            "bucket"
        )

    def send_texts(
        self, texts: DataFrame, emit: Emit, key_cols: list[str] = DOC_KEY
    ) -> DataFrame:
        """Shuffle the entries emitted per text batch; integer ``key_cols`` identify each text."""
        # The combiner's output depends on row order, so a retried task must see the same order.
        ordered = texts.select(*key_cols, "text").sortWithinPartitions(key_cols)
        return self.send(
            ordered,
            lambda batches: map(
                emit,
                split_batches_by_text_size(
                    _drop_consecutive_duplicates(batches, key_cols)
                ),
            ),
        )

    def open(self, batches: Batches) -> Entries:
        """Unpack shuffled rows inside a task, yielding one array of entries per bucket."""
        for _, runs in groupby(
            split_by_keys(batches, "bucket"), key=lambda run: run[0]
        ):
            packed = b"".join(Texts.of(rows["entries"]).data for _, rows in runs)
            yield np.frombuffer(packed, self.entry_type)

    def receive(
        self, shuffled: DataFrame, reduce: Callable[[np.ndarray], pa.RecordBatch]
    ) -> DataFrame:
        """Apply ``reduce`` to each bucket and return the resulting rows."""
        schema = from_arrow_schema(reduce(np.zeros(0, self.entry_type)).schema)
        return shuffled.mapInArrow(
            lambda batches: map(reduce, self.open(batches)), schema
        )


def shuffle_duplicate_entries(
    texts: DataFrame,
    entry_type: np.dtype,
    n_entries: int,
    emit: Emit,
    downstream: Exchange,
) -> DataFrame:
    """Send entries that have a duplicate key or the ``repeated`` flag set to ``downstream``."""

    def combine(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Duplicates within a task are flagged here, so all but one can be salted to any bucket.
        partition_keys = entries["key"].copy()
        duplicate_pairs = _duplicate_index_pairs(entries["key"])
        entries["repeated"][duplicate_pairs] = True
        partition_keys[duplicate_pairs[1]] += duplicate_pairs[1]
        return entries, partition_keys

    def select_duplicates(batches: Batches) -> Entries:
        for entries in exchange.open(batches):
            yield entries.compress(entries["repeated"] | is_duplicated(entries["key"]))

    exchange = Exchange.sized(texts.sparkSession, entry_type, n_entries, combine)
    return downstream.send(exchange.send_texts(texts, emit), select_duplicates)


def is_duplicated(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that occur more than once."""
    mask = np.zeros(len(keys), bool)
    mask[_duplicate_index_pairs(keys)] = True
    return mask


def _duplicate_index_pairs(keys: np.ndarray) -> np.ndarray:
    """Return a ``(2, n)`` array of index pairs for equal keys that are adjacent in sort order."""
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(~run_starts(keys[order]))
    return order[np.stack([duplicate_idx - 1, duplicate_idx])]


def _drop_consecutive_duplicates(batches: Batches, key_cols: list[str]) -> Batches:
    """Drop rows with the same key as the previous row."""
    previous_key = None
    for batch in batches:
        keys = [batch[name].to_numpy() for name in key_cols]
        is_new = run_starts(*keys)
        is_new[0], previous_key = [key[0] for key in keys] != previous_key, [
            key[-1] for key in keys
        ]
        yield batch if is_new.all() else batch.filter(is_new)


def _buffer_entries(chunks: Entries) -> Entries:
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= BYTES_PER_FLUSH:
            yield np.concatenate(buffer)
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield np.concatenate(buffer)


def _pack_by_bucket(entries: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(run_starts(buckets[order]))
    offsets = (np.append(starts, len(order)) * entries.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(entries.take(order).view(np.uint8)),
    ]
    packed = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch({"bucket": buckets[order[starts]], "entries": packed})
