"""Pack examples into training sequences under limits on tokens, segments and loss tokens.

Examples are partitioned by a seeded hash into shards of a few megabytes, so each shard is a
representative sample of the corpus. A task tokenizes a shard and packs it with the dot-product
heuristic. Only the last sequence of a shard is left underfilled, and token ids are never shuffled.

The result has one row per segment:

- ``example_id``, and the original document or conversation id;
- ``start``, ``length`` and ``n_tokens``: the segment's span in its example, and the example's size;
- ``sequence_id`` and ``offset``: its placement. Offsets are contiguous, but sequence ids are not;
- ``ids``: token ids as little-endian unsigned 32-bit integers;
- ``loss_mask``: one byte per token, of which ``n_loss_tokens`` are 1.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    isnull,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from rankweave.kernels.arrays import Batches, flatten, split_by_keys
from rankweave.llm.corpus import (
    doc_id,
    bind_to_text_session,
    choose_task_count,
    total_text_bytes,
    text_or_empty,
)
from rankweave.llm.kernels.bin_packing import PackingLimits, pack_examples
from rankweave.llm.kernels.runs import lengths_to_offsets, run_starts
from rankweave.llm.kernels.text import Texts, block_slices
from rankweave.llm.tokens import ENCODER_BLOCK_BYTES, Vocabulary
from rankweave.operators.joins import HotKeys, skew_join
from rankweave.operators.numbering import number_rows
from rankweave.storage import materialize

SHARD_BYTES = 2**22
# Added to each text's estimated size to bound the number of examples in a shard.
ROW_OVERHEAD_BYTES = 256

PIECES_SCHEMA = (
    "doc_id bigint, example_id bigint, start bigint, length bigint, n_tokens bigint, "
    "sequence_id bigint, offset bigint, n_loss_tokens bigint, ids binary, loss_mask binary"
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    limits: PackingLimits = PackingLimits(),
    seed: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack each row as an example in which all tokens contribute to the loss.

    A null or empty text is encoded as just the EOS token. Rows with a null or duplicate ``doc_id``
    are packed normally and distinguished by ``example_id``.
    """
    examples = docs.select(
        doc_id(),
        array(text_or_empty()).alias("texts"),
        array(lit(True)).alias("trained"),
    )
    return _pack(examples, _estimate_bytes(docs), vocabulary, limits, seed, shard_bytes)


def pack_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    limits: PackingLimits = PackingLimits(
        segments=16, loss_tokens=3584, max_padding=None
    ),
    trained_role: str = "assistant",
    seed: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack ``(conv_id, turn, role, text)`` rows, with loss only on ``trained_role`` turns.

    A conversation's turns are concatenated in order, each followed by the EOS token. Rows are
    deduplicated, and turns with the same number are ordered by role and text. A row with a null
    ``conv_id`` or ``turn`` becomes its own example, and a null text is encoded as just the EOS
    token. A conversation is split only if it cannot fit in one sequence; one that spans many
    sequences is split into several examples at turn boundaries.
    """
    rows = turns.select(
        expr("bigint(conv_id) AS doc_id"), "turn", "role", text_or_empty()
    )
    orphan_key = when(
        isnull("doc_id") | isnull("turn"), xxhash64("turn", "role", "text")
    )
    parts = _split_large_conversations(
        rows, max(shard_bytes, ROW_OVERHEAD_BYTES * limits.tokens)
    )
    grouped = parts.groupBy("doc_id", "part", orphan_key)
    conversations = grouped.agg(
        expr("sort_array(collect_set(struct(turn, role, text))) AS turns")
    )
    examples = conversations.select(
        "doc_id",
        col("turns.text").alias("texts"),
        transform("turns.role", lambda role: role.eqNullSafe(trained_role)).alias(
            "trained"
        ),
    )
    segments = _pack(
        examples, _estimate_bytes(rows), vocabulary, limits, seed, shard_bytes
    )
    return segments.withColumnRenamed("doc_id", "conv_id")


def _split_large_conversations(turns: DataFrame, max_bytes: int) -> DataFrame:
    """Add a zero-based ``part`` column that splits conversations larger than ``max_bytes``."""
    with_size = turns.selectExpr(
        "*", f"octet_length(text) + {ROW_OVERHEAD_BYTES}L AS weight"
    )
    conversations = with_size.dropna(subset=["doc_id", "turn"]).groupBy("doc_id")
    totals = conversations.agg(expr("sum(weight) AS total"))
    oversized = materialize(totals.filter(f"total > {max_bytes}"))
    if oversized.isEmpty():
        return turns.withColumn("part", lit(0))
    with_total = skew_join(with_size, oversized, "doc_id", "left")
    is_oversized = "total IS NOT NULL AND turn IS NOT NULL"
    deduplicated = materialize(with_total.filter(is_oversized).distinct())
    with_offset = number_rows(
        deduplicated, turns.columns, "before", weight="weight"
    ).rows
    start_offsets = with_offset.groupBy("doc_id").agg(expr("min(before) AS origin"))
    parts = HotKeys(turns, "doc_id").join(with_offset, start_offsets, "doc_id")
    parts = parts.selectExpr(
        *turns.columns, f"(before - origin) DIV {max_bytes} AS part"
    )
    return parts.union(
        with_total.filter(f"NOT ({is_oversized})").select(*turns.columns, lit(0))
    )


def _estimate_bytes(df: DataFrame) -> int:
    return total_text_bytes(df) + ROW_OVERHEAD_BYTES * df.count()


def _pack(
    examples: DataFrame,
    total_bytes: int,
    vocabulary: Vocabulary,
    limits: PackingLimits,
    seed: int,
    shard_bytes: int,
) -> DataFrame:
    def pack_partition(batches: Batches) -> Batches:
        for [shard], runs in groupby(
            split_by_keys(batches, "shard"), key=lambda run: run[0]
        ):
            next_example_id = next_sequence_id = shard << 32
            for batch in _iter_shard_batches(
                (rows for _, rows in runs), 2 * shard_bytes
            ):
                segments = _pack_batch(
                    batch, vocabulary, limits, next_example_id, next_sequence_id
                )
                next_example_id += batch.num_rows
                next_sequence_id = pc.max(segments["sequence_id"]).as_py() + 1
                yield segments

    spark = examples.sparkSession
    n_shards = 1 + total_bytes // shard_bytes
    hashed = bind_to_text_session(examples).withColumn(
        "draw", xxhash64(lit(seed), *examples.columns)
    )
    # Only heavily duplicated rows can skew the hash; salting spreads them across shards.
    hot_keys = HotKeys(hashed, "doc_id")
    with_shard = hot_keys.salted(hashed, "doc_id").select(
        *hashed.columns,
        pmod(xxhash64("draw", *hot_keys.salted_key("doc_id")), n_shards)
        .cast("int")
        .alias("shard"),
        expr(
            f"aggregate(texts, 0L, (n, t) -> n + octet_length(t) + {ROW_OVERHEAD_BYTES}) AS weight"
        ),
    )
    shards = with_shard.repartitionById(
        choose_task_count(spark, n_shards), col("shard")
    )
    return shards.sortWithinPartitions("shard", "draw").mapInArrow(
        pack_partition, PIECES_SCHEMA
    )


def _iter_shard_batches(batches: Batches, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield a shard as one batch, or as several if its estimated size exceeds ``max_bytes``."""

    def iter_indexed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        total_bytes = 0
        for batch in batches:
            offsets = total_bytes + lengths_to_offsets(batch["weight"].to_numpy())
            starts = np.flatnonzero(run_starts(offsets[:-1] // max_bytes))
            total_bytes = offsets[-1]
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                yield offsets[start] // max_bytes, batch[start:end]

    for _, parts in groupby(iter_indexed_slices(), key=lambda part: part[0]):
        yield pa.concat_batches([rows for _, rows in parts])


def _pack_batch(
    batch: pa.RecordBatch,
    vocabulary: Vocabulary,
    limits: PackingLimits,
    first_example_id: int,
    first_sequence_id: int,
) -> pa.RecordBatch:
    """Tokenize and pack a batch, numbering examples and sequences from the given ids."""
    texts = pc.list_flatten(batch["texts"])
    blocks = (
        Texts.of(texts[rows]) for rows in block_slices(texts, ENCODER_BLOCK_BYTES)
    )
    token_ids, counts = map(np.concatenate, zip(*map(vocabulary.encode, blocks)))
    loss_mask = np.repeat(flatten(batch["trained"]), counts)
    offsets = lengths_to_offsets(counts)[
        lengths_to_offsets(pc.list_value_length(batch["texts"]).to_numpy())
    ]

    placements = sorted(pack_examples(offsets, loss_mask, limits))
    starts, ends, sequence_indices, sequence_offsets = np.array(placements).T.copy()
    rows = np.searchsorted(offsets, starts, "right") - 1

    def split_by_segment(values: np.ndarray) -> pa.Array:
        byte_offsets = (np.append(starts, len(values)) * values.itemsize).astype(
            np.int32
        )
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(values.view(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(starts), buffers)

    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "example_id": first_example_id + rows,
            "start": starts - offsets[rows],
            "length": ends - starts,
            "n_tokens": np.diff(offsets)[rows],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": sequence_offsets,
            "n_loss_tokens": np.add.reduceat(loss_mask, starts, dtype=np.int64),
            "ids": split_by_segment(token_ids),
            "loss_mask": split_by_segment(loss_mask),
        }
    )
