"""Per-language collocation mining.

Most n-grams occur only once, so they are counted without materializing their text:

1. Texts are stored in single-language blocks. Each task fingerprints every n-gram in a block
   (:mod:`~rankweave.llm.kernels.fingerprints`) and pre-aggregates duplicates.
2. A shuffle sums the counts by fingerprint. Pointers for frequent fingerprints are cogrouped with
   their source blocks and resolved to phrases.
3. Those phrases are re-aggregated by text. A hash collision can therefore cause a rare phrase to be
   resolved, but cannot change a count.

Each phrase emits one entry per block regardless of its frequency. Entries are shuffled in packed
rows, one per block and fingerprint bucket, and each bucket is aggregated incrementally.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
)

from rankweave.kernels.arrays import Batches, split_by_keys, single_row_batch, iter_rows
from rankweave.llm.corpus import (
    Workspace,
    bind_to_text_session,
    choose_task_count,
    text_or_empty,
)
from rankweave.llm.kernels import fingerprints as kernel
from rankweave.llm.kernels.runs import (
    gather_tables_by_bytes,
    lengths_to_offsets,
    run_starts,
)
from rankweave.llm.kernels.text import Texts
from rankweave.operators.joins import HotKeys
from rankweave.storage import materialize

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000

BLOCK_BYTES = 2**22
GATHERED_BYTES = 2**24
ENTRIES_PER_BUCKET = 2**21
MIN_ENTRIES_PER_TASK = 2**14

BLOCK_SCHEMA = "lang string, n_words bigint, words binary"
# The binary columns below hold uint32 arrays, except ``phrases``. Most entries have a count of 1,
# so in rows with pointers, ``counts`` only stores values for those marked with ``REPEATED_FLAG``.
REPEATED_FLAG = np.uint32(kernel.MAX_POINTERS)
POINTER_SCHEMA = "bucket int, block bigint, pointers binary, counts binary"
ENTRY_SCHEMA = f"{POINTER_SCHEMA}, fingerprints binary"
PHRASE_SCHEMA = "bucket int, lang string, phrases binary, counts binary"
COUNT_SCHEMA = "lang string, phrase binary, frequency bigint"


@dataclass(frozen=True)
class CollocationMiner:
    """Finds phrases of up to ``max_words`` words occurring at least ``min_count`` times per language.

    Texts are lowercased (ASCII only) and split into segments on ``.,;:!?`` and line breaks, then
    into words on spaces and tabs. Phrases never span segments, and overlapping occurrences count.

    All rows are counted, including duplicates, and only ``text`` and ``lang`` are read. A null text
    is treated as empty and a null language as ``und``. Empty input produces no rows. Long texts are
    split across blocks at segment boundaries; a single segment is held fully in memory.
    """

    min_count: int = 30
    max_words: int = 4

    def __post_init__(self):
        if self.min_count < 1 or self.max_words < 2:
            raise ValueError("min_count must be at least 1, and max_words at least 2")

    def frequent_phrases(self, docs: DataFrame) -> DataFrame:
        """Return ``(lang, phrase, frequency)`` for all frequent phrases, including single words."""
        with self._counted(docs) as (phrases, _):
            return materialize(phrases)

    def collocations(
        self, docs: DataFrame, top: int = 2000, nested_percent: int = 80
    ) -> DataFrame:
        """Return ``(lang, rank, phrase, a, l, r, n, score)`` for the ``top`` phrases per language.

        ``a`` is the frequency of a multi-word phrase and ``n`` is the word count of its language.
        For a two-way split, ``l`` and ``r`` are the frequencies of the left and right parts, and
        ``score`` is the Dice coefficient ``2a / (l + r)`` in integer millionths. The lowest-scoring
        split is used, with ties going to the leftmost. A phrase is dropped if a longer frequent
        phrase containing it accounts for at least ``nested_percent`` percent of its occurrences.
        Ranking ties are broken by descending ``a``, then by the phrase's bytes.
        """
        # Up to this threshold, Spark applies a per-task top-k limit before the ranking shuffle.
        settings = {"spark.sql.optimizer.windowGroupLimitThreshold": top}
        with self._counted(docs, settings) as (phrases, blocks):
            scored = _score_weakest_splits(
                _drop_nested_phrases(phrases, nested_percent), phrases
            )
            window = Window.partitionBy("lang").orderBy(
                desc("score"), desc("a"), "phrase"
            )
            ranked = scored.withColumn("rank", row_number().over(window)).filter(
                f"rank <= {top}"
            )
            word_counts = blocks.groupBy("lang").agg(expr("sum(n_words) AS n"))
            columns = (
                "lang",
                "bigint(rank) AS rank",
                "phrase",
                "a",
                "l",
                "r",
                "n",
                "score",
            )
            return materialize(ranked.join(word_counts, "lang").selectExpr(*columns))

    @contextmanager
    def _counted(
        self, docs: DataFrame, settings: dict | None = None
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the materialized frequent phrases and text blocks."""
        language = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)).alias(
            "lang"
        )
        texts = bind_to_text_session(
            docs.select(language, text_or_empty()), large_rows=True
        )
        with Workspace(texts.sparkSession) as packed_workspace:
            blocks = texts.mapInArrow(_make_blocks, BLOCK_SCHEMA)
            blocks = packed_workspace.keep(
                blocks.withColumn("block", monotonically_increasing_id())
            )
            n_entries = self.max_words * (blocks.agg(F.sum("n_words")).first()[0] or 0)
            n_tasks = choose_task_count(
                docs.sparkSession, n_entries // MIN_ENTRIES_PER_TASK
            )
            n_buckets = n_tasks * (1 + n_entries // (n_tasks * ENTRIES_PER_BUCKET))

            def partition_by_bucket(rows: DataFrame) -> DataFrame:
                return rows.repartitionById(n_tasks, "bucket").sortWithinPartitions(
                    "bucket"
                )

            def group_by_block(rows: DataFrame):
                return rows.repartition(n_tasks, "block").groupBy("block")

            emit_entries = partial(
                _emit_entries, max_words=self.max_words, n_buckets=n_buckets
            )
            filter_frequent = partial(
                _filter_frequent_pointers, min_count=self.min_count
            )
            entries = partition_by_bucket(blocks.mapInArrow(emit_entries, ENTRY_SCHEMA))
            pointers = packed_workspace.keep(
                entries.mapInArrow(filter_frequent, POINTER_SCHEMA)
            )

            resolved = (
                group_by_block(blocks)
                .cogroup(group_by_block(pointers))
                .applyInArrow(_resolve_pointers, PHRASE_SCHEMA)
            )
            count_phrases = partial(_count_by_text, min_count=self.min_count)
            counts = partition_by_bucket(resolved).mapInArrow(
                count_phrases, COUNT_SCHEMA
            )
            with Workspace(
                bind_to_text_session(docs, settings=settings).sparkSession
            ) as workspace:
                yield workspace.keep(
                    counts.withColumn("phrase", expr("string(phrase)"))
                ), blocks


def _drop_nested_phrases(phrases: DataFrame, nested_percent: int) -> DataFrame:
    """Return ``(lang, phrase, a, words)`` for multi-word phrases not subsumed by a longer one."""
    candidates = phrases.selectExpr(
        "lang", "phrase", "frequency AS a", "split(phrase, ' ') words"
    )
    max_nested_counts = (
        candidates.filter("size(words) > 2")
        .selectExpr("*", "explode(sequence(2, size(words) - 1)) AS width")
        .selectExpr("*", "explode(sequence(1, size(words) - width + 1)) AS first")
        .groupBy("lang", expr("array_join(slice(words, first, width), ' ') AS phrase"))
        .agg(expr("max(a) AS nested"))
    )
    return (
        candidates.filter("size(words) > 1")
        .join(max_nested_counts, ["lang", "phrase"], "left")
        .filter(f"nested IS NULL OR 100BD * nested < {nested_percent}BD * a")
    )


def _score_weakest_splits(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return ``(lang, phrase, a, l, r, score)`` for each candidate's lowest-scoring split.

    The join keys are skewed because common words appear in many candidates.
    """

    def join_key(phrase_expr: str) -> Column:
        return concat_ws("\n", expr(phrase_expr), "lang")

    splits = candidates.selectExpr(
        "*", "explode(sequence(1, size(words) - 1)) AS k"
    ).select(
        "lang",
        "phrase",
        "a",
        "k",
        join_key("substring_index(phrase, ' ', k)").alias("head"),
        join_key("substring_index(phrase, ' ', k - size(words))").alias("tail"),
    )
    splits = materialize(splits)
    hot_keys = HotKeys(splits, "head", "tail")
    for key_col, freq_col in (("head", "l"), ("tail", "r")):
        frequencies = phrases.select(
            join_key("phrase").alias(key_col), col("frequency").alias(freq_col)
        )
        splits = hot_keys.join(splits, frequencies, key_col)
    return (
        splits.withColumn("score", expr(f"({2 * SCORE_SCALE}BD * a) DIV (l + r)"))
        .groupBy("lang", "phrase", "a")
        .agg(expr("min(struct(score, k, l, r)) AS cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )


def _make_blocks(batches: Batches) -> Batches:
    for table in gather_tables_by_bytes(batches, GATHERED_BYTES):
        for lang, rows in _group_by_language(table):
            for block in kernel.split_into_blocks(
                Texts.of(rows["text"].combine_chunks()), BLOCK_BYTES
            ):
                yield single_row_batch(
                    lang=lang, n_words=kernel.count_words(block), words=block
                )


def _emit_entries(blocks: Batches, max_words: int, n_buckets: int) -> Batches:
    """Emit entries bucketed by the fingerprint's high 32 bits, keeping only its low 32 bits."""
    for block in iter_rows(blocks):
        salt = xxhash.xxh3_64_intdigest(block["lang"].encode())
        ngrams = kernel.find_phrases(block["words"], max_words, salt)
        buckets = ((ngrams.fingerprints >> 32) * n_buckets >> 32).astype(np.int32)
        low_bits = ngrams.fingerprints.astype(np.uint32)
        yield _pack_entries(
            buckets,
            block["block"],
            ngrams.pointers,
            ngrams.counts,
            fingerprints=low_bits,
        )


def _filter_frequent_pointers(batches: Batches, min_count: int) -> Batches:
    """Yield the pointers of fingerprints whose total count reaches ``min_count``.

    Only fingerprints still below the threshold are buffered, so the buffer holds fewer than
    ``min_count`` entries for each.
    """
    for bucket, tables in _group_by_bucket(batches):
        pending, frequent = [], np.empty(0, np.uint32)
        for table in tables:
            sizes = pc.binary_length(table["pointers"]).to_numpy() // 4
            incoming = [
                _decode_uint32(table["fingerprints"]),
                *_unpack_pointers_and_counts(table),
            ]
            incoming.append(np.repeat(table["block"].to_numpy(), sizes))
            entries = [np.concatenate(parts) for parts in zip(*pending, incoming)]
            fingerprints, pointers, counts, blocks = entries

            ordered = np.sort(fingerprints.astype(np.uint64) << 32 | counts)
            starts = np.flatnonzero(run_starts(ordered >> 32))
            meets_min_count = np.add.reduceat(ordered & 2**32 - 1, starts) >= min_count
            frequent = np.union1d(
                frequent, (ordered[starts[meets_min_count]] >> 32).astype(np.uint32)
            )
            is_frequent = pc.is_in(fingerprints, pa.array(frequent)).to_numpy(
                zero_copy_only=False
            )
            yield _pack_entries(
                bucket, blocks[is_frequent], pointers[is_frequent], counts[is_frequent]
            )
            pending = [[column[~is_frequent] for column in entries]]


def _resolve_pointers(block: pa.Table, pointers: pa.Table) -> pa.Table:
    """Resolve the pointers into one block to their phrase text."""
    positions, counts = _unpack_pointers_and_counts(pointers)
    offsets = lengths_to_offsets(pc.binary_length(pointers["pointers"]).to_numpy() // 4)
    phrases = kernel.read_phrases(block["words"][0].as_py(), positions)
    return pa.table(
        {
            "bucket": pointers["bucket"],
            "lang": pa.repeat(block["lang"][0], len(pointers)),
            "phrases": Texts(phrases.data, phrases.offsets[offsets]).column(),
            "counts": Texts.of_numbers(counts, offsets).column(),
        }
    )


def _count_by_text(batches: Batches, min_count: int) -> Batches:
    for _, tables in _group_by_bucket(batches):
        totals = {}
        for lang, rows in (
            group for table in tables for group in _group_by_language(table)
        ):
            phrases = kernel.split_phrases(
                Texts.of(rows["phrases"].combine_chunks()).data
            )
            prev_phrases, prev_sums = totals.get(
                lang, (phrases[:0], np.empty(0, np.int64))
            )
            encoded = pa.concat_arrays([prev_phrases, phrases]).dictionary_encode()
            sums = np.zeros(len(encoded.dictionary), np.int64)
            np.add.at(
                sums,
                encoded.indices.to_numpy(),
                np.append(prev_sums, _decode_uint32(rows["counts"])),
            )
            totals[lang] = encoded.dictionary, sums
        for lang, (phrases, sums) in totals.items():
            phrases = pc.replace_substring(phrases.filter(sums >= min_count), "\n", "")
            columns = [pa.repeat(lang, len(phrases)), phrases, sums[sums >= min_count]]
            yield pa.record_batch(columns, ["lang", "phrase", "frequency"])


def _group_by_bucket(batches: Batches) -> Iterator[tuple[int, Iterator[pa.Table]]]:
    for (bucket,), runs in groupby(split_by_keys(batches, "bucket"), itemgetter(0)):
        yield bucket, gather_tables_by_bytes((rows for _, rows in runs), GATHERED_BYTES)


def _group_by_language(table: pa.Table) -> Iterator[tuple[str, pa.Table]]:
    table, start = table.sort_by("lang"), 0
    for group in pc.value_counts(table["lang"]).to_pylist():
        yield group["values"], table.slice(start, group["counts"])
        start += group["counts"]


def _pack_entries(
    buckets, blocks, pointers: np.ndarray, counts: np.ndarray, **extra_columns
) -> pa.RecordBatch:
    """Pack each run of entries with the same bucket and block into one row."""
    buckets, blocks = np.broadcast_arrays(np.int32(buckets), np.int64(blocks))
    starts = np.flatnonzero(run_starts(buckets, blocks))
    is_repeated = counts > 1
    offsets = np.append(starts, len(blocks))
    ragged_arrays = {
        "pointers": (pointers | is_repeated * REPEATED_FLAG, offsets),
        "counts": (
            counts[is_repeated],
            np.flatnonzero(is_repeated).searchsorted(offsets),
        ),
        **{name: (values, offsets) for name, values in extra_columns.items()},
    }
    columns = {
        name: Texts.of_numbers(*parts).column() for name, parts in ragged_arrays.items()
    }
    return pa.record_batch(
        {"bucket": buckets[starts], "block": blocks[starts], **columns}
    )


def _unpack_pointers_and_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    tagged_pointers = _decode_uint32(rows["pointers"])
    counts = np.ones(len(tagged_pointers), np.uint32)
    counts[tagged_pointers >= REPEATED_FLAG] = _decode_uint32(rows["counts"])
    return tagged_pointers & ~REPEATED_FLAG, counts


def _decode_uint32(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(Texts.of(column.combine_chunks()).data, np.uint32)
