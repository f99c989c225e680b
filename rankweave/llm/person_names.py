"""Detect which capitalized words are personal names using corpus statistics.

No name list is complete, but a corpus shows which words are *common words* (the ``everyday``
column): they often appear in lowercase or after an article.

1. The words of all candidate name spans are counted over the whole corpus.
2. A span is a name if it is a high-confidence match, or if two of its words are each in a name
   list, matched with high confidence elsewhere, or not common words. An initial or a greeting
   counts as one of the two.
3. All texts are searched for the words of those names. A word that is also a common word matches
   only in texts where it occurs in a name, and not where sentence position explains its
   capitalization.

Both passes over the texts emit only words whose hash is set in a fixed-size bitmap.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, expr, inline

from rankweave.kernels.arrays import Batches
from rankweave.llm.corpus import (
    DOC_KEY,
    Workspace,
    apply_text_kernel,
    slot_bitmap,
    total_text_bytes,
)
from rankweave.llm.exchange import Entries, Exchange, make_entries
from rankweave.llm.kernels import names as kernel
from rankweave.llm.kernels.name_words import AMBIGUOUS_NAMES
from rankweave.llm.kernels.names import INITIAL, SURE, UNLISTED
from rankweave.llm.kernels.runs import run_starts
from rankweave.llm.kernels.text import Texts, split_batches_by_text_size
from rankweave.operators.joins import skew_join

WORD_SLOTS = 2**23
COUNT_BLOCK_BYTES = 2**22
BYTES_PER_COUNT_ENTRY = 256
# A word is common if more than this fraction of the texts containing it use it as a common word.
COMMON_WORD_RATIO = 0.2

WORD_COUNT_DTYPE = np.dtype([("key", "i8"), ("n_uses", "i8"), ("n_everyday", "i8")])
OCCURRENCE_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "entity": pa.utf8(), "tells": pa.bool_()}
)
OCCURRENCES_SQL_TYPE = (
    "array<struct<start: int, end: int, entity: string, tells: boolean>>"
)


@dataclass(frozen=True)
class NameFinder:
    """Find personal names, identifying words only by ``digest`` and a hash with a secret ``seed``."""

    digest: Callable[[str], str]
    seed: int

    def key(self, word: str) -> int:
        """Return the seeded hash of a case- and accent-folded word."""
        return xxhash.xxh3_64_intdigest(word.encode(), self.seed) >> 1

    def mentions(
        self, spans: DataFrame, texts: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Return ``(id, tag, start, end, kind, shape, entity)`` per mention of a name or initial.

        ``spans`` holds the words that :class:`~kernel.NameRecognizer` found in the texts, with
        those columns plus ``key``, ``span``, ``standing`` and ``is_supported``.
        """
        columns = [*DOC_KEY, "start", "end", "kind", "shape", "entity"]
        words = _drop_initials(spans)
        if words.isEmpty():
            return words.select(columns)
        is_known = expr(f"bool_or(standing != '{UNLISTED}') AS known")
        evidence = words.groupBy("entity", "key").agg(is_known)
        evidence = evidence.join(
            self._everyday_words(texts, words), "key", "left"
        ).fillna(False)
        is_ambiguous = col("entity").isin([*map(self.digest, sorted(AMBIGUOUS_NAMES))])
        evidence = workspace.keep(
            evidence.withColumn("everyday", col("everyday") | is_ambiguous)
        )
        name_spans = workspace.keep(
            _filter_name_spans(skew_join(spans, evidence.drop("key"), "entity", "left"))
        )
        if name_spans.isEmpty():
            return name_spans.select(columns)

        names = _drop_initials(name_spans).groupBy("entity", "kind", "everyday")
        names = names.agg(expr("max(shape) AS shape"))
        occurrences = skew_join(
            workspace.keep(self._uses(texts, _drop_initials(name_spans))),
            names,
            "entity",
        )
        confirmed_in_doc = occurrences.filter("everyday AND tells").join(
            name_spans, [*DOC_KEY, "entity"], "semi"
        )
        word_mentions = occurrences.filter("NOT everyday").unionByName(confirmed_in_doc)
        return name_spans.select(columns).union(word_mentions.select(columns))

    def _everyday_words(self, texts: DataFrame, words: DataFrame) -> DataFrame:
        is_candidate = _build_key_filter(words)
        n_entries = total_text_bytes(texts) // BYTES_PER_COUNT_ENTRY

        def count_words(batches: Batches) -> Entries:
            for block in split_batches_by_text_size(batches, COUNT_BLOCK_BYTES):
                word_usage = kernel.count_word_usage(Texts.of(block["text"]))
                entries = (
                    (self.key(kernel.fold_case_and_accents(word)), *counts)
                    for word, *counts in word_usage
                )
                yield np.array(
                    [entry for entry in entries if is_candidate(entry[0])],
                    WORD_COUNT_DTYPE,
                )

        def classify_words(entries: np.ndarray) -> pa.RecordBatch:
            totals, keys = _sum_counts_by_key(entries)
            is_common = totals["n_everyday"] > COMMON_WORD_RATIO * totals["n_uses"]
            return pa.record_batch({"key": keys, "everyday": is_common})

        exchange = Exchange.sized(
            texts.sparkSession, WORD_COUNT_DTYPE, n_entries, _sum_counts_by_key
        )
        return exchange.receive(
            exchange.send(texts.select("text"), count_words), classify_words
        )

    def _uses(self, texts: DataFrame, words: DataFrame) -> DataFrame:
        is_candidate = _build_key_filter(words)
        is_unambiguous = _build_key_filter(words.filter("NOT everyday"))

        def iter_occurrences(text: str) -> Iterator[tuple]:
            for start, end in kernel.find_single_word_candidates(text):
                if is_candidate(
                    key := self.key(
                        word := kernel.fold_case_and_accents(text[start:end])
                    )
                ):
                    implies_name = kernel.capitalization_implies_name(text, start, end)
                    if implies_name or is_unambiguous(key):
                        yield start, end, self.digest(word), implies_name

        def find_occurrences(block: Texts) -> pa.ListArray:
            return pa.array(
                [[*iter_occurrences(text)] for text in block.decoded()],
                pa.list_(OCCURRENCE_TYPE),
            )

        with_occurrences = texts.withColumn(
            "uses", apply_text_kernel(find_occurrences, OCCURRENCES_SQL_TYPE)
        )
        return with_occurrences.select(*DOC_KEY, inline("uses"))


def _build_key_filter(words: DataFrame) -> Callable[[int], int]:
    """Build a bitmap membership test on ``key``, with few false positives and no false negatives."""
    bitmap = slot_bitmap(
        words.selectExpr(f"int(key % {WORD_SLOTS}) AS slot"), WORD_SLOTS
    ).tobytes()
    return lambda key: bitmap[key % WORD_SLOTS // 8] & 128 >> key % 8


def _sum_counts_by_key(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    entries = entries.take(np.argsort(entries["key"]))
    starts = np.flatnonzero(run_starts(entries["key"]))
    sums = {
        name: np.add.reduceat(entries[name], starts)
        for name in WORD_COUNT_DTYPE.names[1:]
    }
    return (
        make_entries(WORD_COUNT_DTYPE, key=entries["key"][starts], **sums),
        entries["key"][starts],
    )


def _drop_initials(spans: DataFrame) -> DataFrame:
    return spans.filter(f"kind != '{INITIAL}'")


def _filter_name_spans(spans: DataFrame) -> DataFrame:
    """Return the initials and name-like words of the spans classified as names."""
    span_window = Window.partitionBy(*DOC_KEY, "span")
    is_namelike = expr("known OR NOT everyday")
    evidence_count = count_if(is_namelike).over(span_window) + col("is_supported").cast(
        "int"
    )
    is_name = (evidence_count >= 2) | expr(f"bool_or(standing = '{SURE}')").over(
        span_window
    )
    name_spans = spans.withColumn("is_name", is_name).filter("is_name")
    return name_spans.filter(is_namelike | (col("kind") == INITIAL))
