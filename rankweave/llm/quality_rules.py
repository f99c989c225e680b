"""Rule-based quality filtering with adaptive thresholds per language and source.

Fixed thresholds do not generalize: German words are longer than English ones, and forums contain
more symbols than newspapers. Instead, each signal is summarized in a quantile sketch per language
and source, and a document is rejected if it is an outlier within its group. The thresholds drop
nothing from a group without outliers.

The sketch counts values in logarithmic buckets (Masson, Rim and Lee, "DDSketch", VLDB 2019). It is
a small table, can be merged by summing counts, and gives quantiles independent of partitioning.
"""

import math
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expm1,
    expr,
    greatest,
    lit,
    log1p,
    min_by,
    posexplode,
    when,
)

from rankweave.llm.corpus import (
    DOC_KEY,
    doc_id,
    doc_key,
    group_key,
    bind_to_text_session,
    bloom_filter_join,
    join_on_group_key,
    apply_text_kernel,
    row_as_struct,
)
from rankweave.llm.kernels.runs import count_per_group, owners
from rankweave.llm.kernels.text import LINE_CLASSES, WHITESPACE, Texts, Words
from rankweave.storage import materialize

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
]
SYMBOL_BYTES = bytes(byte in b"#*$%&|<>" for byte in range(256))
# Whitespace and UTF-8 continuation bytes are excluded from character counts.
UNCOUNTED_BYTES = bytes(
    byte in WHITESPACE or 0x80 <= byte < 0xC0 for byte in range(256)
)

# Each bucket is 1% wider than the previous one. Values far below the unit fall in the first bucket.
BUCKET_GROWTH = math.log(1.01)
BUCKET_UNIT = 0.01


class Signal(NamedTuple):
    """A non-negative SQL expression over the text metrics, where high values suggest low quality.

    ``min_spread`` is a lower bound on a group's interquartile range (IQR). For example, most texts
    contain no symbols, and a single symbol must not make a text an outlier.
    """

    name: str
    formula: str
    min_spread: float
    two_sided: bool = False


SIGNALS = (
    Signal("word_length", "word_chars / n_words", 0.4, two_sided=True),
    Signal("symbols", "n_symbols / n_words", 0.025),
    Signal("dup_lines", "n_dup_lines / n_lines", 0.1),
    Signal("repeat_words", "n_repeat_words / n_words", 0.1),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the global base rule and the adaptive signal thresholds.

    A text fails the base rule if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` percent of them are in repeated trigrams. Thresholds are fitted on the
    remaining texts, ``tolerance`` IQRs beyond the quartiles. A group with fewer than
    ``min_group_size`` such texts falls back to language-level, then corpus-level thresholds.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    signals: tuple[Signal, ...] = SIGNALS
    tolerance: float = 4.0
    min_group_size: int = 100

    def base_failed(self) -> Column:
        """Return a predicate for rows that fail the base rule. Texts with no words always fail."""
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        return (col("n_words") < max(self.min_words, 1)) | is_repetitive


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, :data:`METRIC_COLUMNS`, ``base_failed``, ``kept`` and ``outliers`` per row.

    ``outliers`` lists the signals outside their thresholds. A null language or source forms its own
    group, a null text has zero words, and duplicate rows each count toward the sketches.
    """
    metrics = materialize(measure(docs, doc_id()))
    evaluated = _judged(
        metrics, fit_thresholds(sketch_signals(metrics, rules), rules), rules
    )
    return evaluated.select(
        "doc_id", *METRIC_COLUMNS[:-1], "base_failed", "kept", "n_lines", "outliers"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all input columns."""
    join_keys = [*DOC_KEY, "group"]
    metrics = materialize(measure(docs, *doc_key()))
    evaluated = _judged(
        metrics, fit_thresholds(sketch_signals(metrics, rules), rules), rules
    )
    rejected = materialize(evaluated.filter("NOT kept").select(join_keys).distinct())
    keyed_docs = docs.select(
        row_as_struct(), *doc_key(), group_key(*_group()).alias("group")
    )
    return bloom_filter_join(keyed_docs, rejected, join_keys, "anti").select("row.*")


def measure(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return ``lang``, ``source``, ``extra_cols`` and :data:`METRIC_COLUMNS` for each text."""
    result_type = f"struct<{', '.join(f'{name}: bigint' for name in METRIC_COLUMNS)}>"
    metrics_col = apply_text_kernel(_compute_text_metrics, result_type).alias(
        "measures"
    )
    metrics = bind_to_text_session(docs.select(*_group(), *extra_cols, metrics_col))
    return metrics.select("*", "measures.*").drop("measures")


def sketch_signals(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build quantile sketches as ``(lang, source, signal, bucket, count)``, mergeable by union."""
    signal_cols = (
        expr(signal.formula).cast("double").alias(signal.name)
        for signal in rules.signals
    )
    signals = metrics.filter(~rules.base_failed()).select(
        "lang", "source", *signal_cols
    )
    bucket = F.round(log1p(col("value") / BUCKET_UNIT) / BUCKET_GROWTH).cast("int")
    unpivoted = signals.unpivot(["lang", "source"], None, "signal", "value")
    return unpivoted.groupBy("lang", "source", "signal", bucket.alias("bucket")).count()


def fit_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``<signal>_low`` and ``<signal>_high`` thresholds per ``lang`` and ``source``."""
    scopes = array(group_key("lang", "source"), group_key("lang"), lit("corpus"))
    scoped = materialize(sketches).select(
        "*", posexplode(scopes).alias("level", "scope")
    )
    merged = scoped.groupBy("scope", "signal", "bucket").agg(
        F.sum("count").alias("count")
    )
    candidates = scoped.select("lang", "source", "level", "scope").distinct()
    candidates = candidates.join(
        materialize(_compute_iqr_bounds(merged, rules)), "scope"
    )
    eligible = candidates.filter(
        (col("size") >= rules.min_group_size) | (col("scope") == "corpus")
    )
    most_specific_bounds = (
        min_by(bound, when(col("signal") == name, col("level"))).alias(
            f"{name}_{bound}"
        )
        for name, *_ in rules.signals
        for bound in ("low", "high")
    )
    return materialize(eligible.groupBy("lang", "source").agg(*most_specific_bounds))


def _group() -> list[Column]:
    return [col(name).cast("string").alias(name) for name in ("lang", "source")]


def _compute_iqr_bounds(sketches: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the sample size and outlier bounds of each sketch.

    Each window partition holds a single sketch, so it has only a few hundred buckets.
    """
    window = Window.partitionBy("scope", "signal")
    ranked = sketches.withColumns(
        {
            "rank": F.sum("count").over(window.orderBy("bucket"))
            / F.sum("count").over(window),
            "value": expm1(col("bucket") * BUCKET_GROWTH) * BUCKET_UNIT,
        }
    )
    quartiles = ranked.groupBy("scope", "signal").agg(
        expr("sum(count) AS size"),
        expr("min(value) FILTER (WHERE rank >= 0.25) AS q1"),
        expr("min(value) FILTER (WHERE rank >= 0.75) AS q3"),
    )
    min_spreads = (when(col("signal") == s.name, s.min_spread) for s in rules.signals)
    margin = rules.tolerance * greatest(col("q3") - col("q1"), *min_spreads)
    return quartiles.withColumns(
        {"low": col("q1") - margin, "high": col("q3") + margin}
    )


def _judged(
    metrics: DataFrame, thresholds: DataFrame, rules: QualityRules
) -> DataFrame:
    def flag_outlier(signal: Signal) -> Column:
        value = when(col("n_words") > 0, expr(signal.formula))
        too_low = lit(signal.two_sided) & (value < col(f"{signal.name}_low"))
        return when(too_low | (value > col(f"{signal.name}_high")), signal.name)

    join_key = group_key("lang", "source")
    thresholds = thresholds.withColumn("group", join_key).drop("lang", "source")
    joined = join_on_group_key(
        metrics.withColumn("group", join_key), thresholds, "group", "left"
    )
    outliers = array_compact(array(*map(flag_outlier, rules.signals)))
    flagged = joined.withColumns(
        {"base_failed": rules.base_failed(), "outliers": outliers}
    )
    return flagged.withColumn("kept", expr("NOT base_failed AND size(outliers) = 0"))


def _compute_text_metrics(texts: Texts) -> pa.StructArray:
    words = texts.split()
    lines = texts.split(LINE_CLASSES)
    first_word, next_word = (
        np.searchsorted(words.starts, pos) for pos in (lines.starts, lines.ends)
    )
    has_word = next_word > first_word
    is_duplicate = has_word.copy()
    line_keys = owners(lines.offsets) * len(lines.starts) + lines.encode()[1]
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = False
    n_excluded_bytes, n_symbols = (
        count_per_group(texts.classify(table).view(bool), texts.offsets)
        for table in (UNCOUNTED_BYTES, SYMBOL_BYTES)
    )
    metrics = [
        np.diff(words.offsets),
        np.diff(texts.offsets) - n_excluded_bytes,
        n_symbols,
        count_per_group(is_duplicate, lines.offsets),
        count_per_group(_repeated_trigram_mask(words), words.offsets),
        count_per_group(has_word, lines.offsets),
    ]
    return pa.StructArray.from_arrays(metrics, METRIC_COLUMNS)


def _repeated_trigram_mask(words: Words) -> np.ndarray:
    """Return a mask of the words in trigrams that occur more than once in the same text."""

    def extend_ngrams(prefix_ids: np.ndarray, offset: int) -> np.ndarray:
        ngram_keys = prefix_ids * len(vocabulary) + codes[starts + offset]
        return (
            pa.array(ngram_keys).dictionary_encode().indices.to_numpy().astype(np.int64)
        )

    (vocabulary, codes), doc_indices = words.encode(), owners(words.offsets)
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    trigram_ids = reduce(
        extend_ngrams, (1, 2), doc_indices[starts] * len(vocabulary) + codes[starts]
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    mask = np.zeros(len(doc_indices), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask
