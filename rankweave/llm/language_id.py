"""Language identification with error-correcting output codes.

Each language has a codeword. Each bit splits the languages into two classes and has a binary naive
Bayes classifier over hashed character n-grams. A text is assigned the language whose codeword is
nearest to the classifiers' margins, which tolerates a few misclassified bits. Decoding is
loss-weighted (Escalera, Pujol and Radeva, IEEE TPAMI 2010): for each language, a bit is weighted by
its training accuracy on that language.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, pmod, posexplode, xxhash64

from rankweave.kernels.arrays import Batches, as_lists, as_matrix, split_by_keys
from rankweave.llm.corpus import (
    Workspace,
    doc_id,
    bind_to_text_session,
    apply_text_kernel,
    text_or_empty,
)
from rankweave.llm.kernels.runs import (
    lengths_to_offsets,
    run_starts,
    gather_complete_groups,
)
from rankweave.llm.kernels.text import Texts, split_batches_by_text_size

UNDETERMINED = "und"
MAX_EXHAUSTIVE_LANGUAGES = 6
CELLS_PER_CHUNK = 2**14

MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
NO_NGRAM = 0
CHARS_PER_CHUNK = 2**15
# Probability mass spread uniformly over all buckets to smooth each language's n-gram distribution.
SMOOTHING = 0.01
# Cap each n-gram's weight so that the rarer script cannot dominate a mixed-script text.
MAX_LOG_ODDS = 3
# Pseudocount added to the letter count when averaging margins, so short texts get low confidence.
NEUTRAL_LETTERS = 4

RESULT_TYPE = "struct<lang_pred: string, score: double, ambiguous: boolean>"


@dataclass(frozen=True)
class LanguageModel:
    """Codewords of ±1 and loss weights by language and bit; n-gram weights by bucket and bit."""

    languages: list[str]
    codewords: np.ndarray
    loss_weights: np.ndarray
    ngram_weights: np.ndarray

    def margins(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-letter log odds under each classifier, and its letter count."""
        letters, offsets = _normalize_code_points(texts)
        totals = np.zeros((len(offsets) - 1, self.codewords.shape[1]))
        for rows, starts, buckets in _iter_ngram_buckets(letters, offsets):
            weights = sum(
                self.ngram_weights.take(bucket_ids, axis=0) for bucket_ids in buckets
            )
            totals[rows] += np.add.reduceat(weights, starts)
        n_letters = np.add.reduceat(letters != 0, offsets[:-1], dtype=np.int64)
        return totals / (n_letters[:, None] + NEUTRAL_LETTERS), n_letters

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted logistic loss of each text's margins against each codeword."""
        return sum(
            np.logaddexp(0, -bit * margins)
            @ (self.loss_weights * (self.codewords == bit)).T
            for bit in (1, -1)
        )


def fit_languages(
    docs: DataFrame, rows_per_language: int = 5000, seed: int = 0
) -> LanguageModel:
    """Train a model on the rows that have both ``text`` and ``lang``.

    Languages with more than ``rows_per_language`` rows are downsampled to about that many using a
    seeded hash. Any number of languages is supported: n-gram counts are sparse, weights are
    computed on the executors, and the model grows by one codeword per language.
    """
    labelled = docs.filter(col("lang").isNotNull() & (text_or_empty() != ""))
    sizes = sorted(labelled.groupBy("lang").count().collect())
    languages = [lang for lang, _ in sizes]
    codewords = build_codebook(len(languages), seed)
    initial_weights = np.zeros((2**BUCKET_BITS, codewords.shape[1]), np.float32)
    model = LanguageModel(
        languages, codewords, np.ones(codewords.shape), initial_weights
    )
    if len(languages) < 2:
        return model

    lang_index = (array_position(lit(languages), col("lang")) - 1).cast("int")
    sample_key = pmod(
        xxhash64(lit(seed), doc_id(), "text"), lit([n for _, n in sizes])[lang_index]
    )
    with Workspace(docs.sparkSession) as workspace:
        sample = labelled.filter(sample_key < rows_per_language).select(
            lang_index.alias("language"), "text"
        )
        sample = workspace.keep(sample)
        counts = workspace.keep(_count_ngrams(sample))
        model = replace(model, ngram_weights=_log_odds(counts, codewords))
        return replace(model, loss_weights=_loss_weights(sample, model))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.6
) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, ambiguous)`` for each row, predicted from its text alone.

    ``score`` is the relative gap between the distances to the two nearest codewords. A text is
    ``ambiguous`` if it scores below ``min_score``, as many mixed-language and very short texts do.
    Ties are broken by language name, ascending. Texts that are null or have no letters get ``und``
    with score 0, as do all texts if the model has no languages.
    """

    def predict(texts: Texts) -> pa.StructArray:
        margins, n_letters = model.margins(texts)
        # Pad with two very large sentinel distances so that a second-nearest always exists.
        distances = np.pad(
            model.distances(margins), [(0, 0), (0, 2)], constant_values=1e300
        )
        is_known = (n_letters > 0) & bool(model.languages)
        lang_indices = np.where(
            is_known, distances.argmin(axis=1), len(model.languages)
        )
        nearest, second_nearest = np.sort(distances)[:, :2].T
        scores = is_known * (1 - nearest / second_nearest)
        labels = pa.array([*model.languages, UNDETERMINED]).take(lang_indices)
        fields = {"lang_pred": labels, "score": scores, "ambiguous": scores < min_score}
        return pa.record_batch(fields).to_struct_array()

    prediction = apply_text_kernel(predict, RESULT_TYPE).alias("found")
    return bind_to_text_session(docs.select(doc_id(), prediction)).select(
        "doc_id", "found.*"
    )


def build_codebook(n_languages: int, seed: int = 0) -> np.ndarray:
    """Build an exhaustive code for few languages, or else pick the best-separated random code."""
    if n_languages < 2:
        return np.ones((n_languages, 1))
    if n_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** (n_languages - 1))
        return 2.0 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    signs = np.resize([1.0, -1.0], n_languages)
    balanced = np.tile(signs[:, None], math.ceil(10 * math.log2(n_languages)))
    rng = np.random.default_rng(seed)
    codes = (rng.permuted(balanced, axis=0) for _ in range(100))
    return min(
        codes,
        key=lambda code: max((code[:n] @ code[n]).max() for n in range(1, len(code))),
    )


def _count_ngrams(sample: DataFrame) -> DataFrame:
    """Return the nonzero n-gram counts per bucket and language as ``(bucket, language, n)``."""

    def count_partition(batches: Batches) -> Batches:
        for [language], runs in groupby(
            split_by_keys(batches, "language"), key=lambda run: run[0]
        ):
            counts = np.zeros(2**BUCKET_BITS, np.int64)
            for block in split_batches_by_text_size(rows for _, rows in runs):
                for _, _, buckets in _iter_ngram_buckets(
                    *_normalize_code_points(Texts.of(block["text"]))
                ):
                    np.add.at(counts, buckets.ravel(), 1)
            counts[NO_NGRAM] = 0
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                [nonzero, np.full(len(nonzero), language), counts[nonzero]], columns
            )

    columns = ["bucket", "language", "n"]
    sorted_sample = sample.sortWithinPartitions("language")
    partial_counts = sorted_sample.mapInArrow(
        count_partition, "bucket bigint, language bigint, n bigint"
    )
    return partial_counts.groupBy("bucket", "language").agg(F.sum("n").alias("n"))


def _log_odds(counts: DataFrame, codewords: np.ndarray) -> np.ndarray:
    """Compute naive Bayes weights by bucket and bit, weighting languages equally within a class."""
    totals = np.ones(len(codewords))
    for language, total in counts.groupBy("language").sum("n").collect():
        totals[language] = total
    class_weights = [
        mask / mask.sum(axis=0) / totals[:, None]
        for mask in (codewords > 0, codewords < 0)
    ]

    def compute_weights(chunk: pa.Table) -> pa.RecordBatch:
        buckets, languages, n = (column.to_numpy() for column in chunk.columns)
        starts = np.flatnonzero(run_starts(buckets))
        p_positive, p_negative = (
            np.add.reduceat(weight[languages] * n[:, None], starts)
            + SMOOTHING / 2**BUCKET_BITS
            for weight in class_weights
        )
        log_odds = np.log(p_positive / p_negative).clip(-MAX_LOG_ODDS, MAX_LOG_ODDS)
        # Quantize to multiples of 1/16 so sums are exact and independent of batch boundaries.
        quantized = as_lists(np.round(log_odds * 16).astype(np.int8))
        return pa.record_batch({"bucket": buckets[starts], "sixteenths": quantized})

    weight_table = (
        counts.repartition("bucket")
        .sortWithinPartitions("bucket", "language")
        .mapInArrow(
            lambda batches: map(
                compute_weights,
                gather_complete_groups(batches, ["bucket"], CELLS_PER_CHUNK),
            ),
            "bucket bigint, sixteenths array<tinyint>",
        )
        .toArrow()
    )
    weights = np.zeros((2**BUCKET_BITS, codewords.shape[1]), np.float32)
    weights[weight_table["bucket"].to_numpy()] = as_matrix(
        weight_table["sixteenths"], codewords.shape[1]
    )
    return weights / 16


def _loss_weights(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute each bit's accuracy on each language, normalized to sum to 1 per language."""

    def predict_bits(texts: Texts) -> pa.ListArray:
        return as_lists(np.sign(model.margins(texts)[0]))

    signs = apply_text_kernel(predict_bits, "array<double>")
    predictions = sample.select("language", signs.alias("signs"))
    predictions = predictions.select(
        "language", posexplode("signs").alias("bit", "sign")
    )
    n_correct = np.ones(model.codewords.shape)
    sign_counts = predictions.groupBy("language", "bit", "sign").count().toArrow()
    languages, bits, signs, counts = (
        column.to_numpy() for column in sign_counts.columns
    )
    np.add.at(
        n_correct,
        (languages, bits),
        counts * (signs == model.codewords[languages, bits]),
    )
    return n_correct / n_correct.sum(axis=1, keepdims=True)


def _normalize_code_points(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, lowercased code points and the text offsets.

    Non-letters map to 0, and each text is prefixed with a 0.
    """
    strings = [" " + text.decode(errors="replace") for text in texts.each()]
    code_points = np.frombuffer(
        "".join([*strings, " " * MAX_NGRAM_LENGTH]).encode("utf-32-le"), "<u4"
    )
    lookup = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(lookup).tolist():
        lookup[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalpha() else 0
        )
    return lookup.take(code_points), lengths_to_offsets(
        [len(string) for string in strings]
    )


def _iter_ngram_buckets(letters: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
    """Yield the row slice, text start offsets and n-gram buckets for each chunk of characters.

    The bucket matrix has one row per n-gram length and one column per character. An n-gram may
    begin or end with a word separator, but never crosses a word boundary.
    """
    for start in range(0, offsets[-1], CHARS_PER_CHUNK):
        end = min(start + CHARS_PER_CHUNK, offsets[-1])
        shifted = [
            letters[start + shift : end + shift] for shift in range(MAX_NGRAM_LENGTH)
        ]
        valid = [shifted[0] != 0, (shifted[0] | shifted[1]) != 0, shifted[1] != 0]
        valid.append(valid[2] & (shifted[2] != 0))
        buckets = np.empty((MAX_NGRAM_LENGTH, end - start), np.intp)
        hashes = np.uint32(0x811C9DC5)
        for shift, letter in enumerate(shifted):
            hashes = (hashes ^ letter) * np.uint32(0x9E3779B1)
            buckets[shift] = (hashes >> np.uint32(32 - BUCKET_BITS)) * valid[shift]
        rows = slice(
            np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, end)
        )
        yield rows, (offsets[rows] - start).clip(0), buckets
