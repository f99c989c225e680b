"""Document quality classifier based on word vectors learned by random indexing.

Each word has a fixed, sparse index vector with a few +1 and -1 entries. Its word vector is the sum
of the index vectors of its context words across the corpus (Kanerva, Kristoferson and Holst, CogSci
2000). This needs a single unsupervised pass, and per-task partial sums are merged by addition. Word
vectors are pooled into document features, which a two-layer network maps to a probability.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit, pmod, xxhash64

from rankweave.kernels.arrays import Batches, as_lists, as_matrix
from rankweave.llm.corpus import (
    DOC_KEY,
    doc_id,
    bind_to_text_session,
    select_keyed_texts,
    apply_text_kernel,
)
from rankweave.llm.kernels.network import Network, fit_network
from rankweave.llm.kernels.runs import owners
from rankweave.llm.kernels.text import WHITESPACE, Texts, split_batches_by_text_size
from rankweave.storage import materialize

# Runs of letters, digits and symbols are separate tokens. Case is preserved as a quality signal.
TOKEN_CLASSES = bytes(
    (
        0
        if byte in WHITESPACE
        else 1 if byte > 127 or chr(byte).isalpha() else 2 + chr(byte).isdigit()
    )
    for byte in range(256)
)
INDEX_SIGNS = (1, -1, 1, -1)


@dataclass(frozen=True)
class ClassifierSettings:
    """Classifier hyperparameters. The model size is independent of the corpus.

    Words are hashed into ``n_slots`` vectors of size ``n_dimensions``, with a context of ``window``
    words on each side. The network is trained on at most ``max_labelled_rows`` documents, sampled
    by a seeded hash.
    """

    n_slots: int = 2**15
    n_dimensions: int = 48
    window: int = 1
    n_hidden: int = 32
    n_steps: int = 3000
    max_labelled_rows: int = 20_000
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Word vectors indexed by hash slot, and the network that scores pooled document features."""

    word_vectors: np.ndarray
    network: Network


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> QualityModel:
    """Learn word vectors from all texts and train the network on ``(doc_id, quality)`` labels.

    Labels are ignored if they are not 0 or 1, have a null id or match no document. Conflicting
    labels resolve to the minimum. Unless both classes are present, all texts get the same score.
    """
    texts = select_keyed_texts(docs)
    word_vectors = learn_word_vectors(texts, settings)
    features_col = apply_text_kernel(
        lambda batch: as_lists(_pool_word_vectors(batch, word_vectors)), "array<float>"
    )

    sample_key = pmod(xxhash64(lit(settings.seed), "doc_id"), 2**52) / 2**52
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy(doc_id())
        .agg(F.min("quality").alias("label"))
    )
    valid_labels = materialize(
        valid_labels.join(texts.select("doc_id").distinct(), "doc_id")
    )
    max_rows = settings.max_labelled_rows
    sampled_labels = (
        valid_labels.filter(sample_key * valid_labels.count() < 2 * max_rows)
        .orderBy(sample_key)
        .limit(max_rows)
    )
    examples = texts.join(broadcast(sampled_labels), "doc_id").withColumn(
        "text", features_col
    )
    # Document ids may not be unique, so apply the row limit again after the join.
    sample = (
        examples.dropDuplicates(DOC_KEY)
        .orderBy(sample_key, "tag")
        .limit(max_rows)
        .toArrow()
    )

    features = as_matrix(sample["text"], _pooled_width(word_vectors))
    targets = sample["label"].to_numpy()
    network = fit_network(
        features, targets, settings.n_hidden, settings.n_steps, settings.seed
    )
    return QualityModel(word_vectors, network)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for every row, where ``score`` is the probability of label 1.

    The score depends only on the text. Null and empty texts are scored with a zero feature vector.
    """

    def score_batch(texts: Texts) -> pa.Array:
        return pa.array(
            model.network.probabilities(_pool_word_vectors(texts, model.word_vectors))
        )

    return bind_to_text_session(
        docs.select(doc_id(), apply_text_kernel(score_batch, "double").alias("score"))
    )


def learn_word_vectors(docs: DataFrame, settings: ClassifierSettings) -> np.ndarray:
    """Return a unit vector per hash slot, or a zero vector for slots with no context words.

    Frequent words appear in almost every context, so the vectors are mean-centered to remove their
    common component.
    """
    n_slots = settings.n_slots
    n_dims = settings.n_dimensions

    def sum_context_vectors(batches: Batches) -> Batches:
        rng = np.random.default_rng(settings.seed)
        index_dims = rng.integers(
            n_dims, size=(len(INDEX_SIGNS), n_slots), dtype=np.int16
        )
        sums = np.zeros((n_slots, n_dims), np.int64)
        for batch in split_batches_by_text_size(batches):
            slots, offsets = _hash_words_to_slots(Texts.of(batch["text"]), n_slots)
            doc_indices = owners(offsets)
            for distance in range(1, settings.window + 1):
                left = np.flatnonzero(doc_indices[:-distance] == doc_indices[distance:])
                pair = slots[left], slots[left + distance]
                for words, neighbors in (pair, pair[::-1]):
                    for sign, dims in zip(INDEX_SIGNS, index_dims):
                        np.add.at(
                            sums.reshape(-1), words * n_dims + dims[neighbors], sign
                        )
        nonzero_slots = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            {"slot": nonzero_slots, "context": as_lists(sums[nonzero_slots])}
        )

    partial_sums = docs.select("text").mapInArrow(
        sum_context_vectors, "slot bigint, context array<bigint>"
    )
    vector_sum = array(*(F.sum(col("context")[dim]) for dim in range(n_dims)))
    contexts = (
        partial_sums.groupBy("slot")
        .agg(vector_sum.alias("context"))
        .toArrow()
        .sort_by("slot")
    )
    vectors = np.zeros((n_slots, n_dims), np.float32)
    if contexts.num_rows:
        unit_vectors = _normalize_rows(as_matrix(contexts["context"], n_dims))
        vectors[contexts["slot"].to_numpy()] = _normalize_rows(
            unit_vectors - unit_vectors.mean(axis=0)
        )
    return vectors


def _hash_words_to_slots(texts: Texts, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
    words = texts.split(TOKEN_CLASSES)
    return (words.hashes() % np.uint64(n_slots)).astype(np.int32), words.offsets


def _pool_word_vectors(texts: Texts, word_vectors: np.ndarray) -> np.ndarray:
    """Pool the word vectors of each text into a feature vector.

    The features are the mean and standard deviation of the vectors, the log-scaled total and
    distinct word counts, and the norm of the mean, which approaches 1 for highly repetitive text.
    """
    slots, offsets = _hash_words_to_slots(texts, len(word_vectors))
    features = np.zeros((len(offsets) - 1, _pooled_width(word_vectors)), np.float32)
    for row, (start, end) in zip(features, pairwise(offsets.tolist())):
        if end > start:
            unique_slots, counts = np.unique(slots[start:end], return_counts=True)
            weights = (counts / (end - start)).astype(np.float32)
            vectors = word_vectors[unique_slots]
            mean = weights @ vectors
            std = np.sqrt(weights @ np.square(vectors - mean))
            log_counts = np.log1p([end - start, len(unique_slots)])
            row[:] = np.concatenate([mean, std, log_counts, [np.linalg.norm(mean)]])
    return features


def _pooled_width(word_vectors: np.ndarray) -> int:
    return 2 * word_vectors.shape[1] + 3


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(1e-12)
