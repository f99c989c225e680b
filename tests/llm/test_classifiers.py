"""Test the language and quality classifiers against brute-force references and on held-out rows."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from rankweave.llm import queries
from rankweave.llm.kernels.network import fit_temperature, fit_network
from rankweave.llm.kernels.text import Texts
from rankweave.llm.language_id import (
    LanguageModel,
    build_codebook,
    fit_languages,
    identify_languages,
)
from rankweave.llm.quality_classifier import (
    ClassifierSettings,
    fit_quality,
    learn_word_vectors,
    score_quality,
)
from rankweave.session import create_small_dataframe
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import corpus, make_edge_case_rows, random_text

# Synthetic languages, each with an alphabet that overlaps those of its neighbors.
ALPHABETS = {
    f"l{n}": "abcdefghijklmnopqrstuvwxyzαβγ漢字"[2 * n : 2 * n + 9] for n in range(12)
}
LABELS_SCHEMA = "doc_id bigint, quality int"


def ngram_buckets(text: str) -> list[int]:
    """Return the hash buckets of each word's character 1- to 4-grams, with boundary padding."""
    buckets = []
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        padded = f"\0{word}\0"
        for ngram in (
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        ):
            hash_value = 0x811C9DC5
            for char in ngram:
                hash_value = (hash_value ^ ord(char)) * 0x9E3779B1 % 2**32
            buckets += [hash_value >> 15] * (ngram != "\0" and hash_value >> 15 > 0)
    return buckets


def brute_force_languages(
    training: list[tuple], texts: list[str]
) -> list[tuple[str, float]]:
    languages = sorted({language for *_, language in training})
    codebook = build_codebook(len(languages))
    counts = defaultdict(Counter)
    for _, text, language in training:
        counts[language].update(ngram_buckets(text))
    totals = np.array([counts[language].total() for language in languages])

    def compute_margins(text: str) -> np.ndarray:
        total = np.zeros(codebook.shape[1])
        for bucket in ngram_buckets(text):
            freqs = [
                counts[language][bucket] for language in languages
            ] / totals + 0.01 / 2**17
            pos_freq, neg_freq = (
                freqs @ mask / mask.sum(axis=0) for mask in (codebook > 0, codebook < 0)
            )
            total += np.round(16 * np.log(pos_freq / neg_freq).clip(-3, 3)) / 16
        return total / (sum(map(str.isalpha, text)) + 4)

    bit_weights = np.ones(codebook.shape)
    predictions = []
    for _, text, language in training:
        lang_index = languages.index(language)
        bit_weights[lang_index] += (
            np.sign(compute_margins(text)) == codebook[lang_index]
        )
    for text in texts:
        losses = (
            bit_weights * np.log1p(np.exp(-codebook * compute_margins(text)))
        ).sum(axis=1) / bit_weights.sum(axis=1)
        predictions.append(
            (languages[losses.argmin()], 1 - losses.min() / sorted(losses)[1])
        )
    return predictions


def slots_of(text: str, n_slots: int) -> list[int]:
    words = re.findall(r"[a-zA-Z]+|[0-9]+|[^\sa-zA-Z0-9]+", text)
    return [
        int(Texts.of(pa.array([word])).split().hashes()[0] % n_slots) for word in words
    ]


def brute_force_word_vectors(
    texts: list[str], settings: ClassifierSettings
) -> np.ndarray:
    shape = settings.n_slots, settings.n_dimensions
    random_dims = np.random.default_rng(settings.seed).integers(
        shape[1], size=(4, shape[0]), dtype="i2"
    )
    vectors = np.zeros(shape)
    for slots in (slots_of(text, settings.n_slots) for text in texts):
        for i, slot in enumerate(slots):
            for neighbor in (
                slots[:i][-settings.window :] + slots[i + 1 :][: settings.window]
            ):
                for sign, dim in zip((1, -1, 1, -1), random_dims[:, neighbor]):
                    vectors[slot, dim] += sign
    nonzero = vectors.any(axis=1)
    vectors[nonzero] /= np.linalg.norm(vectors[nonzero], axis=1, keepdims=True)
    vectors[nonzero] -= vectors[nonzero].mean(axis=0)
    vectors[nonzero] /= np.linalg.norm(vectors[nonzero], axis=1, keepdims=True)
    return vectors


@pytest.mark.parametrize("n_languages, wrong_bits", [(4, 1), (6, 7), (40, 7)])
def test_decoding_corrects_bit_errors(n_languages, wrong_bits):
    codebook = build_codebook(n_languages)
    model = LanguageModel(
        [], codebook, np.full(codebook.shape, 1 / codebook.shape[1]), np.zeros(0)
    )
    flips = np.where(np.arange(codebook.shape[1]) < wrong_bits, -1, 1)
    noisy = codebook * np.random.default_rng(0).permuted(
        np.tile(flips, (n_languages, 1)), axis=1
    )
    assert model.distances(noisy).argmin(axis=1).tolist() == list(range(n_languages))


def test_decoding_downweights_unreliable_bits():
    codebook = np.array([[1.0, 1.0], [-1.0, -1.0]])
    margins = np.array([[1.0, -3.0]])
    uniform, weighted = (
        LanguageModel([], codebook, np.array([[w, 1 - w]] * 2), None)
        for w in (0.5, 0.9)
    )
    assert (
        uniform.distances(margins).argmin(),
        weighted.distances(margins).argmin(),
    ) == (1, 0)


def test_language_id_handles_many_languages_and_edge_case_rows(spark):
    languages = list(ALPHABETS)
    rows = [
        (n, random_text(n, 60, ALPHABETS[languages[n % 12]]), languages[n % 12])
        for n in range(480)
    ]
    model = fit_languages(
        corpus(spark, [*rows[:360], (1, None, "l0"), (2, "abc", None)]), 20
    )
    edge_cases = [
        (501, "12 + 3 = 15"),
        (502, rows[1][1].upper()),
        *make_edge_case_rows(),
    ]
    results = collect_rows(
        identify_languages(corpus(spark, rows[360:] + edge_cases), model)
    )
    assert len(results) == 120 + len(edge_cases) and all(
        0 <= row[2] <= 1 for row in results
    )

    predictions = {doc_id: rest for doc_id, *rest in results}
    assert all(
        predictions[doc_id][::2] == [language, False]
        for doc_id, _, language in rows[360:]
    )
    assert predictions[502][0] == "l1"
    assert all(
        predictions[doc_id] == ["und", 0, True] for doc_id in (501, 9001, 9002, 9003)
    )


def test_languages_and_scores_match_brute_force(spark):
    rows = [
        (n, random_text(n, 1 + n % 7, ALPHABETS[f"l{n % 4}"]), f"l{n % 4}")
        for n in range(80)
    ]
    texts = [
        f"{random_text(n, 1 + n % 9, 'abcdefghijklmno'[n % 7 :]).title()}, 12"
        for n in range(40)
    ]
    model = fit_languages(corpus(spark, rows))
    result_df = identify_languages(corpus(spark, list(enumerate(texts))), model).drop(
        "ambiguous"
    )
    expected = brute_force_languages(rows, texts)
    assert_same_rows(result_df, [(n, *row) for n, row in enumerate(expected)])


def test_language_ties_are_broken_by_name_and_flagged_ambiguous(spark):
    model = fit_languages(
        corpus(spark, [(1, "same words", "zz"), (2, "same words", "aa")])
    )
    assert collect_rows(identify_languages(corpus(spark, [(1, "same")]), model)) == [
        (1, "aa", 0, True)
    ]


def test_language_id_scales_to_600_languages(spark):
    def make_alphabet(language: int) -> str:
        return "".join(chr(0x4E00 + 3 * language + n) for n in range(3))

    rows = [
        (n, random_text(n, 30, make_alphabet(n % 600)), f"l{n % 600}")
        for n in range(1200)
    ]
    result_df = identify_languages(
        corpus(spark, rows[600:]), fit_languages(corpus(spark, rows[:600]))
    )
    assert_same_rows(
        result_df.select("doc_id", "lang_pred"), [row[::2] for row in rows[600:]]
    )


def test_ambiguity_rate_is_high_for_mixed_and_low_for_monolingual_texts(
    spark, medium_dir
):
    docs = queries.read_corpus(spark, medium_dir)
    model = fit_languages(docs.filter("doc_id % 2 = 0"))
    held_out_rows = collect_rows(
        docs.filter("doc_id % 2 = 1 AND n_chars > 600").select("text", "lang")
    )
    pairs = [(a, b) for a, b in zip(held_out_rows, held_out_rows[1:]) if a[1] != b[1]]
    mixed_docs = corpus(
        spark, [(n, f"{a[0][:600]} {b[0][:600]}") for n, (a, b) in enumerate(pairs)]
    )
    results = (identify_languages(df, model) for df in (docs, mixed_docs))
    monolingual_rate, mixed_rate = (
        result_df.selectExpr("avg(int(ambiguous))").first()[0] for result_df in results
    )
    assert monolingual_rate < 0.01 and mixed_rate > 0.75


@pytest.mark.parametrize(
    "training, expected", [([], ("und", 0)), ([(1, "ab", "xx")], ("xx", 1))]
)
def test_language_id_handles_fewer_than_two_languages(spark, training, expected):
    model = fit_languages(corpus(spark, training))
    assert (
        collect_rows(identify_languages(corpus(spark, [(1, "text")]), model))[0][1:3]
        == expected
    )
    assert collect_rows(identify_languages(corpus(spark, []), model)) == []


def test_words_with_the_same_context_get_the_same_vector(spark):
    docs = corpus(
        spark, [(1, "the cat sleeps"), (2, "the dog sleeps"), (3, "alone")], n_parts=3
    )
    vectors = learn_word_vectors(docs, ClassifierSettings())
    _, counts = np.unique(vectors[vectors.any(axis=1)], axis=0, return_counts=True)
    assert counts.tolist() == [2, 2]
    assert np.array_equal(
        vectors, learn_word_vectors(docs.repartition(1), ClassifierSettings())
    )


def test_quality_scores_match_brute_force(spark):
    texts = [
        random_text(n, 1 + n, "ab").replace(" ", "$7 " if n % 2 else " Of ", n)
        for n in range(40)
    ]
    settings = ClassifierSettings(n_slots=64, n_dimensions=8, window=2, n_steps=30)
    docs = corpus(spark, list(enumerate(texts)))
    labels = [(n, n % 3 % 2) for n in range(40)]
    model = fit_quality(
        docs, create_small_dataframe(spark, labels, LABELS_SCHEMA), settings
    )
    vectors = brute_force_word_vectors(texts, settings)
    network = model.network
    expected = []
    for n, slots in enumerate(slots_of(text, 64) for text in texts):
        mean = vectors[slots].mean(axis=0)
        log_counts = np.log1p([len(slots), len(set(slots))])
        pooled = np.array(
            [*mean, *vectors[slots].std(axis=0), *log_counts, np.linalg.norm(mean)]
        )
        units = zip(
            network.hidden_weights.T, network.hidden_bias, network.output_weights
        )
        inputs = (pooled - network.center) / network.scale
        logit = sum(
            max(inputs @ weights + bias, 0) * output_weight
            for weights, bias, output_weight in units
        )
        logit = (logit + network.output_bias.item()) / network.temperature
        expected.append((n, 1 / (1 + np.exp(-logit))))
    assert_same_rows(score_quality(docs, model), expected, tolerance=1e-4)


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(2000, 2))
    labels = (points.prod(axis=1) > 0).astype(int)
    network = fit_network(
        points[:1500], labels[:1500], n_hidden=16, n_steps=2000, seed=0
    )
    assert ((network.probabilities(points[1500:]) > 0.5) == labels[1500:]).mean() > 0.95


def test_calibration_recovers_the_true_temperature():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 6, 20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-logits / 3))
    assert fit_temperature(logits, labels) == pytest.approx(3, rel=0.08)


def test_quality_classifier_handles_edge_case_rows_and_labels(spark):
    rows = [
        (n, random_text(n, 50).replace(" ", " $$$ " if n % 2 else " the "))
        for n in range(80)
    ]
    labels = [(n, 1 - n % 2) for n in range(60)] + [
        (None, 1),
        (0, None),
        (1, 1),
        (777, 0),
        (2, 5),
    ]
    docs = corpus(spark, rows + make_edge_case_rows())
    settings = ClassifierSettings(max_labelled_rows=40, n_steps=300)
    model = fit_quality(
        docs, create_small_dataframe(spark, labels, LABELS_SCHEMA), settings
    )
    scores = collect_rows(score_quality(docs, model))
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert all((dict(scores)[n] >= 0.7) == (n % 2 == 0) for n in range(60, 80))


def test_quality_score_defaults_to_half_without_training_data(spark):
    model = fit_quality(
        corpus(spark, []), create_small_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert collect_rows(score_quality(corpus(spark, [(1, "text")]), model)) == [
        (1, 0.5)
    ]
    assert collect_rows(score_quality(corpus(spark, []), model)) == []


@pytest.mark.parametrize(
    "query, table, answer, prediction",
    [
        (queries.predict_languages, "documents", "lang", "lang_pred"),
        (queries.predict_quality, "labels", "quality", "predicted"),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path, query, table, answer, prediction
):
    result_df = query(spark, medium_dir)
    labels_df = queries.read_corpus(spark, medium_dir, table)
    rows = collect_rows(result_df)
    assert all(row[1] == (zlib.crc32(str(row[0]).encode()) % 4 == 2) for row in rows)
    held_out_df = result_df.filter("held_out").join(labels_df, "doc_id")
    assert (
        held_out_df.selectExpr(f"avg(int({answer} = {prediction}))").first()[0] >= 0.97
    )

    for name in ("documents", "labels"):
        df = queries.read_corpus(spark, medium_dir, name)
        if name == table:
            df = df.withColumn(answer, when(~queries.held_out(), col(answer)))
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert_same_rows(query(spark, str(tmp_path)), rows)
