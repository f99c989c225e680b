"""Test collocation mining against brute-force phrase counts. All texts are synthetic."""

import re
from collections import Counter
from random import Random

import duckdb
import numpy as np
import pytest

from rankweave.llm import collocations, queries
from rankweave.llm.collocations import CollocationMiner
from rankweave.llm.kernels import fingerprints
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import corpus, make_edge_case_rows
from tests.test_recovery import losing_shuffle_output


def count_phrases(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for _, text, lang, *_ in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for width in range(1, max_words + 1):
                ngrams = zip(*(words[shift:] for shift in range(width)))
                counts.update(
                    ("und" if lang is None else lang, ngram) for ngram in ngrams
                )
    return counts


def brute_force_collocations(
    rows: list[tuple], miner: CollocationMiner, top_k: int
) -> list[tuple]:
    counts = count_phrases(rows, miner.max_words)
    word_totals = Counter()
    max_superphrase_counts = Counter()
    candidates = {
        key: count
        for key, count in counts.items()
        if count >= miner.min_count and len(key[1]) > 1
    }
    for (lang, words), count in counts.items():
        word_totals[lang] += count * (len(words) == 1)
    for (lang, words), count in candidates.items():
        spans = (
            (i, j)
            for j in range(len(words) + 1)
            for i in range(j)
            if j - i < len(words)
        )
        max_superphrase_counts |= Counter({(lang, words[i:j]): count for i, j in spans})
    scored = []
    for (lang, words), count in candidates.items():
        if 100 * max_superphrase_counts[lang, words] < 80 * count:
            split_points = range(1, len(words))
            split_counts = [
                (counts[lang, words[:k]], counts[lang, words[k:]]) for k in split_points
            ]
            score, _, split = min(
                (2_000_000 * count // sum(split), k, split)
                for k, split in enumerate(split_counts)
            )
            scored.append((-score, -count, " ".join(words).encode(), lang, split))
    result, ranks = [], Counter()
    for score, count, phrase, lang, split in sorted(scored):
        ranks[lang] += 1
        result.append(
            (
                lang,
                ranks[lang],
                phrase.decode(),
                -count,
                *split,
                word_totals[lang],
                -score,
            )
        )
    return [row for row in result if row[1] <= top_k]


def make_random_docs(n_docs: int) -> list[tuple]:
    rng = Random(1)
    words = [
        *"abcDEÉé",
        "new york",
        "New York City",
        "on the other hand",
        "x\xa0y",
        "\x00",
        "漢",
    ]
    separators = [" "] * 12 + ["  ", "\t", " , ", ".", "\r\n", "?! ", "\v", ";", ":"]

    def make_text() -> str:
        return "".join(rng.choice(words) + rng.choice(separators) for _ in range(40))

    return [
        (n, make_text(), rng.choice(["en", "de", "und", None]), "web")
        for n in range(n_docs)
    ]


@pytest.mark.parametrize(
    "miner, top", [(CollocationMiner(), 2000), (CollocationMiner(3, 5), 60)]
)
def test_matches_brute_force_on_edge_case_rows(spark, miner, top):
    rows = make_random_docs(400) + make_edge_case_rows()
    expected = brute_force_collocations(rows, miner, top)
    assert len(expected) > 30
    assert_same_rows(miner.collocations(corpus(spark, rows), top), expected)


def test_fingerprint_collisions_do_not_affect_counts(spark, monkeypatch):
    scramble = fingerprints.scramble
    collision_mask = np.uint64(0xC000_0000_0000_003F)
    monkeypatch.setattr(
        fingerprints, "scramble", lambda values: scramble(values) & collision_mask
    )
    rows = make_random_docs(100)
    counts = count_phrases(rows, 4).items()
    expected = [(lang, " ".join(words), n) for (lang, words), n in counts if n >= 9]
    assert_same_rows(
        CollocationMiner(9).frequent_phrases(corpus(spark, rows)), expected
    )


def test_handles_small_blocks_streamed_buckets_and_executor_loss(
    spark, monkeypatch, as_if_huge
):
    sizes = {"BLOCK_BYTES": 300, "GATHERED_BYTES": 900, "ENTRIES_PER_BUCKET": 4000}
    for name, size in sizes.items():
        monkeypatch.setattr(collocations, name, size)
    rows = make_random_docs(80) + [(0, "one long piece " * 200, "en", "web")]
    miner = CollocationMiner(5)
    with losing_shuffle_output(spark, every_stages=6):
        actual = collect_rows(miner.collocations(corpus(spark, rows)))
    assert_same_rows(actual, brute_force_collocations(rows, miner, 2000))


def test_tie_breaking_and_nested_phrase_threshold(spark):
    text = "a b c. " * 4 + "a b. " + "p q r. " * 3 + "p q. " + "z z z z"
    result_df = CollocationMiner(3).collocations(corpus(spark, [(1, text)]))
    assert collect_rows(
        result_df.orderBy("rank").select("phrase", "a", "l", "r", "score")
    ) == [
        ("p q", 4, 4, 4, 1_000_000),
        ("a b c", 4, 5, 4, 888_888),
        ("p q r", 3, 4, 3, 857_142),
        ("z z", 3, 4, 4, 750_000),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " . ")]])
def test_input_without_words_returns_empty_result(spark, rows):
    result_df = CollocationMiner().collocations(corpus(spark, rows))
    assert (result_df.count(), result_df.columns) == (
        0,
        "lang rank phrase a l r n score".split(),
    )


def test_ngram_fingerprint_is_independent_of_position():
    block = b"a b c\nx a b c\na b\n"
    result = fingerprints.find_phrases(block, 3, salt=0)
    phrases = fingerprints.read_phrases(block, result.pointers).each()
    assert len(set(result.fingerprints)) == len(set(phrases)) == len(phrases) == 9
    assert dict(zip(phrases, result.counts))[b"a b\n"] == 3
    assert set(fingerprints.find_phrases(b"b c\n", 3, 0).fingerprints) < set(
        result.fingerprints
    )


def test_query_matches_reference_sql_and_preserves_session_config(spark, medium_dir):
    spark = spark.newSession()
    original_conf = spark.conf.getAll
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.COLLOCATIONS_SQL).fetchall()
    assert expected
    assert_same_rows(queries.mine_collocations(spark, medium_dir), expected)
    assert spark.conf.getAll == original_conf
