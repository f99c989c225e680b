import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankweave.llm import quality_rules, queries
from rankweave.llm.kernels.text import Texts
from rankweave.llm.quality_rules import (
    QualityRules,
    Signal,
    drop_low_quality,
    evaluate_quality,
    fit_thresholds,
    sketch_signals,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import corpus, make_edge_case_rows, random_text, split_words

BASE_COLUMNS = ["doc_id", *quality_rules.METRIC_COLUMNS[:-1], "base_failed"]


def brute_force_measures(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(len(word.decode()) for word in words),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def brute_force_verdicts(rows: list[tuple], rules: QualityRules) -> list[tuple]:
    """Return (doc_id, kept) pairs using each group's exact quartiles, rounded to the sketch's 1% buckets."""

    def compute_signals(text: str) -> list[float]:
        n_words, n_chars, n_symbols, n_dup_lines, n_repeats, _ = brute_force_measures(
            text
        )
        n_lines = sum(bool(line.split()) for line in text.split("\n"))
        return [
            n_chars / n_words,
            n_symbols / n_words,
            n_dup_lines / n_lines,
            n_repeats / n_words,
        ]

    def is_within_thresholds(value: float, group_values: tuple, signal: Signal) -> bool:
        exact_quartiles = np.quantile(group_values, [0.25, 0.75], method="inverted_cdf")
        q1, q3 = (
            0.01 * (1.01 ** round(math.log(1 + 100 * q, 1.01)) - 1)
            for q in exact_quartiles
        )
        margin = rules.tolerance * max(q3 - q1, signal.min_spread)
        return value <= q3 + margin and (value >= q1 - margin or not signal.two_sided)

    passing = {
        row: compute_signals(row[1])
        for row in rows
        if not brute_force_measures(row[1])[-1]
    }
    verdicts = {}
    for row, values in passing.items():
        candidate_groups = (
            [v for other, v in passing.items() if other[2:n] == row[2:n]]
            for n in (4, 3, 2)
        )
        group = next(
            (
                candidate
                for candidate in candidate_groups
                if len(candidate) >= rules.min_group_size
            )
        )
        verdicts[row] = all(
            map(is_within_thresholds, values, zip(*group), rules.signals)
        )
    return [(row[0], verdicts.get(row, False)) for row in rows]


def make_hashtag_text(seed: int) -> str:
    return random_text(seed, 80).replace(" ", " #", 30)


@given(st.lists(st.none() | st.text("ab  \n\n\r#<é🙂\u00a0"), min_size=1))
@settings(deadline=None, max_examples=300)
def test_metrics_match_brute_force(texts):
    metrics = quality_rules._compute_text_metrics(
        Texts.of(pa.array(texts, pa.string()))
    ).to_pylist()
    assert [tuple(row.values())[:-1] for row in metrics] == [
        brute_force_measures(t)[:-1] for t in texts
    ]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_handles_edge_case_rows_and_empty_input(spark, rows):
    evaluated = evaluate_quality(corpus(spark, rows))
    expected = [(doc_id, *brute_force_measures(text)) for doc_id, text, *_ in rows]
    assert_same_rows(
        evaluated.select(*BASE_COLUMNS, "kept"), [(*r, not r[-1]) for r in expected]
    )


def test_thresholds_are_per_source_with_language_fallback_for_small_groups(
    spark, as_if_huge
):
    rows = [(n, random_text(n, 80), "en", "news") for n in range(60)]
    rows += [(100 + n, make_hashtag_text(n), "en", None) for n in range(12)]
    rows += [(200 + n, make_hashtag_text(n), "xx", "forum") for n in range(12)]
    rows += [
        (300, make_hashtag_text(0), "en", "news"),
        (301, make_hashtag_text(0), "en", "rare"),
    ]
    rows += [
        (302, make_hashtag_text(0), "xx", "rare"),
        (303, random_text(0, 49), "en", "news"),
    ]
    docs = corpus(spark, rows)
    rules = QualityRules(min_group_size=10)
    rejected = (
        evaluate_quality(docs, rules).filter("NOT kept").select("doc_id", "outliers")
    )
    assert_same_rows(rejected, [(300, ["symbols"]), (301, ["symbols"]), (303, [])])
    expected = collect_rows(docs.filter("doc_id NOT IN (300, 301, 303)"))
    assert_same_rows(drop_low_quality(docs, rules), expected)


def test_verdicts_match_brute_force(spark):
    rng = Random(0)
    rules = QualityRules(tolerance=0.7, min_group_size=25)
    rows = []
    for n in range(300):
        lang, source = (rng.choices(["a", "b", None], [20, 6, 1])[0] for _ in range(2))
        text = random_text(n, rng.randint(45, 90)).replace(
            " ", " #", int(rng.expovariate(0.2))
        )
        duplicate_lines = text.split("\n")[: int(rng.expovariate(1 + (source == "a")))]
        rows.append(
            (
                n,
                "\n".join([text, *duplicate_lines]).replace("a", "aaa"[: n % 4]),
                lang,
                source,
            )
        )
    expected = brute_force_verdicts(rows, rules)
    assert 100 < sum(is_kept for _, is_kept in expected) < 250
    assert_same_rows(
        evaluate_quality(corpus(spark, rows), rules).select("doc_id", "kept"), expected
    )


def test_merged_sketches_approximate_global_quartiles(spark):
    rules = QualityRules(signals=(Signal("size", "n_words", 0),), tolerance=0)
    metrics = spark.range(5000).selectExpr(
        "id",
        "'en' AS lang",
        "'web' AS source",
        "50 + id * id AS n_words",
        "0 AS n_repeat_words",
    )
    first_sketch, second_sketch = (
        sketch_signals(metrics.filter(f"id % 3 {op} 0"), rules) for op in ("=", "!=")
    )
    thresholds = fit_thresholds(first_sketch.union(second_sketch), rules).first()
    quartiles = np.quantile(50 + np.arange(5000) ** 2, [0.25, 0.75])
    assert [thresholds.size_low, thresholds.size_high] == pytest.approx(
        quartiles, rel=0.006
    )


def test_query_rejects_low_quality_and_keeps_clean_documents(spark, medium_dir):
    docs = queries.read_corpus(spark, medium_dir)
    evaluated = queries.apply_quality_rules(spark, medium_dir)
    expected = [
        (doc_id, *brute_force_measures(text)) for doc_id, text, *_ in collect_rows(docs)
    ]
    assert_same_rows(evaluated.select(BASE_COLUMNS), expected)
    labelled = evaluated.join(
        queries.read_corpus(spark, medium_dir, "labels"), "doc_id"
    )
    outcomes = collect_rows(
        labelled.filter("NOT base_failed").select("quality", "kept").distinct()
    )
    assert sorted(outcomes) == [(0, False), (1, True)]
