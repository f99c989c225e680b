"""Check lexical search against brute-force integer BM25 scoring. All texts are synthetic."""

import math
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from rankweave.llm import lexical_search, queries
from rankweave.llm.kernels import impact_tiles
from rankweave.llm.lexical_search import LexicalSearch
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import corpus, make_edge_case_rows, random_text
from tests.test_recovery import losing_shuffle_output


def extract_terms(text: str | None) -> list[str]:
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force_bm25(
    items: list[tuple], docs: list[tuple], k: int = 10, k1=8, b=90
) -> list[tuple]:
    term_freqs = [(row[0], Counter(extract_terms(row[1]))) for row in docs]
    query_terms = defaultdict(set)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    n_docs = sum(bool(tf) for _, tf in term_freqs)
    n_terms = sum(tf.total() for _, tf in term_freqs)
    idf = {
        t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        for t, n in doc_freqs.items()
    }
    for item_id, text, *_ in items:
        query_terms[item_id].update(extract_terms(text))

    def score(terms: set[str], tf: Counter) -> int:
        length_norm = 100 - b + b * tf.total() * n_docs // n_terms
        return sum(
            idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * length_norm))
            for t in terms & {*tf}
        )

    result = []
    for item_id, terms in query_terms.items():
        hits = sorted(
            (-score(terms, tf), doc_id is None, doc_id or 0, doc_id)
            for doc_id, tf in term_freqs
        )[:k]
        result += [
            (item_id, rank, hit[3], -hit[0])
            for rank, hit in enumerate(hits, 1)
            if hit[0]
        ]
    return result


def search(
    spark, items: list[tuple], docs: list[tuple], k: int = 10, *bm25_params
) -> list[tuple]:
    items_df = corpus(spark, items).withColumnRenamed("doc_id", "item_id")
    return collect_rows(
        LexicalSearch(*bm25_params).top_documents(items_df, corpus(spark, docs), k)
    )


def make_corpus_with_duplicates() -> tuple[list[tuple], list[tuple]]:
    docs = [(n, random_text(n, 5 + n, "abc")) for n in range(60)]
    docs += [
        (doc_id, random_text(7, 12, "abc").upper())
        for doc_id in [None, *range(130, 100, -1), -5]
    ]
    return [(n, random_text(n, 12, "abc")) for n in range(40)], docs


def test_edge_case_documents_and_items_match_brute_force(spark):
    items, docs = make_corpus_with_duplicates()
    items = [*items, (3, "spam, spam_x"), *make_edge_case_rows()]
    docs = docs + make_edge_case_rows()
    assert_same_rows(search(spark, items, docs), brute_force_bm25(items, docs))


def test_tie_breaking_across_tiles_shards_and_panels_with_executor_loss(
    spark, monkeypatch, as_if_huge
):
    sizes = {
        "ITEMS_PER_TILE": 3,
        "DOCS_PER_TILE": 5,
        "TERMS_PER_PRODUCT": 7,
        "TERM_SLOTS": 64,
    }
    for name, size in sizes.items():
        monkeypatch.setattr(impact_tiles, name, size)
    monkeypatch.setattr(lexical_search, "TERMS_PER_PANEL", 150)
    monkeypatch.setattr(lexical_search, "POSTINGS_PER_SHARD", 200)
    items, docs = make_corpus_with_duplicates()
    with losing_shuffle_output(spark, every_stages=7):
        actual = search(spark, items, docs, 3, 12, 75)
    assert_same_rows(actual, brute_force_bm25(items, docs, 3, 12, 75))
    assert [row[2] for row in sorted(actual) if row[0] == 7] == [-5, 7, 101]


@pytest.mark.parametrize(
    "items, docs",
    [
        ([], [(1, "a")]),
        ([(1, "a")], []),
        ([(1, "a"), (2, None)], [(1, None), (2, "?")]),
        ([(1, "everywhere")], [(n, "everywhere") for n in range(600)]),
    ],
)
def test_returns_no_hits_without_positive_scores(spark, items, docs):
    assert search(spark, items, docs) == []


def test_scores_stay_exact_beyond_float64_precision():
    terms = [f"t{n}".encode() for n in range(300)]
    weights = [10**9 + 2 * n + 1 for n in range(300)]
    docs = pa.record_batch({"doc_id": [1], "text": [b" ".join(terms)]})
    all_slots_bitmap = np.full(impact_tiles.TERM_SLOTS // 8, 255, np.uint8)
    tiles = pa.Table.from_batches(impact_tiles.tile_documents([docs], all_slots_bitmap))
    items = pa.table({"terms": [terms[1:]], "weights": [weights[1:]]})
    top_hits = impact_tiles.top_k_documents(
        items, tiles, impact_tiles.ImpactScorer(1, 300, 8, 90), k=1
    )
    expected = sum(weights[1:]) * (10**9 // 1800)
    assert top_hits["score"].to_pylist() == [expected] != [int(float(expected))]


def test_query_matches_reference_sql_and_preserves_session_config(spark, medium_dir):
    spark = spark.newSession()
    original_conf = spark.conf.getAll
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(queries.BEST_MATCHES_SQL).fetchall()
    assert expected
    assert_same_rows(queries.search_benchmark_items(spark, medium_dir), expected)
    assert spark.conf.getAll == original_conf
