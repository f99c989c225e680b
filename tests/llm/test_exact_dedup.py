import hashlib
import re
from collections import defaultdict
from pathlib import Path

import duckdb
import pytest

from rankweave.llm import queries
from rankweave.llm.exact_dedup import DuplicateIndex, drop_exact_duplicates
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import corpus, sort_by_doc_id, make_edge_case_rows

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \r\n\v\f b",
    " a b",
    "\na b",
    "a\u00a0b",
    "A b",
    "ab",
]


def brute_force_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in sort_by_doc_id(rows):
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            ids[0],
            len(ids),
            index == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for index, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize("digest_chars", [64, 1])
def test_byte_comparison_resolves_digest_collisions(
    spark, tmp_path, out, as_if_huge, digest_chars
):
    rows = [
        *enumerate(WHITESPACE_VARIANTS),
        *make_edge_case_rows(),
        (3, "another text"),
    ]
    rows += [(100 + n, f"text {n % 40 if n % 2 else 0}") for n in range(200)]
    corpus(spark, rows).write.parquet(f"{tmp_path}/in put")
    index = DuplicateIndex(spark, f"{tmp_path}/in put", out, digest_chars)
    assert_same_rows(
        index.catch_up().report().drop("locator"), brute_force_exact_dedup(rows)
    )


def test_index_resumes_from_checkpoint_after_crash(spark, tmp_path, out):
    ingested_rows = []
    for batch in ([(5, "a"), (6, "b")], [(7, "a"), (8, "c")], [(1, "b")]):
        corpus(spark, batch, 1).write.parquet(f"{tmp_path}/in", mode="append")
        ingested_rows += batch
        report_df = DuplicateIndex(spark, f"{tmp_path}/in", out).catch_up().report()
        assert_same_rows(
            report_df.drop("locator"), brute_force_exact_dedup(ingested_rows)
        )
        # Simulate a crash just before the last micro-batch was committed.
        commits_dir = Path(out, "state/_stream/commits")
        for file in list(
            commits_dir.glob(
                f"*{max(file.name for file in commits_dir.glob('[0-9]'))}*"
            )
        ):
            file.unlink()
    assert list(
        Path(out).glob("state/_stream/state/**/*.zip")
    ), "RocksDB snapshots are zip files"


def test_incremental_report_verifies_only_new_digest_matches(spark, tmp_path, out):
    index = DuplicateIndex(spark, f"{tmp_path}/in", out)
    ingested_rows = []
    n_checks = []
    batches = (
        [(1, "a"), (2, "b")],
        [(n, "a") for n in range(3, 43)],
        [],
        [(50, "a"), (51, "c")],
    )
    for batch in batches:
        corpus(spark, batch, 1).write.parquet(f"{tmp_path}/in", mode="append")
        ingested_rows += batch
        assert_same_rows(
            index.catch_up().report().drop("locator"),
            brute_force_exact_dedup(ingested_rows),
        )
        n_checks.append(index.checks().count())
    assert n_checks == [0, 40, 40, 41]


def test_deduplication_preserves_all_columns(spark, as_if_huge):
    docs = corpus(spark, [(1, "a  b"), (0, "a\nb"), *make_edge_case_rows()])
    expected_df = docs.filter(
        "doc_id IS NOT NULL AND doc_id NOT IN (1, 9002)"
    ).distinct()
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df, collect_rows(expected_df))


def test_empty_input_returns_empty_result(spark):
    assert collect_rows(drop_exact_duplicates(corpus(spark, []))) == []


def test_query_matches_reference_sql(spark, medium_dir):
    documents = duckdb.read_parquet(f"{medium_dir}/documents.parquet")
    expected = documents.query("documents", queries.EXACT_DUPLICATES_SQL).fetchall()
    assert_same_rows(queries.find_exact_copies(spark, medium_dir), expected)
