import hashlib
import re
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankweave.llm import queries, suffix_dedup
from rankweave.llm.kernels.deep_shallow import suffix_ranks
from rankweave.llm.suffix_dedup import remove_repeats
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    corpus,
    replace_random_words,
    sort_by_doc_id,
    make_edge_case_rows,
    random_text,
)


def brute_force_suffix_dedup(rows: list[tuple], width: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in dict.fromkeys(row[:2] for row in sort_by_doc_id(rows)):
        data = (text or "").encode()
        keep_mask = bytearray(b"\1" * len(data))
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen:
                keep_mask[start : start + width] = bytes(width)
            seen.add(window)
        spans = [list(match.span()) for match in re.finditer(b"\0+", keep_mask)]
        results[doc_id, text] = (
            doc_id,
            len(data),
            spans,
            bytes(compress(data, keep_mask)),
        )
    return [results[row[:2]] for row in rows]


def run_suffix_dedup(spark, rows, *dedup_args) -> list[tuple]:
    result = remove_repeats(corpus(spark, rows), *dedup_args)
    spans_expr = "transform(spans, span -> array(span.start, span.end)) AS spans"
    return collect_rows(result.selectExpr("doc_id", "n_bytes", spans_expr, "kept"))


@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"a" * 23, bytes(17)]),
        max_size=40,
    ),
    st.integers(1, 70),
)
@settings(deadline=None)
def test_suffix_ranks_follow_lexicographic_order(parts, length):
    data = b"".join(parts)
    starts = np.arange(max(len(data) - length, 0))
    buckets = starts % 2
    ranks = suffix_ranks(data, starts, length + buckets, buckets).tolist()
    keys = [(start % 2, data[start : start + length + start % 2]) for start in starts]
    assert [key for _, key in sorted(set(zip(ranks, keys)))] == sorted(set(keys))
    assert len(set(ranks)) == len(set(keys))


def test_removes_duplicate_substrings(spark):
    rows = [
        (2, "xx0123456789yy"),
        (1, "0123456789"),
        (3, "ab" * 6),
        (4, "01234"),
        (5, "56789"),
    ]
    assert_same_rows(
        run_suffix_dedup(spark, rows, 8),
        [
            (1, 10, [], b"0123456789"),
            (2, 14, [[2, 12]], b"xxyy"),
            (3, 12, [[2, 12]], b"ab"),
            (4, 5, [], b"01234"),
            (5, 5, [], b"56789"),
        ],
    )


@pytest.mark.parametrize(
    "width, segments_per_sort", [(100, 12_000), (100, 20), (37, 50)]
)
def test_edge_cases_and_hot_passages_match_brute_force(spark, width, segments_per_sort):
    passage = random_text(1, 60)
    rows = make_edge_case_rows() + [
        (n, replace_random_words(random_text(2, 200), n, n % 4)) for n in range(20)
    ]
    rows += [
        (n, random_text(n, 30) + passage[: 30 + n] + random_text(n + 500, 9))
        for n in range(20, 140)
    ]
    rows += [(200 + n, random_text(n, 5) + "ab" * n + "c") for n in range(45, 60)]
    assert_same_rows(
        run_suffix_dedup(spark, rows, width, segments_per_sort),
        brute_force_suffix_dedup(rows, width),
    )


def test_no_window_is_sorted_twice_without_hot_anchors(spark, monkeypatch):
    original_fn = suffix_dedup._beaten
    unresolved_counts = []

    def record_unresolved_count(unresolved_df, width):
        unresolved_counts.append(unresolved_df.count())
        return original_fn(unresolved_df, width)

    monkeypatch.setattr(suffix_dedup, "_beaten", record_unresolved_count)
    rows = [
        (n, replace_random_words(random_text(n % 10, 200), n, n % 4)) for n in range(30)
    ]
    assert_same_rows(
        run_suffix_dedup(spark, rows, 100, 20), brute_force_suffix_dedup(rows, 100)
    )
    assert unresolved_counts == [0]


def test_suffix_ranks_compare_exactly_the_requested_prefix_length():
    texts = [
        b"m" * n + bytes([byte]) + b"m" * (259 - n)
        for n in range(260)
        for byte in b"lno"
    ]
    starts = 260 * np.arange(len(texts))
    keys = [text[:250] for text in texts]
    ranks = suffix_ranks(
        b"".join(texts), starts, np.full(len(texts), 250), 0 * starts
    ).tolist()
    assert [key for _, key in sorted(set(zip(ranks, keys)))] == sorted(set(keys))
    assert len(set(ranks)) == len(set(keys))


def test_shared_passage_is_kept_once_for_duplicate_doc_ids(spark):
    passage = random_text(1, 40)
    results = run_suffix_dedup(spark, [(7, f"<{passage}>"), (7, f"[{passage}]")], 100)
    assert sorted(len(deduped) for *_, deduped in results) == [2, len(passage) + 2]


def test_long_duplicate_is_removed_as_single_span(spark):
    text = random_text(5, 400_000)
    expected = [
        (1, len(text), [], text.encode()),
        (2, len(text) + 1, [[1, len(text) + 1]], b"!"),
    ]
    assert_same_rows(
        run_suffix_dedup(spark, [(1, text), (2, f"!{text}")], 100), expected
    )


def test_empty_input_returns_empty_result(spark):
    assert run_suffix_dedup(spark, [], 100) == []


def test_query_matches_brute_force(spark, medium_dir):
    rows = collect_rows(queries.read_corpus(spark, medium_dir))
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force_suffix_dedup(rows, 100)
    ]
    assert_same_rows(queries.remove_repeated_bytes(spark, medium_dir), expected)
