from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankweave.llm import crowded_passages, queries
from rankweave.llm.kernels.alignment import SimilarityCriterion, IndexedSpans
from rankweave.llm.kernels.passages import compact_windows, find_overlaps
from rankweave.llm.kernels.runs import lengths_to_offsets, scramble
from rankweave.llm.substring_dedup import PassageDedup
from tests.compare import collect_rows
from tests.llm.samples import (
    corpus,
    replace_random_words,
    sort_by_doc_id,
    make_edge_case_rows,
    random_text,
    make_shingles,
    split_words,
)


def removed_words(passages: list[dict]) -> set[int]:
    return {
        pos for passage in passages for pos in range(passage["start"], passage["end"])
    }


def best_similarity(passage: list[bytes], source: list[bytes]) -> float:
    """Return the maximum Jaccard similarity to any span of the source, by brute force."""
    target, source = make_shingles(passage), [word.lower() for word in source]
    tokens = [tuple(source[i : i + 5]) for i in range(len(source) - 4)]
    is_shared = [False, *(token in target for token in tokens), False]
    boundaries = [i for i in range(len(tokens) + 1) if is_shared[i] != is_shared[i + 1]]
    candidates = (set(tokens[start:end]) for start, end in combinations(boundaries, 2))
    return max(
        len(target & candidate) / len(target | candidate) for candidate in candidates
    )


def hash_shingles(text: str | None) -> list[int]:
    words = [word.lower() for word in split_words(text)]
    return [hash(tuple(words[i : i + 5])) for i in range(len(words) - 4)]


def find_similar_ranges(
    target: list, source: list, threshold: float
) -> Iterator[tuple[int, int, float]]:
    """Yield the first and last shared target positions and similarity per matching source range."""
    distinct = set(target)
    for start in range(len(source)):
        shared, source_only = set(), set()
        for token in source[start:]:
            (shared if token in distinct else source_only).add(token)
            if len(distinct) / (len(distinct) + len(source_only)) < threshold:
                break
            size = max(len(shared) + len(source_only), len(distinct))
            if (
                similarity := len(shared) / (len(distinct) + size - len(shared))
            ) >= threshold:
                positions = [
                    pos for pos, shingle in enumerate(target) if shingle in shared
                ]
                yield positions[0], positions[-1], similarity


def find_near_duplicate_words(rows: list[tuple]) -> set[tuple]:
    """Return ``(doc_id, position)`` for words in 50-word windows similar to an earlier document.

    Only words from the first through the last shared shingle of each match are included.
    """
    sources = []
    postings = defaultdict(dict)
    duplicates = set()
    for doc_id, text, *_ in sort_by_doc_id(rows):
        tokens = hash_shingles(text)
        for start in range(len(tokens) - 45):
            target, words = tokens[start : start + 46], {
                (doc_id, start + n) for n in range(50)
            }
            for source_idx, n_shared in Counter(
                n for t in set(target) for n in postings[t]
            ).items():
                if n_shared >= 0.75 * len(set(target)) and not words <= duplicates:
                    positions = [
                        pos
                        for token in target
                        for pos in postings[token].get(source_idx, [])
                    ]
                    source = sources[source_idx][min(positions) : max(positions) + 1]
                    for first, last in {
                        match[:2] for match in find_similar_ranges(target, source, 0.75)
                    }:
                        duplicates.update(
                            (doc_id, start + pos) for pos in range(first, last + 5)
                        )
        for pos, token in enumerate(tokens):
            postings[token].setdefault(len(sources), []).append(pos)
        sources.append(tokens)
    return duplicates


def recall(rows: list[tuple], removed: dict) -> float:
    return np.mean(
        [pos in removed[doc_id] for doc_id, pos in find_near_duplicate_words(rows)]
    )


def check_against_brute_force(rows: list[tuple], results: list[tuple]) -> dict:
    """Assert that all exact duplicates are removed and every removal matches an earlier passage.

    Return the removed word positions by document ID.
    """
    assert len(results) == len(rows)
    texts = {
        doc_id: split_words(text) for doc_id, text, *_ in sort_by_doc_id(rows) if text
    }
    actual = {
        doc_id: fields for doc_id, *fields in results if fields[0] or doc_id is not None
    }
    seen_windows, seen_doc_ids = set(), set()
    for doc_id, words in texts.items():
        n_words, n_removed, passages, text = actual[doc_id]
        removed = removed_words(passages)
        assert (n_words, n_removed) == (len(words), len(removed))
        assert split_words(text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        windows = [
            hash(b" ".join(words[i : i + 50]).lower()) for i in range(len(words) - 49)
        ]
        for start, window in enumerate(windows):
            assert window not in seen_windows or removed.issuperset(
                range(start, start + 50)
            )
        for start, end, source_id, similarity in map(dict.values, passages):
            assert source_id in seen_doc_ids
            assert (
                0.75
                <= similarity
                <= best_similarity(words[start:end], texts[source_id])
            )
            enclosing = (words[i : i + 50] for i in range(max(end - 50, 0), start + 1))
            full_windows = (passage for passage in enclosing if len(passage) == 50)
            assert end - start >= 50 or any(
                best_similarity(passage, texts[source_id]) >= similarity
                for passage in full_windows
            )
        seen_windows.update(windows)
        seen_doc_ids.add(doc_id)
    return {
        doc_id: removed_words(passages)
        for doc_id, (_, _, passages, _) in actual.items()
    }


def run_dedup_and_check(spark, rows: list[tuple], **dedup_kwargs) -> dict:
    results = collect_rows(
        PassageDedup(**dedup_kwargs).remove_passages(corpus(spark, rows))
    )
    return check_against_brute_force(rows, results)


@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), min_size=1), st.integers(1, 8)
)
@settings(deadline=None)
def test_each_long_subsequence_is_in_one_window_with_its_min_hash(texts, min_length):
    hashes = np.array([value << 40 for text in texts for value in text], np.uint64)
    offsets = np.cumsum([0, *map(len, texts)])
    _, left, center, right = compact_windows(hashes[None], offsets, min_length)
    for low, high in zip(offsets, offsets[1:]):
        for start, end in combinations(range(low, high + 1), 2):
            if end - start >= min_length:
                in_window = (
                    (left <= start)
                    & (start <= center)
                    & (center < end)
                    & (end <= right)
                )
                matching_centers = center[in_window]
                assert hashes[matching_centers].tolist() == [hashes[start:end].min()]


@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 8)), min_size=1
    ),
    st.integers(1, 3),
)
def test_interval_join_finds_positions_with_min_overlap_depth(intervals, min_depth):
    groups, starts, lengths = np.array(intervals).T
    depths = Counter(
        (group, start + n) for group, start, length in intervals for n in range(length)
    )
    spans = zip(*find_overlaps(groups, starts, starts + lengths, min_depth))
    actual = [(group, pos) for group, start, end in spans for pos in range(start, end)]
    assert actual == sorted(pos for pos, depth in depths.items() if depth >= min_depth)


TOKENS = st.lists(st.integers(1, 12), min_size=7, max_size=30)


@given(
    TOKENS, st.lists(TOKENS, min_size=1, max_size=12), st.sampled_from([0.5, 0.75, 1])
)
@settings(deadline=None, max_examples=300)
def test_near_duplicate_search_matches_brute_force(target, sources, threshold):
    def build_spans(texts: list[list[int]]) -> IndexedSpans:
        tokens = scramble(np.concatenate(texts).astype(np.uint64)).view(np.int64)
        return IndexedSpans(tokens, lengths_to_offsets([len(text) for text in texts]))

    expected = {
        (start + first, start + last + 2, source_idx, similarity)
        for start in range(len(target) - 6)
        for source_idx, source in enumerate(sources[:-1])
        for first, last, similarity in find_similar_ranges(
            target[start : start + 6], source, threshold
        )
    }
    source_spans = build_spans(sources)
    removed = np.zeros(len(target), bool)
    search = SimilarityCriterion(7, 2, threshold).near_copies
    for matches in search(
        build_spans([target]), source_spans, source_spans.offsets[-2:-1], removed
    ):
        for match in zip(*matches):
            assert match in expected
            removed[match[0] : match[1]] = True
    assert set(np.flatnonzero(removed)) == {
        pos for match in expected for pos in range(*match[:2])
    }


def test_detects_near_duplicates_with_one_word_replaced_at_any_position(spark):
    texts = [random_text(n, 50).split() for n in range(50)]
    rows = [(n, " ".join(words)) for n, words in enumerate(texts)]
    for n, words in enumerate(texts):
        rows.append((50 + n, " ".join([*words[:n], "other", *words[n + 1 :]])))
    removed = run_dedup_and_check(spark, rows)
    for n in range(50):
        assert removed[50 + n] == set(
            range(n + 1 if n < 5 else 0, n if n >= 45 else 50)
        )


def test_removes_near_duplicates_with_insertions_or_deletions(spark):
    rows = [(0, random_text(0, 1000)), (1, random_text(1, 160))]
    long_doc, short_doc = (text.split() for _, text in rows)
    inserted = " extra ".join(
        " ".join(long_doc[i : i + 25]) for i in range(0, 1000, 25)
    )
    deleted = " ".join(word for pos, word in enumerate(short_doc) if pos % 26 != 25)
    removed = run_dedup_and_check(spark, [*rows, (2, inserted), (3, deleted)])
    assert removed[2] == set(range(1039))
    assert (
        removed[3] >= set(range(150)) and recall([rows[1], (3, deleted)], removed) == 1
    )


def test_removes_similar_spans_from_otherwise_dissimilar_documents(spark):
    rows = [(n, random_text(n, 600)) for n in range(30)]
    rows += [(100 + n, replace_random_words(text, n, 24)) for n, text in rows]
    assert recall(rows, run_dedup_and_check(spark, rows)) > 0.99


def test_removes_only_exact_and_near_duplicates(spark):
    passage = random_text(0, 160).split()
    # Every 50-word window contains an edit.
    light_edit = [
        "other" if pos % 45 == 30 else word for pos, word in enumerate(passage)
    ]
    heavy_edit = ["other" if pos % 9 == 0 else word for pos, word in enumerate(passage)]
    variants = [
        passage,
        passage,
        light_edit,
        heavy_edit,
        passage[:50],
        passage[:43],
        passage[:49],
    ]
    rows = [
        (n, " ".join([random_text(10 + n, 100), *words, random_text(20 + n, 70)]))
        for n, words in enumerate(variants)
    ]
    removed = run_dedup_and_check(spark, [*rows, (7, " ".join(passage).upper())])
    assert removed[0] == removed[3] == removed[5] == set()
    assert removed[1] == removed[2] == set(range(100, 260))
    assert removed[4] == set(range(100, 150))
    assert removed[6] == set(range(100, 149))
    assert removed[7] == set(range(160))


def test_finds_duplicate_passage_among_partial_matches(spark):
    passage = random_text(0, 60).split()
    parts = [" ".join(passage[start : start + 20]) for start in range(0, 50, 10)]
    rows = [
        (n, f"{random_text(n, 40)} {parts[n % 5]} {random_text(100 + n, 40)}")
        for n in range(1, 30)
    ]
    rows[14] = (15, f"{random_text(50, 30)} {' '.join(passage)} {random_text(51, 30)}")
    removed = run_dedup_and_check(
        spark,
        [
            *rows,
            (40, f"{random_text(52, 10)} {' '.join(passage)} {random_text(53, 9)}"),
        ],
    )
    assert {doc_id: words for doc_id, words in removed.items() if words} == {
        40: set(range(10, 70))
    }


@pytest.mark.parametrize("words_per_bag", [2**17, 300])
def test_matches_near_duplicate_to_source_among_many_variants(spark, words_per_bag):
    template = random_text(0, 50).split()
    rows = [(n, " ".join(template)) for n in range(5)]
    for n in range(30):
        variant = [
            *template[:15],
            f"one{n}",
            *template[16:34],
            f"two{n}",
            *template[35:],
        ]
        near_duplicate = [*variant[:25], f"three{n}", *variant[25 + n % 2 :]]
        rows += [(100 + n, " ".join(variant)), (200 + n, " ".join(near_duplicate))]
    removed = run_dedup_and_check(spark, rows, words_per_bag=words_per_bag)
    assert not any(removed[100 + n] for n in range(30))
    assert [len(removed[200 + n]) for n in range(30)] == [51, 50] * 15


def test_removed_words_are_independent_of_words_per_bag(spark, monkeypatch, as_if_huge):
    monkeypatch.setattr(crowded_passages, "VISIT_GROWTH", 6)
    monkeypatch.setattr(crowded_passages, "VISITING_WORDS_PER_TASK", 200)
    rng = np.random.default_rng(0)
    template = random_text(0, 90).split()

    def make_variant() -> str:
        edits = {
            pos: rng.choice(["", "one", "one two"]) for pos in 4 * rng.choice(22, 4)
        }
        return " ".join(edits.get(pos, word) for pos, word in enumerate(template))

    rows = [(n, make_variant()) for n in range(150)]
    removed = run_dedup_and_check(spark, rows, words_per_bag=500)
    assert removed == run_dedup_and_check(spark, rows) and recall(rows, removed) == 1


def test_removes_duplicates_spanning_many_pages_of_long_document(spark):
    text = random_text(0, 60_000)
    rows = [
        (0, text),
        (
            1,
            f"{random_text(1, 500)} {replace_random_words(text, 0, 30)} {'spam ' * 3000}",
        ),
    ]
    docs = corpus(spark, [*rows, (2, "spam " * 5000)])
    results = collect_rows(PassageDedup(words_per_bag=2**14).remove_passages(docs))
    removed = {doc_id: removed_words(passages) for doc_id, _, _, passages, _ in results}
    assert removed == {0: set(), 1: set(range(500, 60_500)), 2: set(range(5000))}


def test_tie_break_is_deterministic_for_duplicate_doc_ids(spark):
    rows = [(1, f"{random_text(0, 60)} {suffix}") for suffix in ("one", "two", "two")]
    first, second = (
        sorted(
            collect_rows(
                PassageDedup().remove_passages(docs).select("n_removed", "text")
            )
        )
        for docs in (corpus(spark, rows, 1), corpus(spark, rows[::-1], 3))
    )
    assert first == second and [n_removed for n_removed, _ in first] in (
        [0, 0, 60],
        [0, 60, 60],
    )


def test_keeps_first_occurrence_of_hot_passage_and_handles_edge_cases(
    spark, as_if_huge
):
    rows = [
        (n, f"{random_text(n, n)} {random_text(0, 70)} {random_text(500 + n, 20)}")
        for n in range(1, 80)
    ]
    removed = run_dedup_and_check(spark, rows + make_edge_case_rows())
    assert removed[1] == removed[9005] == removed[9007] == removed[9008] == set()
    assert all(removed[n] == set(range(n, n + 70)) for n in range(2, 80))
    assert len(removed[None]) == 60


def test_empty_input_returns_empty_result(spark):
    assert run_dedup_and_check(spark, []) == {}


def test_query_matches_brute_force(spark, medium_dir):
    rows = collect_rows(queries.read_corpus(spark, medium_dir))
    results = collect_rows(queries.remove_similar_passages(spark, medium_dir))
    removed = check_against_brute_force(rows, results)
    assert 0 < sum(map(bool, removed.values())) < len(rows) / 4
    assert recall(rows, removed) > 0.998
