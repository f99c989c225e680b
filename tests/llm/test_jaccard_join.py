from fractions import Fraction
from itertools import combinations
from random import Random

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankweave.llm import jaccard_join, queries, tree_routing
from rankweave.llm.jaccard_join import JaccardJoin
from rankweave.llm.kernels import signature_tree
from rankweave.llm.kernels.signature_tree import (
    TreeLevel,
    find_pairs_within_hamming_distance,
    parity_bitmaps,
    find_similar_pairs,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    corpus,
    replace_random_words,
    make_edge_case_rows,
    random_text,
    make_shingles,
    split_words,
)


def similar(a: set, b: set, threshold: Fraction) -> bool:
    overlap = len(a & b)
    return overlap > 0 and overlap >= threshold * (len(a) + len(b) - overlap)


def brute_force_jaccard_join(
    rows: list[tuple], threshold: Fraction = Fraction(3, 4)
) -> list[tuple]:
    shingle_sets = [make_shingles(split_words(row[1])) for row in rows]
    components = [{n} for n in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if similar(shingle_sets[a], shingle_sets[b], threshold):
            degrees[a] += 1
            degrees[b] += 1
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    component_ids = [
        min({rows[n][0] for n in component} - {None}, default=None)
        for component in components
    ]
    return list(
        zip(
            (row[0] for row in rows),
            map(len, shingle_sets),
            component_ids,
            map(len, components),
            degrees,
        )
    )


def make_near_duplicate_rows() -> list[tuple]:
    """Build near-threshold variants, a transitive chain, texts with a shared passage, and very short texts."""
    chain_words = random_text(3, 400).split()
    rows = [
        (n, replace_random_words(random_text(n % 3, 120), n, n % 5)) for n in range(60)
    ]
    rows += [(100 + n, " ".join(chain_words[9 * n : 9 * n + 80])) for n in range(30)]
    rows += [
        (200 + n, f"{random_text(4, 80)} {random_text(200 + n, 2 + n)}")
        for n in range(30)
    ]
    rows += [
        (300, "One two"),
        (301, "one\tTWO "),
        (302, "one two three"),
        (303, "É"),
        (304, "é"),
    ]
    rows += [(310, "a b c d e f g"), (311, "a b c d e f g h"), (312, "a b c d e f")]
    return (
        rows
        + [(5, random_text(0, 120)), (400, random_text(0, 120))]
        + make_edge_case_rows()
    )


def make_templated_rows(n_rows: int, n_slots: int, n_choices: int) -> list[tuple]:
    """Build texts from ten-word slots with only a few choices each, so that no shingle is rare."""
    slots = [
        [random_text(100 * slot + n, 10) for n in range(n_choices)]
        for slot in range(n_slots)
    ]
    return [(n, " ".join(map(Random(n).choice, slots))) for n in range(n_rows)]


@pytest.fixture
def passes(monkeypatch) -> list[tuple[int, int]]:
    """Record the visit count and tree count of each traversal pass run during a test."""
    counts = []
    original_traverse = JaccardJoin._traverse

    def traverse_spy(self, forest, visits):
        counts.append((visits.count(), forest.select("tree").distinct().count()))
        return original_traverse(self, forest, visits)

    monkeypatch.setattr(JaccardJoin, "_traverse", traverse_spy)
    return counts


def leaves(
    token_sets: list[set], vocabulary: np.ndarray, first_label: int
) -> TreeLevel:
    sizes = np.array([len(tokens) for tokens in token_sets])
    tokens = np.array([token for tokens in token_sets for token in tokens])
    set_ids = np.arange(len(token_sets))
    return TreeLevel.leaves(
        vocabulary, tokens, np.repeat(set_ids, sizes), sizes, first_label + set_ids
    )


SETS = st.lists(
    st.sets(st.sampled_from(range(0, 200, 25)), min_size=1), min_size=1, max_size=40
)


@given(SETS, SETS, st.sampled_from([Fraction(1, 2), Fraction(3, 4), Fraction(1)]))
@settings(deadline=None)
def test_dual_traversal_matches_brute_force(left, right, threshold):
    trees = leaves(left, np.arange(200), 0), leaves(right, np.arange(200), 100)
    assert sorted(zip(*find_similar_pairs(*trees, threshold))) == [
        (a, b)
        for a, x in enumerate(left)
        for b, y in enumerate(right)
        if similar(x, y, threshold)
    ]


def test_dual_traversal_prunes_most_pairs(monkeypatch):
    compared_batches = []
    original_shared_bits = signature_tree._shared_bits
    monkeypatch.setattr(
        signature_tree,
        "_shared_bits",
        lambda *args: compared_batches.append(args[2]) or original_shared_bits(*args),
    )
    token_sets = [set(range(10 * n, 10 * n + 10)) for n in range(256)]
    vocabulary = np.arange(2560)
    a, _ = find_similar_pairs(
        leaves(token_sets, vocabulary, 0),
        leaves(token_sets, vocabulary, 256),
        Fraction(3, 4),
    )
    assert len(a) == 256
    assert sum(map(len, compared_batches)) < 256**2 / 40


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(1, 2)])
def test_degrees_and_components_match_brute_force_across_many_trees(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(jaccard_join, "VISITORS_PER_TASK", 5)
    join = JaccardJoin(threshold, tokens_per_tree=500)
    components = join.groups(
        corpus(spark, make_near_duplicate_rows()), count_links=True
    )
    assert_same_rows(
        components, brute_force_jaccard_join(make_near_duplicate_rows(), threshold)
    )


def test_skipping_connected_sets_preserves_components(spark, as_if_huge):
    components = JaccardJoin(tokens_per_tree=300).groups(
        corpus(spark, make_near_duplicate_rows())
    )
    assert_same_rows(
        components,
        [row[:-1] for row in brute_force_jaccard_join(make_near_duplicate_rows())],
    )


@pytest.mark.parametrize(
    "variant, n_linked",
    [
        pytest.param(
            lambda text, n: replace_random_words(text, n, 1), 1500, id="all similar"
        ),
        pytest.param(
            lambda text, n: replace_random_words(text, n, 4 * (n > 0)),
            1500,
            id="similar to the first",
        ),
        pytest.param(
            lambda text, n: f"{text} {random_text(n, n // 20)}",
            980,
            id="ever longer tails",
        ),
    ],
)
def test_large_component_needs_few_tree_visits_per_document(
    spark, passes, variant, n_linked
):
    docs = corpus(spark, [(n, variant(random_text(0, 150), n)) for n in range(1500)])
    components = (
        JaccardJoin(tokens_per_tree=4000).groups(docs).select("doc_id", "component_id")
    )
    assert_same_rows(components, [(n, 0 if n < n_linked else n) for n in range(1500)])
    assert sum(n_visits for n_visits, _ in passes) < 3 * 1500


@given(
    *[st.lists(st.sets(st.integers(-2000, 2000), max_size=60), min_size=1, max_size=8)]
    * 2
)
@settings(deadline=None)
def test_parity_bitmap_filter_has_no_false_negatives(left, right):
    right = [*right, *({*sorted(tokens)[1:], 1} for tokens in left)]

    def build_bitmaps(token_sets: list[set]) -> np.ndarray:
        tokens = np.array(
            [token for tokens in token_sets for token in tokens], np.int64
        )
        return parity_bitmaps(
            tokens,
            np.repeat(range(len(token_sets)), [*map(len, token_sets)]),
            len(token_sets),
        )

    tolerances = [
        np.array([len(tokens) // 7 for tokens in side], np.int32)
        for side in (left, right)
    ]
    candidate_batches = find_pairs_within_hamming_distance(
        build_bitmaps(left), build_bitmaps(right), *tolerances
    )
    assert {pair for batch in candidate_batches for pair in zip(*batch)} >= {
        (a, b)
        for a, x in enumerate(left)
        for b, y in enumerate(right)
        if len(x ^ y) <= tolerances[0][a] + tolerances[1][b]
    }


def test_dissimilar_templated_texts_need_few_tree_visits(spark, passes):
    components = JaccardJoin().groups(corpus(spark, make_templated_rows(4000, 20, 4)))
    assert components.filter("component_size > 1").count() == 0
    n_visits, n_trees = passes[-1]
    assert n_trees >= 16 and n_visits < 4000 * n_trees / 1000


@pytest.mark.parametrize("count_links", [True, False])
def test_splitting_hot_keys_into_blocks_matches_brute_force(
    spark, monkeypatch, as_if_huge, count_links
):
    monkeypatch.setattr(tree_routing, "SETS_PER_BLOCK", 16)
    rows = make_templated_rows(300, 11, 2)
    expected = [row[: 4 + count_links] for row in brute_force_jaccard_join(rows)]
    assert (
        max(row[3] for row in expected) > 16 and len({row[2] for row in expected}) > 20
    )
    components = JaccardJoin(tokens_per_tree=2000).groups(
        corpus(spark, rows), count_links
    )
    assert_same_rows(components, expected)


def test_deduplicate_keeps_one_row_per_component_with_all_columns(spark):
    text = random_text(0, 200)
    rows = [
        (3, text),
        (2, replace_random_words(text, 0, 1)),
        (2, replace_random_words(text, 0, 1)),
        (4, None),
        (5, ""),
    ]
    docs = corpus(spark, [*rows, (None, text), (6, random_text(1, 200))])
    expected = collect_rows(docs.filter("doc_id IN (2, 4, 5, 6)").distinct())
    assert_same_rows(JaccardJoin().deduplicate(docs), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(JaccardJoin().groups(corpus(spark, []))) == []


def test_query_matches_reference_sql(spark, medium_dir):
    documents = duckdb.read_parquet(f"{medium_dir}/documents.parquet")
    expected = documents.query(
        "documents", queries.NEAR_DUPLICATE_GROUPS_SQL
    ).fetchall()
    assert_same_rows(queries.group_near_copies(spark, medium_dir), expected)
