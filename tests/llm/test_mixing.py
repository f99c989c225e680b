from collections import Counter
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import coalesce, concat_ws, explode, length, lit

from rankweave.llm import mixing, queries
from rankweave.llm.corpus import doc_key
from rankweave.llm.mixing import Mixture, MixtureConfig, allocate_budget
from rankweave.session import create_small_dataframe
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import corpus, make_edge_case_rows


def budgets(spark, supplies: dict[str, int], **config_kwargs) -> dict[str, int]:
    """Return the token budget allocated to each leaf, keyed by ``domain/lang/source``."""
    rows = [(*path.split("/"), supply) for path, supply in supplies.items()]
    leaves = create_small_dataframe(
        spark, rows, "domain string, lang string, source string, supply bigint"
    )
    allocations = allocate_budget(leaves, MixtureConfig(**config_kwargs))
    return dict(
        collect_rows(allocations.select(concat_ws("/", *mixing.LEVELS), "budget"))
    )


def brute_force_token_allocation(
    supplies: dict[str, int], config: MixtureConfig
) -> Counter:
    """Allocate tokens one by one, picking the non-full child with the lowest allocation/weight at each level."""
    allocated, capacity = Counter(), Counter()
    for leaf, supply in supplies.items():
        for depth in (1, 2, 3):
            capacity[tuple(leaf.split("/")[:depth])] += supply * config.max_epochs
    for _ in range(config.token_budget):
        path = ()
        for weights in (
            config.domain_weights,
            config.language_weights,
            config.source_weights,
        ):
            children = (
                node
                for node in capacity
                if node[:-1] == path and allocated[node] < capacity[node]
            )
            path = min(
                children,
                key=lambda node: (allocated[node] + 0.5) / weights.get(node[-1], 1),
            )
            allocated[path] += 1
    return Counter({leaf: allocated[tuple(leaf.split("/"))] for leaf in supplies})


@pytest.mark.parametrize("seed", range(3))
def test_budgets_match_brute_force_allocation(spark, seed):
    rng = Random(seed)
    leaves = map("/".join, product(["web", "books"], "xyz", "abc"))
    supplies = {
        leaf: int(3000 ** rng.random()) for leaf in leaves if rng.random() < 0.8
    }
    config_kwargs = {
        "domain_weights": {"web": 2.5},
        "language_weights": {"x": 3, "y": 0.5},
        "source_weights": {"a": 2},
        "max_epochs": 2,
        "token_budget": sum(supplies.values()) * (1 + seed) // 2,
    }
    expected = brute_force_token_allocation(supplies, MixtureConfig(**config_kwargs))
    assert budgets(spark, supplies, **config_kwargs) == pytest.approx(expected, abs=2)


@pytest.mark.parametrize(
    "supplies, expected",
    [
        ([900, 900, 900, 900], [100, 100, 200, 400]),
        ([30, 900, 900, 900], [30, 170, 200, 400]),
        ([30, 50, 900, 900], [30, 50, 320, 400]),
        ([30, 50, 100, 900], [30, 50, 100, 620]),
        ([30, 50, 100, 0], [30, 50, 100, 0]),
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_ancestors(
    spark, supplies, expected
):
    paths = ["web/en/a", "web/en/b", "web/de/a", "books/en/c"]
    allocations = budgets(spark, dict(zip(paths, supplies)), token_budget=800)
    assert allocations == dict(zip(paths, expected))


def test_integer_budgets_respect_weights_and_epochs_and_sum_to_total(spark):
    supplies = {
        "web/en/a": 10,
        "web/en/b": 900,
        "web/en/c": 900,
        "web/xx/a": 900,
        "ads/en/d": 900,
    }
    assert budgets(
        spark,
        supplies,
        token_budget=131,
        max_epochs=3,
        language_weights={"xx": 0},
        source_weights={"a": 5, "b": 2.0, "d": 0},
    ) == {"web/en/a": 30, "web/en/b": 67, "web/en/c": 34, "web/xx/a": 0, "ads/en/d": 0}


@pytest.mark.parametrize("n_bits", [3, 10], ids=["slices of slices", "no slices"])
def test_each_leaf_fills_its_budget_in_seeded_epoch_order(
    spark, monkeypatch, as_if_huge, n_bits
):
    monkeypatch.setattr(mixing, "BITS_PER_PASS", n_bits)
    sources = ["hot"] * 12 + ["rare", None, "plain", "plain"]
    docs = corpus(
        spark, [(n, "x" * (1 + n % 23), "en", sources[n % 16]) for n in range(400)]
    )
    config = MixtureConfig(
        domains={"rare": "books"}, source_weights={"hot": 3}, max_epochs=4, seed=5
    )
    mixture = Mixture.plan(docs, length("text"), config)

    candidates = docs.select("source", "doc_id", length("text").alias("n"), *doc_key())
    candidates = candidates.withColumn("epoch", explode(lit([0, 1, 2, 3])))
    ordered = candidates.orderBy("epoch", config.draw("epoch")).select(
        "source", "doc_id", "epoch", "n"
    )
    remaining_budget = dict(collect_rows(mixture.budgets.select("source", "budget")))
    expected = []
    assert sum(remaining_budget.values()) == sum(1 + n % 23 for n in range(400))
    for source, doc_id, epoch, n_tokens in collect_rows(ordered):
        if remaining_budget[source] > 0:
            expected.append((doc_id, epoch, min(n_tokens, remaining_budget[source])))
            remaining_budget[source] -= n_tokens
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2, 3}
    assert_same_rows(
        mixture.selection().select("doc_id", "epoch", "tokens_taken"), expected
    )
    docs_by_id = {row[0]: row for row in collect_rows(docs)}
    assert_same_rows(
        mixture.documents(), [docs_by_id[doc_id] for doc_id, *_ in expected]
    )


def test_full_single_epoch_budget_selects_each_edge_case_row_once(spark):
    docs = corpus(spark, make_edge_case_rows())
    n_tokens = coalesce(length("text"), lit(0)) + 1
    assert_same_rows(
        Mixture.plan(docs, n_tokens, MixtureConfig()).documents(), collect_rows(docs)
    )


def test_duplicate_rows_at_cutoff_split_remaining_budget(spark):
    docs = corpus(spark, [(1, "0123456789")] * 4)
    selection = Mixture.plan(
        docs, length("text"), MixtureConfig(token_budget=12)
    ).selection()
    assert collect_rows(selection.select("tokens_taken")) == [(3,)] * 4


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            Mixture.plan(corpus(spark, []), length("text"), MixtureConfig()).selection()
        )
        == []
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureConfig(source_weights={"a": -1})


def test_query_token_shares_match_domain_weights(spark, medium_dir):
    tokens_by_domain = Counter()
    for row in queries.mix_sources(spark, medium_dir).collect():
        tokens_by_domain[row.domain] += row.tokens_taken
    shares = {
        domain: n_tokens / tokens_by_domain.total()
        for domain, n_tokens in tokens_by_domain.items()
    }
    assert shares == pytest.approx(
        queries.DEFAULT_MIXTURE_CONFIG.domain_weights, abs=1e-5
    )
