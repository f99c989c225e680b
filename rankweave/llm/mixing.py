"""Sample a corpus to target mixture weights using a tree of token budgets.

The tree's levels are domain, language and source. Each node divides its budget among its children
by weight. A child's shortfall is redistributed to its siblings first, and only what they cannot
cover is redistributed to the parent's siblings.

Each leaf then reads its documents in epochs, each with its own seeded order, and takes the prefix
that fills its budget. The cutoff is found by splitting the sort key range into a fixed number of
buckets and repeatedly subdividing the bucket that contains the cutoff. A task therefore sorts about
a thousand rows per leaf regardless of leaf size, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    desc,
    expr,
    greatest,
    lag,
    least,
    lit,
    shiftright,
    xxhash64,
)

from rankweave.llm.corpus import (
    DOC_KEY,
    doc_id,
    doc_key,
    group_key,
    bind_to_text_session,
    join_on_group_key,
    row_as_struct,
)
from rankweave.storage import materialize

LEVELS = ["domain", "lang", "source"]
# Each pass resolves this many more bits of the sort key at the cutoff.
BITS_PER_PASS = 10


@dataclass(frozen=True)
class MixtureConfig:
    """Weights and token budget for a data mixture.

    ``domains`` maps sources to domains; unmapped sources belong to ``default_domain``. Weights are
    relative to those of the siblings present in the corpus. Unlisted or null names have weight 1,
    and weight 0 excludes a node. The budget is ``token_budget`` if set, otherwise ``corpus_share``
    times the corpus token count. No document is sampled more than ``max_epochs`` times, even if
    that leaves the budget unmet.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    token_budget: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        weight_maps = self.domain_weights, self.language_weights, self.source_weights
        weights = [
            weight for weight_map in weight_maps for weight in weight_map.values()
        ]
        values = [*weights, self.token_budget or 0, self.corpus_share, self.max_epochs]
        if not all(0 <= value < float("inf") for value in values):
            raise ValueError(
                "weights, the budget and max_epochs must be finite and not negative"
            )

    def domain(self) -> Column:
        """Return a column that maps ``source`` to its domain."""
        return _lookup_with_default(self.domains, "source", self.default_domain).alias(
            "domain"
        )

    def weight(self, level: str) -> Column:
        """Return the node weight column for one of the :data:`LEVELS`."""
        weight_maps = self.domain_weights, self.language_weights, self.source_weights
        return _lookup_with_default(weight_maps[LEVELS.index(level)], level, 1.0).cast(
            "double"
        )

    def draw(self, epoch: str) -> Column:
        """Return the seeded hash used as a document's sort key within an epoch."""
        return xxhash64(lit(self.seed), col(epoch).cast("bigint"), *DOC_KEY)


@dataclass(frozen=True)
class Mixture:
    """A sampling plan that applies a :class:`MixtureConfig` to a corpus.

    ``budgets`` has one row per leaf: its path, its available tokens (``supply``), the ``target``
    implied by the weights alone, and its allocated ``budget``.

    A null language or source is treated as a regular node. Duplicate rows each count toward the
    supply and have the same sort key in an epoch; if the cutoff falls on them, they split the
    remaining budget.
    """

    recipe: MixtureConfig
    docs: DataFrame
    sizes: DataFrame
    budgets: DataFrame
    cutoffs: DataFrame

    @classmethod
    def plan(cls, docs: DataFrame, n_tokens: Column, recipe: MixtureConfig) -> Mixture:
        """Sum ``n_tokens`` (0 if null) per leaf, allocate the budget and compute the cutoffs."""
        token_count = greatest(n_tokens.cast("bigint"), lit(0)).alias("n_tokens")
        sizes = materialize(
            bind_to_text_session(_with_leaf_key(docs, doc_id(), token_count))
        )
        leaves = sizes.groupBy("leaf", recipe.domain(), "lang", "source").agg(
            F.sum("n_tokens").alias("supply"), count("*").alias("n_docs")
        )
        budgets = materialize(allocate_budget(materialize(leaves), recipe))
        return cls(
            recipe, docs, sizes, budgets, _compute_cutoffs(sizes, budgets, recipe)
        )

    def selection(self) -> DataFrame:
        """Return one row per sampled document and epoch; only a leaf's last may be truncated."""
        tokens_taken = expr("if(is_last, last_tokens, n_tokens) AS tokens_taken")
        return self._taken(self.sizes).select(
            "doc_id",
            self.recipe.domain(),
            "lang",
            "source",
            "epoch",
            "n_tokens",
            tokens_taken,
        )

    def documents(self) -> DataFrame:
        """Return the input rows, untruncated and with all columns, once per time sampled."""
        return self._taken(_with_leaf_key(self.docs, row_as_struct())).select("row.*")

    def _taken(self, rows: DataFrame) -> DataFrame:
        candidates = join_on_group_key(rows, self.cutoffs, "leaf")
        candidates = candidates.selectExpr(
            "*", "explode(sequence(0, full_epochs)) AS epoch"
        )
        sort_key = self.recipe.draw("epoch")
        is_partial_epoch = col("epoch") == col("full_epochs")
        candidates = candidates.withColumn(
            "is_last", is_partial_epoch & (sort_key == col("last_draw"))
        )
        before_cutoff = ~is_partial_epoch | (sort_key < col("last_draw"))
        return candidates.filter(before_cutoff | expr("is_last AND last_tokens > 0"))


def allocate_budget(leaves: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """Add ``target`` and ``budget`` to a DataFrame with :data:`LEVELS` and ``supply`` columns."""
    total_budget = recipe.token_budget
    if total_budget is None:
        total_budget = round(
            recipe.corpus_share * (leaves.agg(F.sum("supply")).first()[0] or 0)
        )
    eligible = leaves.filter(least(*map(recipe.weight, LEVELS)) > 0)
    parents = None
    for depth, level in enumerate(LEVELS):
        path = LEVELS[: depth + 1]
        nodes = eligible.groupBy(path).agg(
            (F.sum("supply") * recipe.max_epochs).alias("capacity")
        )
        nodes = nodes.withColumns(
            {"weight": recipe.weight(level), "node": group_key(*path[:-1])}
        )
        if parents is None:
            nodes = nodes.withColumns(
                {"target": lit(total_budget), "budget": lit(total_budget)}
            )
        else:
            nodes = nodes.join(parents, "node")
        allocations = _allocate_to_children(nodes, level)
        parents = allocations.select(group_key(*path).alias("node"), "target", "budget")
    budgets = leaves.withColumn("node", group_key(*LEVELS)).join(
        parents, "node", "left"
    )
    return budgets.drop("node").fillna(0, ["target", "budget"])


def _allocate_to_children(children: DataFrame, level: str) -> DataFrame:
    """Replace the parent's ``target`` and ``budget`` with each child's share.

    Uses weighted max-min fairness: every child gets the same number of tokens per unit of weight,
    capped at its capacity. With children sorted by ascending capacity-to-weight ratio, that rate is
    the highest one available after filling all preceding children. Cumulative sums are rounded so
    that the shares are integers and preserve the total.
    """
    siblings = Window.partitionBy("node")
    asc_window = siblings.orderBy(col("capacity") / col("weight"), level)
    desc_window = siblings.orderBy(
        (col("capacity") / col("weight")).desc(), desc(level)
    )
    remaining = col("budget") - F.sum("capacity").over(asc_window) + col("capacity")
    with_rate = children.withColumn(
        "rate", remaining / F.sum("weight").over(desc_window)
    )
    share = least(col("capacity"), col("weight") * F.max("rate").over(siblings))
    running_totals = with_rate.withColumn("share", share).withColumn(
        "so_far", F.round(F.sum("share").over(asc_window)).cast("bigint")
    )
    rounded_share = col("so_far") - lag("so_far", 1, 0).over(asc_window)
    return running_totals.withColumns(
        {
            "target": col("target") * col("weight") / F.sum("weight").over(siblings),
            "budget": least("capacity", rounded_share),
        }
    )


def _compute_cutoffs(
    sizes: DataFrame, budgets: DataFrame, recipe: MixtureConfig
) -> DataFrame:
    """Return each leaf's full epoch count and the cutoff of its final, partial epoch.

    The cutoff consists of the last sort key and the tokens to take from each row with that key.
    """
    epochs = budgets.filter("budget > 0").selectExpr(
        "leaf", "int(budget div supply) AS full_epochs", "budget % supply AS wanted"
    )
    candidates = join_on_group_key(sizes, epochs.filter("wanted > 0"), "leaf")
    candidates = candidates.withColumn("draw", recipe.draw("full_epochs"))
    max_docs = budgets.agg(F.max("n_docs")).first()[0] or 0
    for n_bits in range(BITS_PER_PASS, max_docs.bit_length(), BITS_PER_PASS):
        candidates = _filter_boundary_buckets(candidates, n_bits)
    cutoffs = _find_budget_boundary(candidates, "draw").selectExpr(
        "leaf", "draw AS last_draw", "wanted div n_rows AS last_tokens"
    )
    return materialize(
        epochs.select("leaf", "full_epochs").join(cutoffs, "leaf", "left")
    )


def _filter_boundary_buckets(rows: DataFrame, n_bits: int) -> DataFrame:
    """Keep the rows whose sort key shares its top ``n_bits`` with their leaf's cutoff.

    ``wanted`` is updated to the budget remaining for that bucket.
    """
    bucketed = rows.withColumn("slice", shiftright("draw", 64 - n_bits))
    boundaries = materialize(
        _find_budget_boundary(bucketed, "slice").selectExpr(
            "leaf", "slice AS last", "wanted"
        )
    )
    return (
        join_on_group_key(bucketed.drop("wanted"), boundaries, "leaf")
        .filter("slice = last")
        .drop("last")
    )


def _find_budget_boundary(rows: DataFrame, step: str) -> DataFrame:
    """Find the ``step`` value at which each leaf's cumulative token count reaches ``wanted``.

    In the result, ``wanted`` is the number of tokens still needed from that step.
    """
    step_totals = rows.groupBy("leaf", "wanted", step).agg(
        F.sum("n_tokens").alias("n_tokens"), count("*").alias("n_rows")
    )
    tokens_before = F.sum("n_tokens").over(
        Window.partitionBy("leaf").orderBy(step)
    ) - col("n_tokens")
    remaining = step_totals.withColumn("wanted", col("wanted") - tokens_before)
    return remaining.filter("wanted BETWEEN 1 AND n_tokens")


def _with_leaf_key(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    path = (col(name).cast("string").alias(name) for name in LEVELS[1:])
    return docs.select(*doc_key(), *path, *extra_cols).withColumn(
        "leaf", group_key(*LEVELS[1:])
    )


def _lookup_with_default(mapping: Mapping, column: str, default: object) -> Column:
    if not mapping:
        return lit(default)
    map_col = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return coalesce(map_col[col(column)], lit(default))
