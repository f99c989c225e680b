"""Lossless filters that route each set to the signature trees that could contain a similar set.

Prefix filtering: with tokens ordered from rare to common, similar sets share one of their first few
tokens (Xiao, Wang, Lin and Yu, WWW 2008), and that token's position bounds their overlap. Tokens
that occur in exactly the same sets form one *key*. The sets indexed under a key form a *posting
list*, identified by the ``crowd`` column.

If a posting list lies within one tree, that tree is probed directly. Templated text has no rare
tokens, so its posting lists span all trees. Their members are first compared as parity bitmaps
(Sandes, Teodoro and Melo, "Bitmap filter", 2020), and a set probes a tree only if a member's bitmap
is close to its own. The number of comparisons is quadratic in the size of the posting list, but
each takes nanoseconds and they run in bounded blocks.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bit_xor,
    col,
    count,
    expr,
    get,
    inline,
    least,
    lit,
    shiftleft,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from rankweave.kernels.arrays import (
    Batches,
    as_lists,
    as_matrix,
    flatten,
    split_by_keys,
)
from rankweave.llm.corpus import Workspace, choose_task_count
from rankweave.llm.kernels.runs import owners
from rankweave.llm.kernels.signature_tree import (
    PARITY_WORDS,
    find_pairs_within_hamming_distance,
    parity_bitmaps,
)
from rankweave.operators.joins import skew_join

SETS_PER_BLOCK = 4096
PAIRS_PER_TASK = 2**16


def token_key() -> Column:
    """Aggregate a token's sets into a key: their count in the high bits, their hash in the low."""
    nodes_hash = bit_xor(xxhash64("node")).bitwiseAND(2**32 - 1)
    return shiftleft(least(count("*"), lit(2**30)), 32) + nodes_hash


def min_overlap(fraction: Fraction) -> Column:
    """Return ``size`` times ``fraction``, rounded up."""
    return expr(
        f"(size * {fraction.numerator}L + {fraction.denominator - 1}) div {fraction.denominator}"
    )


def prefix_keys(keys: Column, threshold: Fraction) -> Column:
    """Return those of a set's sorted keys that can be the first it shares with a similar set.

    Each key is paired with an upper bound on the number of tokens the two sets then share.
    """
    n_keys = size(keys)
    prefix = F.slice(keys, 1, (n_keys - min_overlap(threshold) + 1).cast("int"))

    def build_entry_if_first(key: Column, position: Column) -> Column:
        entry = struct(key.alias("key"), (n_keys - position).alias("most"))
        return when(~key.eqNullSafe(get(keys, position - 1)), entry)

    return array_compact(transform(prefix, build_entry_if_first))


def scouting_visits(forest: DataFrame, threshold: Fraction, _: Workspace) -> DataFrame:
    """Route each set to its own tree and to the tree of its most likely match.

    That match is the candidate with the fewest tokens unique to it, as is the case for an original
    among its copies.
    """
    probe_postings, index_postings = _postings(forest, threshold)
    best_by_key = index_postings.groupBy("key").agg(
        expr("min(struct(n_own, tree)) AS hub")
    )
    best_match_trees = (
        skew_join(probe_postings, best_by_key, "key")
        .groupBy("node")
        .agg(expr("min(hub).tree"))
    )
    return forest.select("node", "tree").union(best_match_trees)


def all_visits(
    forest: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Route each set to every tree that could contain a match with a different label.

    Sets that share a frequent label get separate posting lists, which they do not need to probe.
    """
    large_labels = forest.groupBy("label").count().filter(f"count > {SETS_PER_BLOCK}")
    flagged_sets = skew_join(
        forest,
        large_labels.selectExpr("label", "label AS large_label"),
        "label",
        "left",
    )
    index_postings = _postings(flagged_sets, threshold)[1].withColumn(
        "crowd", xxhash64("key", "large_label")
    )
    index_postings = workspace.keep(index_postings)
    posting_stats = index_postings.groupBy("key", "crowd").agg(
        expr("if(min(label) = max(label), min(label), NULL) AS only_label"),
        expr("if(min(tree) = max(tree), min(tree), NULL) AS only_tree"),
        expr("min(size) AS smallest"),
        expr("count(*) AS n_members"),
    )
    numerator, denominator = threshold.as_integer_ratio()
    can_meet_threshold = (
        f"most * {denominator}L >= (size + smallest - most) * {numerator}L"
    )
    probes = skew_join(_postings(forest, threshold)[0], posting_stats, "key")
    probes = probes.filter(f"NOT label <=> only_label AND {can_meet_threshold}")
    probes = workspace.keep(probes.select("node", "crowd", "only_tree", "n_members"))
    direct_routes = probes.filter("only_tree IS NOT NULL").selectExpr(
        "node", "only_tree AS tree"
    )
    multi_tree_probes = probes.filter("only_tree IS NULL")
    if not (
        n_pairs := multi_tree_probes.agg(expr("sum(double(n_members))")).first()[0]
    ):
        return direct_routes
    n_tasks = choose_task_count(forest.sparkSession, int(n_pairs) // PAIRS_PER_TASK)
    blocks = _build_block_pairs(
        index_postings, multi_tree_probes, forest, workspace
    ).repartition(n_tasks, "host", "copy")
    return direct_routes.union(
        blocks.sortWithinPartitions("host", "copy", "visiting").mapInArrow(
            lambda batches: _find_candidate_trees(batches, threshold),
            "node bigint, tree bigint",
        )
    )


def iter_join_groups(
    batches: Batches, join_key: str
) -> Iterator[tuple[pa.RecordBatch, Batches]]:
    """Yield the build-side rows and probe-side batches for each ``(join_key, copy)`` group.

    The input must be sorted by ``join_key``, ``copy`` and ``visiting``.
    """
    runs = split_by_keys(batches, join_key, "copy", "visiting")
    build_rows = build_key = None
    for (*group_key, is_probe), group_batches in groupby(runs, key=lambda run: run[0]):
        group_batches = (rows for _, rows in group_batches)
        if not is_probe:
            build_rows = pa.concat_batches(list(group_batches))
            build_key = group_key
        elif group_key == build_key:
            yield build_rows, group_batches


def _postings(forest: DataFrame, threshold: Fraction) -> tuple[DataFrame, DataFrame]:
    """Return probe postings, to find smaller sets, and index postings, to be found by larger ones."""
    probe_postings = forest.select("*", inline("prefix")).drop("prefix", "tokens")
    return probe_postings, probe_postings.filter(
        col("most") >= min_overlap(2 * threshold / (1 + threshold))
    )


def _build_block_pairs(
    index_postings: DataFrame,
    probes: DataFrame,
    forest: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    """Replicate bitmaps to pair every block of a posting list with every block of its probes."""
    block_counts = probes.groupBy("crowd").agg(
        expr(f"ceil(max(n_members) / {SETS_PER_BLOCK}) AS n_blocks"),
        expr(f"ceil(count(*) / {SETS_PER_BLOCK}) AS n_copies"),
    )
    build_side = index_postings.selectExpr("node", "crowd", "0 AS visiting")
    both_sides = build_side.union(probes.selectExpr("node", "crowd", "1 AS visiting"))
    both_sides = skew_join(both_sides, workspace.keep(block_counts), "crowd")
    sets = forest.select("node", "label", "tree", "size", "n_own", "tokens")
    both_sides = both_sides.join(sets.mapInArrow(_to_bitmaps, sets.schema), "node")

    def build_salt_expr(count_col: str, replicate_if: str) -> str:
        return f"explode(if({replicate_if}, sequence(0, {count_col} - 1), array(pmod(hash(node), {count_col}))))"

    both_sides = both_sides.selectExpr(
        "*", f"{build_salt_expr('n_blocks', 'visiting = 1')} AS block"
    )
    both_sides = both_sides.selectExpr(
        "*", f"{build_salt_expr('n_copies', 'visiting = 0')} AS copy"
    )
    block_key = xxhash64("crowd", "block").alias("host")
    return both_sides.select(*sets.columns, block_key, "copy", "visiting")


def _to_bitmaps(batches: Batches) -> Batches:
    for sets in batches:
        rows = owners(sets["tokens"].offsets.to_numpy())
        bitmaps = parity_bitmaps(flatten(sets["tokens"]), rows, sets.num_rows).view(
            np.int64
        )
        yield sets.drop_columns("tokens").append_column("tokens", as_lists(bitmaps))


def _find_candidate_trees(batches: Batches, threshold: Fraction) -> Batches:
    """Yield the ``(node, tree)`` pairs that pass the bitmap filter.

    Sets that are similar at threshold ``t`` differ in at most ``(1 - t) / (1 + t)`` of their summed
    sizes.
    """

    def get_distance_budgets(sets: pa.RecordBatch) -> np.ndarray:
        max_diff = -(
            -sets["size"].to_numpy().astype(np.int64)
            * diff_ratio.numerator
            // diff_ratio.denominator
        )
        return (max_diff - sets["n_own"].to_numpy()).astype(np.int32)

    diff_ratio = (1 - threshold) / (1 + threshold)
    for build_rows, probe_batches in iter_join_groups(batches, "host"):
        build_bitmaps = as_matrix(build_rows["tokens"], PARITY_WORDS)
        build_budgets = get_distance_budgets(build_rows)
        trees, tree_indices = np.unique(build_rows["tree"], return_inverse=True)
        for probe_rows in probe_batches:
            probe_bitmaps = as_matrix(probe_rows["tokens"], PARITY_WORDS)
            probe_labels = probe_rows["label"].to_numpy()
            for probe_idx, build_idx in find_pairs_within_hamming_distance(
                probe_bitmaps,
                build_bitmaps,
                get_distance_budgets(probe_rows),
                build_budgets,
            ):
                labels_differ = (
                    probe_labels[probe_idx] != build_rows["label"].to_numpy()[build_idx]
                )
                if len(
                    pair_codes := np.unique(
                        probe_idx[labels_differ] * len(trees)
                        + tree_indices[build_idx[labels_differ]]
                    )
                ):
                    probe_nodes = probe_rows["node"].take(pair_codes // len(trees))
                    yield pa.record_batch(
                        {"node": probe_nodes, "tree": trees[pair_codes % len(trees)]}
                    )
