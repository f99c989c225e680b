"""Exact Jaccard similarity self-join on word shingles, using signature trees.

A signature tree node stores the OR of its sets' token bitmaps and their size range. Two trees are
joined by descending both and pruning node pairs that cannot overlap enough. A single tree over the
whole corpus would have every bit set near the root, so the index is a forest of bounded trees.
Lossless filters decide which sets are indexed and which trees they probe:

1. Identical texts collapse to one set. A set with too many unique shingles cannot match any other,
   and a sample of its shingles is enough to prove that. This prefilter removes most documents.
2. The remaining sets are sorted by MinHash to colocate similar ones, then partitioned into trees.
3. Each set probes only the trees that could contain a match (:mod:`~rankweave.llm.tree_routing`).
4. The probes of each tree are built into trees too, and dual-tree traversal finds the links.

Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    get,
    monotonically_increasing_id,
    nullif,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from rankweave.kernels.arrays import Batches, flatten, slice_batches
from rankweave.llm import tree_routing as routing
from rankweave.llm.corpus import (
    DOC_KEY,
    Workspace,
    doc_key,
    bloom_filter_join,
    select_keyed_texts,
    apply_text_kernel,
    split_by_bloom_filter,
    row_as_struct,
)
from rankweave.llm.exchange import Exchange, make_entries
from rankweave.llm.kernels.runs import (
    count_per_group,
    lengths_to_offsets,
    owners,
    run_starts,
)
from rankweave.llm.kernels.signature_tree import TreeLevel, find_similar_pairs
from rankweave.llm.kernels.text import Texts
from rankweave.operators.components import component_roots, remap_column, star_edges
from rankweave.operators.joins import skew_join
from rankweave.operators.numbering import number_rows
from rankweave.session import estimate_task_count
from rankweave.storage import materialize

BYTES_PER_WORD = 6
# Extra fraction of a set that the prefilter samples, beyond the unique fraction needed to prune it.
PREFILTER_MARGIN = 0.15
SHARED = -1
OWNED_SHINGLE = np.dtype([("key", "i8"), ("tag", "i8"), ("size", "i4")])
OWNED_COUNT = np.dtype([("key", "i8"), ("size", "i4"), ("n_owned", "i4")])

# Fixed overhead added to each set's token count, which bounds the number of sets per tree.
SET_WEIGHT = 64
VISITORS_PER_TASK = 4096
PROBES_PER_TREE = 512
PROBE_BITS = 2**27


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A set contains the distinct n-grams of ``shingle_words`` words, after ASCII lowercasing. A
    shorter text has one shingle. A text that is null or has no words has no shingles and is never
    linked. ``tokens_per_tree`` bounds task memory and does not affect the result.
    """

    threshold: Fraction = Fraction(3, 4)
    shingle_words: int = 5
    tokens_per_tree: int = 2**16

    def __post_init__(self):
        if not isinstance(self.threshold, Fraction) or not 0 < self.threshold <= 1:
            raise ValueError("threshold must be a Fraction above 0 and at most 1")

    def groups(self, docs: DataFrame, count_links: bool = False) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id, component_size)`` for every row.

        ``component_id`` is the smallest id in the connected component, or null if all ids are null.
        Duplicate rows each count toward ``component_size``. ``count_links`` adds ``n_links``, the
        number of other rows linked directly. This requires comparing all pairs in a near-duplicate
        group; otherwise, sets already known to be connected are not compared.
        """
        return self._members(docs, count_links).drop(*DOC_KEY, "is_first")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return one row per connected component: its first document, with all columns."""
        members = self._members(docs, False).groupBy(*DOC_KEY, "is_first").count()
        duplicates = materialize(members.filter("NOT is_first OR count > 1"))
        candidates, unique_rows = split_by_bloom_filter(
            docs.select(row_as_struct(), *doc_key()), duplicates, DOC_KEY
        )
        retained = candidates.join(duplicates.filter("NOT is_first"), DOC_KEY, "anti")
        return retained.dropDuplicates(DOC_KEY).unionByName(unique_rows).select("row.*")

    def _members(self, docs: DataFrame, count_links: bool) -> DataFrame:
        texts = select_keyed_texts(docs)
        with Workspace(docs.sparkSession) as workspace:
            digest_cols = sha2("text", 256).alias("digest"), octet_length("text").alias(
                "n_bytes"
            )
            rows = workspace.keep(texts.select("doc_id", *DOC_KEY, *digest_cols))
            nodes = workspace.keep(self._distinct_texts(rows, texts, workspace))
            sets = workspace.keep(self._sets(nodes.filter("size IS NULL"), texts))
            linked = self._link(
                self._shared_tokens(sets, workspace), count_links, workspace
            )

            nodes = nodes.join(
                sets.selectExpr("node", "size AS set_size"), "node", "left"
            )
            nodes = nodes.join(linked, "node", "left").selectExpr(
                "digest",
                "n_rows",
                "first",
                "bigint(coalesce(size, set_size)) AS n_shingles",
                "coalesce(label, node) AS label",
                "n_rows - 1 + coalesce(n_links, 0) AS n_links",
            )
            nodes = workspace.keep(nodes)
            components = nodes.groupBy("label").agg(
                F.min("first").alias("leader"), F.sum("n_rows").alias("n_members")
            )
            members = skew_join(
                rows, skew_join(nodes, components, "label"), "digest"
            ).selectExpr(
                "doc_id",
                "n_shingles",
                "if(n_shingles > 0, leader.doc_id, doc_id) AS component_id",
                "if(n_shingles > 0, n_members, 1) AS component_size",
                *(["if(n_shingles > 0, n_links, 0) AS n_links"] if count_links else []),
                *DOC_KEY,
                "n_shingles = 0 OR (id = leader.id AND tag = leader.tag) AS is_first",
            )
            return materialize(members)

    def _distinct_texts(
        self, rows: DataFrame, texts: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Assign each distinct text a node id, and a ``size`` if the prefilter finds it isolated."""
        nodes = rows.groupBy("digest").agg(
            count("*").alias("n_rows"), F.min(struct(*DOC_KEY, "doc_id")).alias("first")
        )
        n_bytes = rows.agg(F.sum("n_bytes")).first()[0] or 0
        isolated = workspace.keep(self._loners(texts, n_bytes))
        # The prefilter identifies texts by tag, so its result is invalid when two tags collide.
        has_unique_tag = count("*").over(Window.partitionBy("tag")) == 1
        return (
            nodes.withColumn("tag", col("first.tag"))
            .join(isolated, "tag", "left")
            .withColumn("size", when(has_unique_tag, col("size")))
            .withColumn("node", monotonically_increasing_id())
        )

    def _loners(self, texts: DataFrame, n_bytes: int) -> DataFrame:
        """Return ``(tag, size)`` for texts with too many unique shingles to match another text.

        Shingles are sampled by hash alone, so each is sampled in all texts or in none, and the
        number of shingles unique to a text is never overestimated.
        """
        sample_rate = min(1.0, 1 - float(self.threshold) + PREFILTER_MARGIN)

        def sample_shingles(batch: pa.RecordBatch) -> np.ndarray:
            tokens, offsets = _shingle_sets(Texts.of(batch["text"]), self.shingle_words)
            sampled = np.flatnonzero(tokens >> np.uint64(48) < sample_rate * 2**16)
            rows = owners(offsets)[sampled]
            tags = batch["tag"].to_numpy()[rows]
            sizes = np.diff(offsets)[rows]
            return make_entries(
                OWNED_SHINGLE, key=tokens[sampled], tag=tags, size=sizes
            )

        spark = texts.sparkSession
        n_entries = int(n_bytes * sample_rate) // BYTES_PER_WORD
        by_shingle = Exchange.sized(
            spark, OWNED_SHINGLE, n_entries, _deduplicate_shingles
        )
        by_text = Exchange.sized(spark, OWNED_COUNT, n_entries, _sum_counts_by_text)
        shingles = by_shingle.send_texts(texts, sample_shingles)
        counts = by_text.send(
            shingles,
            lambda rows: map(_emit_unique_shingle_counts, by_shingle.open(rows)),
        )
        is_isolated = col("size") - col("n_owned") < routing.min_overlap(self.threshold)
        return (
            by_text.receive(counts, _aggregate_counts)
            .filter(is_isolated)
            .selectExpr("key AS tag", "size")
        )

    def _sets(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        def compute_shingles(batch: Texts) -> pa.ListArray:
            tokens, offsets = _shingle_sets(batch, self.shingle_words)
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), tokens.view(np.int64)
            )

        node_keys = nodes.select("first.id", "tag", "node", "n_rows")
        node_texts = bloom_filter_join(texts, node_keys, DOC_KEY).dropDuplicates(
            DOC_KEY
        )
        sets = node_texts.select(
            "node",
            "n_rows",
            apply_text_kernel(compute_shingles, "array<bigint>").alias("tokens"),
        )
        return sets.withColumn("size", size("tokens"))

    def _shared_tokens(self, sets: DataFrame, workspace: Workspace) -> DataFrame:
        """Reduce each set to its shared tokens, rarest first, and drop sets that cannot match."""
        postings = sets.select("node", explode("tokens").alias("token"))
        keys = postings.groupBy("token").agg(
            routing.token_key().alias("key"), expr("count(*) n")
        )
        shared = skew_join(
            postings, workspace.keep(keys.filter("n > 1").drop("n")), "token"
        )
        rarest_first = expr("sort_array(collect_list(struct(key, token))) AS listed")
        reduced = shared.repartition("node").groupBy("node").agg(rarest_first)
        reduced = reduced.selectExpr(
            "node", "listed.token AS tokens", "listed.key AS keys"
        )
        reduced = reduced.join(sets.drop("tokens"), "node")
        reduced = reduced.filter(size("tokens") >= routing.min_overlap(self.threshold))
        prefix = routing.prefix_keys(col("keys"), self.threshold).alias("prefix")
        n_unique = expr("size - size(tokens) AS n_own")
        return workspace.keep(reduced.select("*", prefix, n_unique).drop("keys"))

    def _link(
        self, sets: DataFrame, count_links: bool, workspace: Workspace
    ) -> DataFrame:
        """Return ``(node, label, n_links)``, where ``label`` identifies the connected component.

        Unless links are counted, a first pass with two probes per set connects most of each
        group. The full pass then compares only sets whose labels still differ, which avoids
        quadratic cost on very large near-duplicate groups.
        """
        sets = sets.withColumn("label", col("node"))
        for route in [routing.scouting_visits] * (not count_links) + [
            routing.all_visits
        ]:
            forest = workspace.keep(self._plant(sets))
            probes = workspace.keep(route(forest, self.threshold, workspace).distinct())
            links = workspace.keep(self._traverse(forest, probes))
            roots = component_roots(
                links.filter("n_links IS NULL").select("a", "b"), workspace
            )
            sets = remap_column(
                forest.select(sets.columns), "label", workspace.keep(roots)
            )
        counts = links.filter("n_links IS NOT NULL").groupBy(col("a").alias("node"))
        counts = counts.agg(F.sum("n_links").alias("n_links"))
        return sets.select("node", "label").join(counts, "node", "left")

    def _plant(self, sets: DataFrame) -> DataFrame:
        """Assign each set a ``place`` offset and a ``tree``; one over twice the tree size gets its own."""
        sorted_tokens = sort_array("tokens")
        sets = sets.withColumn("weight", size("tokens").cast("bigint") + SET_WEIGHT)
        order = [
            nullif("label", "node"),
            get(sorted_tokens, 0),
            get(sorted_tokens, 1),
            "size",
            "node",
        ]
        tree_id = expr(f"(place + weight div 2) div {self.tokens_per_tree}")
        return number_rows(sets, order, "place", weight="weight").rows.withColumn(
            "tree", tree_id
        )

    def _traverse(self, forest: DataFrame, probes: DataFrame) -> DataFrame:
        """Return edges ``(a, b)`` between labels, and partial ``n_links`` counts for node ``a``.

        A tree with many probes is replicated across tasks, each of which handles a subset of them.
        """
        n_replicas = ceil(count("*") / VISITORS_PER_TASK).alias("n_copies")
        replica_counts = probes.groupBy("tree").agg(n_replicas)
        forest = forest.drop("prefix")
        build_side = forest.join(replica_counts, "tree").selectExpr(
            "*", "explode(sequence(0, n_copies - 1)) AS copy", "0 AS visiting"
        )
        probe_side = skew_join(probes, replica_counts, "tree").join(
            forest.drop("tree"), "node"
        )
        probe_side = probe_side.selectExpr(
            "*", "pmod(hash(node), n_copies) AS copy", "1 AS visiting"
        )
        cogrouped = build_side.unionByName(probe_side).repartition(
            estimate_task_count(probe_side), "tree", "copy"
        )
        cogrouped = cogrouped.sortWithinPartitions("tree", "copy", "visiting", "place")
        threshold = self.threshold
        return cogrouped.mapInArrow(
            lambda batches: _join_trees(batches, threshold),
            "a bigint, b bigint, n_links bigint",
        )


def _shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    tokens, offsets = texts.lower().split().shingles(width)
    for doc_tokens in np.split(tokens, offsets[1:-1]):
        doc_tokens.sort()
    is_new = run_starts(owners(offsets), tokens)
    return tokens[is_new], lengths_to_offsets(count_per_group(is_new, offsets))


def _deduplicate_shingles(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keep one entry per shingle, marked ``SHARED`` if the shingle occurs in multiple texts."""
    order = np.argsort(entries["key"])
    keys = entries["key"][order]
    is_first = run_starts(keys)
    conflicts = (
        run_starts(keys, entries["tag"][order], entries["size"][order]) & ~is_first
    )
    is_shared = np.zeros(len(entries), bool)
    is_shared[order[is_first][np.cumsum(is_first)[conflicts] - 1]] = True
    distinct_idx = np.sort(order[is_first])
    entries = entries.take(distinct_idx)
    entries["size"][is_shared[distinct_idx]] = SHARED
    return entries, entries["key"]


def _emit_unique_shingle_counts(bucket: np.ndarray) -> np.ndarray:
    """Emit a count of one, keyed by text, for each shingle that occurs in only one text."""
    shingles, _ = _deduplicate_shingles(bucket)
    unique = shingles.compress(shingles["size"] != SHARED)
    return make_entries(OWNED_COUNT, key=unique["tag"], size=unique["size"], n_owned=1)


def _sum_counts_by_text(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    tags = pa.array(counts["key"]).dictionary_encode()
    codes = tags.indices.to_numpy()
    keys = tags.dictionary.to_numpy()
    sums = make_entries(
        OWNED_COUNT, key=keys, n_owned=np.bincount(codes, counts["n_owned"])
    )
    sums["size"][codes] = counts["size"]
    return sums, keys


def _aggregate_counts(bucket: np.ndarray) -> pa.RecordBatch:
    sums, _ = _sum_counts_by_text(bucket)
    return pa.record_batch({name: sums[name] for name in OWNED_COUNT.names})


def _join_trees(batches: Batches, threshold: Fraction) -> Batches:
    """Construct each build-side tree once and join it with each probe-side tree in turn."""
    for build_sets, probe_batches in routing.iter_join_groups(batches, "tree"):
        vocabulary = np.sort(
            pc.unique(pc.list_flatten(build_sets["tokens"])).to_numpy()
        )
        build_leaves = _build_leaves(build_sets, vocabulary)
        for probe_sets in slice_batches(
            probe_batches, min(PROBES_PER_TREE, 1 + PROBE_BITS // len(vocabulary))
        ):
            pairs = find_similar_pairs(
                _build_leaves(probe_sets, vocabulary), build_leaves, threshold
            )
            yield from _summarize_links(probe_sets, build_sets, *pairs)


def _build_leaves(sets: pa.RecordBatch, vocabulary: np.ndarray) -> TreeLevel:
    rows = owners(sets["tokens"].offsets.to_numpy())
    sizes = sets["size"].to_numpy().astype(np.int64)
    labels = sets["label"].to_numpy()
    return TreeLevel.leaves(vocabulary, flatten(sets["tokens"]), rows, sizes, labels)


def _summarize_links(
    probe_sets: pa.RecordBatch,
    build_sets: pa.RecordBatch,
    probe_idx: np.ndarray,
    build_idx: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Reduce linked pairs to a spanning forest and counts, so the pairs are never shuffled."""

    def get_pair_values(column: str) -> np.ndarray:
        return np.stack(
            [
                probe_sets[column].to_numpy()[probe_idx],
                build_sets[column].to_numpy()[build_idx],
            ]
        )

    edges = star_edges(pa.table(list(get_pair_values("label")), ["a", "b"]))
    yield edges.append_column("n_links", pa.nulls(edges.num_rows, pa.int64()))

    # The larger set of a pair always probes the smaller, so count the pair only in that direction.
    sizes = get_pair_values("size")
    nodes = get_pair_values("node")
    should_count = np.where(
        sizes[0] == sizes[1], nodes[0] > nodes[1], sizes[0] > sizes[1]
    )
    for sets, rows, neighbor_counts in zip(
        (probe_sets, build_sets),
        (probe_idx, build_idx),
        get_pair_values("n_rows")[::-1],
    ):
        n_links = np.bincount(
            rows, neighbor_counts * should_count, sets.num_rows
        ).astype(np.int64)
        counts = pa.record_batch(
            {"a": sets["node"], "b": sets["node"], "n_links": n_links}
        )
        yield counts.filter(n_links > 0)
