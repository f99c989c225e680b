"""Remove passages that are near-duplicates of a passage in an earlier document.

A text has quadratically many passages but few distinct min-hashes among them. The Cartesian tree
over its token hashes groups the passages that share one into a *compact window* (Peng, Wang and
Deng, "Near-Duplicate Sequence Search at Scale", SIGMOD 2023). The tokens are word shingles.

1. Compute each text's compact windows under several hash functions. A window whose min-hash also
   occurs in other documents points to the first of them, so a passage shared by a million
   documents produces a million pointers rather than all pairs.
2. Use an interval join to find the passages covered by such windows for enough hash functions, and
   select the candidate sources on which enough of them agree (:mod:`shared_windows`).
3. Extract only those passages, once each, as *pages* of bounded length. Sort the pages by source
   and partition them into *bags* of bounded size, along with replicas of their source pages.
4. Verify each bag in one task using exact Jaccard similarity: long passages against their candidate
   sources, and every minimum-length passage against all earlier pages in the bag.
5. Send passages that could still match a page in another bag to that bag (:mod:`crowded_passages`).

Every exact duplicate is found, and nothing is removed without verification. Near-duplicates are
found with high probability: at the defaults, a minimum-length passage exactly at the threshold has
enough matching min-hashes in 99.96% of cases, and more similar passages do so more often,
regardless of how many documents contain those min-hashes.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, explode, expr

from rankweave.kernels.arrays import Batches, split_by_keys
from rankweave.llm.corpus import (
    DOC_KEY,
    Workspace,
    bloom_filter_join,
    select_keyed_texts,
    choose_task_count,
)
from rankweave.llm.crowded_passages import CrowdedSearch
from rankweave.llm.kernels.alignment import SimilarityCriterion
from rankweave.llm.kernels.pages import (
    PASSAGE,
    PASSAGES_TYPE,
    STARTS_PER_PAGE,
    Pages,
    cut,
)
from rankweave.llm.kernels.runs import merge_spans, concat_ranges
from rankweave.llm.kernels.text import Texts, split_batches_by_text_size, remove_spans
from rankweave.llm.shared_windows import WindowJoin
from rankweave.operators.joins import skew_join
from rankweave.operators.numbering import number_rows
from rankweave.storage import materialize

PAGE_SCHEMA = (
    "bag int, id bigint, tag bigint, doc_id bigint, start bigint, tokens binary"
)
RESULT_SCHEMA = f"doc_id bigint, n_words bigint, n_removed bigint, passages {PASSAGES_TYPE}, text string"


@dataclass(frozen=True)
class PassageDedup:
    """Deduplicate passages of at least ``min_words`` with shingle similarity >= ``threshold``.

    The earlier range may have any length, but one with fewer shingles than a minimum-length passage
    is treated as padded with non-matching shingles. Only the words from a passage's first to its
    last shared shingle are removed, so unique words next to a duplicate are preserved.

    Words are split on ASCII whitespace and compared after lowercasing A to Z. A passage is verified
    if ``min_votes`` of its ``n_hashes`` min-hashes recur. ``words_per_bag`` bounds the memory per
    task and does not affect which words are removed.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.75
    n_hashes: int = 8
    min_votes: int = 2
    words_per_bag: int = 2**17

    def __post_init__(self):
        if not 0 < self.shingle_words < self.min_words < 2**16:
            raise ValueError(
                "a passage must be longer than a shingle, and under 65,536 words"
            )
        if not (0 < self.threshold <= 1 and 0 < self.min_votes <= self.n_hashes <= 256):
            raise ValueError(
                "threshold must be in (0, 1], and 1 <= min_votes <= n_hashes <= 256"
            )

    @cached_property
    def likeness(self) -> SimilarityCriterion:
        """The similarity criterion for minimum-length passages."""
        return SimilarityCriterion(self.min_words, self.shingle_words, self.threshold)

    def remove_passages(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_words, n_removed, passages, text)`` for every input row.

        ``passages`` holds the duplicate word ranges, each with an earlier document that it matches,
        and ``text`` is what remains after removing their ``n_removed`` words. Null texts become
        empty, and short texts are unchanged. A document is not compared with itself or with its
        duplicate rows. If two texts share an id, the one with the smaller hash counts as earlier.
        """
        texts = select_keyed_texts(docs)
        with Workspace(docs.sparkSession) as workspace:
            with Workspace(docs.sparkSession) as page_workspace:
                page_plan, n_words = self._plan_pages(texts, page_workspace)
                n_bags = 1 + n_words // self.words_per_bag
                pages = page_workspace.keep(
                    self._cut_pages(bloom_filter_join(texts, page_plan, DOC_KEY))
                )
                bag_pages = pages.unionByName(
                    _replicate_pages(pages, page_workspace), allowMissingColumns=True
                )
                pages = workspace.keep(self._search_bags(bag_pages, n_bags))
            matches = CrowdedSearch(
                self.likeness, pages, n_bags, n_words, workspace
            ).passages()
            matches = matches.select(
                *DOC_KEY, explode("passages").alias("passage")
            ).groupBy(DOC_KEY)
            matches = workspace.keep(
                matches.agg(expr("sort_array(collect_set(passage)) AS found"))
            )
            matches = materialize(matches)
        return bloom_filter_join(texts, matches, DOC_KEY, "left").mapInArrow(
            _remove_passages, RESULT_SCHEMA
        )

    def _plan_pages(
        self, texts: DataFrame, workspace: Workspace
    ) -> tuple[DataFrame, int]:
        """Return a stored table of each document's ``pages``, and their total weight in words."""
        window_join = WindowJoin(
            self.shingle_words, self.likeness.length, self.n_hashes, self.min_votes
        )
        with Workspace(texts.sparkSession) as window_workspace:
            votes = window_workspace.keep(window_join.votes(texts, window_workspace))
            margin = self.likeness.length // 2
            pages = votes.groupBy(*DOC_KEY, "page").agg(
                expr(f"greatest(min(start) - {margin}, 0) AS start"),
                expr(f"max(end) + {self.min_words - 1 + margin} AS end"),
                expr("sort_array(collect_set(source)) AS sources"),
                expr(
                    "max(struct(source IS NOT NULL, end - start, source)).source AS best"
                ),
            )
            # Pages with the same best source share one replica. Each other source may need its own.
            weight_expr = f"end - start + {STARTS_PER_PAGE} * greatest(size(sources) - 1, 0) AS weight"
            sort_keys = [coalesce("best", "page"), *DOC_KEY, "start"]
            weighted_pages = window_workspace.keep(pages.selectExpr("*", weight_expr))
            numbered_pages, [n_words] = number_rows(
                weighted_pages, sort_keys, "place", weight="weight"
            )
        page_expr = f"struct(int(place DIV {self.words_per_bag}) AS bag, page, sources, start, end)"
        pages_by_document = numbered_pages.groupBy(DOC_KEY).agg(
            expr(f"collect_list({page_expr}) AS pages")
        )
        return workspace.keep(pages_by_document), n_words

    def _cut_pages(self, texts: DataFrame) -> DataFrame:
        """Extract the tokens of each text's ``pages``, returning one row per page."""

        def tokenize(batch: pa.RecordBatch) -> pa.RecordBatch:
            words = Texts.of(batch["text"]).lower().split()
            shingles, offsets = words.shingles(self.shingle_words)
            tokens = np.zeros(len(words.starts), np.uint64)
            tokens[concat_ranges(words.offsets[:-1], np.diff(offsets))] = shingles
            pages = pa.RecordBatch.from_struct_array(pc.list_flatten(batch["pages"]))
            rows = pc.list_parent_indices(batch["pages"])
            starts = pages["start"].to_numpy()
            sizes = np.minimum(pages["end"], np.diff(words.offsets)[rows]) - starts
            return pa.record_batch(
                {
                    "bag": pages["bag"],
                    **{name: batch[name].take(rows) for name in (*DOC_KEY, "doc_id")},
                    "start": starts,
                    "tokens": cut(tokens, words.offsets[rows] + starts, sizes),
                    "page": pages["page"],
                    "sources": pages["sources"],
                }
            )

        return texts.dropDuplicates(DOC_KEY).mapInArrow(
            lambda batches: map(tokenize, split_batches_by_text_size(batches)),
            f"{PAGE_SCHEMA}, page bigint, sources array<bigint>",
        )

    def _search_bags(self, bag_pages: DataFrame, n_bags: int) -> DataFrame:
        """Return each page with the ``passages`` verified in its bag and a ``gone`` word mask."""
        bag_pages = bag_pages.repartitionById(
            choose_task_count(bag_pages.sparkSession, n_bags), "bag"
        )

        def search_partition(batches: Batches) -> Batches:
            for _, runs in groupby(
                split_by_keys(batches, "bag"), key=lambda run: run[0]
            ):
                yield from self._search_bag(
                    pa.Table.from_batches(rows for _, rows in runs)
                )

        return bag_pages.sortWithinPartitions("bag", *DOC_KEY, "start").mapInArrow(
            search_partition, f"{PAGE_SCHEMA}, gone binary, passages {PASSAGES_TYPE}"
        )

    def _search_bag(self, bag: pa.Table) -> Batches:
        """Find the duplicate passages within one bag.

        A replica (null ``sources``) is searched in its original bag, so its words are treated as
        already removed here.
        """
        is_replica = bag["sources"].is_null().to_numpy()
        sizes = (
            pc.binary_length(bag["tokens"]).to_numpy() // np.dtype(np.int64).itemsize
        )
        starts = np.cumsum(sizes) - sizes
        sources = bag["sources"].combine_chunks()
        pages = Pages(
            bag.append_column("gone", cut(is_replica.repeat(sizes), starts, sizes))
        )
        source_indices = pc.index_in(
            pc.list_flatten(sources), bag["page"].combine_chunks()
        )
        page_indices = pc.list_parent_indices(sources).filter(source_indices.is_valid())
        candidate_pairs = sorted(
            zip(page_indices.to_pylist(), source_indices.drop_null().to_pylist())
        )
        pages.search(pages, self.likeness, candidate_pairs)
        result = bag.select(["bag", *DOC_KEY, "doc_id", "start", "tokens"])
        result = result.append_column("gone", cut(pages.gone, starts, sizes))
        return (
            result.append_column("passages", pages.passages())
            .filter(~is_replica)
            .to_batches()
        )


def _replicate_pages(pages: DataFrame, workspace: Workspace) -> DataFrame:
    """Replicate each page, without ``sources``, to every other bag that uses it as a source."""
    source_refs = pages.selectExpr("bag AS host", "explode(sources) AS page").distinct()
    replicas = skew_join(source_refs, pages.drop("sources"), "page").filter(
        "host != bag"
    )
    return workspace.keep(replicas.drop("bag").withColumnRenamed("host", "bag"))


def _remove_passages(batches: Batches) -> Batches:
    """Remove the matched passages from their texts."""
    for batch in split_batches_by_text_size(batches):
        texts = Texts.of(batch["text"])
        words = texts.split()
        output_texts = texts.each()
        n_removed = np.zeros(batch.num_rows, np.int64)
        passages_by_row = [
            _merge_overlapping_passages(passages or [])
            for passages in batch["found"].to_pylist()
        ]
        for row, passages in enumerate(passages_by_row):
            if passages:
                spans = np.array(
                    [(passage["start"], passage["end"]) for passage in passages]
                )
                starts, ends = merge_spans(*(spans + words.offsets[row]).T)
                n_removed[row] = (ends - starts).sum()
                byte_bounds = (
                    np.stack([words.starts[starts], words.ends[ends - 1]])
                    - texts.offsets[row]
                )
                output_texts[row] = remove_spans(
                    output_texts[row], *byte_bounds.tolist()
                )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.offsets),
                "n_removed": n_removed,
                "passages": pa.array(passages_by_row, pa.list_(PASSAGE)),
                "text": pa.array(output_texts, pa.binary()).view(pa.string()),
            }
        )


def _merge_overlapping_passages(passages: list[dict]) -> list[dict]:
    """Merge overlapping exact matches from the same source, which were split across pages."""
    merged = passages[:1]
    for passage in passages[1:]:
        last = merged[-1]
        both_exact = last["similarity"] == passage["similarity"] == 1
        overlaps_same_source = (
            last["source_id"] == passage["source_id"] and last["end"] > passage["start"]
        )
        if both_exact and overlaps_same_source:
            last["end"] = max(last["end"], passage["end"])
        else:
            merged.append(passage)
    return merged
