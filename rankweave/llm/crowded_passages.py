"""Exact search for near-duplicate passages whose source is in another bag (bucket of pages).

Pages that share a hot MinHash value span many bags, and a passage may match just one of those
pages. A match shares most of the passage's tokens, so comparing all pairs of bags is unnecessary:

1. Build an inverted index of the tokens that occur in multiple bags. Each token's bags are ordered
   by the first document that contains it.
2. Create a *request* for each passage that still has unremoved words and shares enough tokens with
   earlier documents in other bags. Any useful match contains one of a few rare tokens, the
   request's *anchors*.
3. Probe the first few bags of each anchor. While unremoved words remain, increase the probe limit
   exponentially until all of those bags have been searched.

Most requests finish in the first round. Many variants of a passage that all fall just below the
similarity threshold take quadratic time, but task size stays bounded.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, explode, expr, xxhash64

from rankweave.kernels.arrays import (
    Batches,
    group_into_lists,
    split_by_keys,
    slice_batches,
)
from rankweave.llm.corpus import DOC_KEY, Workspace, choose_task_count
from rankweave.llm.exchange import Entries, Exchange, make_entries
from rankweave.llm.kernels import pages as kernel
from rankweave.llm.kernels.alignment import SimilarityCriterion
from rankweave.llm.kernels.pages import PASSAGES_TYPE, Pages
from rankweave.llm.kernels.runs import merge_spans, owners, run_starts
from rankweave.operators.joins import HotKeys, fits_broadcast, skew_join

INITIAL_PROBES = 2
VISIT_GROWTH = 32
VISITING_WORDS_PER_TASK = 2**17

POSTING_DTYPE = np.dtype([("key", "i8"), ("id", "i8"), ("bag", "i4")])
REQUEST_KEY = [*DOC_KEY, "start"]
# ``n_bags`` has one int32 per word, which is 0 unless an earlier document in another bag contains
# the token.
REQUEST_SCHEMA = (
    "bag int, id bigint, tag bigint, start bigint, tokens binary, gone binary, n_bags binary, "
    "anchors array<struct<token: bigint, n_bags: int>>"
)
MATCH_SCHEMA = f"id bigint, tag bigint, start bigint, passages {PASSAGES_TYPE}"


@dataclass(frozen=True)
class CrowdedSearch:
    """Cross-bag search over materialized ``pages`` containing about ``n_words`` words.

    The search within each bag must already have run.
    """

    likeness: SimilarityCriterion
    pages: DataFrame
    n_bags: int
    n_words: int
    workspace: Workspace

    def passages(self) -> DataFrame:
        """Return ``(id, tag, passages)`` for both existing matches and new cross-bag matches."""
        matches = [self.pages]
        materialize = self.workspace.keep
        if self.n_bags > 1:
            postings = materialize(self._postings())
            requests = materialize(self._first_requests(postings))
            for n_probes in (INITIAL_PROBES * VISIT_GROWTH**n for n in count()):
                max_bags = requests.agg(F.max(array_max("anchors.n_bags"))).first()[0]
                if max_bags is not None:
                    matches.append(
                        materialize(
                            self._visit(
                                materialize(
                                    _route_requests(requests, postings, n_probes)
                                )
                            )
                        )
                    )
                if (max_bags or 0) <= n_probes:
                    break
                pending = requests.filter(f"array_max(anchors.n_bags) > {n_probes}")
                requests = materialize(
                    _update_pending_requests(pending, matches[-1], self.likeness)
                )
        return reduce(
            DataFrame.union, (rows.select(*DOC_KEY, "passages") for rows in matches)
        )

    def _postings(self) -> DataFrame:
        """Return one posting per token and bag, for tokens that occur in multiple bags."""
        exchange = Exchange.sized(
            self.pages.sparkSession,
            POSTING_DTYPE,
            self.n_words,
            lambda entries: (entries, entries["key"]),
        )
        first_postings = exchange.send(
            self.pages.select("bag", "id", "tokens"), _emit_first_postings
        )
        return exchange.receive(first_postings, _rank_bags)

    def _first_requests(self, postings: DataFrame) -> DataFrame:
        criterion = self.likeness

        def build_bag_requests(bag: pa.Table, bag_postings: pa.Table) -> pa.Table:
            pages = Pages(bag)
            indices = pc.index_in(
                pages.text.tokens, bag_postings["token"].combine_chunks()
            )
            is_seen = pc.less_equal(
                bag_postings["other_id"].take(indices),
                bag["id"].take(pages.text.owners),
            )
            n_bags = pc.if_else(
                is_seen, bag_postings["n_bags"].take(indices), None
            ).fill_null(0)
            return _build_requests(pages, n_bags.to_numpy(), criterion)

        bags = self._grouped(self.pages, "bag").cogroup(self._grouped(postings, "bag"))
        return bags.applyInArrow(build_bag_requests, REQUEST_SCHEMA)

    def _visit(self, probes: DataFrame) -> DataFrame:
        """Search each probe's target bag, replicating hot bags to split their probes across tasks."""
        n_copies = (
            f"int(ceil(sum(length(gone)) / {VISITING_WORDS_PER_TASK})) AS n_copies"
        )
        replica_counts = probes.groupBy("bag").agg(expr(n_copies))
        build_side, probe_side = (
            HotKeys(rows, "bag").join(
                rows, replica_counts, "bag", small=fits_broadcast(self.n_bags, 2)
            )
            for rows in (self.pages, probes)
        )
        page_cols = "bag", *REQUEST_KEY, "tokens", "gone"
        build_side = build_side.selectExpr(
            *page_cols, "doc_id", "explode(sequence(0, n_copies - 1)) AS copy"
        )
        probe_side = probe_side.selectExpr(
            *page_cols, "anchors", "pmod(hash(id, tag, start), n_copies) AS copy"
        )
        cogrouped = self._grouped(build_side, "bag", "copy").cogroup(
            self._grouped(probe_side, "bag", "copy")
        )
        criterion = self.likeness

        def search(bag: pa.Table, requests: pa.Table) -> pa.Table:
            query_pages = Pages(requests)
            sort_keys = [(name, "ascending") for name in REQUEST_KEY]
            text = kernel.index_page_tokens(bag)
            anchors = pc.list_flatten(requests["anchors"])
            if len(
                rows := np.unique(
                    text.owners[np.flatnonzero(pc.is_in(text.tokens, anchors))]
                )
            ):
                query_pages.search(Pages(bag.take(rows).sort_by(sort_keys)), criterion)
            return requests.select(REQUEST_KEY).append_column(
                "passages", query_pages.passages()
            )

        return cogrouped.applyInArrow(search, MATCH_SCHEMA).filter("size(passages) > 0")

    def _grouped(self, rows: DataFrame, *key: str) -> GroupedData:
        n_tasks = choose_task_count(rows.sparkSession, self.n_bags)
        return rows.drop("passages").repartition(n_tasks, *key).groupBy(*key)


def _emit_first_postings(batches: Batches) -> Entries:
    """Emit each token's first occurrence per bag and batch.

    Relies on pages being stored in corpus order within each bag.
    """
    for (bag,), rows in split_by_keys(batches, "bag"):
        text = kernel.index_page_tokens(rows)
        ids = rows["id"].to_numpy()[text.owners[text.first_places]]
        yield make_entries(
            POSTING_DTYPE, key=text.tokens[text.first_places], id=ids, bag=bag
        )


def _rank_bags(holders: np.ndarray) -> pa.RecordBatch:
    """Rank each token's bags by earliest document, dropping tokens that occur in only one bag.

    ``first_id`` is the first document containing the token in this bag, and ``other_id`` is the
    first in any other bag.
    """
    codes = pa.array(holders["key"]).dictionary_encode().indices.to_numpy()
    holders = holders[np.bincount(codes)[codes] > 1]
    holders = holders[np.lexsort([holders[name] for name in ("id", "bag", "key")])]
    holders = holders[run_starts(holders["key"], holders["bag"])]
    holders = holders[np.lexsort([holders["id"], holders["key"]])]
    offsets = np.append(np.flatnonzero(run_starts(holders["key"])), len(holders))
    group_starts = offsets[owners(offsets)]
    n_bags = np.diff(offsets)[owners(offsets)]
    ranks = np.arange(len(holders)) - group_starts
    postings = {
        "token": holders["key"],
        "bag": holders["bag"],
        "rank": ranks.astype(np.int32),
        "n_bags": n_bags.astype(np.int32),
        "first_id": holders["id"],
        "other_id": holders["id"][group_starts + ((ranks == 0) & (n_bags > 1))],
    }
    return pa.record_batch(postings).filter(n_bags > 1)


def _update_pending_requests(
    requests: DataFrame, matches: DataFrame, criterion: SimilarityCriterion
) -> DataFrame:
    """Mark matched words as removed and rebuild the requests for the remaining words."""

    def rebuild_requests(batches: Batches) -> Batches:
        for rows in slice_batches(batches, 1024):
            pages = Pages(pa.table(rows))
            pages.mark(rows["spans"])
            n_bags = kernel.decode_numbers(rows["n_bags"], np.int32)
            yield from _build_requests(pages, n_bags, criterion).to_batches()

    spans = matches.select(*REQUEST_KEY, explode("passages").alias("passage")).groupBy(
        REQUEST_KEY
    )
    spans = spans.agg(expr("collect_set(struct(passage.start, passage.end)) AS spans"))
    return requests.join(spans, REQUEST_KEY, "left").mapInArrow(
        rebuild_requests, REQUEST_SCHEMA
    )


def _build_requests(
    pages: Pages, n_bags: np.ndarray, criterion: SimilarityCriterion
) -> pa.Table:
    """Build requests for unresolved passages, merging overlapping passages into a single span."""
    text = pages.text
    is_anchor = np.zeros(len(n_bags), bool)
    starts = criterion.unfinished(
        criterion.promising(text, n_bags > 0), n_bags > 0, pages.gone
    )
    for _, _, positions in criterion.anchors(text, starts, n_bags, pages.gone):
        is_anchor[positions] = True
    span_starts, span_ends = merge_spans(starts, starts + criterion.min_words - 1)
    anchors = np.flatnonzero(is_anchor)
    rows = text.owners[span_starts]
    sizes = span_ends + 1 - span_starts
    anchor_batch = pa.record_batch(
        {"token": text.tokens[anchors], "n_bags": n_bags[anchors]}
    )
    per_word = {"tokens": text.tokens, "gone": pages.gone, "n_bags": n_bags}
    return pa.table(
        {
            **{name: pages.rows[name].take(rows) for name in ("bag", *DOC_KEY)},
            "start": span_starts + pages.shifts[rows],
            **{
                name: kernel.cut(values, span_starts, sizes)
                for name, values in per_word.items()
            },
            "anchors": group_into_lists(
                anchor_batch.to_struct_array(),
                span_starts.searchsorted(anchors, "right") - 1,
                len(span_starts),
            ),
        }
    )


def _route_requests(
    requests: DataFrame, postings: DataFrame, n_probes: int
) -> DataFrame:
    """Replicate each request to the first ``n_probes`` bags of each anchor, except its own bag."""
    join_key = xxhash64("token", "rank").alias("address")
    ranks = f"explode(sequence(0, int(least(n_bags, {n_probes})) - 1)) AS rank"
    probes = requests.selectExpr(*REQUEST_KEY, "bag AS home", "inline(anchors)")
    probes = probes.selectExpr("*", ranks).select(*REQUEST_KEY, "home", join_key)
    targets = skew_join(probes, postings.select(join_key, "bag", "first_id"), "address")
    targets = (
        targets.filter("bag != home AND first_id <= id")
        .select(*REQUEST_KEY, "bag")
        .distinct()
    )
    payloads = requests.selectExpr(
        *REQUEST_KEY, "tokens", "gone", "anchors.token AS anchors"
    )
    return targets.join(payloads, REQUEST_KEY)
