"""Rank documents for each query item using integer BM25 scores.

Documents are read once into materialized tiles, keeping only postings for terms that may occur in
an item. Corpus statistics are computed from those tiles. Items are then hash-partitioned into
*panels* and document tiles into *shards*, both of bounded size, and a task multiplies one panel by
one shard (:mod:`~rankweave.llm.kernels.impact_tiles`). Each task returns only its top k documents
per item, so neither frequent terms nor large groups of duplicates increase task size.
"""

import math
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    desc,
    expr,
    monotonically_increasing_id,
    row_number,
)

from rankweave.kernels.arrays import Batches
from rankweave.llm.corpus import (
    Workspace,
    doc_id,
    bind_to_text_session,
    slot_bitmap,
    choose_task_count,
    text_or_empty,
)
from rankweave.llm.kernels import impact_tiles as kernel
from rankweave.llm.kernels.runs import owners
from rankweave.llm.kernels.text import split_batches_by_text_size
from rankweave.operators.joins import skew_join
from rankweave.storage import materialize

TERMS_PER_PANEL = 2**19
POSTINGS_PER_SHARD = 2**22
MIN_POSTINGS_PER_SHARD = 2**14


@dataclass(frozen=True)
class LexicalSearch:
    """BM25 with ``k1 = k1_tenths / 10`` and ``b = b_percent / 100``, rounded down at every step.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Given
    ``N`` documents with at least one term and ``L`` terms in total, the score of a document with
    ``n`` terms is a sum over the item's distinct terms::

        Σ floor(1000 · ln((2N + 2) / (2df + 1))) · (10⁹ · tf div (1000 · tf + k1_tenths · m))
        m = 100 - b_percent + b_percent · n · N div L
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must be from 0 to 100"
            )

    def top_documents(
        self, items: DataFrame, docs: DataFrame, k: int = 10
    ) -> DataFrame:
        """Return ``(item_id, rank, doc_id, score)`` for each item's top ``k`` documents.

        ``items`` has ``item_id`` and ``text``; rows sharing an id, including null, form one item.
        ``docs`` is not deduplicated, so duplicate rows are counted and ranked separately. Only
        positive scores are returned, with ties broken by ascending ``doc_id``, nulls last. Null or
        empty texts have no terms, long texts are not truncated, empty input yields no rows, and
        other columns are ignored.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        docs = bind_to_text_session(
            docs.select(doc_id(), text_or_empty()), large_rows=True
        )
        # Up to this threshold, Spark applies the rank limit within each task before the shuffle.
        settings = {"spark.sql.optimizer.windowGroupLimitThreshold": k}
        items = bind_to_text_session(
            items.select("item_id", text_or_empty()), settings=settings
        )
        with Workspace(items.sparkSession) as workspace, Workspace(
            docs.sparkSession
        ) as tile_workspace:
            terms = workspace.keep(_extract_item_terms(items))
            term_bitmap = slot_bitmap(terms, kernel.TERM_SLOTS)
            make_tiles = partial(kernel.tile_documents, wanted_slots=term_bitmap)
            tiles = docs.mapInArrow(make_tiles, kernel.DOC_TILE_SCHEMA)
            tiles = tile_workspace.keep(
                tiles.withColumn("tile", monotonically_increasing_id())
            )
            totals = tiles.agg(*map(F.sum, ("n_docs", "n_terms", "n_postings"))).first()
            n_docs, n_terms, n_postings = (total or 0 for total in totals)

            weights = workspace.keep(_term_weights(tiles, n_docs))
            weighted_terms = workspace.keep(
                skew_join(terms.drop("slot"), weights, "term")
            )
            scorer = kernel.ImpactScorer(
                n_docs, n_terms, self.k1_tenths, self.b_percent
            )
            hits = workspace.keep(
                _top_k_by_shard(weighted_terms, tiles, n_postings, scorer, k)
            )

            sort_order = desc("score"), asc_nulls_last("doc_id")
            window = Window.partitionBy("item_id").orderBy(*sort_order)
            ranked = hits.withColumn("rank", row_number().over(window)).filter(
                f"rank <= {k}"
            )
            return materialize(ranked.select("item_id", "rank", "doc_id", "score"))


def _extract_item_terms(items: DataFrame) -> DataFrame:
    """Return ``(item_id, term, slot)`` for the distinct terms of each item."""

    def tokenize(batches: Batches) -> Batches:
        for block in split_batches_by_text_size(batches):
            terms = kernel.extract_terms(block["text"])
            unique_terms, codes = terms.encode()
            ids = block["item_id"].take(owners(terms.offsets))
            yield pa.record_batch(
                [ids, unique_terms.take(codes), kernel.slots_of(terms)], columns
            )

    schema = items.selectExpr(
        "item_id", "binary(NULL) AS term", "int(NULL) AS slot"
    ).schema
    columns = schema.names
    return items.mapInArrow(tokenize, schema).distinct()


def _term_weights(tiles: DataFrame, n_docs: int) -> DataFrame:
    """Return ``(term, weight)`` for each term in the tiles with a positive IDF weight."""
    idf_expr = f"floor(1000D * ln({2 * n_docs + 2}D / (2 * sum(df) + 1))) AS weight"
    tile_doc_freqs = tiles.selectExpr("inline(arrays_zip(terms, dfs)) AS (term, df)")
    return tile_doc_freqs.groupBy("term").agg(expr(idf_expr)).filter("weight > 0")


def _top_k_by_shard(
    weighted_terms: DataFrame,
    tiles: DataFrame,
    n_postings: int,
    scorer: kernel.ImpactScorer,
    k: int,
) -> DataFrame:
    """Return ``(item_id, doc_id, score)`` for each item's top ``k`` documents in each shard."""
    spark = tiles.sparkSession
    n_panels = max(1, math.ceil(weighted_terms.count() / TERMS_PER_PANEL))
    shards_for_parallelism = (
        choose_task_count(spark, n_postings // MIN_POSTINGS_PER_SHARD) // n_panels
    )
    n_shards = max(
        1, shards_for_parallelism, math.ceil(n_postings / POSTINGS_PER_SHARD)
    )
    n_cells = n_panels * n_shards
    n_tasks = choose_task_count(spark, n_panels * n_shards)

    def replicate_to_cells(df: DataFrame, first: str, last: str, step: int):
        replicated = df.selectExpr(
            "*", f"explode(sequence({first}, {last}, {step}L)) AS cell"
        )
        with_task = replicated.withColumn("task", expr(f"int(cell % {n_tasks})"))
        return with_task.repartitionById(n_tasks, "task").groupBy("task", "cell")

    def search_shard(shard: pa.Table, panel: pa.Table) -> pa.Table:
        hits = kernel.top_k_documents(panel, shard, scorer, k)
        return hits.set_column(0, "item_id", panel["item_id"].take(hits["item"]))

    items = (
        weighted_terms.groupBy("item_id")
        .agg(expr("collect_list(struct(term, weight)) AS listed"))
        .selectExpr("item_id", "listed.term AS terms", "listed.weight AS weights")
    )
    first_cell = f"pmod(xxhash64(item_id), {n_panels}) * {n_shards}"
    panels = replicate_to_cells(items, first_cell, f"{first_cell} + {n_shards - 1}", 1)
    shards = replicate_to_cells(
        tiles, f"pmod(xxhash64(tile), {n_shards})", f"{n_cells - 1}L", n_shards
    )
    schema = weighted_terms.selectExpr(
        "item_id", "bigint(NULL) doc_id", "bigint(NULL) score"
    ).schema
    return shards.cogroup(panels).applyInArrow(search_shard, schema)
