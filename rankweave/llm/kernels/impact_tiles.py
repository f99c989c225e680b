"""Score items against documents using tiled dense matrix multiplication.

An item tile holds the term weights of a small batch of items, restricted to the terms they use. An
impact tile holds the impact scores of those terms for a batch of documents. All values are integers
and no dot product exceeds 2**53, so the floating-point result is exact in any BLAS summation order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rankweave.kernels.arrays import Batches, flatten, slice_batches
from rankweave.llm.kernels.runs import lengths_to_offsets, owners, concat_ranges
from rankweave.llm.kernels.text import Texts, Words, split_batches_by_text_size

ITEMS_PER_TILE = 32
DOCS_PER_TILE = 1024
TERMS_PER_PRODUCT = 256
TEXT_BYTES_PER_TILE = 2**21
MAX_EXACT_FLOAT_INT = 2**53
MAX_IMPACT = 1_000_000
TERM_SLOTS = 2**22

TERM_CLASSES = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))
POSTING = np.dtype([("doc", "<u2"), ("tf", "<u4")])
DOC_TILE_SCHEMA = (
    "doc_ids array<bigint>, lengths array<bigint>, terms array<binary>, dfs array<bigint>, "
    "postings binary, n_docs bigint, n_terms bigint, n_postings bigint"
)
HIT_SCHEMA = pa.schema({"item": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()})
HIT_ORDER = [("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")]


@dataclass(frozen=True)
class ImpactScorer:
    """Computes BM25 term impacts for a corpus of ``n_docs`` documents and ``n_terms`` tokens."""

    n_docs: int
    n_terms: int
    k1_tenths: int
    b_percent: int

    def damping(self, lengths: list[int]) -> np.ndarray:
        """Return each document's length normalization term. The products may exceed 64 bits."""
        rel_lengths = [
            self.b_percent * length * self.n_docs // self.n_terms for length in lengths
        ]
        return self.k1_tenths * (100 - self.b_percent + np.array(rel_lengths, np.int64))

    def of(self, postings: np.ndarray, lengths: list[int]) -> np.ndarray:
        """Return the impact of each posting, which is at most ``MAX_IMPACT``."""
        tf = 1000 * postings["tf"].astype(np.int64)
        return MAX_IMPACT * tf // (tf + self.damping(lengths)[postings["doc"]])


class ItemTile(NamedTuple):
    """Sparse (COO) weight matrix of consecutive items (rows) by their distinct terms (columns)."""

    items: slice
    terms: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray


def extract_terms(texts: pa.Array) -> Words:
    """Tokenize into runs of ASCII alphanumerics and non-ASCII characters, lowercasing only A-Z."""
    return Texts.of(texts).lower().split(TERM_CLASSES)


def slots_of(terms: Words) -> np.ndarray:
    """Hash each term to a slot in ``[0, TERM_SLOTS)``."""
    return (terms.hashes() % TERM_SLOTS).astype(np.int32)


def tile_documents(batches: Batches, wanted_slots: np.ndarray) -> Batches:
    """Yield one row per document tile, with postings for terms in the ``wanted_slots`` bitmap."""
    slot_mask = np.unpackbits(wanted_slots).view(bool)
    for docs in slice_batches(
        split_batches_by_text_size(batches, TEXT_BYTES_PER_TILE), DOCS_PER_TILE
    ):
        words = extract_terms(docs["text"])
        matched = np.flatnonzero(slot_mask[slots_of(words)])
        lengths = np.diff(words.offsets)
        terms, codes = words._replace(
            starts=words.starts[matched], ends=words.ends[matched]
        ).encode()
        pairs = codes.astype(np.int64) * len(docs) + owners(words.offsets)[matched]
        pairs, counts = np.unique(pairs, return_counts=True)
        doc_freqs = np.bincount(pairs // len(docs))
        columns = {
            "doc_ids": docs["doc_id"],
            "lengths": lengths,
            "terms": terms,
            "dfs": doc_freqs,
        }
        yield pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(col)], col)
                for name, col in columns.items()
            }
            | {
                "postings": [
                    np.rec.fromarrays([pairs % len(docs), counts], POSTING).tobytes()
                ],
                "n_docs": [np.count_nonzero(lengths)],
                "n_terms": [lengths.sum()],
                "n_postings": [len(pairs)],
            }
        )


def top_k_documents(
    items: pa.Table, doc_tiles: pa.Table, scorer: ImpactScorer, k: int
) -> pa.Table:
    """Return the top ``k`` documents with positive scores per row of ``items(terms, weights)``."""
    if not items.num_rows:
        return HIT_SCHEMA.empty_table()
    vocabulary = pc.list_flatten(items["terms"].combine_chunks()).dictionary_encode()
    item_tiles = list(_tile_items(items["weights"], vocabulary.indices.to_numpy()))
    top_hits = HIT_SCHEMA.empty_table()
    thresholds = np.ones(len(items), np.int64)
    for row in slice_batches(doc_tiles.to_batches(), 1):
        docs = _DocTile(row, vocabulary.dictionary, scorer)
        candidates = [top_hits]
        for tile in item_tiles:
            scores = docs.scores(tile)
            rows, columns = _top_k_candidates(scores, thresholds[tile.items], k)
            hits = [
                tile.items.start + rows,
                docs.ids.take(columns),
                scores[rows, columns],
            ]
            candidates.append(pa.table(hits, HIT_SCHEMA))
        top_hits = pa.concat_tables(candidates).sort_by(HIT_ORDER)
        item_ids = top_hits["item"].to_numpy()
        ranks = np.arange(len(item_ids)) - np.searchsorted(item_ids, item_ids)
        thresholds[item_ids[ranks == k - 1]] = top_hits["score"].to_numpy()[
            ranks == k - 1
        ]
        top_hits = top_hits.filter(ranks < k)
    return top_hits


class _DocTile:
    """Posting lists for a tile of documents, indexed by the item vocabulary."""

    def __init__(self, row: pa.RecordBatch, vocabulary: pa.Array, scorer: ImpactScorer):
        postings = np.frombuffer(row["postings"][0].as_py(), POSTING)
        self.ids = row["doc_ids"].flatten()
        self._docs = postings["doc"]
        self._impacts = scorer.of(postings, flatten(row["lengths"]).tolist())
        # Terms missing from the tile map to an empty sentinel posting list at the end.
        doc_freqs = np.append(flatten(row["dfs"]), 0)
        term_idx = (
            pc.index_in(vocabulary, row["terms"].flatten())
            .fill_null(len(doc_freqs) - 1)
            .to_numpy()
        )
        self._starts = lengths_to_offsets(doc_freqs)[term_idx]
        self._dfs = doc_freqs[term_idx]

    def scores(self, tile: ItemTile) -> np.ndarray:
        """Compute the item-by-document score matrix, accumulating over chunks of terms."""
        n_items = tile.items.stop - tile.items.start
        max_product = MAX_IMPACT * int(tile.weights.max(initial=1))
        chunk_size = min(TERMS_PER_PRODUCT, (MAX_EXACT_FLOAT_INT - 1) // max_product)
        scores = np.zeros((n_items, len(self.ids)), np.int64)
        for start in range(0, len(tile.terms), chunk_size):
            terms = tile.terms[start : start + chunk_size]
            entries = slice(*np.searchsorted(tile.columns, [start, start + chunk_size]))
            weights = np.zeros((n_items, len(terms)))
            weights[tile.rows[entries], tile.columns[entries] - start] = tile.weights[
                entries
            ]
            is_present = self._dfs[terms] > 0
            scores += (weights[:, is_present] @ self._dense(terms[is_present])).astype(
                np.int64
            )
        return scores

    def _dense(self, terms: np.ndarray) -> np.ndarray:
        postings = concat_ranges(self._starts[terms], self._dfs[terms])
        rows = np.repeat(np.arange(len(terms)), self._dfs[terms])
        dense = np.zeros((len(terms), len(self.ids)))
        dense[rows, self._docs[postings]] = self._impacts[postings]
        return dense


def _tile_items(
    weight_lists: pa.ChunkedArray, term_ids: np.ndarray
) -> Iterator[ItemTile]:
    weights = flatten(weight_lists)
    sizes = pc.list_value_length(weight_lists).to_numpy()
    offsets = lengths_to_offsets(sizes)
    for start in range(0, len(sizes), ITEMS_PER_TILE):
        items = slice(start, min(start + ITEMS_PER_TILE, len(sizes)))
        entries = slice(offsets[items.start], offsets[items.stop])
        terms, columns = np.unique(term_ids[entries], return_inverse=True)
        order = np.argsort(columns)
        rows = owners(lengths_to_offsets(sizes[items]))
        yield ItemTile(
            items, terms, rows[order], columns[order], weights[entries][order]
        )


def _top_k_candidates(
    scores: np.ndarray, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` scores that also meet the row's threshold.

    Ties are kept so that the caller can break them by document ID.
    """
    rows_over_k = np.flatnonzero(
        np.count_nonzero(scores >= thresholds[:, None], axis=1) > k
    )
    if len(rows_over_k):
        thresholds = thresholds.copy()
        thresholds[rows_over_k] = np.partition(scores[rows_over_k], -k)[:, -k]
    return np.nonzero(scores >= thresholds[:, None])
