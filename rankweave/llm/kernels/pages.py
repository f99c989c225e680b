"""Document pages and detection of passages duplicated from earlier pages.

A page is a bounded segment of one text. Its row contains the document's ``id`` and ``tag``, the
``start`` word index, and two binary columns with one value per word: ``tokens`` and ``gone`` (the
removal mask).
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rankweave.kernels.arrays import group_into_lists
from rankweave.llm.kernels.alignment import SimilarityCriterion, Matches, IndexedSpans
from rankweave.llm.kernels.passages import find_similar_passages
from rankweave.llm.kernels.runs import (
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    scramble,
)
from rankweave.llm.kernels.text import Texts

# Passages that start in the same block of this many words share a page.
STARTS_PER_PAGE = 1024

PASSAGES_TYPE = (
    "array<struct<start: bigint, end: bigint, source_id: bigint, similarity: double>>"
)
PASSAGE = pa.struct(
    [(name, pa.int64()) for name in ("start", "end", "source_id")]
    + [("similarity", pa.float64())]
)


def hash_page_keys(ids: np.ndarray, tags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the hash key of the page in which each passage starts."""
    doc_hashes = scramble(scramble(ids.astype(np.uint64)) + tags.astype(np.uint64))
    return doc_hashes.view(np.int64) + starts // STARTS_PER_PAGE


def decode_numbers(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a binary column into a flat numeric array."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.frombuffer(Texts.of(array).data, dtype)


def cut(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Encode slices of a numeric array as a binary column, one row per slice."""
    return Texts.of_numbers(
        values[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
    ).column()


def index_page_tokens(rows: pa.Table | pa.RecordBatch) -> IndexedSpans:
    """Decode the ``tokens`` column into one indexed span per page."""
    tokens = decode_numbers(rows["tokens"], np.int64)
    sizes = pc.binary_length(rows["tokens"]).to_numpy() // tokens.itemsize
    return IndexedSpans(tokens, lengths_to_offsets(sizes))


class Pages:
    """A batch of pages that accumulates the duplicate passages found in them.

    A position in the flat token array plus its page's shift gives the word index in the document.
    """

    def __init__(self, rows: pa.Table):
        self.rows = rows
        self.text = index_page_tokens(rows)
        self.gone = decode_numbers(rows["gone"], bool).copy()
        self.shifts = rows["start"].to_numpy() - self.text.offsets[:-1]
        self._found: list[tuple[int, int, int | None, float]] = []

    def search(
        self,
        sources: Pages,
        criterion: SimilarityCriterion,
        candidate_pairs: Iterable[tuple[int, int]] = (),
    ) -> None:
        """Find all minimum-length passages that are similar to earlier pages in ``sources``.

        ``sources`` must be in corpus order. Each ``(page, source)`` in ``candidate_pairs`` is also
        searched for longer passages.
        """
        limits = sources.text.offsets[self._n_earlier(sources)]
        source_ids = sources.rows["doc_id"].to_pylist()
        copies = criterion.copies(self.text, sources.text, limits)
        boundary_counts = (
            np.bincount(edges, minlength=len(self.gone) + 1) for edges in copies[:2]
        )
        is_unmatched = np.subtract(*boundary_counts).cumsum() == 0
        for page, source in candidate_pairs:
            if sources.text.offsets[source] < limits[page]:
                low, high = self.text.offsets[page : page + 2]
                source_tokens = sources.text.tokens[
                    slice(*sources.text.offsets[source : source + 2])
                ]
                is_remaining = is_unmatched[low:high] & ~self.gone[low:high]
                long_passages = _find_long_passages(
                    self.text.tokens[low:high], source_tokens, is_remaining, criterion
                )
                for start, end, similarity in long_passages:
                    self._take(low + start, low + end, source_ids[source], similarity)
        self._take_all(copies, source_ids)
        for matches in criterion.near_copies(
            self.text, sources.text, limits, self.gone
        ):
            self._take_all(matches, source_ids)

    def mark(self, spans: pa.ListArray) -> None:
        """Mark the words in each page's ``[start, end)`` spans as removed."""
        rows, spans = pc.list_parent_indices(spans).to_numpy(), pc.list_flatten(spans)
        edges = (
            spans.field(name).to_numpy() - self.shifts[rows]
            for name in ("start", "end")
        )
        bounds = self.text.offsets[rows], self.text.offsets[rows + 1]
        starts, ends = (positions.clip(*bounds) for positions in edges)
        self.gone[concat_ranges(starts, ends - starts)] = True

    def passages(self) -> pa.ListArray:
        """Return the duplicate passages found in each page."""
        matches = sorted(self._found, key=lambda passage: passage[:2])
        rows = self.text.owners[[passage[0] for passage in matches]]
        shifted_matches = [
            (start + shift, end + shift, *rest)
            for (start, end, *rest), shift in zip(matches, self.shifts[rows].tolist())
        ]
        return group_into_lists(
            pa.array(shifted_matches, PASSAGE), rows, len(self.rows)
        )

    def _n_earlier(self, sources: Pages) -> np.ndarray:
        target_keys, source_keys = (
            np.rec.fromarrays([pages.rows[name].to_numpy() for name in ("id", "tag")])
            for pages in (self, sources)
        )
        return source_keys.searchsorted(target_keys)

    def _take_all(self, matches: Matches, source_ids: list[int | None]) -> None:
        """Record matches longest first, keeping only the earliest source for identical spans."""
        order = np.lexsort(
            [matches.sources, matches.starts, matches.starts - matches.ends]
        )
        order = order[run_starts(matches.starts[order], matches.ends[order])]
        for start, end, source, similarity in zip(
            *(field[order].tolist() for field in matches)
        ):
            self._take(start, end, source_ids[source], similarity)

    def _take(
        self, start: int, end: int, source_id: int | None, similarity: float
    ) -> None:
        if not self.gone[start:end].all():
            self.gone[start:end] = True
            self._found.append((start, end, source_id, similarity))


def _find_long_passages(
    target: np.ndarray,
    source: np.ndarray,
    is_remaining: np.ndarray,
    criterion: SimilarityCriterion,
) -> list[tuple[int, int, float]]:
    """Return word spans of long similar passages, or none if no remaining word could match."""
    # The last words of a page do not start a complete shingle.
    tail = criterion.shingle_words - 1
    target = target[: len(target) - tail]
    source = source[: len(source) - tail]
    if not is_remaining.any():
        return []
    sorted_source = np.sort(source)
    shared = np.flatnonzero(
        sorted_source.take(sorted_source.searchsorted(target), mode="clip") == target
    )
    has_min_overlap = len(shared) >= criterion.threshold * criterion.length
    if not has_min_overlap or not is_remaining[shared[0] : shared[-1] + tail + 1].any():
        return []
    matches = find_similar_passages(
        target, source, criterion.length, criterion.threshold
    )
    return [(start, end + tail, similarity) for start, end, similarity in matches]
