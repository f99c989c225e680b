"""Exact search for source ranges of any length that are similar to short passages.

A *token* is the hash of the shingle that starts at a word. Adding a shared token never lowers the
similarity, so optimal ranges run from the start of one run of shared tokens to the end of another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rankweave.llm.kernels.runs import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_starts,
    slices_by_size,
)

PASSAGES_PER_STEP = 1024
CANDIDATES_PER_STEP = 2048
# Adjacent passages mostly match the same words, so a strided sample of them is searched first.
INITIAL_STRIDE = 16
POSTING_GROWTH_FACTOR = 8
LOW_32_BITS_MASK = 2**32 - 1


class Matches(NamedTuple):
    """Matched word ranges, each with its source span and similarity score."""

    starts: np.ndarray
    ends: np.ndarray
    sources: np.ndarray
    similarities: np.ndarray


class IndexedSpans:
    """Concatenated text spans with one token per word and an inverted index over the tokens."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        self.tokens = tokens
        self.offsets = offsets
        self.owners = owners(offsets)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return pa.array(self.tokens).dictionary_encode()

    @cached_property
    def _codes(self) -> np.ndarray:
        return self._encoded.indices.to_numpy().astype(np.int64)

    @cached_property
    def _index(self) -> np.ndarray:
        """Sorted postings, with the token code in the high 32 bits and position in the low 32."""
        return np.sort(self._codes << 32 | np.arange(len(self.tokens)))

    @cached_property
    def previous(self) -> np.ndarray:
        """Position of each token's previous occurrence, or -1 if there is none."""
        positions = self._index & LOW_32_BITS_MASK
        previous = np.full(len(self.tokens), -1)
        duplicate_idx = np.flatnonzero(~run_starts(self._index >> 32))
        previous[positions[duplicate_idx]] = positions[duplicate_idx - 1]
        return previous

    @cached_property
    def first_places(self) -> np.ndarray:
        """Position of each distinct token's first occurrence."""
        return np.flatnonzero(run_starts(np.maximum.accumulate(self._codes)))

    def holders(
        self, query: IndexedSpans, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query token's posting list offset and its posting count before the limit."""
        is_self_join = query is self
        limits = limits[query.owners]
        codes = (
            self._codes
            if is_self_join
            else _first_indices(query.tokens, self._encoded.dictionary)
        )
        matched = np.flatnonzero((codes >= 0) & (self.first_places[codes] < limits))
        posting_starts = lengths_to_offsets(np.bincount(self._codes))[codes]
        counts = np.zeros(len(codes), np.int64)
        posting_ends = self._index.searchsorted(
            codes[matched].astype(np.int64) << 32 | limits[matched]
        )
        counts[matched] = posting_ends - posting_starts[matched]
        return posting_starts, counts

    def places(self, posting_idx: np.ndarray) -> np.ndarray:
        """Return the token positions stored in the given postings."""
        return self._index[posting_idx] & LOW_32_BITS_MASK


@dataclass(frozen=True)
class SimilarityCriterion:
    """Matches a ``min_words`` passage to a range at a Jaccard similarity of ``threshold`` or more.

    A range with fewer distinct tokens than the passage is treated as padded with unshared tokens.
    Otherwise a short quotation could match a much longer passage.
    """

    min_words: int
    shingle_words: int
    threshold: float

    @property
    def length(self) -> int:
        """Number of tokens in a passage."""
        return self.min_words - self.shingle_words + 1

    def starts(self, spans: IndexedSpans) -> np.ndarray:
        """Return all valid passage start positions."""
        return concat_ranges(
            spans.offsets[:-1], (np.diff(spans.offsets) - self.min_words + 1).clip(0)
        )

    def copies(
        self, query: IndexedSpans, sources: IndexedSpans, limits: np.ndarray
    ) -> Matches:
        """Find runs of passages with the same tokens as a source passage before their span's limit."""
        query_starts = self.starts(query)
        source_starts = self.starts(sources)
        match_idx = _first_indices(
            self._contents(query, query_starts), self._contents(sources, source_starts)
        )
        query_starts = query_starts[match_idx >= 0]
        source_starts = source_starts[match_idx[match_idx >= 0]]
        is_earlier = source_starts < limits[query.owners[query_starts]]
        query_starts = query_starts[is_earlier]
        source_ids = sources.owners[source_starts[is_earlier]]
        is_first = run_starts(
            query_starts - np.arange(len(query_starts)),
            source_starts[is_earlier] - query_starts,
        )
        ends = query_starts[np.roll(is_first, -1)] + self.min_words
        return Matches(
            query_starts[is_first], ends, source_ids[is_first], np.ones(len(ends))
        )

    def near_copies(
        self,
        query: IndexedSpans,
        sources: IndexedSpans,
        limits: np.ndarray,
        removed: np.ndarray,
    ) -> Iterator[Matches]:
        """Yield near-duplicate passages, trimmed to their first and last shared tokens.

        The caller marks matches in ``removed`` as they are yielded. Each round probes more postings
        of a passage's anchors, until it has no words left to remove or the postings are exhausted.
        """
        posting_starts, n_postings = sources.holders(query, limits)
        starts = self.promising(query, n_postings > 0)
        aligner = None
        for stride, max_postings in chain(
            [(INITIAL_STRIDE, 1)], ((1, POSTING_GROWTH_FACTOR**n) for n in count())
        ):
            if not len(starts := self.unfinished(starts, n_postings > 0, removed)):
                return
            aligner = aligner or _Aligner(self, sources)
            exhausted = []
            for batch_starts, rows, anchors in self.anchors(
                query, starts[::stride], n_postings, removed
            ):
                counts = n_postings[anchors]
                exhausted.append(np.delete(batch_starts, rows[counts > max_postings]))
                yield from aligner.around(
                    query,
                    batch_starts,
                    rows,
                    posting_starts[anchors],
                    counts.clip(0, max_postings),
                )
            starts = np.setdiff1d(starts, np.concatenate(exhausted), assume_unique=True)

    def promising(self, query: IndexedSpans, is_shared: np.ndarray) -> np.ndarray:
        """Return the starts of passages with enough shared tokens to reach the threshold."""
        starts = self.starts(query)
        positions = np.arange(len(query.tokens))
        # A token counts toward passages that contain it but not its previous occurrence.
        earliest_starts = np.maximum(query.previous, positions - self.length) + 1
        n_distinct, n_shared = (
            np.bincount(earliest_starts[mask], minlength=len(positions)).cumsum()
            - lengths_to_offsets(mask)[:-1]
            for mask in (np.ones(len(positions), bool), is_shared)
        )
        return starts[n_shared[starts] >= self._least_shared[n_distinct[starts]]]

    def unfinished(
        self, starts: np.ndarray, is_shared: np.ndarray, removed: np.ndarray
    ) -> np.ndarray:
        """Return candidate starts with words remaining between their outermost shared tokens."""
        shared_positions = np.flatnonzero(is_shared)
        n_shared = lengths_to_offsets(is_shared)
        n_remaining = lengths_to_offsets(~removed)
        ends = shared_positions[n_shared[starts + self.length] - 1] + self.shingle_words
        return starts[
            n_remaining[ends] > n_remaining[shared_positions[n_shared[starts]]]
        ]

    def anchors(
        self,
        query: IndexedSpans,
        starts: np.ndarray,
        n_postings: np.ndarray,
        removed: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the starts, anchor rows and anchor positions for each batch of passages.

        Any range that removes more words from a passage contains one of its anchors. The anchors
        are either its rarest tokens (one more than a match may miss) or the tokens outside a run of
        already removed words, whichever have fewer postings.
        """
        n_remaining = lengths_to_offsets(~removed)
        for offset in range(0, len(starts), PASSAGES_PER_STEP):
            batch_starts = starts[offset : offset + PASSAGES_PER_STEP]
            rows = np.arange(len(batch_starts))
            positions = batch_starts[:, None] + np.arange(self.length)
            counts = n_postings[positions].astype(np.int64)
            is_new = query.previous[positions] < batch_starts[:, None]

            frequency_keys = np.where(
                is_new,
                counts << 32 | query.tokens[positions] & LOW_32_BITS_MASK,
                2**63 - 1,
            )
            n_distinct = is_new.sum(axis=1)
            max_missing = n_distinct - self._least_shared[n_distinct]
            is_rare = frequency_keys <= np.sort(frequency_keys)[rows, max_missing, None]

            is_removed = (
                n_remaining[positions + self.shingle_words] == n_remaining[positions]
            )
            most_frequent_pos = positions[
                rows, (counts * is_removed).argmax(axis=1), None
            ]
            is_outside = ~is_removed | (
                n_remaining[positions] != n_remaining[most_frequent_pos]
            )

            use_rare = (counts * is_rare).sum(axis=1) <= (counts * is_outside).sum(
                axis=1
            )
            is_anchor = np.where(use_rare[:, None], is_rare, is_outside) & (counts > 0)
            yield batch_starts, np.nonzero(is_anchor)[0], positions[is_anchor]

    @cached_property
    def _least_shared(self) -> np.ndarray:
        """Minimum overlap needed for a match, indexed by the passage's distinct token count."""
        sizes = np.arange(self.length + 1)
        upper_bounds = _jaccard_similarity(
            sizes.clip(0, sizes[:, None]), sizes.clip(1)[:, None], 0
        )
        return (upper_bounds >= self.threshold).argmax(axis=1)

    def _contents(self, spans: IndexedSpans, starts: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(spans.tokens)
        return prefix_sums[starts + self.length] - prefix_sums[starts]


class _Aligner:
    """Aligns passages to sources. A match containing token ``i`` lies in ``[_lows[i], _highs[i])``."""

    def __init__(self, criterion: SimilarityCriterion, sources: IndexedSpans):
        self._likeness, self._sources = criterion, sources
        starts = sources.offsets[sources.owners]
        ends = sources.offsets[sources.owners + 1]
        is_new = sources.previous < starts
        max_distinct = int(np.ceil(criterion.length / criterion.threshold))
        first_positions = np.append(np.flatnonzero(is_new), len(is_new))
        ranks = np.cumsum(is_new) - 1
        self._lows = np.maximum(
            first_positions.take(ranks - max_distinct, mode="clip"), starts
        )
        self._highs = np.minimum(
            first_positions.take(ranks + max_distinct + 1, mode="clip"), ends
        )

    def around(
        self,
        query: IndexedSpans,
        starts: np.ndarray,
        rows: np.ndarray,
        posting_starts: np.ndarray,
        counts: np.ndarray,
    ) -> Iterator[Matches]:
        """Compare each row's passage with the source ranges around ``counts`` postings."""
        for batch in slices_by_size(
            np.bincount(rows, counts).astype(int), CANDIDATES_PER_STEP
        ):
            anchor_slice = slice(*rows.searchsorted([batch.start, batch.stop]))
            positions = self._sources.places(
                concat_ranges(posting_starts[anchor_slice], counts[anchor_slice])
            )
            candidates = np.sort(
                np.repeat(rows[anchor_slice] - batch.start, counts[anchor_slice]) << 32
                | positions
            )
            lows, highs = (
                bounds[candidates & LOW_32_BITS_MASK]
                for bounds in (self._lows, self._highs)
            )
            is_first = run_starts(candidates >> 32)
            is_first[1:] |= lows[1:] >= highs[:-1]
            regions = (
                candidates[is_first] >> 32,
                lows[is_first],
                highs[np.roll(is_first, -1)],
            )
            if len(candidates):
                yield from self._matches(query, starts[batch], *regions)

    def _matches(
        self,
        query: IndexedSpans,
        starts: np.ndarray,
        rows: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
    ) -> Iterator[Matches]:
        sources = self._sources
        length = self._likeness.length
        threshold = self._likeness.threshold
        query_positions = starts[:, None] + np.arange(length)
        source_positions = concat_ranges(lows, highs - lows)
        regions = owners(lengths_to_offsets(highs - lows))
        # Offset each token by its row index so that one lookup covers all passages.
        keys = (query.tokens[query_positions] + np.arange(len(starts))[:, None]).ravel()
        match_idx = _first_indices(
            sources.tokens[source_positions] + rows[regions], keys
        )
        bounds = np.append(
            np.flatnonzero(run_starts(match_idx >= 0, regions)), len(match_idx)
        )
        is_shared = match_idx[bounds[:-1]] >= 0
        last_match_idx = (len(keys) - 1 - _first_indices(keys, keys[::-1]))[match_idx]
        run_first_pos = query_positions.ravel()[
            np.minimum.reduceat(match_idx, bounds[:-1])[is_shared]
        ]
        run_last_pos = query_positions.ravel()[
            np.maximum.reduceat(last_match_idx, bounds[:-1])[is_shared]
        ]

        run_begins = bounds[:-1][is_shared]
        run_ends = bounds[1:][is_shared]
        regions = regions[run_begins]
        source_starts = source_positions[run_begins]
        cum_shared = np.cumsum(run_ends - run_begins)
        sizes = (query.previous[query_positions] < starts[:, None]).sum(axis=1)[
            rows[regions]
        ]
        n_remaining = (
            cum_shared[regions.searchsorted(regions, "right") - 1] - cum_shared
        )

        # Extend all ranges by one run at a time while they can still reach the threshold.
        could_match = (
            _jaccard_similarity(
                (run_ends - run_begins + n_remaining).clip(0, sizes), sizes, 0
            )
            >= threshold
        )
        first_run = last_run = np.flatnonzero(could_match)
        cursors, first_pos, last_pos = (
            run_begins[first_run],
            run_first_pos[first_run],
            run_last_pos[first_run],
        )
        counts, previous = (
            np.zeros((len(first_run), 2), np.int64),
            sources.previous[source_positions],
        )
        while len(first_run):
            lengths = run_ends[last_run] - cursors
            added = concat_ranges(cursors, lengths)
            range_ids = owners(lengths_to_offsets(lengths))
            bins = (2 * range_ids + (match_idx[added] >= 0))[
                previous[added] < source_starts[first_run][range_ids]
            ]
            counts += np.bincount(bins, minlength=counts.size).reshape(counts.shape)
            first_pos, last_pos = np.minimum(
                first_pos, run_first_pos[last_run]
            ), np.maximum(last_pos, run_last_pos[last_run])
            n_unshared, n_shared = counts.T
            similarity = _jaccard_similarity(n_shared, sizes[first_run], n_unshared)
            if (is_match := similarity >= threshold).any():
                span = (
                    first_pos[is_match],
                    last_pos[is_match] + self._likeness.shingle_words,
                )
                yield Matches(
                    *span,
                    sources.owners[source_starts[first_run[is_match]]],
                    similarity[is_match],
                )
            max_shared = np.minimum(n_shared + n_remaining[last_run], sizes[first_run])
            can_extend = (max_shared > n_shared) & (
                _jaccard_similarity(max_shared, sizes[first_run], n_unshared)
                >= threshold
            )
            first_run, counts, first_pos, last_pos = (
                values[can_extend]
                for values in (first_run, counts, first_pos, last_pos)
            )
            cursors = run_ends[last_run[can_extend]]
            last_run = last_run[can_extend] + 1


def _jaccard_similarity(
    n_shared: np.ndarray, size: np.ndarray, n_unshared: np.ndarray | int
) -> np.ndarray:
    """Score a passage of ``size`` tokens against a range with ``n_unshared`` tokens not in it."""
    return n_shared / (size + np.maximum(n_unshared, size - n_shared))


def _first_indices(values: np.ndarray, lookup: np.ndarray | pa.Array) -> np.ndarray:
    """Return the index of each value's first occurrence in ``lookup``, or -1 if absent."""
    return pc.index_in(values, pa.array(lookup)).fill_null(-1).to_numpy()
