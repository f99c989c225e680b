"""Vectorized deep-shallow suffix sorting (Manzini and Ferragina, Algorithmica 2004).

Multikey quicksort orders the suffixes by their first few bytes, which resolves most of them. The
remaining ties tend to have long common prefixes, so they are sorted with blind tries, where an
insert needs only a few bit tests and a full comparison with one leaf. Each step is vectorized
across all groups and tries.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rankweave.llm.kernels.runs import lengths_to_offsets
from rankweave.llm.kernels.text import LEADING_BYTE_MASKS, eight_byte_words

SHALLOW_BYTES = 16
COMPARED_BYTES = 96
NO_DIFFERENCE = 2**62

POWERS_OF_TWO = np.array([2**n for n in range(64)], np.uint64)


class Suffixes(NamedTuple):
    """Suffixes of a single text, each truncated to a given length.

    At each position, ``words`` holds the next eight bytes and ``spans`` holds the next
    :data:`COMPARED_BYTES` bytes.
    """

    words: np.ndarray
    spans: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def word(self, suffix_ids: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        """Return the eight bytes at ``depth`` in each suffix as an order-preserving integer."""
        mask = LEADING_BYTE_MASKS.take(self.lengths[suffix_ids] - depth, mode="clip")
        return self.words.take(self.starts[suffix_ids] + depth, mode="clip") & mask

    def bit(self, suffix_ids: np.ndarray, bit_pos: np.ndarray) -> np.ndarray:
        """Return the bit at ``bit_pos``, where 0 is the most significant bit of the first byte."""
        words = self.words.view(np.int64)[self.starts[suffix_ids] + (bit_pos >> 3)]
        return words >> (63 - (bit_pos & 7)) & 1

    def first_difference(
        self, left: np.ndarray, right: np.ndarray, depth: int
    ) -> np.ndarray:
        """Find the first differing bit of each equal-length suffix pair, from byte ``depth`` on."""
        diff_bits = np.full(len(left), NO_DIFFERENCE)
        tied = np.arange(len(left))
        while len(tied):
            a, b = (
                self.spans[self.starts[side] + depth].view("<u8")
                for side in (left, right)
            )
            diffs = (a ^ b).reshape(len(tied), -1)
            word_idx = (diffs != 0).argmax(axis=1)
            diff = diffs[np.arange(len(tied)), word_idx].byteswap()
            lengths = self.lengths[left]
            bits = (
                8 * depth
                + 64 * (word_idx + 1)
                - POWERS_OF_TWO.searchsorted(diff, "right")
            )
            mismatched = np.flatnonzero((diff != 0) & (bits < 8 * lengths))
            diff_bits[tied[mismatched]] = bits[mismatched]
            depth += COMPARED_BYTES
            unresolved = np.flatnonzero((diff == 0) & (lengths > depth))
            tied, left, right = tied[unresolved], left[unresolved], right[unresolved]
        return diff_bits


def suffix_ranks(
    data: bytes, starts: np.ndarray, lengths: np.ndarray, buckets: np.ndarray
) -> np.ndarray:
    """Rank suffixes by bucket and then by their first ``lengths`` bytes.

    Equal suffixes get equal ranks. All suffixes in a bucket must have the same length.
    """
    padded = data + bytes(SHALLOW_BYTES + COMPARED_BYTES)
    spans = np.ndarray(
        len(data) + SHALLOW_BYTES + 1, f"V{COMPARED_BYTES}", padded, strides=(1,)
    )
    suffixes = Suffixes(eight_byte_words(data), spans, starts, lengths)
    ranks = _multikey_quicksort(suffixes, buckets)
    is_duplicated = np.bincount(ranks) > 1
    tied = np.random.default_rng(0).permutation(np.flatnonzero(is_duplicated[ranks]))
    if len(tied):
        trie_ids = (np.cumsum(is_duplicated) - 1)[ranks[tied]]
        ranks[tied] += _blind_sort(
            suffixes._replace(starts=starts[tied], lengths=lengths[tied]), trie_ids
        )
    return ranks


def _multikey_quicksort(suffixes: Suffixes, buckets: np.ndarray) -> np.ndarray:
    """Count the suffixes that sort before each one by bucket and :data:`SHALLOW_BYTES` prefix.

    Each pass does a three-way partition of every active group around a random pivot. Only the
    partition equal to the pivot advances to the next eight bytes.
    """
    ranks = np.zeros(len(buckets), np.int64)
    _, group_ids, sizes = np.unique(buckets, return_inverse=True, return_counts=True)
    offsets = lengths_to_offsets(sizes)[:-1]
    depths = np.zeros(len(sizes), np.int64)
    suffix_ids = np.random.default_rng(0).permutation(len(buckets))
    group_ids = group_ids[suffix_ids]
    keys = suffixes.word(suffix_ids, 0)
    while len(suffix_ids):
        pivots = np.empty(len(offsets), np.uint64)
        pivots[group_ids] = keys
        pivots = pivots[group_ids]
        partition_ids = 3 * group_ids + (keys >= pivots) + (keys > pivots)
        sizes = np.bincount(partition_ids, minlength=3 * len(offsets)).reshape(-1, 3)
        offsets = (offsets[:, None] + sizes.cumsum(axis=1) - sizes).ravel()
        depths = (depths[:, None] + [0, 8, 0]).ravel()
        ranks[suffix_ids] = offsets[partition_ids]

        is_active = (sizes.ravel() > 1) & (depths < SHALLOW_BYTES)
        active = np.flatnonzero(is_active[partition_ids])
        tied = active[(keys == pivots)[active]]
        keys[tied] = suffixes.word(suffix_ids[tied], depths[partition_ids[tied]])
        suffix_ids = suffix_ids[active]
        keys = keys[active]
        group_ids = (np.cumsum(is_active) - 1)[partition_ids[active]]
        offsets = offsets[is_active]
        depths = depths[is_active]
    return ranks


def _blind_sort(suffixes: Suffixes, trie_ids: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each suffix within its trie."""
    forest = _BlindTries(suffixes, trie_ids)
    suffix_to_leaf = forest.insert_all()
    leaves = forest.leaves_in_order()
    ranks = np.empty(len(trie_ids), np.int64)
    leaf_offsets = lengths_to_offsets(np.bincount(trie_ids[leaves]))
    ranks[leaves] = np.arange(len(leaves)) - leaf_offsets[trie_ids[leaves]]
    return ranks[suffix_to_leaf]


class _BlindTries:
    """Binary tries whose internal nodes store only the position of the bit they branch on.

    ``links`` has one root slot per trie, followed by two child slots per internal node. A link is
    an internal node ID, or ``~suffix`` for a leaf. Inserting suffix ``n`` creates node ``n``.
    """

    def __init__(self, suffixes: Suffixes, trie_ids: np.ndarray):
        self.suffixes = suffixes
        self.tries = trie_ids
        self.n_roots = trie_ids.max() + 1
        self.branch_bits = np.zeros(len(trie_ids), np.int64)
        self.links = np.zeros(self.n_roots + 2 * len(trie_ids), np.int64)
        self.links[trie_ids] = ~np.arange(len(trie_ids))

    def insert_all(self) -> np.ndarray:
        """Insert all suffixes and return the leaf for each. Duplicates share a leaf."""
        suffix_to_leaf = np.arange(len(self.tries))
        pending = np.flatnonzero(self.links[self.tries] != ~suffix_to_leaf)
        slots = self.tries[pending]
        while len(pending):
            leaves = ~self.links[
                self._descend(pending, slots, np.full(len(slots), NO_DIFFERENCE))
            ]
            bits = self.suffixes.first_difference(pending, leaves, SHALLOW_BYTES)
            is_new = bits != NO_DIFFERENCE
            suffix_to_leaf[pending[~is_new]] = leaves[~is_new]
            pending, bits = pending[is_new], bits[is_new]
            slots = self._descend(pending, slots[is_new], bits)

            # Only one write per slot succeeds. Conflicting suffixes retry from it in the next pass.
            old_links = self.links[slots]
            self.links[slots] = pending
            inserted = self.links[slots] == pending
            nodes = pending[inserted]
            sides = self.suffixes.bit(pending[inserted], bits[inserted])
            self.branch_bits[nodes] = bits[inserted]
            self.links[self._child(nodes, sides)] = ~nodes
            self.links[self._child(nodes, 1 - sides)] = old_links[inserted]
            pending = pending[~inserted]
            slots = slots[~inserted]
        return suffix_to_leaf

    def leaves_in_order(self) -> np.ndarray:
        """Return all leaves, ordered by trie and then from left to right."""
        frontier = self.links[: self.n_roots]
        while len(internal := np.flatnonzero(frontier >= 0)):
            nodes = frontier[internal]
            positions = internal + np.arange(len(internal))
            frontier = np.repeat(frontier, 1 + (frontier >= 0))
            for side in (0, 1):
                frontier[positions + side] = self.links[self._child(nodes, side)]
        return ~frontier

    def _descend(
        self, suffix_ids: np.ndarray, slots: np.ndarray, stop_bits: np.ndarray
    ) -> np.ndarray:
        """Follow each suffix's bits to a leaf or a node that branches at or after its stop bit."""
        slots, active = slots.copy(), np.arange(len(slots))
        while len(active):
            nodes = self.links[slots[active]]
            can_descend = (nodes >= 0) & (self.branch_bits[nodes] < stop_bits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            sides = self.suffixes.bit(suffix_ids[active], self.branch_bits[nodes])
            slots[active] = self._child(nodes, sides)
        return slots

    def _child(self, nodes: np.ndarray, sides: np.ndarray | int) -> np.ndarray:
        return self.n_roots + 2 * nodes + sides
