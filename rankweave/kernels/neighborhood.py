"""Item-item similarities and weighted votes per tile (one target block by one neighbor block).

An item is identified by its ``block`` and its ``slot`` within that block. A *payload* (the
``parcel`` column) packs the targets and neighbors of many users in a tile into a single row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rankweave.kernels.arrays import Batches, gather_tables, iter_rows

BLOCK_PAIR_PAYLOAD_SCHEMA = (
    "target_block bigint, neighbor_block bigint, kind bigint, parcel binary"
)
VOTES_SCHEMA = "user_id bigint, block bigint, slot int, n_neighbors bigint, pull double, weight double"
# Row kinds within a tile, in read order.
TARGET_LEVELS, NEIGHBOR_LEVELS, KNOWN, WANTED = range(4)
MAX_SLOTS = 2**16
FIELD_TYPES = "<i8", "<u4", "<u2", "<f8", "<u4", "<u2", "<f8"

ENTRIES_PER_FLUSH = 2**20
PAIRS_PER_STEP = 2**17
CELLS_PER_STRIP = 2**22


class BlockPairPayload(NamedTuple):
    """Per-user entry counts with flattened slots and ratings, for both targets and neighbors.

    ``user_ids`` is only required for ``WANTED`` targets (those to predict), and ``target_ratings``
    only for ``KNOWN`` targets.
    """

    user_ids: np.ndarray
    n_targets: np.ndarray
    targets: np.ndarray
    target_ratings: np.ndarray
    n_neighbors: np.ndarray
    neighbors: np.ndarray
    neighbor_ratings: np.ndarray

    @classmethod
    def from_bytes(cls, data: bytes) -> BlockPairPayload:
        """Deserialize the output of :meth:`to_bytes` without copying."""
        lengths = np.frombuffer(data, "<i8", len(FIELD_TYPES))
        fields, offset = [], lengths.nbytes
        for field_type, length in zip(FIELD_TYPES, lengths):
            fields.append(np.frombuffer(data, field_type, length, offset))
            offset += fields[-1].nbytes
        return cls(*fields)

    def to_bytes(self) -> bytes:
        """Serialize as a header of field lengths followed by the field data."""
        fields = (
            np.asarray(field, field_type)
            for field, field_type in zip(self, FIELD_TYPES)
        )
        return b"".join([np.array([*map(len, self)], "<i8"), *fields])


def pack_parcels(
    batches: Batches, target_blocks: range, neighbor_blocks: range
) -> Batches:
    """Pack ``(user_id, kind, block, slot, rating)`` rows, sorted by user, into payloads.

    A tile's payload only includes users with entries in both of its blocks.
    """
    for entries in _iter_user_aligned_tables(batches):
        user_ids, entry_lists = _group_by_block(entries)
        for (neighbor_block, neighbor_kind), neighbors in entry_lists.items():
            if neighbor_kind != KNOWN or neighbor_block not in neighbor_blocks:
                continue
            rows = []
            for (block, kind), targets in entry_lists.items():
                if block in target_blocks and (
                    payload := _build_payload(targets, neighbors, user_ids, kind)
                ):
                    rows.append((block, neighbor_block, kind, payload.to_bytes()))
            if rows:
                names = ["target_block", "neighbor_block", "kind", "parcel"]
                yield pa.record_batch([*map(pa.array, zip(*rows))], names)


def vote(batches: Batches, shrinkage: float) -> Batches:
    """Sum similarity-weighted votes per user, ``WANTED`` target and neighbor block.

    Targets with no neighbors in a block produce no row for it. Input must be sorted by tile and
    ``kind``: the baselines (``levels``) of both blocks, then the ``KNOWN`` payloads used to compute
    similarities, then the ``WANTED`` payloads to score.
    """
    for (block, neighbor_block), rows in groupby(
        iter_rows(batches), itemgetter("target_block", "neighbor_block")
    ):
        baselines = [np.array(row["levels"]) for _, row in zip(range(KNOWN), rows)]
        if len(baselines) == KNOWN:
            tile = _PairStatsTile(block, block == neighbor_block, *baselines, shrinkage)
            payloads = (
                (row["kind"], BlockPairPayload.from_bytes(row["parcel"]))
                for row in rows
            )
            yield from (
                tile.streamed(payloads)
                if tile.n_strips == 1
                else tile.in_strips(payloads)
            )


class _UserEntryLists(NamedTuple):
    """The entries of one block, grouped by user in ascending order."""

    users: np.ndarray
    counts: np.ndarray
    slots: np.ndarray
    ratings: np.ndarray

    def only(self, user_mask: np.ndarray) -> _UserEntryLists:
        indices = np.flatnonzero(np.repeat(user_mask, self.counts))
        return _UserEntryLists(
            self.users[user_mask],
            self.counts[user_mask],
            self.slots[indices],
            self.ratings[indices],
        )


def _iter_user_aligned_tables(batches: Batches) -> Iterator[pa.Table]:
    pending = None
    for table in gather_tables(batches, ENTRIES_PER_FLUSH):
        if pending is not None:
            split_at = np.searchsorted(
                table["user_id"], pending["user_id"][-1].as_py(), "right"
            )
            pending = pa.concat_tables([pending, table[:split_at]])
            table = table[split_at:]
            if not len(table):
                continue
            yield pending
        pending = table
    if pending is not None:
        yield pending


def _group_by_block(
    entries: pa.Table,
) -> tuple[np.ndarray, dict[tuple[int, int], _UserEntryLists]]:
    """Return the distinct user ids and, per block and kind, entry lists that index into them."""
    user_ids, users = np.unique(entries["user_id"].to_numpy(), return_inverse=True)
    blocks, kinds, slots, ratings = (
        entries[name].to_numpy() for name in ("block", "kind", "slot", "rating")
    )
    keys = 2 * blocks + (kinds == WANTED)
    entry_lists = {}
    order = np.argsort(keys, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
        users_and_counts = np.unique(users[rows], return_counts=True)
        key = int(blocks[rows[0]]), int(kinds[rows[0]])
        entry_lists[key] = _UserEntryLists(
            *users_and_counts, slots[rows], ratings[rows]
        )
    return user_ids, entry_lists


def _build_payload(
    targets: _UserEntryLists,
    neighbors: _UserEntryLists,
    user_ids: np.ndarray,
    kind: int,
) -> BlockPairPayload | None:
    # Skip a user's only rating in a block: it just pairs with itself, and hot items have many.
    if targets is neighbors:
        user_mask = targets.counts > 1
    else:
        user_mask = np.isin(targets.users, neighbors.users, kind="table")
    if not user_mask.any():
        return None
    users, counts, slots, ratings = targets.only(user_mask)
    _, *neighbor_fields = neighbors.only(np.isin(neighbors.users, users, kind="table"))
    if kind == KNOWN:
        return BlockPairPayload((), counts, slots, ratings, *neighbor_fields)
    return BlockPairPayload(user_ids[users], counts, slots, (), *neighbor_fields)


class _TargetNeighborPairs:
    """The per-user cross join of a payload's targets and neighbors, ordered by target slot."""

    def __init__(self, payload: BlockPairPayload, tile: _PairStatsTile):
        self.parcel, self.tile = payload, tile
        self.order = np.argsort(payload.targets, kind="stable").astype(np.int32)
        users = np.repeat(
            np.arange(len(payload.n_targets), dtype=np.int32), payload.n_targets
        )
        self.slots, self.users = payload.targets[self.order], users[self.order]
        self.ends = payload.n_neighbors.cumsum(dtype=np.int64)

    def cells(self, strip: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the target, neighbor and cell indices of a strip's pairs in bounded batches."""
        first = strip * self.tile.strip_rows
        width = len(self.tile.neighbor_levels)
        last = min(first + self.tile.strip_rows, MAX_SLOTS) - 1
        low = self.slots.searchsorted(np.uint16(first))
        high = self.slots.searchsorted(np.uint16(last), "right")
        users = self.users[low:high]
        rows = (self.slots[low:high].astype(np.int64) - first) * width
        counts = self.parcel.n_neighbors[users].astype(np.int64)
        offsets = counts.cumsum() - counts
        shifts = self.ends[users] - counts - offsets
        batch_starts = np.flatnonzero(np.diff(offsets // PAIRS_PER_STEP, prepend=-1))
        for start, end in pairwise([*batch_starts, len(counts)]):
            repeats = counts[start:end]
            targets = np.repeat(np.arange(low + start, low + end), repeats)
            neighbors = np.repeat(
                shifts[start:end] + offsets[start], repeats
            ) + np.arange(len(targets))
            cells = np.repeat(rows[start:end], repeats) + self.parcel.neighbors.take(
                neighbors
            )
            yield targets, neighbors, cells

    def marked(
        self, strip: int, cell_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the target, neighbor residual and cell of the pairs selected by ``cell_mask``."""
        for targets, neighbors, cells in self.cells(strip):
            if len(selected := np.flatnonzero(cell_mask.take(cells))):
                neighbors = neighbors[selected]
                baselines = self.tile.neighbor_levels[self.parcel.neighbors[neighbors]]
                yield targets[selected], self.parcel.neighbor_ratings[
                    neighbors
                ] - baselines, cells[selected]


class _PairStatsTile:
    """Similarity statistics per target-neighbor pair, summed over the users who rated both.

    Only one *strip* (a contiguous range of targets) is held in memory at a time.
    """

    def __init__(
        self,
        block: int,
        is_diagonal: bool,
        target_baselines: np.ndarray,
        neighbor_baselines: np.ndarray,
        shrinkage: float,
    ):
        self.block = block
        self.is_diagonal = is_diagonal
        self.shrinkage = shrinkage
        self.target_levels = target_baselines
        self.neighbor_levels = neighbor_baselines
        self.strip_rows = min(
            len(target_baselines), max(1, CELLS_PER_STRIP // len(neighbor_baselines))
        )
        self.n_strips = -(-len(target_baselines) // self.strip_rows)
        n_cells = self.strip_rows * len(neighbor_baselines)
        self.sums = np.zeros((n_cells, 3))
        self.needed, self.seen = np.zeros((2, n_cells), bool)

    def streamed(self, payloads: Iterable[tuple[int, BlockPairPayload]]) -> Batches:
        """Compute votes for a single-strip tile (e.g. two hot items) without buffering payloads."""
        self.needed[:] = True
        for kind, payload in payloads:
            if kind == KNOWN:
                self._add(_TargetNeighborPairs(payload, self), 0)
            else:
                yield from self._votes(_TargetNeighborPairs(payload, self), 0)

    def in_strips(self, payloads: Iterable[tuple[int, BlockPairPayload]]) -> Batches:
        """Compute votes for a multi-strip tile, accumulating only the similarities they need."""
        pairs = {
            kind: _TargetNeighborPairs(
                BlockPairPayload(*map(np.concatenate, zip(*(x for _, x in group)))),
                self,
            )
            for kind, group in groupby(payloads, itemgetter(0))
        }
        for strip in range(self.n_strips if len(pairs) == 2 else 0):
            self.needed[:] = self.seen[:] = False
            for *_, cells in pairs[WANTED].cells(strip):
                self.needed[cells] = True
            self._add(pairs[KNOWN], strip)
            yield from self._votes(pairs[WANTED], strip)

    def _add(self, known_pairs: _TargetNeighborPairs, strip: int) -> None:
        if self.is_diagonal:
            width = len(self.neighbor_levels)
            first = strip * self.strip_rows
            self.needed[first :: width + 1][: width - first] = False
        for targets, neighbor_resid, cells in known_pairs.marked(strip, self.needed):
            ratings = known_pairs.parcel.target_ratings[known_pairs.order[targets]]
            target_resid = ratings - self.target_levels[known_pairs.slots[targets]]
            self.sums[cells[~self.seen[cells]]] = 0
            self.seen[cells] = True
            for column, term in enumerate(
                (target_resid * neighbor_resid, target_resid**2, neighbor_resid**2)
            ):
                np.add.at(self.sums.ravel(), 3 * cells + column, term)

    def _votes(self, query_pairs: _TargetNeighborPairs, strip: int) -> Batches:
        for targets, neighbor_resid, cells in query_pairs.marked(strip, self.seen):
            products, target_sum_sq, neighbor_sum_sq = self.sums.take(cells, axis=0).T
            norms = np.sqrt(
                (target_sum_sq + self.shrinkage) * (neighbor_sum_sq + self.shrinkage)
            )
            similarities = products / norms
            starts = np.flatnonzero(np.diff(targets, prepend=-1))
            yield pa.record_batch(
                {
                    "user_id": query_pairs.parcel.user_ids[
                        query_pairs.users[targets[starts]]
                    ],
                    "block": np.full(len(starts), self.block),
                    "slot": query_pairs.slots[targets[starts]].astype(np.int32),
                    "n_neighbors": np.diff(starts, append=len(targets)),
                    "pull": np.add.reduceat(similarities * neighbor_resid, starts),
                    "weight": np.add.reduceat(np.abs(similarities), starts),
                }
            )
