"""Per-tile kernels for packing ratings, training and computing the loss.

A task reads rows sorted by ``kind`` and ``position``: user pieces, item pieces, segments and then
any routing entries (see :mod:`rankweave.kernels.routing`). It caches the vectors and streams the
segments, so a tile is never fully loaded into memory, even if duplicates of one rating fill it.
"""

import math
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np

from rankweave.kernels.arrays import (
    Batches,
    split_by_keys,
    gather_tables,
    single_row_batch,
    iter_rows,
)
from rankweave.kernels.pieces import VectorCache, split_into_pieces, vectors_per_piece
from rankweave.kernels.segments import (
    RATINGS_PER_SEGMENT,
    Segment,
    model_column_slices,
    squared_errors,
    train_segment,
)
from rankweave.kernels.sgd import UpdateRule
from rankweave.kernels.wavefront import ITEM, SIDES, USER, Wavefront

SEGMENT = len(SIDES)
# A side's routing entries have kind ``TICKET + side``.
TICKET = SEGMENT + 1
TICKET_RECORD = np.dtype([("offset", "<i4"), ("wait", "<i4")])

# Segments and routing entries share this schema. A segment's ``chunk`` is its user chunk.
STORED_SCHEMA = (
    "kind int, chunk int, position bigint, records binary, lane int, slot int"
)
SEGMENT_SCHEMA = f"{STORED_SCHEMA}, block bigint, size bigint"
LOSS_SCHEMA = "losses array<double>"
# Sentinel slot for pieces shared by all tiles in a lane when computing the loss.
EVERY_SLOT = -1

# Consecutive ratings span many tiles, so buffer this many to fill the segments.
RATINGS_PER_BATCH = 2**20


@dataclass(frozen=True)
class TrainingRun:
    """A training run starting at sub-epoch ``first``, with one update rule per model.

    Vectors are snapshotted before each sub-epoch in ``stops``, which must be ascending. When a
    vector passes a stop, a copy is emitted with ``due = -stop``. Routing ends at the last stop.
    """

    front: Wavefront
    ranks: Sequence[int]
    rules: Sequence[UpdateRule]
    first: int
    stops: Sequence[int]

    @property
    def turns(self) -> range:
        """The range of turns that the run covers for every chunk."""
        return range(
            self.first * self.front.num_bands, self.stops[-1] * self.front.num_bands
        )

    @property
    def waves(self) -> range:
        """The range of waves that the run covers."""
        return self.front.waves(self.first, self.stops[-1])

    def last_wave(self, stop: int) -> int:
        """Return the wave that completes the snapshot for ``stop``."""
        return self.front.waves(self.first, stop)[-1]

    def send_on(
        self, side: int, cache: VectorCache, turn: int, next_turns: np.ndarray
    ) -> Batches:
        """Route vectors from ``turn`` to ``next_turns``, emitting snapshots at any stops passed."""
        front, max_turn = self.front, next_turns.max()
        batch_size = vectors_per_piece(cache.records)

        def emit_pieces(indices: np.ndarray, due_waves: np.ndarray | int) -> Batches:
            due_waves = np.broadcast_to(due_waves, len(next_turns))
            for batch in np.split(indices, range(batch_size, len(indices), batch_size)):
                yield from split_into_pieces(
                    front, side, cache.records.take(batch), due_waves[batch]
                )

        for stop in self.stops:
            if turn < stop * front.num_bands <= max_turn:
                yield from emit_pieces(
                    np.flatnonzero(next_turns >= stop * front.num_bands), -stop
                )
        due_waves = next_turns + front.band(side, front.chunk_at(side, cache.positions))
        active = np.flatnonzero(next_turns < self.turns.stop)
        active = active[np.argsort(due_waves[active], kind="stable")]
        yield from emit_pieces(active, due_waves)


def make_stored_row(
    kind: int, chunk: int, position: int, records: bytes, lane: int, slot: int
) -> dict:
    """Build a row matching ``STORED_SCHEMA``."""
    kind, chunk, lane, slot = np.int32([kind, chunk, lane, slot])
    return dict(
        kind=kind, chunk=chunk, position=position, records=records, lane=lane, slot=slot
    )


def pack_ratings(batches: Batches, front: Wavefront, rank: int) -> Batches:
    """Pack ratings, sorted by block and visit order, into segments that each belong to one tile.

    A segment's ``position`` is its first rating's index among the task's ratings for that block.
    """
    for (block,), groups in groupby(split_by_keys(batches, "block"), itemgetter(0)):
        offset = 0
        for table in gather_tables((group for _, group in groups), RATINGS_PER_BATCH):
            columns = [table[name].to_numpy() for name in ("user", "item", "rating")]
            user_chunks, item_chunks = (
                front.chunk_at(side, columns[side]) for side in SIDES
            )
            for steps in _split_into_segments(
                user_chunks * len(front.starts[ITEM]) + item_chunks
            ):
                first, chunk = steps[0], user_chunks[steps[0]]
                segment = Segment.build(
                    *(column[steps] for column in columns), steps - first, rank
                )
                slot = front.slot(chunk, item_chunks[first])
                lane = front.lane(USER, chunk, slot)
                row = make_stored_row(
                    SEGMENT, chunk, offset + first, segment.to_bytes(), lane, slot
                )
                yield single_row_batch(**row, block=block, size=len(steps))
            offset += len(table)


def train_tile(batches: Batches, run: TrainingRun, wave: int) -> Batches:
    """Train a lane's tile and forward its vectors. Pieces not due in this wave pass through."""
    front = run.front
    width = sum(run.ranks)
    caches = {}
    turns = {}
    delays = {}
    for kind, rows in groupby(iter_rows(batches), itemgetter("kind")):
        if kind < SEGMENT:
            due_pieces = deque()
            for row in rows:
                if row["due"] == wave:
                    turns[kind] = wave - front.band(kind, row["chunk"])
                    due_pieces.append(row)
                else:
                    yield from split_into_pieces(
                        front, kind, VectorCache.open([row], width).records, row["due"]
                    )
            if due_pieces:
                caches[kind] = VectorCache.open(
                    (due_pieces.popleft() for _ in range(len(due_pieces))), width
                )
        elif kind == SEGMENT:
            for row in rows:
                if (turn := wave - front.band(USER, row["chunk"])) in run.turns:
                    _train_segment_row(
                        row,
                        caches[USER],
                        caches[ITEM],
                        run,
                        turn // front.waves_per_epoch,
                    )
        else:
            routes = np.frombuffer(
                b"".join(row["records"] for row in rows), TICKET_RECORD
            )
            delays[kind - TICKET] = routes["wait"].astype(np.int64)
    for side, cache in caches.items():
        if delays:
            next_turns = turns[side] + delays[side]
        else:
            next_turns = np.full(len(cache.records), front.next_turn(side, turns[side]))
        yield from run.send_on(side, cache, turns[side], next_turns)


def measure_tiles(batches: Batches, ranks: Sequence[int], n_states: int) -> Batches:
    """Sum both squared-error losses over a task's tiles, per model and ``state``."""
    totals = np.zeros((n_states * len(ranks), 2))
    resident = [[] for _ in SIDES]
    for (slot, _), tile in groupby(iter_rows(batches), itemgetter("slot", "lane")):
        states = resident if slot == EVERY_SLOT else [*map(list, resident)]
        totals += squared_errors(
            _iter_segments_with_weights(tile, sum(ranks), states),
            n_states * tuple(ranks),
        )
    yield single_row_batch(losses=totals.ravel())


def _train_segment_row(
    row: dict, users: VectorCache, items: VectorCache, run: TrainingRun, epoch: int
) -> None:
    segment = Segment.from_bytes(row["records"])
    user_indices = users.find(segment.users)
    item_indices = items.find(segment.items)
    records = users.records.take(user_indices), items.records.take(item_indices)
    weights, counts = (
        np.concatenate([x[name] for x in records]) for name in ("vec", "n_ratings")
    )
    models = zip(model_column_slices(run.ranks), run.rules, strict=True)
    train_segment(segment, weights, counts, models, epoch, row["position"])
    users.records["vec"][user_indices] = weights[: len(user_indices)]
    items.records["vec"][item_indices] = weights[len(user_indices) :]


def _iter_segments_with_weights(
    tile: Iterable[dict], width: int, states: list[list[VectorCache]]
) -> Iterator[tuple]:
    """Yield each segment of a tile with its user and item weights, concatenated across states.

    Mutates ``states`` by appending the tile's own vectors to the list for their side.
    """

    def gather_weights(side: int, positions: np.ndarray) -> np.ndarray:
        indices = states[side][0].find(positions)
        return np.hstack([cache.records.take(indices)["vec"] for cache in states[side]])

    for (kind, _), rows in groupby(tile, itemgetter("kind", "state")):
        if kind < SEGMENT:
            states[kind].append(VectorCache.open(rows, width))
            continue
        for segment in (Segment.from_bytes(row["records"]) for row in rows):
            yield segment, gather_weights(USER, segment.users), gather_weights(
                ITEM, segment.items
            )


def _split_into_segments(tile_ids: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the sorted indices of each tile's ratings, split evenly to fit in segments."""
    order = np.argsort(tile_ids, kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(tile_ids[order])) + 1):
        yield from np.array_split(
            indices, math.ceil(len(indices) / RATINGS_PER_SEGMENT)
        )
