"""Routing kernels that send each tile only the vectors it uses instead of whole chunks.

A *ticket* is a routing table entry. It lists the vectors that a tile uses from one page, with the
number of turns until each is next used. Pages are processed one at a time, so chunks can be
arbitrarily large.
"""

from collections import defaultdict
from itertools import groupby
from operator import itemgetter

import numpy as np

from rankweave.kernels.arrays import Batches, single_row_batch, iter_rows
from rankweave.kernels.pieces import VectorCache, to_planes
from rankweave.kernels.segments import Segment
from rankweave.kernels.tiles import (
    STORED_SCHEMA,
    TICKET,
    TICKET_RECORD,
    TrainingRun,
    make_stored_row,
)
from rankweave.kernels.wavefront import SIDES, Wavefront

USES_SCHEMA = f"{STORED_SCHEMA}, turn bigint"
FILLED_SCHEMA = f"{STORED_SCHEMA}, state int"


def list_uses(segments: Batches, front: Wavefront) -> Batches:
    """Yield a usage row per segment and page, with the offsets used and the turn in the epoch."""
    for row in iter_rows(segments):
        segment = Segment.from_bytes(row["records"])
        tile = (row["lane"], row["slot"])
        for side, positions in zip(SIDES, (segment.users, segment.items)):
            chunk = front.chunk_at(side, positions[0])
            turn = (row["slot"] - front.band(side, chunk)) % front.waves_per_epoch
            pages, starts = np.unique(positions // front.page_size, return_index=True)
            offsets_by_page = np.split(
                (positions % front.page_size).astype("<i4"), starts[1:]
            )
            for page_start, offsets in zip(pages * front.page_size, offsets_by_page):
                usage = make_stored_row(
                    TICKET + side, chunk, page_start, offsets.tobytes(), *tile
                )
                yield single_row_batch(**usage, turn=turn)


def issue_tickets(uses: Batches, front: Wavefront) -> Batches:
    """Build a page's routing table from two epochs of usage rows.

    Input must be sorted by kind, descending turn and chunk.
    """
    next_turn = np.zeros(front.page_size, np.int64)
    for (kind, turn, chunk), rows in groupby(
        iter_rows(uses), itemgetter("kind", "turn", "chunk")
    ):
        usage = next(rows)
        packed = b"".join([usage["records"], *(row["records"] for row in rows)])
        offsets = np.unique(np.frombuffer(packed, "<i4"))
        if turn < front.waves_per_epoch:
            records = np.rec.fromarrays(
                [offsets, next_turn[offsets] - turn], TICKET_RECORD
            ).tobytes()
            entry = make_stored_row(
                kind, chunk, usage["position"], records, usage["lane"], usage["slot"]
            )
            yield single_row_batch(**entry)
        next_turn[offsets] = turn


def dispatch(batches: Batches, run: TrainingRun) -> Batches:
    """Route a page's vectors to their first tiles. Pieces must precede routing entries."""
    front = run.front
    first_turn = run.turns.start
    caches = {}
    delays = {}
    for kind, rows in groupby(iter_rows(batches), itemgetter("kind")):
        if kind < TICKET:
            caches[kind] = VectorCache.open(rows, sum(run.ranks))
            delays[kind] = np.full(len(caches[kind].records), front.waves_per_epoch)
            continue
        side = kind - TICKET
        for entry in rows:
            turn = entry["slot"] - front.band(side, entry["chunk"])
            indices = caches[side].find(_decode_positions(entry))
            delays[side][indices] = np.minimum(
                delays[side][indices], (turn - first_turn) % front.waves_per_epoch
            )
    for side, cache in caches.items():
        yield from run.send_on(side, cache, first_turn - 1, first_turn + delays[side])


def fill_tickets(batches: Batches, width: int) -> Batches:
    """Copy the vectors listed in a page's routing entries into a piece per entry and ``state``."""
    states = defaultdict(list)
    for (kind, _), rows in groupby(iter_rows(batches), itemgetter("kind", "state")):
        if kind < TICKET:
            states[kind].append(VectorCache.open(rows, width))
            continue
        side = kind - TICKET
        for entry in rows:
            indices = states[side][0].find(_decode_positions(entry))
            tile = (entry["lane"], entry["slot"])
            for state, cache in enumerate(states[side]):
                packed = to_planes(cache.records.take(indices))
                piece = make_stored_row(
                    side, entry["chunk"], entry["position"], packed, *tile
                )
                yield single_row_batch(**piece, state=np.int32(state))


def _decode_positions(entry: dict) -> np.ndarray:
    return (
        np.int64(entry["position"])
        + np.frombuffer(entry["records"], TICKET_RECORD)["offset"]
    )
