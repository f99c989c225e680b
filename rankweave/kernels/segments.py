"""Segments: consecutive ratings of one tile, stored with the metadata needed to train on them.

Vector positions and the visit schedule are computed once, when a segment is built, and reused
across all epochs and models.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise, starmap
from typing import NamedTuple

import numpy as np

from rankweave.kernels.schedule import schedule_visits
from rankweave.kernels.sgd import UpdateRule, Visits, apply_updates

# Row and column indices must fit in 16 bits.
RATINGS_PER_SEGMENT = 2**16
FIELD_TYPES = "<i8", "<i8", "<f8", "<u4", "<u4", "<u2", "<u2"


class Segment(NamedTuple):
    """Ratings stored in schedule order.

    Attributes:
        users, items: Sorted positions of the vectors that the segment uses.
        steps: Each visit's offset from the segment's first visit, in the block's visit order.
        bounds: Stage boundaries of the schedule.
        rows, columns: Each rating's index into ``users`` and into ``items``.
    """

    users: np.ndarray
    items: np.ndarray
    ratings: np.ndarray
    steps: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def build(
        cls,
        users: np.ndarray,
        items: np.ndarray,
        ratings: np.ndarray,
        steps: np.ndarray,
        rank: int,
    ) -> Segment:
        """Build a segment from each visit's positions, rating and step, given in visit order."""
        users, rows = np.unique(users, return_inverse=True)
        items, columns = np.unique(items, return_inverse=True)
        order, bounds = schedule_visits(rows, columns, rank)
        return cls(
            users,
            items,
            ratings[order],
            steps[order],
            bounds,
            rows[order],
            columns[order],
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Segment:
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
            field.astype(field_type) for field, field_type in zip(self, FIELD_TYPES)
        )
        return b"".join([np.array([*map(len, self)], "<i8"), *fields])


def model_column_slices(ranks: Sequence[int]) -> Iterator[slice]:
    """Return each model's column slice within a concatenated weight vector."""
    return starmap(slice, pairwise(accumulate(ranks, initial=0)))


def train_segment(
    segment: Segment,
    weights: np.ndarray,
    n_ratings: np.ndarray,
    models: Iterable[tuple[slice, UpdateRule]],
    epoch: int,
    first_step: int,
) -> None:
    """Run SGD on a segment, updating ``weights`` (user rows, then item rows) in place."""
    users = segment.rows.astype(int)
    items = segment.columns.astype(int) + len(segment.users)
    steps = first_step + segment.steps.astype(np.int64)
    inv_counts = 1 / n_ratings
    for columns, rule in models:
        if epoch < rule.epochs:
            gains = np.broadcast_to(2 * rule.rate(epoch, steps), len(steps))
            decays = (
                1 - gains * rule.reg_lambda * inv_counts[rows]
                for rows in (users, items)
            )
            visits = Visits(users, items, segment.ratings, gains, *decays)
            model_weights = np.ascontiguousarray(weights[:, columns])
            with np.errstate(over="ignore", invalid="ignore"):
                apply_updates(model_weights, visits, segment.bounds, rule.nonnegative)
            weights[:, columns] = model_weights


def squared_errors(
    segments: Iterable[tuple[Segment, np.ndarray, np.ndarray]], ranks: Sequence[int]
) -> np.ndarray:
    """Return two sums of squared errors per model for a tile.

    The first replaces each rating with the sum of its (user, item) cell; the second uses the
    individual ratings. Segments must be in order, each with its user and item weights.
    """
    loss, row_loss = np.zeros((2, len(ranks)))
    # A cell's ratings are consecutive, but a segment's last cell may continue in the next segment.
    pending_cell = None
    pending_count = 0
    pending_sum = 0.0
    pending_loss = 0.0
    with np.errstate(over="ignore", invalid="ignore"):
        for segment, w, h in segments:
            order = np.argsort(segment.steps)
            rows, columns = segment.rows[order].astype(int), segment.columns[
                order
            ].astype(int)
            ratings, predictions = segment.ratings[order], np.empty(
                (len(ranks), len(order))
            )
            for predicted, factors in zip(predictions, model_column_slices(ranks)):
                np.einsum(
                    "ij,ij->i", w[rows, factors], h[columns, factors], out=predicted
                )
            row_loss += ((ratings - predictions) ** 2).sum(axis=1)

            starts = np.flatnonzero(
                np.diff(rows, prepend=-1) | np.diff(columns, prepend=-1)
            )
            counts, sums = np.diff(starts, append=len(order)), np.add.reduceat(
                ratings, starts
            )
            first, last = (
                (segment.users[rows[n]], segment.items[columns[n]]) for n in (0, -1)
            )
            if first == pending_cell:
                counts[0] += pending_count
                sums[0] += pending_sum
            else:
                loss += pending_loss
            cell_losses = counts * (sums - predictions[:, starts]) ** 2
            loss += cell_losses[:, :-1].sum(axis=1)
            pending_cell, pending_loss = last, cell_losses[:, -1]
            pending_count, pending_sum = counts[-1], sums[-1]
        return np.column_stack([loss + pending_loss, row_loss])
