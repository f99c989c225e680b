"""Vector bin packing by the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011)."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np


@dataclass(frozen=True)
class PackingLimits:
    """Capacity limits for a single training sequence.

    Examples that exceed the limits are always split. Others are split only to fill a sequence that
    would have more than ``max_padding`` unused tokens, and never if ``max_padding`` is None.
    """

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096
    max_padding: int | None = 8

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("limits must be at least 1")


def pack_examples(
    offsets: np.ndarray, loss_mask: np.ndarray, limits: PackingLimits
) -> Iterator[tuple[int, int, int, int]]:
    """Pack concatenated examples, yielding ``(start, end, sequence, offset)`` for each segment.

    A segment's demand vector is ``(tokens, 1, loss tokens)``. Sequences are filled one at a time,
    greedily picking the segment that fits and whose demand has the largest dot product with the
    remaining capacity. Scarcer dimensions get higher weights, and ties go to the earlier segment.
    """
    loss_cumsum = np.concatenate([[0], np.cumsum(loss_mask)])
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)

    def get_demand(start: int, end: int) -> tuple[int, int, int]:
        return end - start, 1, loss_cumsum[end] - loss_cumsum[start]

    def find_split(start: int, end: int, remaining: np.ndarray) -> int:
        loss_end = (
            np.searchsorted(
                loss_cumsum, loss_cumsum[start] + int(remaining[2]), "right"
            )
            - 1
        )
        return int(min(end, start + remaining[0], loss_end))

    spans = []
    for start, end in pairwise(offsets.tolist()):
        while start < end:
            spans.append((start, start := find_split(start, end, capacity)))
    demands = np.array([get_demand(*span) for span in spans], float).T.copy()
    weights = demands.mean(axis=1) / capacity**3
    pending = np.ones(len(spans), bool)

    for sequence in count():
        remaining = capacity.copy()
        while remaining[0] and remaining[1]:
            if not pending.any():
                return
            eligible = (
                pending & (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            )
            if not eligible.any():
                if (
                    limits.max_padding is None
                    or remaining[0] <= limits.max_padding
                    or not remaining[2]
                ):
                    break
                eligible = pending
            best = np.argmax((weights * remaining) @ demands * eligible)
            start, end = spans[best]
            split = find_split(start, end, remaining)
            yield start, split, sequence, int(limits.tokens - remaining[0])
            remaining -= get_demand(start, split)
            spans[best], demands[:, best], pending[best] = (
                (split, end),
                get_demand(split, end),
                split < end,
            )
