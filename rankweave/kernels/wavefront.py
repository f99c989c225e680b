"""Wavefront scheduling: assign each tile of the rating matrix to a wave and a task.

The users and items of each block are partitioned into contiguous *bands*, which divide the block
into *tiles*. The two sides may have different band counts. A *chunk* holds the vectors of one band
of one block.

A block is traversed in row-major order, and a visit depends only on the previous visits of its
user and its item. Tile (p, q) therefore depends only on tiles (p, q - 1) and (p - 1, q), and can
run in *wave* ``sub_epoch * num_bands + p + q``. Strata are pipelined: the next one starts while
the previous one finishes.

A chunk's local time step, or *turn*, is the wave minus its band index. The side with fewer bands
is active in every turn, so each of its chunks gets a dedicated task, or *lane*, to which the other
side's chunks are routed. Lanes can instead be assigned to the other side, leaving some idle in
each wave.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

USER, ITEM = SIDES = range(2)


@dataclass(frozen=True)
class Wavefront:
    """A schedule over chunks numbered by block and then band. Methods accept scalars or arrays.

    Attributes:
        starts: The start position of each chunk, for users and for items.
        page_size: Positions per *page*, a unit of vector storage that fits in a task's memory
            regardless of chunk size.
        resident: The side whose chunks are pinned to lanes. Defaults to the side with fewer bands.
    """

    num_blocks: int
    starts: Sequence[Sequence[int]]
    page_size: int
    resident: int | None = None

    @property
    def lane_side(self) -> int:
        """The side that has one lane per chunk."""
        return min(SIDES, key=self.bands) if self.resident is None else self.resident

    @property
    def num_bands(self) -> int:
        """The larger of the two band counts, which is also the number of waves per stratum."""
        return max(map(self.bands, SIDES))

    @property
    def waves_per_epoch(self) -> int:
        """The period of the schedule in waves. A wave's index within the period is its slot."""
        return self.num_blocks * self.num_bands

    @property
    def num_lanes(self) -> int:
        """The number of tasks per wave."""
        return len(self.starts[self.lane_side])

    def bands(self, side: int) -> int:
        """Return the number of bands per block for a side."""
        return len(self.starts[side]) // self.num_blocks

    def band(self, side: int, chunk):
        """Return a chunk's band index in its block, which is also how many waves its turns lag."""
        return chunk % self.bands(side)

    def chunk_at(self, side: int, position):
        """Return the chunk that contains a position."""
        return np.searchsorted(self.starts[side], position, "right") - 1

    def slot(self, user_chunk, item_chunk):
        """Return the slot in which a tile runs."""
        user_block, p = divmod(user_chunk, self.bands(USER))
        item_block, q = divmod(item_chunk, self.bands(ITEM))
        return (
            (item_block - user_block) * self.num_bands + p + q
        ) % self.waves_per_epoch

    def lane(self, side: int, chunk, wave):
        """Return the lane of a chunk's tile in a wave, or an arbitrary lane if it has no tile."""
        if side == self.lane_side:
            return chunk
        sub_epoch, other_band = divmod(wave - self.band(side, chunk), self.num_bands)
        other_block = chunk // self.bands(side) + (
            sub_epoch if side == USER else -sub_epoch
        )
        return (other_block * self.bands(1 - side) + other_band) % self.num_lanes

    def next_turn(self, side: int, turn: int) -> int:
        """Return the next turn in which a chunk has a tile."""
        sub_epoch, other_band = divmod(turn + 1, self.num_bands)
        return (
            turn + 1
            if other_band < self.bands(1 - side)
            else (sub_epoch + 1) * self.num_bands
        )

    def slots_of(self, side: int, chunk: int) -> np.ndarray:
        """Return the slots of all tiles that use a chunk."""
        other_chunks = np.arange(len(self.starts[1 - side]))
        return (
            self.slot(chunk, other_chunks)
            if side == USER
            else self.slot(other_chunks, chunk)
        )

    def waves(self, start: int, stop: int) -> range:
        """Return the waves that run the tiles of sub-epochs ``[start, stop)``."""
        n_diagonals = sum(map(self.bands, SIDES)) - 1
        return range(start * self.num_bands, (stop - 1) * self.num_bands + n_diagonals)
