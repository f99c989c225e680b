"""Packed representation of the factor matrices W and H used by gradient descent."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from rankweave.errors import DivergedError
from rankweave.kernels import pieces as kernel
from rankweave.kernels.segments import model_column_slices
from rankweave.kernels.wavefront import ITEM, USER
from rankweave.model import FactorModel
from rankweave.storage import materialize
from rankweave.training.grid import TileGrid


class Loss(NamedTuple):
    """Sums of squared errors. ``loss`` replaces each rating with its pair's rating sum."""

    loss: float
    row_loss: float


@dataclass(frozen=True)
class Factors:
    """Factor matrices W and H, packed as :mod:`~rankweave.kernels.pieces`.

    The pieces may concatenate models of several ``ranks``, which are then trained together. Methods
    that read weights use only the model at index ``chosen``. After training in strips, ``in_lanes``
    holds the same user pieces keyed by band, still co-partitioned with their ratings for reuse.
    """

    pieces: DataFrame
    grid: TileGrid
    ranks: tuple[int, ...]
    chosen: int = 0
    in_lanes: Mapping[int, DataFrame] | None = None

    @classmethod
    def pack(cls, vectors: DataFrame, grid: TileGrid, *ranks: int) -> Factors:
        """Pack and checkpoint one ``(side, id, idx, n_ratings, vec)`` row per user and item."""
        df = grid.with_positions(vectors).select(
            "kind", "position", "id", "n_ratings", "vec"
        )
        pack = partial(kernel.pack_vectors, front=grid.front, width=sum(ranks))
        sorted_df = grid.by_page(df).sortWithinPartitions("kind", "position")
        return cls(
            materialize(sorted_df.mapInArrow(pack, kernel.PIECE_SCHEMA)), grid, ranks
        )

    @property
    def rank(self) -> int:
        """The number of latent factors in the selected model."""
        return self.ranks[self.chosen]

    def separately(self) -> list[Factors]:
        """Return one :class:`Factors` view per packed model."""
        return [replace(self, chosen=i) for i in range(len(self.ranks))]

    def vectors(self) -> DataFrame:
        """Return one ``(side, id, idx, vec)`` row per user and item."""
        return self.unpack().drop("n_ratings")

    def unpack(self) -> DataFrame:
        """Unpack the selected model into the row format accepted by :meth:`pack`."""
        unpack = partial(
            kernel.unpack_vectors, width=sum(self.ranks), columns=self._columns
        )

        def read_side(kind: int) -> DataFrame:
            df = self.pieces.filter(f"kind = {kind}").mapInArrow(
                unpack, kernel.VECTOR_SCHEMA
            )
            return self.grid.with_indices(df.selectExpr(f"{kind} AS kind", "*"))

        # The side is constant in each union branch, so filtering on one side prunes the other.
        return (
            read_side(USER)
            .union(read_side(ITEM))
            .select("side", "id", "idx", "n_ratings", "vec")
        )

    def model(self) -> FactorModel:
        """Return a :class:`FactorModel` keyed by the original user and item ids."""
        return FactorModel.from_vectors(self.vectors(), self.rank)

    def require_finite(self, loss: Loss | None = None) -> Factors:
        """Return the factors, or raise :class:`DivergedError` if any is NaN or infinite.

        The scan is skipped if ``loss`` is given and finite, since every vector has at least one
        rating and therefore contributes to the loss.
        """
        if loss is None or not math.isfinite(loss.row_loss):
            finite_flags = f"slice(finite, {self._columns.start + 1}, {self.rank})"
            if self.pieces.filter(f"array_contains({finite_flags}, false)").count():
                raise DivergedError(
                    "training diverged; a larger beta lowers the learning rate"
                )
        return self

    @property
    def _columns(self) -> slice:
        return list(model_column_slices(self.ranks))[self.chosen]
