"""Contiguous, zero-based matrix indices for users and items, assigned in ascending id order."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

from rankweave.model import ITEMS, RATING_COLUMNS, USERS, select_side
from rankweave.operators.joins import HotKeys, fits_broadcast, fits_sorted, join_sorted
from rankweave.operators.numbering import NumberedRows, number_rows
from rankweave.operators.ratings import count_ratings

# 8 bytes for the id, plus 4 each for its index and rating count.
BYTES_PER_ID = 16


def assign_id_indices(ids: DataFrame) -> NumberedRows:
    """Add ``idx`` to distinct ``(side, id)`` rows. The totals are ``[n_users, n_items]``."""
    return number_rows(
        ids, ["id"], "idx", group=expr(f"side = '{ITEMS}'"), num_groups=2
    )


@dataclass(frozen=True)
class IdIndex:
    """Mapping from ids to rating matrix indices, stored as ``ids(side, id, n_ratings, idx)``."""

    ids: DataFrame
    n_users: int
    n_items: int

    @classmethod
    def of(cls, ratings: DataFrame) -> IdIndex:
        """Build the index and per-id rating counts from valid ratings in one scan."""
        ids, (n_users, n_items) = assign_id_indices(count_ratings(ratings))
        return cls(ids, n_users, n_items)

    @property
    def n_ratings(self) -> int:
        """The number of ratings in the matrix."""
        return self._load["total"] or 0

    @property
    def busiest(self) -> tuple[int, int]:
        """The maximum number of ratings per user and per item."""
        return self._load[USERS] or 0, self._load[ITEMS] or 0

    @cached_property
    def _load(self) -> Row:
        max_exprs = (
            f"max(if(side = '{side}', n_ratings, 0)) AS {side}"
            for side in (USERS, ITEMS)
        )
        return self.ids.selectExpr("sum(n_ratings) DIV 2 AS total", *max_exprs).first()

    def encode(self, ratings: DataFrame) -> DataFrame:
        """Return ``(i, j, rating, n_i, n_j)``: ratings with user and item indices and counts."""
        users = select_side(self.ids, USERS, "idx AS i", "n_ratings AS n_i")
        items = select_side(self.ids, ITEMS, "idx AS j", "n_ratings AS n_j")
        hot, df = HotKeys(ratings, "user_id", "item_id"), ratings.select(
            *RATING_COLUMNS
        )
        for ids, key, n_ids in (users, "user_id", self.n_users), (
            items,
            "item_id",
            self.n_items,
        ):
            can_broadcast = fits_broadcast(n_ids, 3)
            is_integral = all(
                isinstance(x.schema[key].dataType, IntegralType) for x in (df, ids)
            )
            if is_integral and not can_broadcast and fits_sorted(n_ids, BYTES_PER_ID):
                df = join_sorted(df, ids, key)
            else:
                df = hot.join(df, ids, key, small=can_broadcast)
        return df.select("i", "j", "rating", "n_i", "n_j")
