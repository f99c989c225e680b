"""The factor model V ≈ W·H: one vector per user (a row of W) and per item (a column of H)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rankweave.functions.vectors import is_valid_vector

USERS = "W"
ITEMS = "H"
SIDES = (USERS, ITEMS)
ID_COLUMNS = {USERS: "user_id", ITEMS: "item_id"}
OTHER_SIDE = {USERS: ITEMS, ITEMS: USERS}
RATING_COLUMNS = ["user_id", "item_id", "rating"]


def union_sides(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union tables keyed by ``user_id`` and ``item_id`` into one keyed by ``(side, id)``."""

    def tag_side(df: DataFrame, side: str) -> DataFrame:
        value_columns = [name for name in df.columns if name != ID_COLUMNS[side]]
        return df.selectExpr(
            f"'{side}' AS side", f"{ID_COLUMNS[side]} AS id", *value_columns
        )

    return tag_side(users, USERS).unionByName(tag_side(items, ITEMS))


def select_side(df: DataFrame, side: str, *columns: str) -> DataFrame:
    """Filter a ``(side, id)`` table to one side and restore its ``user_id`` or ``item_id`` key."""
    return df.filter(f"side = '{side}'").selectExpr(
        f"id AS {ID_COLUMNS[side]}", *columns
    )


def explode_sides(pairs: DataFrame, *columns: str) -> DataFrame:
    """Explode each pair into a user row and an item row, to aggregate both sides in one scan."""
    stack_expr = f"stack(2, '{USERS}', user_id, '{ITEMS}', item_id) AS (side, id)"
    return pairs.selectExpr(stack_expr, *columns)


@dataclass(frozen=True)
class FactorModel:
    """Tables ``users(user_id, vec)`` and ``items(item_id, vec)`` with ``rank`` values per id.

    The predicted rating of a pair is the dot product of its two vectors.
    """

    users: DataFrame
    items: DataFrame
    rank: int

    @classmethod
    def from_vectors(cls, vectors: DataFrame, rank: int) -> FactorModel:
        """Build a model by splitting a ``(side, id, vec)`` table by side."""
        return cls(
            select_side(vectors, USERS, "vec"), select_side(vectors, ITEMS, "vec"), rank
        )

    def vectors(self) -> DataFrame:
        """Return the user and item vectors as one ``(side, id, vec)`` table."""
        return union_sides(self.users, self.items)

    def weights(self) -> DataFrame:
        """Return one ``(side, id, factor, weight)`` row per vector element."""
        return self.vectors().selectExpr(
            "side", "id", "posexplode(vec) AS (factor, weight)"
        )

    def without_damaged(self) -> FactorModel:
        """Drop invalid vectors, keeping only those with exactly ``rank`` finite values."""
        is_valid = is_valid_vector("vec", self.rank)
        return FactorModel(
            self.users.filter(is_valid), self.items.filter(is_valid), self.rank
        )

    def updated_with(self, updates: FactorModel) -> FactorModel:
        """Return a new model with the vectors from ``updates`` upserted by id."""

        def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
            return target.join(source, key, "left_anti").unionByName(source)

        users = upsert(self.users, updates.users, "user_id")
        return FactorModel(
            users, upsert(self.items, updates.items, "item_id"), self.rank
        )
