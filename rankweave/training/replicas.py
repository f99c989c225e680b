"""Gradient descent that mitigates skew by replicating hot users and items.

Updates to one vector are sequential, so on any cluster an exact epoch takes at least as long as
processing the ratings of the most frequent id. This module salts such hot ids into *replicas*. Each
replica gets a subset of the id's ratings and trains as a separate row or column, and the replicas
are averaged after every epoch. The result is deterministic and close to that of the sequential
loop; it is identical if no id needs replicas. Duplicate ratings of a user-item pair go to the same
replica, so average them first if there are many.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr

from rankweave.functions.vectors import build_factor_array
from rankweave.model import USERS, FactorModel
from rankweave.operators.indexing import IdIndex
from rankweave.operators.joins import fits_broadcast
from rankweave.storage import Scratch, materialize
from rankweave.training.config import TrainingConfig
from rankweave.training.factors import Factors
from rankweave.training.grid import TileGrid, TileLimits
from rankweave.training.sgd import initialize_vectors
from rankweave.training.tiles import TiledRatings

# A replica needs enough ratings to converge within an epoch.
RATINGS_PER_REPLICA = 2000


@dataclass(frozen=True)
class _ReplicaIds:
    """Builds SQL expressions that map one side's indices to replica ids and back.

    An id's first replica keeps its sort position. The others are cyclically shifted by a hashed
    offset, so they fall into different bands and train in parallel.
    """

    size: int
    most_replicas: int

    def of(self, idx: str, replica: str) -> str:
        return f"({idx} + {self._shift(replica)}) % {self.size} * {self.most_replicas} + {replica}"

    def original_index(self, replica_id: str) -> str:
        shift = self._shift(f"({replica_id} % {self.most_replicas})")
        return f"pmod({replica_id} DIV {self.most_replicas} - {shift}, {self.size})"

    def _shift(self, replica: str) -> str:
        return f"if({replica} = 0, 0, pmod(xxhash64({replica}), {self.size}))"


def fit_with_replicas(
    ratings: DataFrame,
    config: TrainingConfig,
    initial_model: FactorModel | None = None,
    ratings_per_replica: int = RATINGS_PER_REPLICA,
    limits: TileLimits = TileLimits(),
) -> FactorModel:
    """Train on valid ratings, with one replica per ``ratings_per_replica`` ratings of an id."""
    index = IdIndex.of(ratings)
    max_replicas = max(1, math.ceil(max(index.busiest) / ratings_per_replica))
    users, items = (
        _ReplicaIds(max(n, 1), max_replicas) for n in (index.n_users, index.n_items)
    )

    def salt_expr(hash_col: str, count_col: str) -> str:
        return f"pmod(xxhash64({hash_col}), ceil({count_col} / {ratings_per_replica}))"

    with Scratch(ratings.sparkSession) as scratch:
        salted_df = scratch.keep(
            index.encode(ratings).selectExpr(
                f"{users.of('i', salt_expr('j', 'n_i'))} AS user_id",
                f"{items.of('j', salt_expr('i', 'n_j'))} AS item_id",
                "rating",
            )
        )
        replica_index = IdIndex.of(salted_df)
        grid = TileGrid.covering(replica_index, config, limits)
        tiles = TiledRatings.write(
            replica_index.encode(salted_df), grid, scratch.new_path()
        )
        rule = config.update_rule(grid.n_ratings)

        owner_col = expr(
            f"if(side = '{USERS}', {users.original_index('id')}, {items.original_index('id')})"
        ).alias("owner")
        mean_vec = build_factor_array("avg(vec[{f}])", config.rank).alias("vec")
        keys = ["side", "owner"]
        owners = index.ids.withColumnRenamed("idx", "owner")
        hot_ids = materialize(
            owners.filter(f"n_ratings > {ratings_per_replica}").select(keys)
        )
        add_hint = (
            broadcast
            if fits_broadcast(hot_ids.count(), config.rank + 3)
            else lambda df: df
        )

        def average_replicas(trained: Factors) -> DataFrame:
            """Set the replicas of each hot id to their mean, leaving other vectors unchanged."""
            df = trained.unpack().select("*", owner_col)
            means = scratch.keep(
                df.join(add_hint(hot_ids), keys).groupBy(keys).agg(mean_vec)
            )
            joined = df.join(
                add_hint(means.withColumnRenamed("vec", "mean")), keys, "left"
            )
            return joined.withColumn("vec", coalesce("mean", "vec")).drop("mean")

        initial_df = initialize_vectors(index, [config], initial_model).selectExpr(
            "side", "idx AS owner", "vec"
        )
        replicas_df = replica_index.ids.select("*", owner_col).join(initial_df, keys)
        for epoch in range(config.epochs):
            trained = tiles.train_epoch(
                Factors.pack(replicas_df, grid, config.rank), rule, epoch
            )
            replicas_df = average_replicas(trained.require_finite())
        vectors_df = owners.join(replicas_df.select(*keys, "vec"), keys).dropDuplicates(
            keys
        )
        return FactorModel.from_vectors(materialize(vectors_df), config.rank)
