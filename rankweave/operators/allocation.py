"""Capacity-constrained allocation of items to users.

Greedily assigning pairs by descending prediction works well, but it is serial and reads every pair.
A per-user top-k is not enough either, since nearly all users would get the same items. Instead:

1. Users and item capacity are partitioned into *markets* of bounded size, and each market is
   allocated greedily within one task.
2. Users with remaining capacity search all available items, and each item accepts its
   highest-scoring candidates.
3. Both steps are repeated for rejected users, until no candidate pairs remain.

A market holds only a subset of a large catalog. To match that subset to its users, both sides are
first recursively bisected into *regions*, along the directions that most affect predictions. On
clustered data, regions can be worse than random partitioning, so both are run and the result with
the higher total prediction is returned.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, desc, expr, least, lit, xxhash64

from rankweave.kernels.allocation import (
    BisectionTree,
    build_aligned_trees,
    products,
    allocate_greedily,
)
from rankweave.kernels.arrays import as_matrix
from rankweave.model import FactorModel
from rankweave.operators.blockwise import sample_matrix
from rankweave.operators.joins import HotKeys, skew_join
from rankweave.operators.numbering import rank_within
from rankweave.operators.search import top_products
from rankweave.session import map_concurrently, create_small_dataframe
from rankweave.storage import Scratch, materialize

USERS_PER_MARKET = 4096
ITEMS_PER_MARKET = 1024
MIN_ITEMS_PER_REGION = 128
MAX_DEPTH = 10
SAMPLES_PER_REGION = 256

SCHEMA = "user_id bigint, item_id bigint, prediction double"
USER, ITEM, BARRED = range(3)


def allocate(
    model: FactorModel, rated: DataFrame, per_user: int, per_item: int
) -> DataFrame:
    """Allocate items to users and return ``(user_id, item_id, prediction)``.

    Only pairs that are not in ``rated`` and have a positive prediction are eligible. No user has
    more than ``per_user`` rows and no item more than ``per_item``, and no further pair could be
    added. The total prediction is close to that of a global greedy allocation, and equal to it if
    all users and items fit in a single market.
    """
    if min(per_user, per_item) < 0:
        raise ValueError("per_user and per_item must not be negative")
    n_users = model.users.count()
    n_items = model.items.count()
    n_regions = min(n_users, n_items // MIN_ITEMS_PER_REGION) * (
        n_items > ITEMS_PER_MARKET
    )
    depths = sorted({0, min(MAX_DEPTH, int(math.log2(max(1, n_regions))))})
    allocate_at_depth = partial(
        _allocate, model, rated.select("user_id", "item_id"), per_user, per_item
    )
    results = map_concurrently(model.users.sparkSession, allocate_at_depth, depths)
    return max(results, key=lambda df: df.agg(F.sum("prediction")).first()[0] or 0)


def _allocate(
    model: FactorModel, rated: DataFrame, per_user: int, per_item: int, depth: int
) -> DataFrame:
    """Run allocation rounds until no candidate pairs remain.

    Only the first round uses regions, since few users have capacity left after it.
    """
    spark = model.users.sparkSession
    with Scratch(spark) as scratch:

        def get_remaining_capacity(side: tuple[DataFrame, str, int]) -> DataFrame:
            vectors, key, limit = side
            usage = vectors.join(allocated.groupBy(key).count(), key, "left")
            capacity = usage.selectExpr(
                f"{key} AS id", "vec", f"{limit}L - coalesce(count, 0) AS room"
            )
            return scratch.keep(capacity.filter("room > 0"))

        def build_state() -> _AllocationState:
            sides = (users, "user_id", per_user), (model.items, "item_id", per_item)
            excluded = rated.union(allocated.drop("prediction"))
            return _AllocationState(
                *map_concurrently(spark, get_remaining_capacity, sides),
                excluded,
                model.rank,
            )

        users, allocated = model.users, create_small_dataframe(spark, [], SCHEMA)
        while True:
            allocated = scratch.keep(
                allocated.union(build_state().within_markets(depth, scratch))
            )
            if (candidates := build_state().best_offers(per_user, scratch)).isEmpty():
                return materialize(allocated)
            order_by = [desc("prediction"), "user_id"]
            ranked = rank_within(
                candidates, "item_id", order_by, "ahead", HotKeys(candidates, "item_id")
            )
            allocated = scratch.keep(
                allocated.union(ranked.filter("ahead < room").select(allocated.columns))
            )
            users, depth = (
                model.users.join(ranked.filter("ahead >= room"), "user_id", "semi"),
                0,
            )


@dataclass(frozen=True)
class _AllocationState:
    """Users and items with remaining capacity, and the pairs excluded from allocation.

    ``users`` and ``items`` are materialized ``(id, vec, room)`` tables, where ``room`` is the
    remaining capacity.
    """

    users: DataFrame
    items: DataFrame
    barred: DataFrame
    rank: int

    def within_markets(self, depth: int, scratch: Scratch) -> DataFrame:
        """Partition ``2 ** depth`` regions into markets and return the pairs allocated in each."""
        sides, rank = self._with_regions(depth), self.rank
        users, items, n_markets = _partition_into_markets(
            *(map(scratch.keep, sides) if depth else sides)
        )
        if not n_markets:
            return create_small_dataframe(users.sparkSession, [], SCHEMA)
        excluded = skew_join(
            self.barred, users.selectExpr("id AS user_id", "market"), "user_id"
        )
        shard_keys = items.select(xxhash64("id", "market").alias("stall"))
        excluded = excluded.withColumn("stall", xxhash64("item_id", "market"))
        excluded = skew_join(excluded, shard_keys, "stall").distinct()
        rows = excluded.selectExpr(
            f"{BARRED} AS kind", "market", "user_id AS id", "item_id"
        )
        for kind, side in ((USER, users), (ITEM, items)):
            rows = rows.unionByName(
                side.withColumn("kind", lit(kind)), allowMissingColumns=True
            )
        markets = rows.repartitionById(n_markets, "market").groupBy("market")
        return markets.applyInArrow(
            lambda market: _allocate_market(market, rank), SCHEMA
        )

    def best_offers(self, per_user: int, scratch: Scratch) -> DataFrame:
        """Return each user's top pairs, up to their remaining capacity, with the item's ``room``."""
        if self.users.isEmpty() or self.items.isEmpty():
            return self.users.limit(0)
        vectors = self.users.drop("room"), self.items.drop("room")
        top_items = top_products(*vectors, self.rank, per_user, excluded=self.barred)
        candidates = top_items.join(self.users, "id").filter(
            "score > 0 AND place <= room"
        )
        candidates = candidates.selectExpr(
            "id AS user_id", "member_id AS item_id", "score AS prediction"
        )
        item_capacity = self.items.selectExpr("id AS item_id", "room")
        return scratch.keep(
            skew_join(scratch.keep(candidates), item_capacity, "item_id")
        )

    def _with_regions(self, depth: int) -> list[DataFrame]:
        """Add a ``region`` column to the users and the items.

        For the side with more capacity, splits are fitted on only its highest-scoring vectors,
        since the rest will not be allocated.
        """
        sides = [self.users, self.items]
        if not depth or any(side.isEmpty() for side in sides):
            return [side.withColumn("region", lit(0)) for side in sides]

        def assign_regions(
            side: DataFrame, tree: BisectionTree, rank: int = self.rank
        ) -> DataFrame:
            @arrow_udf("bigint")
            def find_region(vectors: pa.Array, draws: pa.Array) -> pa.Array:
                return pa.array(tree.locate(as_matrix(vectors, rank), draws.to_numpy()))

            return side.withColumn(
                "region", find_region("vec", expr(f"hash(id) / {2**32} + 0.5"))
            )

        totals = (
            side.selectExpr("count(*)", "sum(double(room))").first() for side in sides
        )
        sizes, capacities = zip(*totals)
        n_sampled = SAMPLES_PER_REGION << depth
        top_samples = []
        samples = [
            sample_matrix(side, n, n_sampled, self.rank)
            for side, n in zip(sides, sizes)
        ]
        for sample, other_sample, capacity in zip(samples, samples[::-1], capacities):
            n_top = max(2**depth, math.ceil(len(sample) * min(capacities) / capacity))
            top_samples.append(
                sample[
                    np.argsort(-sample @ other_sample.mean(axis=0), kind="stable")[
                        :n_top
                    ]
                ]
            )
        return [*map(assign_regions, sides, build_aligned_trees(*top_samples, depth))]


def _partition_into_markets(
    users: DataFrame, items: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Hash-partition each region into markets.

    In a region with few items, each item's capacity is sharded across several markets.
    """
    n_users, n_items = (
        dict(side.groupBy("region").count().collect()) for side in (users, items)
    )
    plan, n_markets = [], 0
    for region in sorted(n_users.keys() & n_items.keys()):
        loads = n_users[region] / USERS_PER_MARKET, n_items[region] / ITEMS_PER_MARKET
        n = math.ceil(max(loads))
        plan.append((region, n_markets, n, min(n, math.floor(n / loads[1]))))
        n_markets += n
    schema = "region bigint, first int, n int, n_stalls int"
    plan = broadcast(create_small_dataframe(users.sparkSession, plan, schema))

    def build_market_expr(shard: str) -> str:
        return f"int(first + (pmod(xxhash64(id, n), n) + {shard}) % n) AS market"

    item_shards = items.join(plan, "region").withColumn(
        "n_stalls", least("n_stalls", "room")
    )
    item_shards = item_shards.selectExpr(
        "*", "explode(sequence(0, n_stalls - 1)) AS stall"
    )
    return (
        users.join(plan, "region").selectExpr(
            "id", "vec", "room", build_market_expr("0")
        ),
        item_shards.selectExpr(
            "id",
            "vec",
            "(room + stall) DIV n_stalls AS room",
            build_market_expr("stall"),
        ),
        n_markets,
    )


def _allocate_market(market: pa.Table, rank: int) -> pa.Table:
    kinds = (USER, ITEM, BARRED)
    users, items, excluded = (
        market.filter(pc.field("kind") == kind).sort_by("id") for kind in kinds
    )
    scores = products(as_matrix(users["vec"], rank), as_matrix(items["vec"], rank))
    rows = pc.index_in(excluded["id"], users["id"])
    columns = pc.index_in(excluded["item_id"], items["id"])
    scores[
        rows.filter(columns.is_valid()).to_numpy(), columns.drop_null().to_numpy()
    ] = 0
    flat_indices = allocate_greedily(
        scores, users["room"].to_numpy(), items["room"].to_numpy()
    )
    rows, columns = np.divmod(flat_indices, max(1, len(items)))
    allocated = [
        users["id"].take(rows),
        items["id"].take(columns),
        scores.ravel()[flat_indices],
    ]
    return pa.table(allocated, ["user_id", "item_id", "prediction"])
