"""Item-based collaborative filtering, without latent factors.

The similarity matrix is never materialized. Items are partitioned into blocks, and a task computes
one tile at a time from the users with ratings in both of its blocks, then immediately applies it to
the relevant target pairs. A rating is shuffled once per block in which its user has other ratings,
so blocks are as large as task memory allows, and many users' ratings are packed into one row.
"""

import math
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, row_number

from rankweave.jvm import bind_to_session
from rankweave.kernels import neighborhood as kernel
from rankweave.operators.joins import HotKeys, fits_broadcast
from rankweave.operators.numbering import number_rows
from rankweave.operators.ratings import average_cells
from rankweave.session import (
    SHUFFLE_CLEANUP_SETTING,
    estimate_task_count,
    with_settings,
)
from rankweave.storage import Scratch, materialize

BLOCK_ITEMS = kernel.MAX_SLOTS
BLOCK_RATINGS = 2**22
# With more blocks than this, a user's ratings are paired in multiple passes.
BLOCKS_PER_TASK = 64
TILES_PER_CORE = 4

ITEM_KEY = ["block", "slot"]
TILE_KEY = ["target_block", "neighbor_block"]


def predict_from_neighbors(
    training: DataFrame,
    targets: DataFrame,
    shrinkage: float = 10.0,
    damping: float = 0.5,
    max_block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return ``(user_id, item_id, rating, n_neighbors, prediction)`` for the rated target pairs.

    Duplicate ratings of a pair are averaged, and pairs whose user or item has no training rating
    are dropped. With ``x`` a rating minus its item's mean, the similarity of two items is
    ``s = sum(xa * xb) / sqrt((shrinkage + sum(xa^2)) * (shrinkage + sum(xb^2)))`` over the users
    who rated both. The prediction is the item's mean plus ``sum(s * x) / (damping + sum(|s|))``
    over the user's other items.
    """
    if min(shrinkage, damping) <= 0:
        raise ValueError("shrinkage and damping must be positive")
    hot = HotKeys(training.unionByName(targets), "user_id", "item_id")
    spark = with_settings(training.sparkSession, {SHUFFLE_CLEANUP_SETTING: True})
    with Scratch(spark) as scratch:
        cells = scratch.keep(average_cells(bind_to_session(training, spark)))
        items, n_blocks = _assign_item_blocks(
            cells, min(max_block_items, kernel.MAX_SLOTS), scratch
        )
        can_broadcast = fits_broadcast(items.count(), 4)
        observed = hot.join(
            cells.filter("user_id IS NOT NULL"), items, "item_id", small=can_broadcast
        )
        pairs = hot.join(
            average_cells(bind_to_session(targets, spark)),
            items,
            "item_id",
            small=can_broadcast,
        )
        pairs = scratch.keep(
            hot.join(pairs, cells.select("user_id").distinct(), "user_id")
        )
        entries = observed.selectExpr(
            "user_id", f"{kernel.KNOWN} AS kind", *ITEM_KEY, "rating"
        ).union(pairs.selectExpr("user_id", f"{kernel.WANTED}", *ITEM_KEY, "0D"))

        blocks = range(n_blocks)
        groups = [
            blocks[start : start + BLOCKS_PER_TASK]
            for start in blocks[::BLOCKS_PER_TASK]
        ]
        if len(groups) > 1:
            entries = scratch.keep(entries)
        vote = partial(kernel.vote, shrinkage=shrinkage)
        passes = (
            _build_tiles(entries, items, *ranges) for ranges in product(groups, groups)
        )
        votes = (
            scratch.keep(tiles.mapInArrow(vote, kernel.VOTES_SCHEMA))
            for tiles in passes
        )
        vote_totals = _sum_votes(reduce(DataFrame.union, votes))
        predictions = pairs.join(
            vote_totals, ["user_id", *ITEM_KEY], "left"
        ).selectExpr(
            "user_id",
            "item_id",
            "rating",
            "coalesce(n_neighbors, 0) AS n_neighbors",
            f"level + coalesce(pull / ({damping}D + weight), 0) AS prediction",
        )
        return bind_to_session(materialize(predictions), training.sparkSession)


def _assign_item_blocks(
    cells: DataFrame, max_block_items: int, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Return ``(item_id, level, block, slot)`` and the block count, including any empty blocks.

    An item's weight is its rating count plus a fixed overhead, which bounds both the ratings and
    the items per block. Items are assigned by descending weight, so an item that exceeds the block
    capacity gets its own block.
    """
    stats = cells.groupBy("item_id").agg(
        avg("rating").alias("level"), expr("count(*) AS n")
    )
    stats = scratch.keep(stats)
    n_items, n_cells = stats.selectExpr(
        "greatest(count(*), 1)", "coalesce(sum(n), 1)"
    ).first()
    min_blocks = math.sqrt(
        TILES_PER_CORE * cells.sparkSession.sparkContext.defaultParallelism
    )
    capacity = min(BLOCK_RATINGS, math.ceil(2 * n_cells / min_blocks))
    item_overhead = math.ceil(max(n_cells / n_items, capacity / max_block_items))
    weighted = stats.withColumn("load", col("n") + item_overhead)
    offsets, (total_load,) = number_rows(
        weighted, [desc("n"), "item_id"], "earlier", weight="load"
    )
    slot = row_number().over(Window.partitionBy("block").orderBy("earlier")) - 1
    items = offsets.withColumn("block", expr(f"earlier DIV {capacity}")).withColumn(
        "slot", slot
    )
    return (
        scratch.keep(items.select("item_id", "level", *ITEM_KEY)),
        total_load // capacity + 1,
    )


def _build_tiles(
    entries: DataFrame, items: DataFrame, targets: range, neighbors: range
) -> DataFrame:
    """Return item means and packed ratings for the tiles of two block ranges, sorted by tile."""

    def block_filter(blocks: range) -> str:
        return f"block BETWEEN {blocks[0]} AND {blocks[-1]}"

    def build_headers(
        kind: int, blocks: range, paired_blocks: range, keys: list[str]
    ) -> DataFrame:
        means_by_slot = expr(
            "sort_array(collect_list(struct(slot, level))).level AS levels"
        )
        per_block = (
            items.filter(block_filter(blocks)).groupBy("block").agg(means_by_slot)
        )
        paired_block_ids = (
            f"explode(sequence({paired_blocks[0]}L, {paired_blocks[-1]}L))"
        )
        return per_block.selectExpr(
            "block", paired_block_ids, f"{kind}L", "levels"
        ).toDF(*keys, "kind", "levels")

    filtered = entries.filter(f"{block_filter(targets)} OR {block_filter(neighbors)}")
    by_user = filtered.repartition(
        estimate_task_count(entries), "user_id"
    ).sortWithinPartitions("user_id")
    pack = partial(
        kernel.pack_parcels, target_blocks=targets, neighbor_blocks=neighbors
    )
    headers = build_headers(
        kernel.TARGET_LEVELS, targets, neighbors, TILE_KEY
    ).unionByName(
        build_headers(kernel.NEIGHBOR_LEVELS, neighbors, targets, TILE_KEY[::-1])
    )
    payloads = by_user.mapInArrow(pack, kernel.BLOCK_PAIR_PAYLOAD_SCHEMA)
    rows = payloads.unionByName(headers, allowMissingColumns=True)
    n_tasks = min(
        len(targets) * len(neighbors), TILES_PER_CORE * estimate_task_count(entries)
    )
    tiles = rows.repartitionById(
        n_tasks,
        expr(f"int((target_block * {len(neighbors)} + neighbor_block) % {n_tasks})"),
    )
    return tiles.sortWithinPartitions(*TILE_KEY, "kind")


def _sum_votes(votes: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_neighbors", "pull", "weight"))
    # A pair's partial sums come from different tasks, so map-side aggregation would not help.
    return (
        votes.repartition("user_id", *ITEM_KEY).groupBy("user_id", *ITEM_KEY).agg(*sums)
    )
