"""Block partitioning for stratified training, and reports on block skew.

On a grid with ``d`` blocks per side, the rating in row ``i`` and column ``j`` belongs to block
``i mod d`` of stratum ``(j - i) mod d``. The blocks of one stratum share no user and no item, so
they can be trained in parallel.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, desc, explode, expr, lit, when

from rankweave.functions.vectors import constant_array
from rankweave.model import ITEMS, USERS
from rankweave.operators.indexing import IdIndex
from rankweave.operators.numbering import number_rows
from rankweave.operators.ratings import count_ratings
from rankweave.session import create_small_dataframe
from rankweave.storage import Scratch

VISIT_ORDER = ("i", "j", "rating")


def assign_blocks(encoded: DataFrame, num_blocks: int) -> DataFrame:
    """Add ``stratum`` and ``block`` to ratings with indices ``i`` and ``j``."""
    return encoded.selectExpr(
        f"int(pmod(j - i, {num_blocks})) AS stratum",
        f"int(i % {num_blocks}) AS block",
        "*",
    )


def number_steps(block_ratings: DataFrame, num_blocks: int) -> DataFrame:
    """Add ``step``, each rating's 0-based position in the visit order of its block."""
    block = expr(f"stratum * {num_blocks} + block")
    # Materialize first: the sort samples its input, which would recompute the upstream joins.
    with Scratch(block_ratings.sparkSession) as scratch:
        staged = scratch.keep(block_ratings)
        return number_rows(
            staged, VISIT_ORDER, "step", group=block, num_groups=num_blocks**2
        ).rows


def compute_block_stats(ratings: DataFrame, num_blocks: int) -> DataFrame:
    """Count the ratings, users and items assigned to each block of each stratum."""
    index = IdIndex.of(ratings)
    rating_counts = assign_blocks(index.encode(ratings), num_blocks).selectExpr(
        "stratum", "block", "1L AS n_ratings"
    )
    grid = ratings.sparkSession.range(num_blocks**2, numPartitions=1).selectExpr(
        f"int(id DIV {num_blocks}) AS stratum", f"int(id % {num_blocks}) AS block", "0L"
    )

    def build_id_count_expr(block: str, size: int) -> str:
        return f"({size + num_blocks - 1}L - {block}) DIV {num_blocks}"

    return (
        rating_counts.union(grid)
        .groupBy("stratum", "block")
        .agg(expr("sum(n_ratings) AS n_ratings"))
        .selectExpr(
            "*",
            f"{build_id_count_expr('block', index.n_users)} AS n_users",
            f"{build_id_count_expr(f'(block + stratum) % {num_blocks}', index.n_items)} AS n_items",
        )
    )


def compare_grids(ratings: DataFrame, grid_sizes: Sequence[int]) -> DataFrame:
    """Report the empty block count, largest block size and maximum speedup per grid size.

    A stratum takes as long as its largest block; ``serial_ratings`` sums those block sizes. The
    ratings are counted once, on a grid whose size is the least common multiple of ``grid_sizes``.
    """
    lcm_size = math.lcm(*grid_sizes)
    cell_counts = (
        IdIndex.of(ratings)
        .encode(ratings)
        .groupBy(expr(f"i % {lcm_size} AS i"), expr(f"j % {lcm_size} AS j"))
        .agg(expr("count(*) AS n"))
    )
    strata = (
        cell_counts.withColumn("num_blocks", explode(lit(sorted(set(grid_sizes)))))
        .groupBy(
            "num_blocks",
            expr("pmod(j - i, num_blocks) AS stratum"),
            expr("i % num_blocks"),
        )
        .agg(expr("sum(n) AS n"))
        .groupBy("num_blocks", "stratum")
        .agg(expr("count(*) AS filled"), expr("max(n) AS fullest"), expr("sum(n) AS n"))
        .drop("stratum")
    )
    empty_grids = create_small_dataframe(
        ratings.sparkSession,
        [(size, 0, 0, 0) for size in grid_sizes],
        "num_blocks int, filled bigint, fullest bigint, n bigint",
    )
    return (
        strata.unionByName(empty_grids)
        .groupBy("num_blocks")
        .agg(
            expr("bigint(num_blocks) * num_blocks - sum(filled) AS n_empty"),
            expr("max(fullest) AS largest_block"),
            expr("sum(fullest) AS serial_ratings"),
            expr("try_divide(sum(n), sum(fullest)) AS speedup"),
        )
    )


def balance_blocks(ratings: DataFrame, num_blocks: int) -> DataFrame:
    """Assign every user and item to a block so that the blocks' loads are nearly equal.

    An id whose rating count reaches the target load gets a dedicated block. The other ids are
    sorted by descending count and split into equal ranges of cumulative load, so no block exceeds
    the target by more than the count of its least active id.
    """
    ids, (total_load, _) = number_rows(
        count_ratings(ratings),
        [desc("n_ratings"), "id"],
        "load_before",
        group=expr(f"side = '{ITEMS}'"),
        num_groups=2,
        weight="n_ratings",
    )

    def build_block_expr(side: str) -> Column:
        top_ids = (
            ids.filter(f"side = '{side}'").orderBy("load_before").limit(num_blocks - 1)
        )
        return _block_by_load(
            [row["n_ratings"] for row in top_ids.collect()], total_load, num_blocks
        )

    block = when(col("side") == USERS, build_block_expr(USERS)).otherwise(
        build_block_expr(ITEMS)
    )
    return ids.select("side", "id", "n_ratings", block.alias("block"))


def _block_by_load(top_loads: list[int], total_load: int, num_blocks: int) -> Column:
    dedicated_offsets, dedicated_load = [], 0
    for load in top_loads:
        if load * (num_blocks - len(dedicated_offsets)) < total_load - dedicated_load:
            break
        dedicated_offsets.append(dedicated_load)
        dedicated_load += load
    n_dedicated = len(dedicated_offsets)
    offsets = constant_array([*dedicated_offsets, dedicated_load], "bigint")
    dedicated_block = array_position(offsets, col("load_before")) - 1
    shared_block = expr(
        f"(load_before - {dedicated_load}) * {num_blocks - n_dedicated} DIV {max(total_load - dedicated_load, 1)}"
    )
    return (
        when(col("load_before") < dedicated_load, dedicated_block)
        .otherwise(shared_block + n_dedicated)
        .cast("int")
    )
