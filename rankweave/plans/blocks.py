"""Queries for partitioning ratings into blocks for parallel training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rankweave.functions.rates import rate_per_epoch, rate_per_update
from rankweave.operators.blocks import (
    assign_blocks,
    balance_blocks,
    compare_grids,
    compute_block_stats,
    number_steps,
)
from rankweave.operators.indexing import IdIndex
from rankweave.plans.inputs import VIEWS, load_ratings, output_path
from rankweave.sources.versions import VersionedFolder

GRID_SIZES = (2, 4, 8, 16, 32, 64, 128, 256)


def stratify_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    num_blocks: int = 8,
    epoch: int = 1,
    per_update_beta: float = 0.6,
    per_epoch_beta: float = 1.1,
) -> DataFrame:
    """Assign each rating a stratum, block, update step and per-update and per-epoch learning rates.

    The output is partitioned by stratum, so each stratum can be read independently.
    """
    ratings = load_ratings(spark, data_dir)
    index = IdIndex.of(ratings)
    blocked = assign_blocks(
        index.encode(ratings).select("i", "j", "rating"), num_blocks
    )
    rates = {
        "rate_per_update": rate_per_update(
            epoch, col("step"), index.n_ratings, per_update_beta
        ),
        "rate_per_epoch": lit(rate_per_epoch(epoch, per_epoch_beta)),
    }
    numbered = number_steps(blocked, num_blocks)
    schedule = numbered.select(
        "stratum", "block", "step", "i", "j", "rating"
    ).withColumns(rates)
    with VersionedFolder(spark, output_path(spark, out_dir)).draft() as version:
        version.write("strata", schedule, partition_by="stratum")
    return version.read("strata").select(schedule.columns)


STRATIFIED_RATINGS_SQL = f"""{VIEWS}, numbered AS (
    SELECT (((j - i) % 8 + 8) % 8)::INT AS stratum, (i % 8)::INT AS block,
           row_number() OVER (PARTITION BY i % 8, j % 8 ORDER BY i, j, rating) - 1 AS step,
           i, j, rating
    FROM encoded
)
SELECT *, pow(1000 + count(*) OVER () + step, -0.6) AS rate_per_update,
       pow(102, -1.1) AS rate_per_epoch
FROM numbered
"""


def block_sizes(
    spark: SparkSession, data_dir: str, *, num_blocks: int = 8
) -> DataFrame:
    """Count the ratings, users and items in each training block."""
    return compute_block_stats(load_ratings(spark, data_dir), num_blocks)


BLOCK_SIZES_SQL = f"""{VIEWS}
SELECT s::INT AS stratum, b::INT AS block,
       (SELECT count(*) FROM encoded WHERE i % 8 = b AND j % 8 = (b + s) % 8) AS n_ratings,
       (SELECT count(*) FROM id_index WHERE side = 'W' AND idx % 8 = b) AS n_users,
       (SELECT count(*) FROM id_index WHERE side = 'H' AND idx % 8 = (b + s) % 8) AS n_items
FROM range(8) strata(s), range(8) blocks(b)
"""


def block_balance_by_grid(
    spark: SparkSession, data_dir: str, *, grid_sizes: Sequence[int] = GRID_SIZES
) -> DataFrame:
    """Report how skew limits the speedup for each grid size, to help choose the block count."""
    return compare_grids(load_ratings(spark, data_dir), grid_sizes)


GRID_BALANCE_SQL = f"""{VIEWS}, grids AS (SELECT unnest({list(GRID_SIZES)}) AS d), blocks AS (
    SELECT d, ((j - i) % d + d) % d AS stratum, i % d AS block, count(*) AS n
    FROM encoded, grids GROUP BY ALL
), strata AS (
    SELECT d, count(*) AS filled, max(n) AS fullest, sum(n) AS n FROM blocks GROUP BY d, stratum
)
SELECT d AS num_blocks, (d * d - coalesce(sum(filled), 0))::BIGINT AS n_empty,
       coalesce(max(fullest), 0) AS largest_block,
       coalesce(sum(fullest), 0)::BIGINT AS serial_ratings, sum(n) / sum(fullest) AS speedup
FROM grids LEFT JOIN strata USING (d) GROUP BY d
"""


def balanced_blocks(
    spark: SparkSession, data_dir: str, *, num_blocks: int = 16
) -> DataFrame:
    """Assign users and items to blocks by load, so that hot items do not overload one block."""
    return balance_blocks(load_ratings(spark, data_dir), num_blocks)
