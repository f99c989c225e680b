"""Queries that initialize, reshape, export and inspect factor matrices."""

from pyspark.sql import DataFrame, SparkSession

from rankweave.operators.clustering import k_means
from rankweave.operators.factors import dense_vectors, random_vectors, unpack_cells
from rankweave.operators.indexing import IdIndex
from rankweave.operators.spectral import leading_item_vectors, product_spectrum
from rankweave.plans.inputs import (
    SERVED_RANK,
    START_RANK,
    VIEWS,
    load_ratings,
    load_served_model,
    load_start_model,
    load_stored_model,
    output_path,
    publish_table,
)
from rankweave.sources import dense_csv
from rankweave.training.config import DEFAULT_SEED


def init_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = START_RANK,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly initialize W and H; the same seed gives the same values on any cluster."""
    vectors = random_vectors(IdIndex.of(load_ratings(spark, data_dir)), rank, seed)
    return vectors.selectExpr("side", "idx", "posexplode(vec) AS (factor, weight)")


SEEDED_WEIGHTS_SQL = f"""{VIEWS}
SELECT side, idx, f::INT AS factor,
       ('0x' || md5(concat_ws(':', 42, side, idx, f))[:8])::BIGINT / 2 ** 32 AS weight
FROM id_index, range(3) factors(f)
"""


def approx_spectral_start(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = START_RANK,
    seed: int = DEFAULT_SEED,
    max_iterations: int = 100,
) -> DataFrame:
    """Initialize item factors from the leading singular vectors of the centered ratings."""
    ratings = load_ratings(spark, data_dir)
    return leading_item_vectors(ratings, rank, seed, max_iterations=max_iterations)


def pack_factor_cells(
    spark: SparkSession, data_dir: str, *, rank: int = START_RANK
) -> DataFrame:
    """Convert the initial W and H from coordinate (COO) format to one vector per user and item."""
    return load_start_model(spark, data_dir, rank).vectors()


PACKED_VECTORS_SQL = f"{VIEWS} SELECT * FROM packed"


def unpack_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the stored vectors, including invalid ones, to coordinate (COO) format."""
    return unpack_cells(load_stored_model(spark, data_dir))


FACTOR_CELLS_SQL = f"""{VIEWS}
SELECT side, if(side = 'W', id, f) AS row_id, if(side = 'W', f, id) AS col_id, weight
FROM (SELECT side, id, generate_subscripts(vec, 1) - 1 AS f, unnest(vec) AS weight FROM stored)
"""


def densify_factors(
    spark: SparkSession, data_dir: str, *, rank: int = START_RANK
) -> DataFrame:
    """Return a dense initial vector for each id in the ratings, zero-filling missing entries."""
    index = IdIndex.of(load_ratings(spark, data_dir))
    vectors = dense_vectors(index, load_start_model(spark, data_dir, rank))
    return vectors.select("side", "idx", "id", "vec")


DENSE_VECTORS_SQL = f"{VIEWS} SELECT * FROM dense"


def write_user_factors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rank: int = SERVED_RANK,
    single_file: bool = False,
) -> DataFrame:
    """Export the served W as dense CSV, one line per user; read back and return the lines."""
    path = output_path(spark, out_dir)
    user_factors = dense_csv.DenseMatrix.in_id_order(
        load_served_model(spark, data_dir, rank).users, rank
    )
    dense_csv.write_as_rows(user_factors, path, single_file)
    return (
        dense_csv.read_as_rows(spark, path)
        .vectors.join(dense_csv.read_exported_ids(spark, path), "idx")
        .selectExpr("idx AS line_no", "id AS user_id", "line_text", "vec")
    )


def write_item_factors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rank: int = SERVED_RANK,
    single_file: bool = False,
) -> DataFrame:
    """Export the served H as dense CSV, one line per factor; read back and return the values."""
    path = output_path(spark, out_dir)
    item_factors = dense_csv.DenseMatrix.in_id_order(
        load_served_model(spark, data_dir, rank).items, rank
    )
    dense_csv.write_as_columns(item_factors, path, single_file)
    return (
        dense_csv.read_as_columns(spark, path)
        .vectors.join(dense_csv.read_exported_ids(spark, path), "idx")
        .selectExpr("idx", "id", "posexplode(vec) AS (line_no, weight)")
        .selectExpr("line_no", "idx AS column_no", "id AS item_id", "weight")
    )


EXPORTED_ITEM_WEIGHTS_SQL = f"""{VIEWS}
SELECT f::INT AS line_no, row_number() OVER (PARTITION BY f ORDER BY item_id) - 1 AS column_no,
       item_id, h[f + 1] AS weight
FROM items, range(8) factors(f)
"""


def model_spectrum(
    spark: SparkSession, data_dir: str, *, rank: int = SERVED_RANK
) -> DataFrame:
    """Compute the singular values of ``W @ H`` to assess the served model's effective rank."""
    return product_spectrum(load_served_model(spark, data_dir, rank))


def cluster_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rank: int = SERVED_RANK,
    num_segments: int = 16,
    seed: int = DEFAULT_SEED,
    max_iterations: int = 100,
) -> DataFrame:
    """Cluster user vectors with k-means; publish the centroids and return the assignments."""
    user_factors = load_served_model(spark, data_dir, rank).users
    assignments, centroids = k_means(
        user_factors, rank, num_segments, seed, max_iterations=max_iterations
    )
    publish_table(centroids, "segments", out_dir)
    return assignments
