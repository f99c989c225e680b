"""Queries for the shape, indices and structure of the rating matrix.

Queries use ratings with non-null ids and a finite value, including duplicates. ``side`` is ``W``
for users and ``H`` for items.
"""

from pyspark.sql import DataFrame, SparkSession

from rankweave.model import explode_sides
from rankweave.operators.components import connected_components
from rankweave.operators.cores import core_numbers
from rankweave.operators.indexing import IdIndex
from rankweave.operators.ratings import (
    count_ratings_and_cells,
    estimated_shape,
    exact_shape,
    sum_cells,
)
from rankweave.plans.inputs import (
    VIEWS,
    load_ratings,
    load_stored_model,
    output_path,
    publish_table,
)
from rankweave.sources.id_maps import append_ids, read_id_maps
from rankweave.sources.versions import VersionedFolder


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of users, items, ratings and observed cells, plus the matrix density."""
    return exact_shape(load_ratings(spark, data_dir))


MATRIX_SHAPE_SQL = f"""{VIEWS}
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       count(*) AS n_ratings, count(DISTINCT (user_id, item_id)) AS n_cells,
       n_cells / nullif(n_users * n_items, 0) AS density
FROM usable
"""


def approx_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate user, item and observed cell counts in a single scan to size a training run."""
    return estimated_shape(load_ratings(spark, data_dir))


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings and distinct user-item pairs for each user and item."""
    return count_ratings_and_cells(load_ratings(spark, data_dir))


RATING_COUNTS_SQL = f"""{VIEWS}
SELECT side, id, count(*) AS n_ratings, count(DISTINCT other_id) AS n_cells FROM sided GROUP BY ALL
"""


def sum_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings to one row per user-item pair, summing duplicates."""
    return sum_cells(load_ratings(spark, data_dir))


SUMMED_CELLS_SQL = f"""{VIEWS}
SELECT user_id, item_id, sum(rating) AS rating, count(*) AS copies FROM usable GROUP BY ALL
"""


def index_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign users and items contiguous matrix indices in id order, and publish the mappings."""
    index = IdIndex.of(load_ratings(spark, data_dir))
    return publish_table(index.ids.select("side", "id", "idx"), "ids", out_dir)


ID_INDEX_SQL = f"{VIEWS} SELECT side, id, idx FROM id_index"


def extend_id_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new ids from the ratings to the served model's index, preserving existing indices."""
    id_maps = VersionedFolder(spark, output_path(spark, out_dir))
    if id_maps.latest() is None:
        append_ids(id_maps, load_stored_model(spark, data_dir).vectors())
    append_ids(id_maps, explode_sides(load_ratings(spark, data_dir)).distinct())
    return read_id_maps(id_maps).selectExpr(
        "side", "id", "idx", "batch_no > 0 AS is_new"
    )


EXTENDED_INDEX_SQL = f"""{VIEWS}
SELECT side, id, row_number() OVER (PARTITION BY side ORDER BY stored.id IS NULL, id) - 1 AS idx,
       stored.id IS NULL AS is_new
FROM stored FULL JOIN id_index USING (side, id)
"""


def encode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace ids with matrix indices and add the rating counts used to scale regularization."""
    ratings = load_ratings(spark, data_dir)
    return IdIndex.of(ratings).encode(ratings)


ENCODED_RATINGS_SQL = f"{VIEWS} SELECT i, j, rating, n_i, n_j FROM encoded"


def rating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's connected components; factors are not comparable across them."""
    return connected_components(load_ratings(spark, data_dir))


def rating_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each id's k-core number to find the submatrix dense enough for a given rank."""
    return core_numbers(load_ratings(spark, data_dir))
