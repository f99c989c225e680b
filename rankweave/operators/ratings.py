"""Validation, counting and aggregation of ``(user_id, item_id, rating)`` triples.

Apart from the validation functions, operators expect valid ratings. Duplicate ratings are counted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, when

from rankweave.functions.vectors import is_finite
from rankweave.model import ITEMS, USERS, explode_sides

# Sketches keep 2^14 hashes, which gives a standard error of 0.8%.
SKETCH_SIZE_BITS = 14


def is_usable_rating() -> Column:
    """Match rows with non-null ids and a finite rating. Zero and out-of-range ratings are valid."""
    return expr("user_id IS NOT NULL AND item_id IS NOT NULL") & is_finite("rating")


def usable_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Filter raw ratings to the rows that are valid for training."""
    return raw_ratings.filter(is_usable_rating())


def with_status(raw_ratings: DataFrame) -> DataFrame:
    """Add a ``status`` column with the first failed validation check, or ``usable``."""
    status = (
        when(isnull("user_id"), "null_user")
        .when(isnull("item_id"), "null_item")
        .when(isnull("rating"), "null_rating")
        .when(is_finite("rating"), "usable")
        .otherwise("not_finite")
    )
    return raw_ratings.withColumn("status", status)


def status_summary(raw_ratings: DataFrame) -> DataFrame:
    """Count total rows and exact duplicates per validation status."""
    distinct_rows = raw_ratings.groupBy(raw_ratings.columns).agg(
        expr("count(*) AS copies")
    )
    return (
        with_status(distinct_rows)
        .groupBy("status")
        .agg(expr("sum(copies) AS n_rows"), expr("sum(copies - 1) AS n_repeats"))
    )


def sum_cells(ratings: DataFrame) -> DataFrame:
    """Return the sum and count of ratings for each user-item pair."""
    return ratings.groupBy("user_id", "item_id").agg(
        expr("sum(rating) AS rating"), expr("count(*) AS copies")
    )


def average_cells(ratings: DataFrame) -> DataFrame:
    """Return the mean rating for each user-item pair."""
    return ratings.groupBy("user_id", "item_id").agg(expr("avg(rating) AS rating"))


def mean_rating(ratings: DataFrame) -> float:
    """Return the global mean rating, or 0 for empty input."""
    return ratings.selectExpr("coalesce(avg(rating), 0D)").first()[0]


def count_ratings(ratings: DataFrame) -> DataFrame:
    """Return ``(side, id, n_ratings)`` for every user and item."""
    return (
        explode_sides(ratings).groupBy("side", "id").agg(expr("count(*) AS n_ratings"))
    )


def count_ratings_and_cells(ratings: DataFrame) -> DataFrame:
    """Return ``(side, id, n_ratings, n_cells)``, where cells are distinct user-item pairs."""
    return (
        explode_sides(sum_cells(ratings), "copies")
        .groupBy("side", "id")
        .agg(expr("sum(copies) AS n_ratings"), expr("count(*) AS n_cells"))
    )


def exact_shape(ratings: DataFrame) -> DataFrame:
    """Return one row with the user, item, rating and non-empty cell counts, and the density."""
    shape = count_ratings_and_cells(ratings).selectExpr(
        f"count_if(side = '{USERS}') AS n_users",
        f"count_if(side = '{ITEMS}') AS n_items",
        f"coalesce(sum(n_ratings) FILTER (WHERE side = '{USERS}'), 0) AS n_ratings",
        f"coalesce(sum(n_cells) FILTER (WHERE side = '{USERS}'), 0) AS n_cells",
    )
    return shape.selectExpr(
        "*", "try_divide(n_cells, double(n_users) * n_items) AS density"
    )


def estimated_shape(ratings: DataFrame) -> DataFrame:
    """Estimate the :func:`exact_shape` counts in one scan that shuffles only fixed-size sketches.

    Theta sketches keep the smallest hashes, so row order and duplicates do not affect the estimates.
    """

    def approx_distinct(columns: str) -> str:
        return f"theta_sketch_estimate(theta_sketch_agg(xxhash64({columns}), {SKETCH_SIZE_BITS}))"

    return ratings.selectExpr(
        "count(*) AS n_ratings",
        f"{approx_distinct('user_id')} AS n_users",
        f"{approx_distinct('item_id')} AS n_items",
        f"{approx_distinct('user_id, item_id')} AS n_cells",
    )
