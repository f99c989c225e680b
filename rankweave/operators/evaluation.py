"""Model evaluation metrics on valid ratings, overall and by group.

A rating is *scored* if the model has a vector for both its user and its item. Errors are computed
for observed ratings only; the full product W·H is never materialized.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    lit,
    percentile_approx,
    sqrt,
    when,
)

from rankweave.functions.vectors import dot, build_factor_array
from rankweave.model import ITEMS, USERS, FactorModel, explode_sides
from rankweave.operators.joins import HotKeys, join_users_and_items
from rankweave.operators.ratings import is_usable_rating
from rankweave.operators.scoring import attach_vectors, predict, with_residuals
from rankweave.storage import materialize

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group's size.
QUANTILE_ACCURACY = 1000


def error_measures() -> list[Column]:
    """Return the ``mean_residual`` and ``rmse`` aggregates of a ``residual`` column."""
    return [
        expr("avg(residual) AS mean_residual"),
        expr("sqrt(avg(residual * residual)) AS rmse"),
    ]


def rmse(ratings: DataFrame, model: FactorModel) -> float | None:
    """Return the root mean squared error of the scored ratings, or None if there are none."""
    return with_residuals(ratings, model).agg(*error_measures()).first()["rmse"]


def rmse_per_model(
    ratings: DataFrame, combined_model: FactorModel, ranks: Sequence[int]
) -> list[float | None]:
    """Compute :func:`rmse` for each model whose vectors are concatenated in ``combined_model``.

    The ratings are joined to the vectors once, regardless of the number of models.
    """
    rmse_exprs, start = [], 1
    for model_index, rank in enumerate(ranks):
        w, h = (f"slice({vector}, {start}, {rank})" for vector in "wh")
        residual = col("rating") - dot(w, h, rank)
        rmse_exprs.append(sqrt(avg(residual * residual)).alias(f"rmse_{model_index}"))
        start += rank
    return list(attach_vectors(ratings, combined_model).agg(*rmse_exprs).first())


def total_loss(
    raw_ratings: DataFrame, model: FactorModel, reg_lambda: float
) -> DataFrame:
    """Compute one row of losses and the regularized objective in one scan of unfiltered ratings.

    ``row_loss`` scores each rating independently, as training does. ``loss`` treats the ratings as
    a sparse matrix that sums duplicate cells, and counts such a cell once per rating. ``n_users``
    and ``n_items`` count the ids with a scored rating.
    """
    cells = (
        raw_ratings.withColumn("rating", when(is_usable_rating(), col("rating")))
        .groupBy("user_id", "item_id")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(rating) AS copies"),
            expr("sum(rating) AS total"),
            expr("var_pop(rating) AS spread"),
        )
    )
    scored = attach_vectors(
        cells, model, "left", HotKeys(raw_ratings, "user_id", "item_id")
    ).select(
        "user_id",
        "item_id",
        "n_rows",
        expr("if(prediction IS NULL, 0, copies) AS n_scored"),
        expr("copies * pow(total - prediction, 2) AS loss"),
        expr(
            "copies * (spread + pow(try_divide(total, copies) - prediction, 2)) AS row_loss"
        ),
        dot("w", "w", model.rank).alias("w_squared"),
        dot("h", "h", model.rank).alias("h_squared"),
    )
    sum_columns = ["n_rows", "n_scored", "loss", "row_loss"]
    per_id = (
        explode_sides(scored, *sum_columns, "w_squared", "h_squared")
        .groupBy("side", "id")
        .agg(
            *(expr(f"sum({name}) AS {name}") for name in sum_columns),
            expr(f"max(if(side = '{USERS}', w_squared, h_squared)) AS squared"),
        )
    )
    return per_id.selectExpr(
        *(
            f"coalesce(sum({name}) FILTER (WHERE side = '{USERS}'), 0) AS {name}"
            for name in sum_columns
        ),
        "coalesce(sum(squared) FILTER (WHERE n_scored > 0), 0) AS squared",
        f"count_if(n_scored > 0 AND side = '{USERS}') AS n_users",
        f"count_if(n_scored > 0 AND side = '{ITEMS}') AS n_items",
    ).selectExpr(
        "n_users",
        "n_items",
        "n_scored",
        "n_rows - n_scored AS n_skipped",
        "loss",
        "row_loss",
        "sqrt(try_divide(row_loss, n_scored)) AS rmse",
        f"row_loss + {reg_lambda}D * squared AS objective",
    )


def sampled_loss(
    ratings: DataFrame,
    model: FactorModel,
    row_key: Sequence[str],
    fraction: float,
    seed: int,
) -> DataFrame:
    """Estimate ``row_loss`` and its standard error, joining only a sample of the ratings.

    Rows are sampled by the hash of ``row_key``, which must distinguish duplicate ratings. Hashing
    makes the sample independent of how the input is partitioned.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    uniform_hash = f"pmod(xxhash64({seed}, {', '.join(row_key)}), {2**32}) / {2**32}"
    sample = ratings.filter(f"{uniform_hash} < {fraction}D").select(
        "user_id", "item_id", "rating"
    )
    variance = f"{(1 - fraction) / fraction**2}D * coalesce(sum(pow(residual, 4)), 0)"
    return with_residuals(sample, model).selectExpr(
        "count(*) AS n_sampled",
        f"coalesce(sum(residual * residual), 0) / {fraction}D AS row_loss",
        f"sqrt({variance}) AS standard_error",
    )


def errors_by_id(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Compute the rating count, mean residual, RMSE and sum of squared errors per user and item."""
    return (
        explode_sides(with_residuals(ratings, model), "residual")
        .groupBy("side", "id")
        .agg(
            expr("count(*) AS n_ratings"),
            *error_measures(),
            expr("sum(residual * residual) AS row_loss"),
        )
    )


def errors_by_activity(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Compute errors by the user's and the item's scored rating counts, bucketed by powers of 4."""
    hot_keys = HotKeys(ratings, "user_id", "item_id")
    # Pre-aggregate duplicate pairs, since an id-based salt cannot spread them across partitions.
    cells = ratings.groupBy("user_id", "item_id").agg(
        expr("count(*) AS n"),
        expr("avg(rating) AS rating"),
        expr("var_pop(rating) AS spread"),
    )
    scored = attach_vectors(cells, model, "inner", hot_keys).selectExpr(
        "user_id", "item_id", "n", "spread", "rating - prediction AS residual"
    )
    scored = materialize(scored)
    # Use the bit length, since a floating-point logarithm can round down at an exact power.
    band = expr("shiftleft(1L, (length(bin(sum(n))) - 1) & -2)")
    users = scored.groupBy("user_id").agg(band.alias("user_band"))
    items = scored.groupBy("item_id").agg(band.alias("item_band"))
    return (
        join_users_and_items(scored, users, items, hot=hot_keys)
        .groupBy("user_band", "item_band")
        .agg(
            expr("sum(n) AS n_ratings"),
            expr("sum(n * residual) / sum(n) AS mean_residual"),
            expr("sqrt(sum(n * (spread + residual * residual)) / sum(n)) AS rmse"),
        )
    )


def errors_by_month(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Compute coverage and errors per UTC month of ``rated_at``, ignoring the session time zone."""
    utc_day = "date_from_unix_date(int(floor(unix_seconds(rated_at) / 86400)))"
    return (
        with_residuals(ratings, model, "left")
        .groupBy(expr(f"trunc({utc_day}, 'month') AS rated_month"))
        .agg(
            expr("count(*) AS n_ratings"),
            expr("count(residual) AS n_scored"),
            *error_measures(),
        )
        .withColumn(
            "rated_month",
            expr("coalesce(date_format(rated_month, 'yyyy-MM'), 'unknown')"),
        )
    )


def calibration(ratings: DataFrame, model: FactorModel, band_width: float) -> DataFrame:
    """Compute the mean prediction and the mean rating for each prediction band."""
    width = f"{band_width}D"
    return (
        predict(ratings, model)
        .groupBy(expr(f"floor(prediction / {width}) * {width} AS band"))
        .agg(
            expr("count(*) AS n_ratings"),
            expr("avg(prediction) AS mean_prediction"),
            expr("avg(rating) AS mean_rating"),
        )
    )


def error_quantiles_by_item(
    ratings: DataFrame, model: FactorModel, percentiles: Sequence[int]
) -> DataFrame:
    """Compute quantiles of each item's absolute residuals, one ``p<percentile>`` column each.

    Uses approximate, mergeable sketches, so a hot item's ratings are never shuffled to one task.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    sketch = percentile_approx(F.abs("residual"), fractions, QUANTILE_ACCURACY)
    quantiles = (
        f"found[{i}] AS p{percentile}" for i, percentile in enumerate(percentiles)
    )
    return (
        with_residuals(ratings, model)
        .groupBy("item_id")
        .agg(expr("count(*) AS n_ratings"), sketch.alias("found"))
        .selectExpr("item_id", "n_ratings", *quantiles)
    )


def gradient_norms(
    ratings: DataFrame, model: FactorModel, reg_lambda: float
) -> DataFrame:
    """Compute the L2 norm of the objective's gradient with respect to each scored id's vector."""
    is_user = f"side = '{USERS}'"
    gradient_expr = (
        f"2 * ({reg_lambda}D * max(own[{{f}}]) - sum(residual * other[{{f}}]))"
    )
    scored = attach_vectors(ratings, model).selectExpr(
        "*", "rating - prediction AS residual"
    )
    return (
        explode_sides(scored, "residual", "w", "h")
        .selectExpr("*", f"if({is_user}, w, h) AS own", f"if({is_user}, h, w) AS other")
        .groupBy("side", "id")
        .agg(
            expr("count(*) AS n_ratings"),
            build_factor_array(gradient_expr, model.rank).alias("gradient"),
        )
        .withColumn("gradient_norm", sqrt(dot("gradient", "gradient", model.rank)))
        .drop("gradient")
    )


def compare_by_item(
    ratings: DataFrame, served: FactorModel, other: FactorModel
) -> DataFrame:
    """Compare both models' errors and predictions per item, on the ratings that ``served`` scores.

    The other model may have any rank, and predicts 0 where it lacks a vector.
    """
    combined_model = FactorModel(
        served.users.join(
            other.users.withColumnRenamed("vec", "other_w"), "user_id", "left"
        ),
        served.items.join(
            other.items.withColumnRenamed("vec", "other_h"), "item_id", "left"
        ),
        served.rank,
    )
    return (
        attach_vectors(ratings, combined_model)
        .withColumn("other", coalesce(dot("other_w", "other_h", other.rank), lit(0.0)))
        .groupBy("item_id")
        .agg(
            expr("count(*) AS n_ratings"),
            expr("sqrt(avg(pow(rating - prediction, 2))) AS rmse_served"),
            expr("sqrt(avg(pow(rating - other, 2))) AS rmse_other"),
            expr("avg(abs(prediction - other)) AS mean_shift"),
        )
    )
