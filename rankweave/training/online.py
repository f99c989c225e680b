"""Online updates of user vectors, with one gradient step per new rating and fixed item vectors.

With ``h`` fixed, each step is an affine map of ``w``, and so is any sequence of steps. To handle
skew, a hot user's events are split into bounded runs that are replayed in separate tasks: the first
from the user's current vector, and the rest from the zero vector and each unit vector. The results
determine each run's affine map, and composing the maps is equivalent to applying all steps
sequentially.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from rankweave.kernels.arrays import as_lists, as_matrix, flatten
from rankweave.operators.joins import HotKeys
from rankweave.operators.numbering import rank_within

EVENTS_PER_RUN = 8192


def adapt_users(
    events: DataFrame,
    users: DataFrame,
    items: DataFrame,
    rank: int,
    learning_rate: float,
    reg_lambda: float,
    events_per_run: int = EVENTS_PER_RUN,
) -> DataFrame:
    """Apply rating events to user vectors and return only the updated ``users`` rows.

    Events must come after the user's ``last_event_id``. A user's n-th event, ordered by
    ``event_id``, applies ``w += 2 * learning_rate * ((rating - w @ h) * h - reg_lambda * w / n)``.

    Args:
        events: ``(event_id, user_id, item_id, rating)``. Duplicates and events for unknown users
            or items are dropped.
        users: ``(user_id, vec, n_events, last_event_id)``.
        items: ``(item_id, vec)``.
    """
    hot_keys = HotKeys(events, "user_id", "item_id")
    deduplicated = events.select("event_id", "user_id", "item_id", "rating").distinct()
    with_items = hot_keys.join(
        deduplicated, items.withColumnRenamed("vec", "h"), "item_id"
    )
    enriched = hot_keys.join(with_items, users, "user_id")
    runs = (
        rank_within(enriched, "user_id", ["event_id"], "turn", hot_keys)
        .groupBy("user_id", expr(f"turn DIV {events_per_run} AS run"))
        .agg(
            expr("first(vec) AS vec"),
            expr("max(n_events + turn + 1) AS n_events"),
            expr("max(event_id) AS last_event_id"),
            expr("sort_array(collect_list(struct(turn, rating, h))) AS steps"),
        )
    )
    # Probe -1 uses the actual ratings to get a run's offset; probe f uses zeros to get column f.
    unit_vector_sql = f"transform(sequence(0, {rank - 1}), f -> double(f = probe))"
    probe_results = (
        runs.selectExpr(
            "*", f"explode(sequence(-1, if(run = 0, -1, {rank - 1}))) AS probe"
        )
        .selectExpr(
            "*",
            f"if(run = 0, vec, {unit_vector_sql}) AS start",
            "if(probe < 0, steps.rating, array_repeat(0D, size(steps))) AS ratings",
        )
        .withColumn("reached", _build_replay_expr(rank, learning_rate, reg_lambda))
    )
    aggs = [
        expr("max(n_events) AS n_events"),
        expr("max(last_event_id) AS last_event_id"),
    ]
    affine_map_sql = (
        "transform(m[0], (offset, g) -> "
        f"aggregate(sequence(0, {rank - 1}), offset, (x, f) -> x + w[f] * m[f + 1][g]))"
    )
    return (
        probe_results.groupBy("user_id", "run")
        .agg(
            expr("sort_array(collect_list(struct(probe, reached))).reached AS affine"),
            *aggs,
        )
        .groupBy("user_id")
        .agg(
            expr("sort_array(collect_list(struct(run, affine))).affine AS maps"), *aggs
        )
        .selectExpr(
            "user_id",
            f"aggregate(slice(maps, 2, size(maps)), maps[0][0], (w, m) -> {affine_map_sql}) AS vec",
            "n_events",
            "last_event_id",
        )
    )


def _build_replay_expr(rank: int, learning_rate: float, reg_lambda: float) -> Column:
    @arrow_udf("array<double>")
    def replay(
        starts: pa.Array, last_n: pa.Array, ratings: pa.Array, items: pa.Array
    ) -> pa.Array:
        vectors = as_matrix(starts, rank).copy()
        lengths = ratings.value_lengths().to_numpy()
        flat_ratings = flatten(ratings)
        item_vectors = as_matrix(items.flatten(), rank)
        offsets = np.cumsum(lengths) - lengths
        first_n = last_n.to_numpy() - lengths + 1
        active_rows = np.arange(len(vectors))
        for step in range(lengths.max(initial=0)):
            active_rows = active_rows[lengths[active_rows] > step]
            w = vectors[active_rows]
            h = item_vectors[offsets[active_rows] + step]
            errors = flat_ratings[offsets[active_rows] + step] - (w * h).sum(axis=1)
            decay = reg_lambda / (first_n[active_rows] + step)
            vectors[active_rows] = w + 2 * learning_rate * (
                errors[:, None] * h - decay[:, None] * w
            )
        return as_lists(vectors)

    return replay("start", "n_events", "ratings", "steps.h")
