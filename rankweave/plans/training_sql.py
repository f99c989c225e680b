"""Stratified SGD in DuckDB SQL, used to build the training queries' ``*_SQL`` constants.

An update depends only on the previous updates of its user and item. A recursive CTE tracks each
vector's next update number and applies an update once it is next for both of its vectors.
"""

from collections.abc import Mapping

from rankweave.training.config import PER_UPDATE, TrainingConfig

WEIGHT_COLUMNS_SQL = (
    "side, id, (generate_subscripts(vec, 1) - 1)::INT AS factor, unnest(vec) AS weight"
)


def build_training_sql(
    run: TrainingConfig, strata: range | None = None, random_init: bool = False
) -> str:
    """Build SQL for ``(side, id, vec)`` after the sub-epochs in ``strata`` (all by default).

    Training starts from the supplied factors, or from seeded random ones if ``random_init`` is set.
    """
    num_blocks = run.num_blocks
    strata = strata or range(run.sub_epochs)
    decay_step = "1000 + t * n + step" if run.schedule == PER_UPDATE else "101 + t"
    lower_bound = "0" if run.nonnegative else "'-inf'::DOUBLE"
    random_weight = (
        f"('0x' || md5(concat_ws(':', {run.seed}, side, idx, f))[:8])::BIGINT / {2**32}"
    )
    initial_vec = (
        f"list_transform(range({run.rank}), lambda f: {random_weight})"
        if random_init
        else "vec"
    )

    def build_update_sql(vec_col: str, other_vec_col: str, count_col: str) -> str:
        delta = (
            f"2 * rate * (e * {other_vec_col}[f] - {run.reg_lambda} * x / {count_col})"
        )
        return f"list_transform({vec_col}, lambda x, f: greatest(x + {delta}, {lower_bound}))"

    return f"""
    WITH RECURSIVE stepped AS (
        SELECT *, ((j - i) % {num_blocks} + {num_blocks}) % {num_blocks} AS s, count(*) OVER () AS n,
               row_number() OVER (PARTITION BY s, i % {num_blocks} ORDER BY i, j, rating) - 1 AS step
        FROM encoded
    ), numbered AS (
        SELECT *, pow({decay_step}, -{run.beta}) AS rate,
               row_number() OVER (ORDER BY t, s, i % {num_blocks}, step) AS turn
        FROM stepped, range({run.epochs}) epochs(t)
        WHERE t * {num_blocks} + s >= {strata.start} AND t * {num_blocks} + s < {strata.stop}
    ), updates AS MATERIALIZED (
        SELECT *, lead(turn) OVER (PARTITION BY i ORDER BY turn) AS user_next,
               lead(turn) OVER (PARTITION BY j ORDER BY turn) AS item_next
        FROM numbered
    ), first_turns AS (
        SELECT 'W' AS side, user_id AS id, min(turn) AS turn FROM updates GROUP BY user_id
        UNION ALL
        SELECT 'H', item_id, min(turn) FROM updates GROUP BY item_id
    ), state(side, id, turn, vec) USING KEY (side, id) AS (
        SELECT side, id, turn, list_transform({initial_vec}, lambda x: greatest(x, {lower_bound}))
        FROM dense LEFT JOIN first_turns USING (side, id)
        UNION ALL
        SELECT unnest(['W', 'H']), unnest([user_id, item_id]), unnest([user_next, item_next]),
               unnest([new_w, {build_update_sql("h", "new_w", "n_j")}])
        FROM (
            SELECT *, {build_update_sql("w", "h", "n_i")} AS new_w
            FROM (
                SELECT updates.*, u.vec AS w, v.vec AS h, rating - list_dot_product(w, h) AS e
                FROM recurring.state u JOIN recurring.state v USING (turn) JOIN updates USING (turn)
                WHERE u.side = 'W' AND v.side = 'H'))
    )
    SELECT side, id, vec FROM state"""


def build_losses_sql(label: str, model_queries: Mapping[int, str]) -> str:
    """Build SQL for ``(label, loss, row_loss)`` per labeled :func:`build_training_sql` query."""
    loss_queries = (
        f"""(
    WITH trained AS MATERIALIZED ({model_query})
    SELECT {label_value} AS {label},
           coalesce(sum((total - list_dot_product(u.vec, v.vec)) ** 2), 0) AS loss,
           coalesce(sum((rating - list_dot_product(u.vec, v.vec)) ** 2), 0) AS row_loss
    FROM (SELECT *, sum(rating) OVER (PARTITION BY user_id, item_id) AS total FROM usable)
    JOIN trained u ON u.side = 'W' AND u.id = user_id
    JOIN trained v ON v.side = 'H' AND v.id = item_id)"""
        for label_value, model_query in model_queries.items()
    )
    return " UNION ALL ".join(f" SELECT * FROM {query}" for query in loss_queries)
