"""Input loaders, default settings and SQL views shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from rankweave.model import FactorModel
from rankweave.operators.factors import pack_cells
from rankweave.operators.ratings import usable_ratings
from rankweave.sources.tables import read_table
from rankweave.sources.versions import VersionedFolder
from rankweave.storage import new_temp_path

SERVED_RANK = 8
START_RANK = 3
REG_LAMBDA = 0.1
# The served model was not trained on ratings at or after this time, so they are a fair holdout set.
HOLDOUT_START = "2024-11-01T00:00:00Z"


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating log rows that have non-null user and item ids and a finite rating."""
    return usable_ratings(read_table(spark, data_dir, "ratings"))


def load_stored_model(
    spark: SparkSession, data_dir: str, rank: int = SERVED_RANK
) -> FactorModel:
    """Load the served model as stored, including invalid vectors."""
    users, items = (
        read_table(spark, data_dir, name) for name in ("user_factors", "item_factors")
    )
    return FactorModel(users, items, rank)


def load_served_model(
    spark: SparkSession, data_dir: str, rank: int = SERVED_RANK
) -> FactorModel:
    """Load the served model, dropping invalid vectors."""
    return load_stored_model(spark, data_dir, rank).without_damaged()


def load_start_model(
    spark: SparkSession, data_dir: str, rank: int = START_RANK
) -> FactorModel:
    """Load the caller-supplied initial factors and assemble their COO entries into vectors."""
    w_cells, h_cells = (
        read_table(spark, data_dir, name) for name in ("w_cells", "h_cells")
    )
    return pack_cells(w_cells, h_cells, rank)


def output_path(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a new temporary path on shared storage."""
    return out_dir or new_temp_path(spark, "results")


def publish_table(df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Publish ``df`` as table ``name``, then read it back and return it."""
    folder = VersionedFolder(df.sparkSession, output_path(df.sparkSession, out_dir))
    return folder.publish({name: df}).read(name)


# Shared CTE prefix for the ``*_SQL`` constants, which express each query's result in DuckDB SQL.
VIEWS = """
WITH usable AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)
), sided AS (
    SELECT 'W' AS side, user_id AS id, item_id AS other_id, rating, rated_at FROM usable
    UNION ALL
    SELECT 'H', item_id, user_id, rating, rated_at FROM usable
), id_index AS (
    SELECT side, id, row_number() OVER (PARTITION BY side ORDER BY id) - 1 AS idx,
           count(*) AS n_ratings
    FROM sided GROUP BY side, id
), encoded AS (
    SELECT user_id, item_id, u.idx AS i, t.idx AS j, rating, u.n_ratings AS n_i, t.n_ratings AS n_j
    FROM usable
    JOIN id_index u ON u.side = 'W' AND u.id = user_id
    JOIN id_index t ON t.side = 'H' AND t.id = item_id
), stored AS (
    SELECT 'W' AS side, user_id AS id, vec FROM user_factors
    UNION ALL
    SELECT 'H', item_id, vec FROM item_factors
), served AS (
    SELECT * FROM stored WHERE len(vec) = 8 AND len(list_filter(vec, lambda x: isfinite(x))) = 8
), users AS MATERIALIZED (
    SELECT id AS user_id, vec AS w FROM served WHERE side = 'W'
), items AS MATERIALIZED (
    SELECT id AS item_id, vec AS h FROM served WHERE side = 'H'
), scored AS (
    SELECT *, list_dot_product(w, h) AS prediction, rating - list_dot_product(w, h) AS residual
    FROM usable JOIN users USING (user_id) JOIN items USING (item_id)
), products AS NOT MATERIALIZED (
    SELECT user_id, item_id, list_dot_product(w, h) AS prediction FROM users, items
), cells AS (
    SELECT 'W' AS side, user_id AS id, factor, weight FROM w_cells
    UNION ALL
    SELECT 'H', item_id, factor, weight FROM h_cells
), packed AS (
    SELECT side, id, [coalesce(max(weight) FILTER (factor = 0 AND isfinite(weight)), 0),
                      coalesce(max(weight) FILTER (factor = 1 AND isfinite(weight)), 0),
                      coalesce(max(weight) FILTER (factor = 2 AND isfinite(weight)), 0)] AS vec
    FROM cells WHERE factor BETWEEN 0 AND 2 GROUP BY side, id
), dense AS (
    SELECT side, idx, id, coalesce(vec, [0, 0, 0]::DOUBLE[]) AS vec
    FROM id_index LEFT JOIN packed USING (side, id)
), latest_changes AS (
    SELECT * FROM rating_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND changed_at IS NOT NULL
      AND (change_kind = 'delete' OR change_kind = 'set' AND isfinite(rating))
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY changed_at DESC, event_id DESC) = 1
)"""


def linear_solve_sql(equations: str, width: int) -> str:
    """Build SQL that solves positive definite systems by Gauss-Jordan elimination.

    ``equations`` names a table of ``(system, r, entries)``, where ``entries`` is row ``r`` of the
    augmented matrix (right-hand side last). The query returns ``(system, solution)``.
    """
    return f"""
    WITH RECURSIVE reduced AS (
        SELECT 0 AS done, system, r, entries FROM {equations}
        UNION ALL
        SELECT p.r::INT, x.system, x.r, list_transform(x.entries, lambda v, c:
            if(x.r = p.r, v / p.entries[p.r], v - x.entries[p.r] * p.entries[c] / p.entries[p.r]))
        FROM reduced x JOIN reduced p ON p.system = x.system AND p.r = x.done + 1
    )
    SELECT system, list(entries[-1] ORDER BY r) AS solution
    FROM reduced WHERE done = {width} GROUP BY system"""
