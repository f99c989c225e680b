"""Connected components of the bipartite user-item rating graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from rankweave.kernels.arrays import gather_tables
from rankweave.model import ITEMS, USERS, union_sides
from rankweave.operators.joins import skew_join
from rankweave.storage import Scratch, materialize

# Maximum number of edges that one task processes at a time.
EDGES_PER_TASK = 1_000_000


def connected_components(
    ratings: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(side, id, component_id, n_users, n_items)`` for every user and item.

    ``component_id`` is the smallest user id in the component. Each user is first contracted into
    their rated item with the smallest id, which leaves a much smaller item-only graph.
    """
    with Scratch(ratings.sparkSession) as scratch:
        pairs = scratch.keep(ratings.select("user_id", "item_id").distinct())
        user_nodes = scratch.keep(
            pairs.groupBy("user_id").agg(expr("min(item_id) AS node"))
        )
        edges = skew_join(pairs, user_nodes, "user_id").selectExpr(
            "node AS a", "item_id AS b"
        )
        item_nodes = pairs.selectExpr("item_id", "item_id AS node").distinct()
        roots = component_roots(edges, scratch, edges_per_task)
        members = scratch.keep(
            remap_column(union_sides(user_nodes, item_nodes), "node", roots)
        )
        components = members.groupBy("node").agg(
            expr(f"min(id) FILTER (WHERE side = '{USERS}') AS component_id"),
            expr(f"count_if(side = '{USERS}') AS n_users"),
            expr(f"count_if(side = '{ITEMS}') AS n_items"),
        )
        return materialize(skew_join(members, components, "node").drop("node"))


def component_roots(
    edges: DataFrame,
    scratch: Scratch,
    edges_per_task: int = EDGES_PER_TASK,
    depth: int = 0,
) -> DataFrame:
    """Return an ``(old, new)`` mapping from the nodes of ``(a, b)`` edges to their component roots.

    A node missing from the mapping is its own root.

    Every task first reduces its edges to a spanning forest. If too many remain for one task, each
    node is contracted into the one with the lowest random priority among itself and its neighbors.
    That removes a constant fraction of the nodes, so recursion depth is logarithmic even for a long
    chain.
    """

    def to_star_edges(batches):
        return map(star_edges, gather_tables(batches, edges_per_task))

    forests = scratch.keep(
        edges.filter("a != b")
        .mapInArrow(to_star_edges, "a bigint, b bigint")
        .distinct()
    )
    if forests.count() <= edges_per_task:
        return (
            forests.repartition(1)
            .mapInArrow(to_star_edges, "a bigint, b bigint")
            .toDF("old", "new")
        )

    neighbors = forests.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (old, neighbor)"
    )
    merge_target = expr(f"min_by(neighbor, xxhash64({depth}, neighbor)) AS new")
    merges = scratch.keep(neighbors.groupBy("old").agg(merge_target))
    merged_edges = remap_column(remap_column(forests, "a", merges), "b", merges)
    roots = component_roots(merged_edges, scratch, edges_per_task, depth + 1)
    return scratch.keep(remap_column(merges, "new", roots))


def star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root, the smallest node in its component."""
    nodes, endpoints = np.unique(
        np.column_stack(edges.columns).ravel(), return_inverse=True
    )
    parents = np.arange(len(nodes))
    endpoints = endpoints.reshape(-1, 2)
    while len(endpoints):
        np.minimum.at(parents, endpoints.max(axis=1), endpoints.min(axis=1))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    is_non_root = parents != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[parents[is_non_root]]})


def remap_column(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace a column's values using an ``(old, new)`` mapping; unmapped values are unchanged."""
    joined = skew_join(df, mapping.toDF(column, "_new"), column, "left")
    return joined.withColumn(column, coalesce("_new", column)).select(df.columns)
