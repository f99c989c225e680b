"""k-core decomposition of the bipartite user-item rating graph."""

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, greatest, least, lit

from rankweave.functions.vectors import constant_array
from rankweave.jvm import bind_to_session
from rankweave.model import ID_COLUMNS, ITEMS, OTHER_SIDE, USERS, union_sides
from rankweave.operators.alternation import RatingGraph
from rankweave.operators.joins import HotKeys, fits_broadcast
from rankweave.session import SHUFFLE_CLEANUP_SETTING, with_settings
from rankweave.storage import Scratch, materialize

# Rebuild the graph once pruning is expected to reduce its edge count by at least this factor.
MIN_SHRINK_FACTOR = 3


def core_numbers(ratings: DataFrame) -> DataFrame:
    """Return each id's degree and core number as ``(side, id, n_cells, core)``.

    Every node of the k-core has at least k neighbors inside it. A node's degree is an upper bound
    on its core number, and so is the largest h such that h neighbors have bounds of h or more (the
    h-index). Tightening the bounds in this way until convergence gives the core numbers (Montresor,
    De Pellegrini and Miorandi, IEEE TPDS 2013).

    Level k has *converged* once an iteration lowers no bound from at least k to below k: the nodes
    with bounds of at least k are then the k-core. Most levels converge in a few iterations, while
    the highest ones, or those of a sparse chain, may take very many. Edges whose smaller endpoint
    bound is on a converged level no longer affect the result, so they are pruned and the many late
    iterations run on a small graph.
    """
    spark = with_settings(ratings.sparkSession, {SHUFFLE_CLEANUP_SETTING: True})
    hot_keys = HotKeys(ratings, "user_id", "item_id")
    graph = _build_graph(
        bind_to_session(ratings, spark).select("user_id", "item_id").distinct(),
        hot_keys,
    )
    with Scratch(spark) as user_scratch, Scratch(spark) as item_scratch, Scratch(
        spark
    ) as scratch:
        items = item_scratch.keep(
            graph.ratings.groupBy("item_id").agg(count("*").alias("core"))
        )
        n_edges, partial_results = items.agg(F.sum("core")).first()[0] or 0, []
        # A k-core has at least k² edges. This cap limits hot-key histograms and the level count.
        max_core = int(n_edges**0.5) + 1
        items = items.withColumn("core", least("core", lit(max_core)))
        users, active_levels = None, set(range(1, max_core + 1))
        while active_levels:
            lower_bound, tightened = _core_lower_bound(
                "before", active_levels, max_core
            ), _tighten_bounds(graph, USERS, items)
            # A bound can only fall below a converged level after edges have been pruned.
            users = user_scratch.keep_only(
                _clamp_bounds(tightened, users, lower_bound)
                if partial_results
                else tightened
            )
            items = item_scratch.keep_only(
                _clamp_bounds(_tighten_bounds(graph, ITEMS, users), items, lower_bound)
            )
            crossed_levels = items.filter("core < before").selectExpr(
                "explode(sequence(core + 1, before))"
            )
            active_levels = {level for (level,) in crossed_levels.distinct().collect()}

            lower_bound = _core_lower_bound("core", active_levels, max_core)
            bounds = union_sides(users.drop("before"), items.drop("before"))
            # Estimate active edges: a node with bound b has about b neighbors with bounds >= b.
            n_active_edges = (
                bounds.filter(lower_bound < col("core")).agg(F.sum("core")).first()[0]
                or 0
            )
            if n_active_edges * MIN_SHRINK_FACTOR <= n_edges:
                partial_results.append(
                    scratch.keep(bounds.withColumn("core", lower_bound))
                )
                if active_levels:
                    edges = _filter_active_edges(
                        graph, hot_keys, users, items, active_levels
                    )
                    graph, n_edges = (
                        _build_graph(scratch.keep(edges), hot_keys),
                        n_active_edges,
                    )
        max_exprs = (F.max(name).alias(name) for name in ("n_cells", "core"))
        cores = (
            reduce(DataFrame.union, partial_results)
            .groupBy("side", "id")
            .agg(*max_exprs)
        )
        return bind_to_session(materialize(cores), ratings.sparkSession)


def _build_graph(edges: DataFrame, hot_keys: HotKeys) -> RatingGraph:
    return RatingGraph(edges.withColumn("rating", lit(1.0)), hot_keys)


def _tighten_bounds(graph: RatingGraph, side: str, neighbors: DataFrame) -> DataFrame:
    """Recompute one side's bounds as the h-index of each id's histogram of neighbor bounds."""
    key = ID_COLUMNS[side]
    other_side = OTHER_SIDE[side]
    bounds = neighbors.selectExpr(ID_COLUMNS[other_side], "core AS bound")
    histograms = graph.across(other_side, bounds, 1, "bound").agg(count("*").alias("n"))
    window = Window.partitionBy(key).orderBy(desc("bound"))
    cumulative_count = F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        histograms.withColumn("seen", cumulative_count)
        .groupBy(key)
        .agg(expr("sum(n) AS n_cells"), expr("max(least(bound, seen)) AS core"))
    )


def _clamp_bounds(
    bounds: DataFrame, prev_bounds: DataFrame, lower_bound: Column
) -> DataFrame:
    """Add the previous bound as ``before`` and clamp ``core`` to at least ``lower_bound``."""
    key = bounds.columns[0]
    joined = bounds.join(prev_bounds.selectExpr(key, "core AS before"), key)
    return joined.withColumn("core", greatest("core", lower_bound))


def _core_lower_bound(
    bound_column: str, active_levels: set[int], max_core: int
) -> Column:
    """Return the highest converged level up to ``bound_column``, a lower bound on the core."""
    lower_bounds = accumulate(
        (0 if level in active_levels else level for level in range(max_core + 1)), max
    )
    return constant_array(list(lower_bounds), "bigint")[col(bound_column).cast("int")]


def _filter_active_edges(
    graph: RatingGraph,
    hot_keys: HotKeys,
    users: DataFrame,
    items: DataFrame,
    active_levels: set[int],
) -> DataFrame:
    """Keep the edges whose smaller endpoint bound is on a level that has not converged."""
    edges = graph.ratings
    for side, bounds in ((USERS, users), (ITEMS, items)):
        key = ID_COLUMNS[side]
        candidates = bounds.filter(f"core >= {min(active_levels)}").selectExpr(
            key, f"core AS {side}"
        )
        edges = hot_keys.join(
            edges, candidates, key, small=fits_broadcast(candidates.count(), 2)
        )
    return edges.filter(least(USERS, ITEMS).isin(active_levels)).select(
        "user_id", "item_id"
    )
