import random
from collections import defaultdict
from rankweave.operators.components import connected_components
from rankweave.operators.cores import core_numbers
from rankweave.plans import matrix
from rankweave.session import create_small_dataframe
from tests.brute_force import read_rating_triples
from tests.compare import assert_same_rows


def flood_fill(edges) -> list[tuple]:
    adjacency = defaultdict(set)
    rows = []
    visited = set()
    for user, item, *_ in edges:
        adjacency["W", user].add(("H", item))
        adjacency["H", item].add(("W", user))
    for start in adjacency:
        component, frontier = set(), {start} - visited
        while frontier:
            component |= frontier
            frontier = {
                neighbor for node in frontier for neighbor in adjacency[node]
            } - component
        users = [key for side, key in component if side == "W"]
        summary = (min(users, default=None), len(users), len(component) - len(users))
        rows += [(*node, *summary) for node in component]
        visited |= component
    return rows


def test_rating_components_match_brute_force(spark, any_dir):
    result = matrix.rating_components(spark, any_dir)
    assert result.columns == ["side", "id", "component_id", "n_users", "n_items"]
    assert_same_rows(result, flood_fill(read_rating_triples(any_dir)))


def test_components_of_chains_and_stars_spanning_multiple_tasks(spark, as_if_huge):
    items = random.Random(3).sample(range(-500, 500), 301)
    chain = [
        (user, item)
        for user in range(300)
        for item in items[user : user + 2]
        if user != 200
    ]
    hot_user = [(-1, item) for item in range(1000, 1100)]
    hot_item = [(user, 2000) for user in range(2000, 2100)]
    edges = chain + hot_user + hot_item
    edges_df = create_small_dataframe(spark, edges, "user_id bigint, item_id bigint")
    assert_same_rows(
        connected_components(edges_df, edges_per_task=80), flood_fill(edges)
    )


def compute_core_numbers(edges) -> list[tuple]:
    """Compute k-core numbers by repeatedly removing a node of minimum degree."""
    adjacency, rows, core = defaultdict(set), [], 0
    for user, item, *_ in edges:
        adjacency["W", user].add(("H", item))
        adjacency["H", item].add(("W", user))
    degrees = {node: len(neighbors) for node, neighbors in adjacency.items()}
    while adjacency:
        node = min(adjacency, key=lambda node: len(adjacency[node]))
        core = max(core, len(adjacency[node]))
        rows.append((*node, degrees[node], core))
        for neighbor in adjacency.pop(node):
            adjacency[neighbor].remove(node)
    return rows


def test_rating_cores_match_brute_force(spark, any_dir):
    result = matrix.rating_cores(spark, any_dir)
    assert result.columns == ["side", "id", "n_cells", "core"]
    assert_same_rows(result, compute_core_numbers(read_rating_triples(any_dir)))


def test_core_numbers_of_biclique_chain_cycle_and_star(spark, as_if_huge):
    edges = [(user, item) for user in range(4) for item in range(3)]
    edges += [(user, item) for user in range(4, 9) for item in (user - 2, user - 1)]
    edges += [(100 + n, 100 + (n + step) % 5) for n in range(5) for step in (0, 1)]
    edges += [(user, 0) for user in range(200, 260)]
    rows = [(*edge, 1.0) for edge in edges]
    ratings_df = create_small_dataframe(
        spark, rows, "user_id bigint, item_id bigint, rating double"
    )
    assert {row[3] for row in compute_core_numbers(edges)} == {1, 2, 3}
    assert_same_rows(core_numbers(ratings_df), compute_core_numbers(edges))
