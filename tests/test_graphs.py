"""Test the graph algorithms against reference implementations."""

import heapq
import random
import statistics
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from curbline.operators import graphs
from curbline.plans import movement
from tests.support import assert_rows_equal, create_df, read_table_rows

EDGES_SCHEMA = "graph int, source bigint, target bigint, weight double"


def solved_page_rank(edges: dict, damping: float) -> list[tuple]:
    nodes = sorted({node for edge in edges for node in edge})
    adjacency = np.array(
        [[edges.get((source, target), 0.0) for target in nodes] for source in nodes]
    )
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition = (adjacency / adjacency.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return list(zip(nodes, scores.tolist()))


def dijkstra(edges: dict) -> list[tuple]:
    adjacency, paths = defaultdict(list), []
    for (source, target), weight in edges.items():
        adjacency[source].append((target, weight))
    for source in list(adjacency):
        min_costs, queue = {}, [(0.0, 0, source)]
        while queue:
            distance, hops, node = heapq.heappop(queue)
            if node not in min_costs:
                min_costs[node] = (distance, hops)
                for target, weight in adjacency[node]:
                    if target not in min_costs:
                        heapq.heappush(queue, (distance + weight, hops + 1, target))
        paths += [
            (source, target, *cost)
            for target, cost in min_costs.items()
            if target != source
        ]
    return paths


def solve_per_graph(solver, edges_by_graph: dict, *args) -> list[tuple]:
    return [
        (graph, *row)
        for graph, edges in edges_by_graph.items()
        for row in solver(edges, *args)
    ]


@pytest.fixture
def small_graphs() -> dict:
    """Return graphs with self-loops, dangling nodes, unreachable nodes, large IDs and many ties."""
    rng = random.Random(3)
    nodes = [-5, 0, 2**62, 2**62 + 1, *range(1, 9)]
    random_edges = {
        (rng.choice(nodes[2:]), rng.choice(nodes)): rng.choice([0.5, 1.0, 1.5])
        for _ in range(25)
    }
    return {
        1: random_edges,
        2: {(1, 2): 1.0, (2, 3): 1.0, (1, 3): 2.0, (3, 4): 1.0, (1, 4): 9.0},
        3: {(7, 7): 1.0},
    }


def create_edges_df(spark, edges_by_graph: dict):
    return create_df(
        spark,
        EDGES_SCHEMA,
        [
            (graph, *edge, edges[edge])
            for graph, edges in edges_by_graph.items()
            for edge in edges
        ],
    )


def test_page_rank(spark, small_graphs):
    assert_rows_equal(
        graphs.page_rank(create_edges_df(spark, small_graphs)),
        solve_per_graph(solved_page_rank, small_graphs, 0.85),
    )


def test_page_rank_on_long_path_ending_in_cycle(spark):
    edges_by_graph = {1: dict.fromkeys([*pairwise(range(12)), (11, 9)], 1.0)}
    assert_rows_equal(
        graphs.page_rank(create_edges_df(spark, edges_by_graph)),
        solve_per_graph(solved_page_rank, edges_by_graph, 0.85),
    )


def test_shortest_paths(spark, small_graphs):
    assert_rows_equal(
        graphs.shortest_paths(create_edges_df(spark, small_graphs)),
        solve_per_graph(dijkstra, small_graphs),
    )


def test_connected_components(spark):
    nodes = random.Random(5).sample(range(-100, 100), 150)
    chain, star, (isolated,) = nodes[:100], nodes[100:149], nodes[149:]
    edge_pairs = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        (isolated, isolated),
    ]
    edges = create_edges_df(
        spark,
        {
            1: dict.fromkeys(edge_pairs, 1.0),
            2: {(chain[0], isolated): 1.0, (isolated, chain[0]): 1.0},
        },
    )
    components = [(1, chain), (1, star), (1, [isolated]), (2, [chain[0], isolated])]
    expected = [
        (graph, node, min(members)) for graph, members in components for node in members
    ]
    assert_rows_equal(graphs.connected_components(edges), expected)


def aggregate_routes_by_year(data_dir: str, predicate, agg_func) -> dict:
    trip_times = defaultdict(lambda: defaultdict(list))
    for trip in read_table_rows(data_dir, "hv_trips"):
        route = trip["pulocationid"], trip["dolocationid"]
        if None not in route and predicate(*route, trip["trip_time"] or 0):
            trip_times[trip["source_year"]][route].append(trip["trip_time"])
    return {
        year: {route: float(agg_func(routes[route])) for route in routes}
        for year, routes in trip_times.items()
    }


def test_zone_rank_matches_exact_page_rank(spark, data_dir):
    route_counts = aggregate_routes_by_year(data_dir, lambda *_: True, len)
    assert_rows_equal(
        movement.zone_rank(spark, data_dir),
        solve_per_graph(solved_page_rank, route_counts, 0.85),
    )


def test_zone_travel_times(spark, data_dir):
    median_times = aggregate_routes_by_year(
        data_dir,
        lambda source, target, duration: source != target and 60 <= duration <= 10800,
        statistics.median,
    )
    assert_rows_equal(
        movement.zone_travel_times(spark, data_dir),
        solve_per_graph(dijkstra, median_times),
    )
