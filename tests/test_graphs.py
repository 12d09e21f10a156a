"""Test the graph algorithms against single-machine reference implementations."""

import heapq
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from skytally.network import queries
from skytally.operators import graph
from skytally.operators.communities import find_communities
from skytally.sql_statements import expand_includes
from tests.builders import make_df
from tests.compare import assert_rows, collect_rows, sql_rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_routes(data_dir, columns, clauses=""):
    return sql_rows(
        data_dir,
        f"SELECT {columns} FROM {expand_includes('{{routed_positions}}')} {clauses}",
    )


def build_adjacency(edges):
    neighbours = defaultdict(set)
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    return neighbours


def shortest_distances(source, get_out_edges):
    distances, frontier = {}, [(0, source)]
    while frontier:
        distance, node = heapq.heappop(frontier)
        if node not in distances:
            distances[node] = distance
            for neighbour, weight in get_out_edges(node):
                heapq.heappush(frontier, (distance + weight, neighbour))
    return distances


def exact_pagerank(edges):
    index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    weights = np.zeros((len(index), len(index)))
    for source, target, weight in edges:
        weights[index[target], index[source]] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(index)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(index), 0.15 / len(index)))
    return dict(zip(index, scores))


def modularity(edges, community):
    total_weight = sum(edge[2] for edge in edges)
    internal_weight = 0
    strength = Counter()
    for left, right, weight in edges:
        internal_weight += weight * (community[left] == community[right])
        strength[community[left]] += weight
        strength[community[right]] += weight
    return internal_weight / total_weight - sum(
        (value / (2 * total_weight)) ** 2 for value in strength.values()
    )


def assert_locally_optimal(edges, community):
    moves = {
        (node, community[neighbour])
        for edge in edges
        for node, neighbour in itertools.permutations(edge[:2])
    }
    move_candidates = (
        community | {node: target}
        for node, target in moves | {(node, "new") for node in community}
    )
    merge_candidates = (
        {
            node: target if label == source else label
            for node, label in community.items()
        }
        for source, target in {(community[node], target) for node, target in moves}
    )
    best_score = max(
        modularity(edges, candidate)
        for candidate in itertools.chain(move_candidates, merge_candidates)
    )
    assert best_score <= modularity(edges, community) + 0.002


def test_pagerank_matches_exact_solution_within_tolerance(spark, data_dir):
    scores = dict(queries.airport_pagerank(spark, data_dir).collect())
    edges = query_routes(
        data_dir, "origin, destination, count(DISTINCT id)", "GROUP BY ALL"
    )
    assert scores == pytest.approx(exact_pagerank(edges), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


@pytest.mark.parametrize(
    "edges",
    [
        [(leaf, 0, 1) for leaf in range(2, 30)] + [(0, 1, 1), (1, 0, 1), (40, 41, 1)],
        [(node, node + 1, 1) for node in (*range(20), *range(30, 40))] + [(40, 37, 1)],
    ],
    ids=["trap", "chains with and without a loop"],
)
def test_pagerank_converges_on_slowly_mixing_graphs(spark, edges):
    scores = dict(
        graph.pagerank(
            make_df(spark, "node int, other int, weight int", edges)
        ).collect()
    )
    assert scores == pytest.approx(exact_pagerank(edges), rel=1e-3)


def test_airline_components_match_graph_traversal(spark, data_dir):
    edges = query_routes(
        data_dir,
        "airline_icao, origin, destination",
        "SEMI JOIN airlines ON icao = airline_icao",
    )
    neighbours = build_adjacency(
        ((airline, left), (airline, right)) for airline, left, right in edges
    )
    reachable = {
        node: shortest_distances(node, lambda u: ((v, 1) for v in neighbours[u]))
        for node in neighbours
    }
    expected = [
        (*node, min(component)[1], len(component))
        for node, component in reachable.items()
    ]
    assert_rows(queries.airline_network_components(spark, data_dir), expected)


def test_connected_components_converges_on_long_shuffled_chains(spark):
    rng = random.Random(5)
    chains = [rng.sample(range(start, start + 300), 300) for start in (0, 300)]
    edges_df = make_df(
        spark,
        "node int, other int",
        [edge for chain in chains for edge in itertools.pairwise(chain)],
    )
    assert_rows(
        graph.connected_components(edges_df),
        [(node, node // 300 * 300) for node in range(600)],
    )


def test_hub_shortest_paths_match_dijkstra(spark, data_dir):
    out_edges = defaultdict(list)
    for origin, *leg in query_routes(
        data_dir,
        "DISTINCT origin, destination, direct_km",
        "WHERE direct_km IS NOT NULL",
    ):
        out_edges[origin].append(leg)
    top_hubs_clauses = "WHERE direct_km IS NOT NULL GROUP BY origin ORDER BY count(DISTINCT id) DESC, origin LIMIT 5"
    expected = []
    for (hub,) in query_routes(data_dir, "origin", top_hubs_clauses):
        hops = shortest_distances(
            hub, lambda node: ((neighbour, 1) for neighbour, _ in out_edges[node])
        )
        expected += [
            (hub, node, hops[node], float(km))
            for node, km in shortest_distances(hub, out_edges.__getitem__).items()
        ]
    assert_rows(queries.hub_shortest_paths(spark, data_dir), expected)


def test_core_numbers_match_k_core_peeling(spark, data_dir):
    neighbours = build_adjacency(query_routes(data_dir, "origin, destination"))
    degrees = {node: len(adjacent) for node, adjacent in neighbours.items()}
    core = 0
    expected = []
    while degrees:
        node = min(degrees, key=degrees.get)
        core = max(core, degrees.pop(node))
        expected.append((node, len(neighbours[node]), core))
        for neighbour in neighbours[node] & degrees.keys():
            degrees[neighbour] -= 1
    assert_rows(queries.airport_core_numbers(spark, data_dir), expected)


def test_airport_communities_are_locally_optimal_within_tolerance(spark, data_dir):
    edge_columns = (
        "least(origin, destination), greatest(origin, destination), count(DISTINCT id)"
    )
    edges = query_routes(data_dir, edge_columns, "GROUP BY ALL")
    rows = collect_rows(queries.airport_communities(spark, data_dir))
    community = {iata: label for iata, _, label in rows}
    assert_rows(
        [row[:2] for row in rows],
        [
            (node, sum(edge[2] for edge in edges if node in edge[:2]))
            for node in build_adjacency(e[:2] for e in edges)
        ],
    )
    assert all(
        label <= iata and community[label] == label for iata, label in community.items()
    )

    assert_locally_optimal(edges, community)
    continents = dict(
        sql_rows(
            data_dir, expand_includes("SELECT iata, continent FROM {{airport_lookup}}")
        )
    )
    assert modularity(edges, community) >= modularity(edges, continents) - 1e-12


def test_recovers_planted_communities(spark):
    cliques = [
        (*pair, 5)
        for start in (0, 5, 10)
        for pair in itertools.combinations(range(start, start + 5), 2)
    ]
    edges_df = make_df(
        spark, "node int, other int, weight int", [*cliques, (4, 5, 1), (9, 10, 1)]
    )
    result_df = find_communities(
        edges_df,
        make_df(spark, "node int, community int", [(node, 0) for node in range(15)]),
    )
    assert_rows(
        result_df.select("node", "community"),
        [(node, node // 5 * 5) for node in range(15)],
    )


def test_merges_communities_when_no_single_node_move_improves_modularity(spark):
    triangles = [
        (*pair, 3)
        for start in range(0, 60, 3)
        for pair in itertools.combinations(range(start, start + 3), 2)
    ]
    edges = triangles + [(start + 2, (start + 3) % 60, 2) for start in range(0, 60, 3)]
    baseline_df = make_df(
        spark, "node int, community int", [(node, node // 3) for node in range(60)]
    )
    result_df = find_communities(
        make_df(spark, "node int, other int, weight int", edges), baseline_df
    )
    assert_locally_optimal(edges, dict(result_df.select("node", "community").collect()))


def test_modularity_is_at_least_baseline_when_greedy_search_is_worse(spark):
    edges = [(0, 1, 5), (0, 6, 5), (0, 8, 5), (1, 6, 5), (6, 7, 2)]
    edges += [
        (*pair, 1)
        for pair in (
            (0, 3),
            (0, 5),
            (1, 2),
            (1, 7),
            (1, 8),
            (2, 3),
            (2, 8),
            (3, 6),
            (5, 7),
        )
    ]
    baseline = {0: 0, 1: 0, 6: 0, 8: 0, 2: 1, 3: 1, 5: 2, 7: 2}
    baseline_df = make_df(spark, "node int, community int", baseline.items())
    result_df = find_communities(
        make_df(spark, "node int, other int, weight int", edges), baseline_df
    )
    assert (
        modularity(edges, dict(result_df.select("node", "community").collect()))
        >= modularity(edges, baseline) - 1e-12
    )
