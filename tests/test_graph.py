"""Tests comparing the graph algorithms with sequential reference implementations."""

import random
from unittest.mock import patch

import pytest

from loadledger.operators import graph
from tests.builders import make_df, values


def generate_random_edges(seed, num_nodes, num_edges):
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


def make_path_graph(length):
    return [(node, node + 1) for node in range(length)]


GRAPHS = {
    "only a self-loop": [(1, 1)],
    "deep chain with a shortcut": [*make_path_graph(40), (0, 39)],
    "chain that ends with a pass": make_path_graph(graph.STRIDES_PER_PASS),
    "chain beside a cycle": [
        *make_path_graph(graph.STRIDES_PER_PASS - 1),
        (50, 51),
        (51, 50),
    ],
    "long cycle with a way in and out": [
        *make_path_graph(17),
        (17, 1),
        (9, 30),
        (30, 31),
        (40, 31),
    ],
    "hub": [(0, node) for node in range(1, 60)] + [(node, 0) for node in range(60, 64)],
    "sparse with repeats": generate_random_edges(1, 90, 80) * 2,
    "dense without cycles": [
        tuple(sorted(edge)) for edge in generate_random_edges(2, 25, 120)
    ],
}


def compute_distances(edges, start):
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        hops += 1
        frontier = {dst for src, dst in edges if src in frontier and src != dst} - set(
            distances
        )
        distances |= dict.fromkeys(frontier, hops)
    return distances


def get_nodes(edges):
    return sorted({node for edge in edges for node in edge})


@pytest.fixture(params=GRAPHS.values(), ids=list(GRAPHS))
def links(request):
    return request.param


def test_shortest_paths(spark, links):
    paths = [
        (src, dst, hops)
        for src in get_nodes(links)
        for dst, hops in compute_distances(links, src).items()
    ]
    expected = [path for path in paths if path[0] != path[1]]
    assert values(
        graph.shortest_paths(make_df(spark, "src int, dst int", links))
    ) == sorted(expected)


def test_levels(spark, links):
    reachable = {node: compute_distances(links, node) for node in get_nodes(links)}
    blocked_by_cycle = {
        dst
        for node, distances in reachable.items()
        if node in distances
        for dst in distances
    }
    levels = dict.fromkeys(reachable, 0)
    for src, dst in [edge for edge in links if edge[0] != edge[1]] * len(reachable):
        levels[dst] = max(levels[dst], levels[src] + 1)
    expected = [
        (node, None if node in blocked_by_cycle else levels[node]) for node in reachable
    ]
    assert values(graph.levels(make_df(spark, "src int, dst int", links))) == expected


def test_levels_on_deep_graph(spark):
    edges = (
        make_path_graph(1500)
        + [(node, node + 2) for node in range(0, 1498, 50)]
        + [(1500, 1499)]
    )
    expected = [(node, node if node < 1499 else None) for node in range(1501)]
    assert values(graph.levels(make_df(spark, "src int, dst int", edges))) == expected


def test_levels_avoids_two_hop_expansion_through_hub(spark):
    hub_edges = [(node, 0) for node in range(100, 200)] + [
        (0, node) for node in range(200, 300)
    ]
    with patch.object(graph, "_two_step_walks", side_effect=AssertionError):
        levels = dict(
            values(
                graph.levels(
                    make_df(spark, "src int, dst int", hub_edges + make_path_graph(9))
                )
            )
        )
    assert (levels[100], levels[0], levels[200], levels[9]) == (0, 1, 2, 10)


def test_connected_components(spark, links):
    undirected_edges = links + [(dst, src) for src, dst in links]
    expected = {
        frozenset(compute_distances(undirected_edges, node))
        for node in get_nodes(links)
    } - {frozenset()}
    actual = values(
        graph.connected_components(make_df(spark, "src int, dst int", links))
    )
    assert {
        frozenset(node for node, component in actual if component == label)
        for _, label in actual
    } == expected
    assert len(actual) == sum(map(len, expected))


def test_salting_hubs_preserves_shortest_paths(spark):
    edges_df = make_df(spark, "src int, dst int", GRAPHS["hub"])
    expected = values(graph.shortest_paths(edges_df))
    with patch.object(graph, "PATHS_PER_TASK", 60):
        assert values(graph.shortest_paths(edges_df)) == expected
