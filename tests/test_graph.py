"""Tests for connected components and shortest paths."""

import random

import pytest

from pricepanel.operators.graph import connected_components, find_nearest_sources
from tests.plain.queries import find_connected_components
from tests.support import assert_same_rows, create_df, collect_rows

pytestmark = pytest.mark.together


def random_edges(rng):
    return [(rng.randrange(600), rng.randrange(600)) for _ in range(450)]


GRAPH_SHAPES = {
    "chain": [(i, i + 1) for i in range(1000)],
    "hub": [(0, i) for i in range(500)] + [(-1, -1), (-2, -3), (-3, -2)],
    "scattered": random_edges(random.Random(1)),
}


@pytest.mark.parametrize("shape", GRAPH_SHAPES)
def test_connected_components_with_small_edge_batches(spark, shape):
    edges = [(str(a), str(b)) for a, b in GRAPH_SHAPES[shape]]
    edges_df = create_df(spark, "a string, b string", edges).repartition(4)
    actual = dict(collect_rows(connected_components(edges_df, links_at_once=40)))
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual.keys() == expected.keys()
    assert all(actual[node] in component for node, component in expected.items())
    assert all(actual[a] == actual[b] for a, b in edges)


def test_shortest_path_minimises_distance_rather_than_hops(spark):
    edges = [
        ("M", "A", 9.0),
        ("M", "B", 1.0),
        ("B", "C", 1.0),
        ("C", "D", 0.0),
        ("D", "A", 1.0),
    ]
    edges += [("M", "N", 0.0), ("X", "Y", 1.0)]
    edges += [(b, a, length) for a, b, length in edges]
    routes = find_nearest_sources(
        create_df(spark, "a string, b string, length double", edges),
        create_df(spark, "node string", ["M", "N"]),
    )
    expected = [("M", 0.0, "M"), ("N", 0.0, "N"), ("A", 3.0, "M")]
    expected += [("B", 1.0, "M"), ("C", 2.0, "M"), ("D", 2.0, "M")]
    assert_same_rows(collect_rows(routes), expected)
