import random

import pytest

from fleetlens.operators.graphs import connected_components, find_cycles, find_roots
from fleetlens.scratch import ScratchStorage
from tests.fleet import create_df, values

EDGE_SCHEMA = "scope int, node long, target long"


@pytest.fixture(scope="module")
def graphs():
    """Return a random graph, a long chain, and a long cycle with a tail of lower node IDs leading into it."""
    rng = random.Random(7)
    cycle = rng.sample(range(100, 200), 37)
    return [
        {node: rng.randrange(70) for node in range(64)},
        {node: node + 1 for node in range(130)},
        {
            **dict(zip(cycle, cycle[1:] + cycle[:1])),
            **{node: node + 1 for node in range(20)},
            20: cycle[5],
        },
    ]


def walk(graph, node):
    path = []
    while node in graph and node not in path:
        path.append(node)
        node = graph[node]
    return path, node


def make_edges_df(spark, graphs):
    return create_df(
        spark,
        EDGE_SCHEMA,
        [
            (scope, *edge)
            for scope, graph in enumerate(graphs)
            for edge in graph.items()
        ],
    )


def test_find_roots_matches_reference_traversal(spark, graphs):
    expected = []
    for scope, graph in enumerate(graphs):
        for node in sorted(graph):
            path, end = walk(graph, node)
            expected.append(
                (scope, node, None, None)
                if end in path
                else (scope, node, end, len(path))
            )
    assert (
        values(
            find_roots(make_edges_df(spark, graphs), ["scope"]),
            "scope",
            "node",
            "root",
            "hops",
        )
        == expected
    )


def test_find_cycles_matches_reference_traversal(spark, graphs):
    expected = []
    for scope, graph in enumerate(graphs):
        for node in sorted(graph):
            path, end = walk(graph, node)
            if end in path:
                min_node = min(path[path.index(end) :])
                expected.append(
                    (
                        scope,
                        node,
                        min_node,
                        path.index(min_node) if end == node else None,
                    )
                )
    cycles = find_cycles(make_edges_df(spark, graphs), ["scope"])
    assert values(cycles, "scope", "node", "cycle", "hops_to_lowest") == expected


def test_connected_components_match_reference_implementation(spark):
    rng = random.Random(3)
    path = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(path, path[1:]),
        *((500, node) for node in range(400, 480)),
        (7, 7),
        (8, None),
    ]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    components = {}
    for edge in (edge for edge in edges if None not in edge):
        merged = components.get(edge[0], {edge[0]}) | components.get(edge[1], {edge[1]})
        components.update(dict.fromkeys(merged, merged))

    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        values(
            connected_components(create_df(spark, "node long, other long", edges)),
            "node",
            "component",
        )
        == expected
    )


def test_graph_operators_return_no_rows_for_empty_edges(spark):
    assert find_roots(create_df(spark, EDGE_SCHEMA, []), ["scope"]).isEmpty()
    assert find_cycles(create_df(spark, EDGE_SCHEMA, []), ["scope"]).isEmpty()
    assert connected_components(create_df(spark, "node long, other long", [])).isEmpty()


def test_find_cycles_stops_early_when_all_paths_terminate(spark, monkeypatch):
    store_calls = []
    original_store = ScratchStorage.store
    monkeypatch.setattr(
        ScratchStorage,
        "store",
        lambda *args: store_calls.append(1) or original_store(*args),
    )
    edges = create_df(spark, EDGE_SCHEMA, [(0, node, 0) for node in range(1, 5000)])
    assert find_cycles(edges, ["scope"]).isEmpty()
    assert len(store_calls) == 1
