"""Test graph operators against brute-force reference implementations."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest

from accesslens.operators import graphs, joins
from accesslens.plans.navigation.moves import failing_path_importance
from tests.support import make_df, rows, sql_rows

EDGE_SCHEMA = "src STRING, dst STRING"


def reference_pagerank(
    nodes: list[str], edges: list[tuple[str, str, int]]
) -> dict[str, float]:
    index = {node: position for position, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[index[src], index[dst]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * weights / weights.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(nodes)
    ranks = np.full(len(nodes), 1 / len(nodes))
    for _ in range(300):
        ranks = ranks @ transition_matrix
    return dict(zip(nodes, ranks))


def reference_shortest_paths(edges: list[tuple[str, str]], source: str) -> list[tuple]:
    paths, frontier, hops = {source: None}, {source}, 0
    while frontier:
        hops += 1
        discovered = sorted(
            (dst, src) for src, dst in edges if src in frontier and dst not in paths
        )
        for dst, src in discovered:
            paths.setdefault(dst, (dst, hops, src))
        frontier = {dst for dst, _ in discovered}
    return sorted(filter(None, paths.values()))


def random_edges(num_nodes: int, num_edges: int) -> list[tuple[str, str]]:
    rng = Random(7)
    return [
        (f"n{rng.randrange(num_nodes)}", f"n{rng.randrange(num_nodes)}")
        for _ in range(num_edges)
    ]


def chain_edges(length: int) -> list[tuple[str, str]]:
    return list(pairwise(f"c{position:04d}" for position in range(length + 1)))


@pytest.fixture
def small_shards(monkeypatch):
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SHARD", 5)


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [("a", "b", 1), ("b", "a", 1), ("c", "a", 5), ("c", "dead_end", 1)],
        [(f"n{n}", "sink", 1) for n in range(60)]
        + [("hub", f"n{n}", n + 1) for n in range(60)],
    ],
    ids=["no edges", "closed loop", "hub and sink"],
)
def test_pagerank_matches_reference_within_tolerance(spark, small_shards, edges):
    nodes = sorted({"alone", *(endpoint for edge in edges for endpoint in edge[:2])})
    ranks_df = graphs.compute_pagerank(
        make_df(spark, [(node,) for node in nodes], "node STRING"),
        make_df(spark, edges, f"{EDGE_SCHEMA}, weight BIGINT"),
    )
    assert dict(rows(ranks_df)) == pytest.approx(
        reference_pagerank(nodes, edges), rel=1e-3
    )


def test_path_importance_matches_pagerank_of_client_transitions(spark, data_dir):
    paths = sql_rows(
        data_dir,
        "SELECT path, count(*), count(*) FILTER (status >= 400) "
        "FROM {{timed_log_requests}} GROUP BY path",
    )
    transitions = sql_rows(
        data_dir,
        """
        SELECT lag(path) OVER w AS src, path, 1 FROM {{timed_log_requests}}
        WINDOW w AS (PARTITION BY host ORDER BY request_time, line_id)
        QUALIFY src <> path AND epoch(request_time) - lag(epoch(request_time)) OVER w <= 1800
        """,
    )
    expected = reference_pagerank([path for path, _, _ in paths], transitions)
    result = rows(failing_path_importance(spark, data_dir))
    assert [row[:3] for row in result] == paths
    assert sum(row[3] for row in result) == pytest.approx(1)
    for path, requests, errors, importance, error_impact in result:
        assert importance == pytest.approx(expected[path], rel=1e-3)
        assert error_impact == pytest.approx(
            expected[path] * errors / requests, rel=1e-3
        )


def test_connected_components_on_long_chain_star_and_sparse_graph(spark):
    edges = (
        chain_edges(400)
        + [("hub", f"leaf{n}") for n in range(200)]
        + random_edges(200, 130)
    )
    expected: list[set[str]] = []
    for endpoints in map(set, edges):
        overlapping = [group for group in expected if group & endpoints]
        expected = [group for group in expected if not group & endpoints] + [
            endpoints.union(*overlapping)
        ]

    actual: dict[str, set[str]] = {}
    for node, component in rows(
        graphs.connected_components(make_df(spark, edges, EDGE_SCHEMA))
    ):
        actual.setdefault(component, set()).add(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        sorted(group) for group in expected if len(group) > 1
    )
    assert all(component in nodes for component, nodes in actual.items())


def test_shortest_paths_with_cycles_hubs_and_long_chain(spark, small_shards):
    edges = (
        random_edges(80, 130)
        + [("n0", f"leaf{n}") for n in range(150)]
        + chain_edges(20)
    )
    edges += [
        ("leaf1", "c0000"),
        ("leaf0", "c0000"),
        ("c0020", "n0"),
        ("c0015", "c0002"),
        ("c0009", "leaf5"),
    ]
    paths_df = graphs.find_shortest_paths(make_df(spark, edges, EDGE_SCHEMA), "n0")
    assert rows(paths_df) == reference_shortest_paths(edges, "n0")
