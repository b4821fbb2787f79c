"""Tests for connected components and chain resolution on worst-case graphs: long paths and large stars."""

import random

import pytest
from pyspark.sql import functions as F

from kinmart.operators import graph
from kinmart.operators.graph import (
    resolve_chains,
    connected_components,
    build_star_edges,
    with_clusters,
)
from kinmart.operators.rows import literal_table
from tests import brute_force
from tests.support import assert_same_rows, collect_rows


def make_edge_case_graph():
    rng = random.Random(3)
    path = [(n, n + 1) for n in range(40)]
    star = [(100, n) for n in range(101, 160)]
    random_edges = [
        (rng.randrange(200, 320), rng.randrange(200, 320)) for _ in range(80)
    ]
    return path + star + random_edges + path[:5] + [(400, 400)]


@pytest.mark.parametrize("finishing_edges", [0, 10_000])
def test_connected_components_match_brute_force(spark, finishing_edges):
    edges = make_edge_case_graph()
    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    labels = dict(
        collect_rows(
            connected_components(
                literal_table(spark, "a long, b long", edges), finishing_edges
            )
        )
    )
    assert labels.keys() == expected.keys()
    assert all(
        {node for node in labels if labels[node] == label} == expected[label]
        for label in labels.values()
    )


def test_clustering_handles_hot_link_key(spark, as_if_large):
    node_links = [(f"n{n:03d}", "everyone") for n in range(100)] + [
        ("n099", "pair"),
        ("x", "pair"),
        ("y", "alone"),
    ]
    nodes = literal_table(
        spark,
        "node string",
        [(node,) for node in {node for node, _ in node_links} | {"z"}],
    )
    edges = build_star_edges(
        literal_table(spark, "node string, link string", node_links)
    )
    assert edges.count() == 100
    clusters = (
        with_clusters(nodes, "node", edges, F.col("node"), "head", "size")
        .groupBy("head", "size")
        .count()
    )
    assert_same_rows(clusters, [("n000", 101, 101), ("y", 1, 1), ("z", 1, 1)])


def test_chains_resolve_to_root(spark, either_size):
    links = [(n, n - 1) for n in range(1, 41)] + [(n, 40) for n in range(100, 130)]
    expected = [(n, 0, n) for n in range(1, 41)] + [(n, 0, 41) for n in range(100, 130)]
    assert_same_rows(
        resolve_chains(literal_table(spark, "node int, target int", links)), expected
    )


def test_resolve_chains_raises_on_cycle(spark, monkeypatch):
    monkeypatch.setattr(graph, "_MAX_CHAIN_PASSES", 2)
    with pytest.raises(ValueError, match="cycle"):
        resolve_chains(literal_table(spark, "node int, target int", [(1, 2), (2, 1)]))
