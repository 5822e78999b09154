"""Connected components against union-find on a made-up graph."""

import random

from tributary.operators import graph
from tributary.operators.graph import connected_components


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    nodes = [f"n{i:04d}" for i in range(600)]
    edges = []
    # A long chain, several stars and random pairs; some nodes stay alone.
    edges += [(nodes[i], nodes[i + 1]) for i in range(0, 60)]
    for hub in range(100, 400, 30):
        edges += [(nodes[hub], nodes[hub + j]) for j in range(1, 12)]
    edges += [(rnd.choice(nodes[400:550]), rnd.choice(nodes[400:550])) for _ in range(80)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    want = {n: min(group) for group in members.values() for n in group}
    node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    edge_df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(node_df, edge_df).collect()}
    assert got == want


def test_a_path_against_its_order_takes_few_rounds(spark, monkeypatch):
    # Labels would crawl along this path one node per round without being passed on.
    path = [0, *range(801, 0, -1)]
    rounds = []
    one_round = graph._next_labels
    monkeypatch.setattr(graph, "_next_labels", lambda *a: rounds.append(1) or one_round(*a))
    nodes = spark.createDataFrame([(n,) for n in path], "node int")
    edges = spark.createDataFrame(list(zip(path, path[1:])), "src int, dst int")
    assert {r.component for r in connected_components(nodes, edges).collect()} == {0}
    assert len(rounds) < 20
