"""Graph analyses against brute force: union-find and a dense linear solve."""

import numpy as np
import pytest

from reviewlens.operators import graph
from reviewlens.plans import graph_jobs
from reviewlens.sql_files import duckdb_statement
from tests.support import data_dir, duckdb_rows


def _pairs(folder):
    return [(r[0], r[1]) for r in duckdb_rows(duckdb_statement("similar_users"), folder)]


def _union_find_min(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_similar_user_components(spark, scale):
    folder = data_dir(scale)
    want = _union_find_min(_pairs(folder))
    got = {r.user_id: r.component for r in graph_jobs.similar_user_components(spark, folder).collect()}
    assert got == want


def test_user_product_components_small(spark):
    # Made-up review edges: two groups joined through product P2, and one apart.
    rows = [("U2", "P1"), ("U1", "P2"), ("U2", "P2"), ("U9", "P9"), ("U3", "P1")]
    edges = spark.createDataFrame([("0" + u, "1" + p) for u, p in rows], "src string, dst string")
    got = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert got["1P1"] == "0U1" and got["0U3"] == "0U1" and got["1P9"] == "0U9"


def test_user_product_components_cover_every_node(spark):
    folder = data_dir("sf0.001")
    rows = graph_jobs.user_product_components(spark, folder).collect()
    sql = """SELECT DISTINCT user_id, product_id FROM product_reviews
             WHERE product_id <> '' AND user_id <> '' AND score IS NOT NULL"""
    edges = [("0" + u, "1" + p) for u, p in duckdb_rows(sql, folder)]
    want = {k: v[1:] for k, v in _union_find_min(edges).items()}
    got = {("0" if r.node_type == "user" else "1") + r.node_id: r.component for r in rows}
    assert got == want


def test_pagerank_matches_linear_solve(spark):
    folder = data_dir("sf0.01")
    pairs = _pairs(folder)
    nodes = sorted({u for p in pairs for u in p})
    index = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    adj = np.zeros((n, n))
    for a, b in pairs:
        adj[index[a], index[b]] = adj[index[b], index[a]] = 1.0
    walk = adj / adj.sum(axis=0, keepdims=True)
    exact = np.linalg.solve(np.eye(n) - 0.85 * walk, np.full(n, 0.15 / n))
    got = {r.user_id: r.pagerank for r in graph_jobs.similar_user_pagerank(spark, folder).collect()}
    assert set(got) == set(nodes)
    worst = max(abs(got[u] - exact[index[u]]) / exact[index[u]] for u in nodes)
    assert worst < 1e-6
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_salting_hub_nodes_changes_nothing(spark):
    # Made-up hub: one node linked to 40 others, plus a chain, so small blocks salt the hub.
    edges = [("h", f"n{i:02d}") for i in range(40)] + [("n00", "x"), ("x", "y"), ("p", "q")]
    df = spark.createDataFrame(edges, "src string, dst string")
    plain = {r.node: r.component for r in graph.connected_components(df).collect()}
    salted = {r.node: r.component for r in graph.connected_components(df, block_size=3).collect()}
    assert plain == salted and plain["y"] == "h" and plain["q"] == "p"
    ranks = {r.node: r.pagerank for r in graph.pagerank(df).collect()}
    salted_ranks = {r.node: r.pagerank for r in graph.pagerank(df, block_size=3).collect()}
    assert set(ranks) == set(salted_ranks)
    assert max(abs(ranks[k] - salted_ranks[k]) / ranks[k] for k in ranks) < 1e-6


def test_pagerank_takes_few_rounds_and_no_broadcast(spark, monkeypatch):
    # Made-up tree: every node is linked to the one with half its number.
    edges = spark.createDataFrame([(f"n{i}", f"n{i // 2}") for i in range(2, 60)], "src string, dst string")
    rounds, replicated = [], graph._replicated
    monkeypatch.setattr(graph, "_replicated", lambda *args: rounds.append(args) or replicated(*args))
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")  # any broadcast is an error
    try:
        ranks = graph.pagerank(edges).collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert len(ranks) == 59 and len(rounds) <= 45


def test_weighted_pagerank_matches_linear_solve(spark):
    folder = data_dir("sf0.001")
    sql = """SELECT 'u' || user_id, 'p' || product_id, avg(score) FROM product_reviews
             WHERE user_id <> '' AND product_id <> '' AND score > 0 GROUP BY ALL"""
    edges = duckdb_rows(sql, folder)
    nodes = sorted({x for e in edges for x in e[:2]})
    index = {v: i for i, v in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for user, product, w in edges:
        weights[index[user], index[product]] = weights[index[product], index[user]] = w
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * weights / weights.sum(0), np.full(len(nodes), 0.15 / len(nodes)))
    got = {r.node_type[0] + r.node_id: r.pagerank for r in graph_jobs.pagerank_of_review_graph(spark, folder).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[v] / exact[index[v]] - 1) for v in nodes) < 1e-6


def _neighbours(edges):
    out = {}
    for a, b in edges:
        out.setdefault(a, set()).add(b)
        out.setdefault(b, set()).add(a)
    return out


def _peeled(edges):
    """Core numbers by taking away the node with the fewest neighbours, one at a time."""
    left, core, k = _neighbours(edges), {}, 0
    while left:
        node = min(left, key=lambda x: len(left[x]))
        k = max(k, len(left[node]))
        core[node] = k
        for other in left.pop(node):
            left[other].discard(node)
    return core


def _closed_pairs(edges):
    near = _neighbours(edges)
    return {x: (len(near[x]), sum(b in near[a] for a in near[x] for b in near[x]) // 2) for x in near}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_similar_user_cores_and_triangles(spark, scale):
    folder = data_dir(scale)
    pairs = _pairs(folder)
    assert {r.user_id: r.core for r in graph_jobs.similar_user_cores(spark, folder).collect()} == _peeled(pairs)
    rows = graph_jobs.similar_user_triangles(spark, folder).collect()
    assert {r.user_id: (r.n_similar, r.n_triangles) for r in rows} == _closed_pairs(pairs)
    assert all(r.closeness is None if r.n_similar == 1 else r.closeness == r.n_triangles / (r.n_similar * (r.n_similar - 1) / 2) for r in rows)


def test_cores_and_triangles_of_a_random_graph(spark):
    rng = np.random.default_rng(2)
    edges = {(f"n{a}", f"n{b}") for a, b in (rng.random((500, 2)) ** 2 * 80).astype(int).tolist() if a != b}
    edges |= {("n1", f"leaf{i}") for i in range(40)} | {(f"chain{i}", f"chain{i + 1}") for i in range(6)}
    df = spark.createDataFrame([*edges, ("n1", "n1")], "src string, dst string")
    assert {r.node: r.core for r in graph.core_numbers(df, block_size=16).collect()} == _peeled(edges)
    assert {r.node: (r.n_neighbours, r.n_triangles) for r in graph.triangles(df).collect()} == _closed_pairs(edges)


def test_no_edges_have_no_cores_or_triangles(spark):
    none = spark.createDataFrame([], "src string, dst string")
    assert graph.core_numbers(none).count() == 0 and graph.triangles(none).count() == 0
