"""Graph algorithms on small graphs with parallel edges, self-loops, sinks and sources."""

import collections
import random

import pytest

from tessera.operators import graph

SMALL_GRAPH_EDGES = [(2, 1), (3, 2), (3, 2), (3, 4), (4, 4), (4, 3), (1, 5), (6, 3), (2, 3)]
# Ranks of the delta-propagation definition with reset 0.17 and tolerance 0.01.
SMALL_GRAPH_RANKS = {1: 0.781934721633, 2: 1.164713592845, 3: 1.552357272087,
                 4: 1.250377347953, 5: 0.940307977837, 6: 0.310309087646}


def make(spark, edges, n):
    v = spark.createDataFrame([(i,) for i in range(1, n + 1)], "id int")
    e = spark.createDataFrame(edges, "src int, dst int")
    return v, e


def test_pagerank_small_graph(spark):
    v, e = make(spark, SMALL_GRAPH_EDGES, 6)
    got = {r.id: r.pagerank for r in graph.pagerank(v, e).collect()}
    assert got == pytest.approx(SMALL_GRAPH_RANKS, abs=1e-9)
    assert sum(got.values()) == pytest.approx(6)


def test_hops_small_graph(spark):
    v, e = make(spark, SMALL_GRAPH_EDGES, 6)
    got = {r.id: r.distance for r in graph.hops_to(v, e, [1]).collect()}
    assert got == {1: 0, 2: 1, 3: 2, 4: 3, 5: None, 6: 3}


def delta_pagerank(n, edges, reset=0.17, tol=0.01):
    out = collections.Counter(s for s, _ in edges)
    pair = collections.Counter(edges)
    rank = {i: reset for i in range(1, n + 1)}
    delta = dict(rank)
    while True:
        senders = [u for u in rank if delta[u] > tol and out[u]]
        if not senders:
            break
        recv = collections.defaultdict(float)
        for (u, w), c in pair.items():
            if u in senders:
                recv[w] += delta[u] * c / out[u]
        delta = {u: (1 - reset) * recv.get(u, 0.0) for u in rank}
        for u in rank:
            rank[u] += delta[u]
    total = sum(rank.values())
    return {u: r * n / total for u, r in rank.items()}


def bfs_to(n, edges, target):
    back = collections.defaultdict(set)
    for s, d in edges:
        back[d].add(s)
    dist = {target: 0} if 1 <= target <= n else {}
    frontier = list(dist)
    while frontier:
        nxt = []
        for x in frontier:
            for y in back[x]:
                if y not in dist:
                    dist[y] = dist[x] + 1
                    nxt.append(y)
        frontier = nxt
    return {i: dist.get(i) for i in range(1, n + 1)}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graphs_match_plain_python(spark, seed):
    rnd = random.Random(seed)
    n = 12
    edges = [(rnd.randint(1, n), rnd.randint(1, n)) for _ in range(30)]
    v, e = make(spark, edges, n)
    ranks = {r.id: r.pagerank for r in graph.pagerank(v, e).collect()}
    assert ranks == pytest.approx(delta_pagerank(n, edges), abs=1e-9)
    hops = {(r.id, r.landmark): r.distance for r in graph.hops_to(v, e, [1, 5, 99]).collect()}
    for landmark in (1, 5, 99):
        expected = bfs_to(n, edges, landmark)
        assert {i: hops[(i, landmark)] for i in range(1, n + 1)} == expected


def brute_components(n, edges):
    parent = list(range(n + 1))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {i: min(j for j in range(1, n + 1) if find(j) == find(i)) for i in range(1, n + 1)}


@pytest.mark.parametrize("seed", [3, 4])
def test_components_match_union_find(spark, seed):
    rnd = random.Random(seed)
    n = 15
    edges = [(rnd.randint(1, n), rnd.randint(1, n)) for _ in range(9)] + [(n, n)]
    v, e = make(spark, edges, n)
    got = {r.id: r.component for r in graph.components(v, e).collect()}
    assert got == brute_components(n, edges)


def test_reachable_from_and_degrees(spark):
    v, e = make(spark, SMALL_GRAPH_EDGES, 6)
    assert {r.id: r.hops for r in graph.reachable_from(v, e, 6).collect()} == {6: 0, 3: 1, 2: 2, 4: 2, 1: 3, 5: 4}
    deg = {r.id: tuple(r)[1:] for r in graph.degrees(e, v).collect()}
    assert deg[3] == (3, 3, 2, 3) and deg[4] == (2, 2, 2, 2) and deg[6] == (1, 0, 1, 0)
    w = {(r.src, r.dst): (r.trips, r.share) for r in graph.edge_weights(e).collect()}
    assert w[(3, 2)] == (2, 2 / 3)


def test_collapsed_pairs_give_the_same_ranks_and_hops(spark):
    v, e = make(spark, SMALL_GRAPH_EDGES, 6)
    pairs = graph.pair_counts(e)
    assert {r.id: r.pagerank for r in graph.pagerank(v, pairs, weight="trips").collect()} == pytest.approx(SMALL_GRAPH_RANKS, abs=1e-9)
    assert {r.id: r.distance for r in graph.hops_to(v, pairs, [1]).collect()} == {1: 0, 2: 1, 3: 2, 4: 3, 5: None, 6: 3}


def test_graph_without_edges(spark):
    v = spark.createDataFrame([(1,), (2,), (3,)], "id int")
    e = spark.createDataFrame([], "src int, dst int")
    assert {r.id: r.pagerank for r in graph.pagerank(v, e).collect()} == pytest.approx({1: 1.0, 2: 1.0, 3: 1.0})
    assert {r.id: r.distance for r in graph.hops_to(v, e, [2]).collect()} == {1: None, 2: 0, 3: None}
    assert {r.id: r.component for r in graph.components(v, e).collect()} == {1: 1, 2: 2, 3: 3}


@pytest.mark.parametrize("seed", range(3))
def test_shortest_totals_on_random_graphs(spark, seed):
    draw = random.Random(seed)
    # Short edges are common between neighbours, so the best paths often have many of them.
    lengths = {(a, b): draw.randint(1, 9) * abs(a - b) ** 2 for a, b in
               {(draw.randint(1, 40), draw.randint(1, 40)) for _ in range(170)}}
    lengths = {pair: max(1, length) for pair, length in lengths.items()}
    least = {1: 0}
    for _ in range(40):
        for (a, b), length in lengths.items():
            if b in least:
                least[a] = min(least.get(a, least[b] + length), least[b] + length)
    v = spark.createDataFrame([(i,) for i in range(1, 42)], "id int")
    e = spark.createDataFrame([(*pair, length) for pair, length in lengths.items()], "src int, dst int, length long")
    assert {r.id: r.total for r in graph.shortest_to(v, e, 1).collect()} == {i: least.get(i) for i in range(1, 42)}


def test_shortest_totals_without_edges_or_landmark(spark):
    v, none = spark.createDataFrame([(1,), (2,)], "id int"), spark.createDataFrame([], "src int, dst int, length long")
    assert {r.id: r.total for r in graph.shortest_to(v, none, 1).collect()} == {1: 0, 2: None}
    assert {r.id: r.total for r in graph.shortest_to(v, none, 3).collect()} == {1: None, 2: None}


def test_triangles_on_a_random_graph_with_a_hub(spark):
    draw = random.Random(7)
    edges = [(draw.randint(1, 30), draw.randint(1, 30)) for _ in range(150)] + [(1, i) for i in range(1, 40)] * 2
    near = collections.defaultdict(set)
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    v, e = make(spark, edges, 41)
    expected = {i: (len(near[i]), sum(b in near[a] for a in near[i] for b in near[i] if a < b)) for i in range(1, 42)}
    assert {row[0]: tuple(row[1:]) for row in graph.triangles(v, e).collect()} == expected
