"""Graph algorithms against brute-force plain-Python computations.

The graphs are small random ones with a few dense clusters, a long path
(many rounds for naive label spreading) and isolated pairs.
"""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from kudos.operators import graph_algos as ga
from kudos.operators import pairs
from kudos.operators.pairs import group_pair_counts, group_pairs


def _graph(seed: int = 11):
    rng = random.Random(seed)
    edges = {}
    for a, b in itertools.combinations(range(1, 13), 2):  # a dense cluster
        if rng.random() < 0.6:
            edges[(a, b)] = rng.randint(2, 9)
    for i in range(100, 160):  # a long path
        edges[(i, i + 1)] = 2 + i % 3
    for _ in range(80):  # sparse random part
        a, b = sorted(rng.sample(range(200, 260), 2))
        edges[(a, b)] = rng.randint(2, 5)
    edges[(500, 501)] = 3
    return edges


@pytest.fixture(scope="module")
def edges_df(spark):
    rows = [(a, b, w) for (a, b), w in _graph().items()]
    return spark.createDataFrame(rows, "src long, dst long, weight long")


def _adj():
    adj = defaultdict(dict)
    for (a, b), w in _graph().items():
        adj[a][b] = w
        adj[b][a] = w
    return adj


def test_components(edges_df):
    adj = _adj()
    comp = {}
    for start in sorted(adj):
        if start in comp:
            continue
        seen, todo = {start}, [start]
        while todo:
            for v in adj[todo.pop()]:
                if v not in seen:
                    seen.add(v)
                    todo.append(v)
        for v in seen:
            comp[v] = (min(seen), len(seen))
    got = {r.customer_id: (r.component_id, r.component_size) for r in ga.connected_components(edges_df).collect()}
    assert got == comp


def test_core_numbers(edges_df):
    adj = _adj()
    deg = {v: len(n) for v, n in adj.items()}
    core, left, k = {}, set(adj), 0
    while left:
        k = max(k, min(deg[v] for v in left))
        peel = [v for v in left if deg[v] <= k]
        while peel:
            v = peel.pop()
            if v not in left:
                continue
            left.discard(v)
            core[v] = k
            for u in adj[v]:
                if u in left:
                    deg[u] -= 1
                    if deg[u] <= k:
                        peel.append(u)
    got = {r.customer_id: r.core for r in ga.core_numbers(edges_df).collect()}
    assert got == core


def test_triangles(edges_df):
    adj = _adj()
    expect = {
        v: sum(1 for a, b in itertools.combinations(sorted(adj[v]), 2) if b in adj[a])
        for v in adj
    }
    got = {r.customer_id: r.triangles for r in ga.triangles(edges_df, block_size=3).collect()}
    assert got == expect


def test_pairs_of_neighbors_stay_in_their_task(spark):
    size = 70
    rows = [(a, b, 2) for a, b in itertools.combinations(range(size), 2)] + [(0, size, 2)]
    counted = ga.triangles(spark.createDataFrame(rows, "src long, dst long, weight long"), block_size=20)
    through = (size - 1) * (size - 2) // 2
    assert {r.customer_id: r.triangles for r in counted.collect()} == {n: through if n < size else 0 for n in range(size + 1)}
    # Only totals per node leave the tasks that look at pairs.
    plan = counted._jdf.queryExecution().analyzed().toString()
    assert "FlatMapGroupsInArrow" in plan and "cell_i" not in plan


def test_pagerank(edges_df):
    adj = _adj()
    nodes = sorted(adj)
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for u in nodes:
        s = sum(adj[u].values())
        for v, w in adj[u].items():
            m[index[v], index[u]] = w / s
    r = np.full(n, 1 / n)
    for _ in range(2000):
        r = (1 - 0.85) / n + 0.85 * m @ r
    got = {row.customer_id: row.rank for row in ga.pagerank(edges_df).collect()}
    for v in nodes:
        assert got[v] == pytest.approx(r[index[v]], rel=1e-3)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-6)


def test_degree_and_neighbors(edges_df):
    adj = _adj()
    deg = {r.customer_id: (r.degree, r.strength) for r in ga.degree(edges_df).collect()}
    assert deg == {v: (len(n), sum(n.values())) for v, n in adj.items()}
    top = defaultdict(list)
    for r in ga.top_neighbors(edges_df, k=5).collect():
        top[r.customer_id].append((r.rank, r.neighbor_id, r.weight))
    for v, n in adj.items():
        best = sorted(n.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        assert sorted(top[v]) == [(i + 1, u, w) for i, (u, w) in enumerate(best)]


@pytest.mark.parametrize("rows_at_once", [10, 60, 1_000_000])
def test_few_edges_of_a_node_leave_a_task(spark, rows_at_once):
    rng = random.Random(3)
    links = {tuple(sorted(rng.sample(range(40), 2))): rng.randint(2, 4) for _ in range(600)}
    edges = spark.createDataFrame([(a, b, w) for (a, b), w in links.items()], "src long, dst long, weight long")
    ends = [(a, b, w) for (a, b), w in links.items()] + [(b, a, w) for (a, b), w in links.items()]
    best = {n: sorted((-w, b) for a, b, w in ends if a == n)[:3] for n in range(40)}
    left = ga.heaviest_by_task(edges.coalesce(1), 3, rows_at_once).collect()
    found = {n: sorted((-r.weight, r.neighbor) for r in left if r.node == n)[:3] for n in range(40)}
    assert found == best
    if rows_at_once > 40:
        assert len(left) == 3 * 40
    nothing = edges.where("src < 0")
    assert ga.top_neighbors(nothing, 3).count() == 0


def test_distances_store_each_edge_once(edges_df, monkeypatch):
    stored = []
    monkeypatch.setattr(ga, "cut_lineage", lambda df, cut=ga.cut_lineage: stored.append(cut(df)) or stored[-1])
    steps = {r.customer_id: r.steps for r in ga.distances(edges_df, 100).collect()}
    assert steps == {100 + i: i for i in range(61)}
    assert stored[0].count() == len(_graph())


def test_few_votes_leave_a_task(spark):
    links = [(a, b, 2 + (a * b) % 5) for a, b in itertools.combinations(range(30), 2)]
    adj = ga.both_directions(spark.createDataFrame(links, "src long, dst long, weight long").coalesce(1))
    for label in (lambda n: 100 - n, lambda n: n % 3 if n < 20 else n):
        labels = {n: label(n) for n in range(30)}
        votes = defaultdict(Counter)
        for a, b, weight in links:
            votes[a][labels[b]] += weight
            votes[b][labels[a]] += weight
        held = Counter(labels.values())
        expected = set()
        for node, scores in votes.items():
            alone = [(-score, x) for x, score in scores.items() if held[x] == 1]
            expected |= {(node, x, score) for x, score in scores.items() if held[x] > 1}
            expected |= {(node, x, -score) for score, x in sorted(alone)[:1]}
        found = ga.label_votes(adj, spark.createDataFrame(list(labels.items()), "node long, label long"))
        assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_label_propagation_stays_inside_components(edges_df):
    comms = ga.label_propagation(edges_df).collect()
    comps = {r.customer_id: r.component_id for r in ga.connected_components(edges_df).collect()}
    assert {r.customer_id for r in comms} == set(comps)
    by_comm = defaultdict(set)
    for r in comms:
        by_comm[r.community_id].add(comps[r.customer_id])
    assert all(len(c) == 1 for c in by_comm.values())
    sizes = defaultdict(int)
    for r in comms:
        sizes[r.community_id] += 1
    assert all(r.community_size == sizes[r.community_id] for r in comms)


@pytest.mark.parametrize("block_size", [1, 2, 7, 1000])
def test_group_pairs_any_block_size(spark, block_size):
    rng = random.Random(5)
    rows = {(g, rng.randint(1, 60)) for g in range(4) for _ in range(rng.choice([1, 5, 40]))}
    rows.add((9, 1))  # a one-member group yields nothing
    df = spark.createDataFrame(sorted(rows), "g long, m long")
    got = sorted(tuple(r) for r in group_pairs(df, ["g"], "m", block_size).collect())
    members = defaultdict(list)
    for g, m in rows:
        members[g].append(m)
    expect = sorted(
        (g, a, b) for g, ms in members.items() for a, b in itertools.combinations(sorted(ms), 2)
    )
    assert got == expect


@pytest.mark.parametrize("pairs_per_tile,rows_per_block,at_once", [(4_000_000, 2_000_000, 2_000_000), (500, 100, 30)])
def test_pairs_are_counted_without_being_shuffled(spark, monkeypatch, pairs_per_tile, rows_per_block, at_once):
    monkeypatch.setattr(pairs, "PAIRS_AT_ONCE", at_once)
    rows = {(g, m * 10**10) for g in range(20) for m in range(30) if (g * m + m) % (2 + g % 3) == 0}
    df = spark.createDataFrame(sorted(rows), "g long, m long")
    expected = Counter((a, b) for g, a in rows for h, b in rows if g == h and a < b)
    for least in (1, 3):
        counted = group_pair_counts(df, ["g"], "m", least, pairs_per_tile, rows_per_block)
        assert {(r.src, r.dst): r["count"] for r in counted.collect()} == {
            p: n for p, n in expected.items() if n >= least
        }
        # Rows are sent once per block, and no shuffle follows the counting.
        plan = counted._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan.split("FlatMapGroupsInArrow")[0]


def test_rows_are_sent_to_few_tasks(spark):
    rows = [(g, m) for g in range(10) for m in range(40)]
    counted = group_pair_counts(spark.createDataFrame(rows, "g long, m long"), ["g"], "m", pairs_per_tile=1)
    blocks = pairs.USUAL_BLOCKS
    assert blocks <= 16
    assert counted.rdd.getNumPartitions() == blocks * (blocks + 1) // 2
    assert {r["count"] for r in counted.collect()} == {10}
    assert " as int) AS member#" in counted._jdf.queryExecution().analyzed().toString()
