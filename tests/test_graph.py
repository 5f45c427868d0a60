"""Graph analyses against brute-force versions computed in the test on the
collected edge list."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pytest

from legstats.operators.cleaning import clean_legs
from legstats.plans import airport_graph
from legstats.sources.tables import read_legs


@pytest.fixture(scope="module")
def network(spark, sf001):
    legs = clean_legs(read_legs(spark, sf001))
    nodes = sorted(r[0] for r in airport_graph.airport_nodes(legs).collect())
    edges = [(r.src, r.dst, r.weight) for r in airport_graph.route_edges(legs).collect()]
    return legs, nodes, edges


def test_pagerank_matches_power_iteration(network):
    legs, nodes, edges = network
    index = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[index[s], index[d]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        flow = (r[out > 0, None] * (m[out > 0] / out[out > 0, None])).sum(axis=0)
        new = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(new - r).sum() < 1e-14:
            r = new
            break
        r = new
    got = {row.airport: row.pagerank for row in airport_graph.airport_pagerank(legs).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[a] - r[index[a]]) for a in nodes) < 1e-9


def test_components_match_union_find(network):
    legs, nodes, edges = network
    parent = {a: a for a in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for s, d, _ in edges:
        ra, rb = find(s), find(d)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for a in nodes:
        groups[find(a)].append(a)
    expected = {a: (min(g), len(g)) for g in groups.values() for a in g}
    got = {r.airport: (r.component, r.component_size) for r in airport_graph.route_network_components(legs).collect()}
    assert got == expected


def test_hops_match_breadth_first_search(network, spark):
    legs, nodes, edges = network
    source = airport_graph.busiest_origin(legs).first()[0]
    counts = defaultdict(int)
    for r in legs.where("sg_icao_origem IS NOT NULL").groupBy("sg_icao_origem").count().collect():
        counts[r[0]] = r[1]
    best = max(counts.values())
    assert source == min(a for a, c in counts.items() if c == best)
    adj = defaultdict(set)
    for s, d, _ in edges:
        adj[s].add(d)
    dist = {source: 0}
    queue = deque([source])
    while queue:
        a = queue.popleft()
        for b in adj[a]:
            if b not in dist:
                dist[b] = dist[a] + 1
                queue.append(b)
    got = {r.airport: r.hops for r in airport_graph.hub_hop_distance(legs).collect()}
    assert got == dist
