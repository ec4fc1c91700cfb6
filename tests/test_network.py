"""Network queries against brute-force computations over the same links."""

from __future__ import annotations

from collections import deque

import numpy as np
import pytest

from punctuality.plans import network, ranking
from tests.conftest import duck, sf_dir

LINKS_SQL = """
SELECT Origin, Dest, count(*) FROM flight_legs
WHERE Date >= DATE '2025-01-01' AND Origin IS NOT NULL AND Dest IS NOT NULL
  AND Cancelled IS NOT NULL AND Cancelled <> 1
GROUP BY 1, 2
"""


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_min_connections(spark, sf):
    d = sf_dir(sf)
    links = duck(d).sql(LINKS_SQL).fetchall()
    origin, _ = ranking.route_or_default(spark, d, None, None)
    adj = {}
    for a, b, _ in links:
        adj.setdefault(a, set()).add(b)
    hops = {origin: 0}
    queue = deque([origin])
    while queue:
        a = queue.popleft()
        for b in sorted(adj.get(a, ())):
            if b not in hops:
                hops[b] = hops[a] + 1
                queue.append(b)
    got = {r.airport: r.hops for r in network.airport_min_connections_job(spark, d).collect()}
    assert got == hops and len(got) > 1


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_hub_rank(spark, sf):
    d = sf_dir(sf)
    links = duck(d).sql(LINKS_SQL).fetchall()
    nodes = sorted({a for a, _, _ in links} | {b for _, b, _ in links})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in links:
        w[idx[a], idx[b]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * w[i] / out[i]
        sink = r[out == 0].sum()
        nxt = 0.15 / n + 0.85 * (flow + sink / n)
        if np.abs(nxt - r).max() < 1e-14:
            r = nxt
            break
        r = nxt
    rows = network.airport_hub_rank_job(spark, d).collect()
    assert len(rows) == n
    assert abs(sum(x.score for x in rows) - 1.0) < 1e-9
    for x in rows:
        assert abs(x.score - r[idx[x.airport]]) < 1e-9
    order = sorted(nodes, key=lambda a: (-r[idx[a]], a))
    assert [x.airport for x in sorted(rows, key=lambda x: x.rank)] == order
