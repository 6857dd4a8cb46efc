"""Routes against a plain Dijkstra with the same tie rules, on made-up graphs."""

import heapq
import random

from veilgraph.graph import Graph
from veilgraph.operators import paths


def dijkstra(n, edges, source):
    best = {source: (0.0, 0, [source])}
    heap = [(0.0, 0, [source])]
    adj = {}
    for s, d, w in edges:
        adj.setdefault(s, []).append((d, w))
    while heap:
        dist, hops, path = heapq.heappop(heap)
        u = path[-1]
        if best.get(u) != (dist, hops, path):
            continue
        for d, w in adj.get(u, []):
            cand = (dist + w, hops + 1, path + [d])
            if d not in best or cand < best[d]:
                best[d] = cand
                heapq.heappush(heap, cand)
    return best


def test_routes_match_dijkstra(spark):
    rng = random.Random(7)
    n = 40
    # A hub with many out-edges, parallel edges, loops and ties on weight.
    edges = [(0, rng.randrange(n), float(rng.randint(1, 3))) for _ in range(60)]
    edges += [(rng.randrange(n), rng.randrange(n), float(rng.randint(1, 3))) for _ in range(120)]
    v = spark.createDataFrame([(i,) for i in range(n)], "id bigint")
    e = spark.createDataFrame(edges, "src bigint, dst bigint, weight double")
    got = {r["id"]: r for r in paths.shortest_routes(Graph(v, e), 0, bucket_edges=5).collect()}
    want = dijkstra(n, edges, 0)
    for i in range(n):
        if i in want:
            assert (got[i]["dist"], got[i]["hops"], got[i]["path"]) == (want[i][0], want[i][1], want[i][2])
        else:
            assert got[i]["dist"] is None and got[i]["path"] is None


def test_negative_cycle_raises(spark):
    import pytest

    v = spark.createDataFrame([(0,), (1,), (2,)], "id bigint")
    e = spark.createDataFrame([(0, 1, 1.0), (1, 2, -2.0), (2, 1, 1.0)], "src bigint, dst bigint, weight double")
    with pytest.raises(paths.NegativeCycleError):
        paths.shortest_routes(Graph(v, e), 0, max_iter=6).count()
