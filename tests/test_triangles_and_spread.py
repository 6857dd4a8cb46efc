"""Triangles and spreads in time against plain Python."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from veilgraph.graph import Graph
from veilgraph.operators import spread, triangles
from veilgraph.plans import analytics


def plain_triangles(edges):
    near = defaultdict(set)
    for a, b in edges:
        if a is not None and b is not None and a != b:
            near[a].add(b)
            near[b].add(a)
    return {v: (len(near[v]), sum(y in near[x] for x, y in combinations(near[v], 2))) for v in near}


def plain_spread(edges, start, since):
    """``edges`` are (src, dst, time, key); in order of time, the first arrival is the earliest."""
    reached = {start: (since, None)}
    for src, dst, time, key in sorted((e for e in edges if e[2] is not None), key=lambda e: (e[2], e[3])):
        if src in reached and reached[src][0] < time:
            reached.setdefault(dst, (time, key))
    return reached


def test_triangles_of_made_up_graphs(spark):
    dice = random.Random(3)
    hub = [(0, i) if i % 2 else (i, 0) for i in range(1, 120)]
    others = [(dice.randrange(1, 60), dice.randrange(1, 60)) for _ in range(400)]
    edges = [*hub, *others, *others[:20], (5, 5), (None, 3), (200, 200), (-7, 300)]
    found = triangles.triangle_counts(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.id: (r.neighbours, r.triangles) for r in found} == plain_triangles(edges) and len(found) == 122
    assert triangles.triangle_counts(spark.createDataFrame([], "a long, b long")).count() == 0


def test_spread_over_made_up_edges(spark):
    dice = random.Random(4)
    edges = [(dice.randrange(40), dice.randrange(40), dice.choice([None, *range(1, 30)]), f"e{i}") for i in range(150)]
    edges += [(0, 41, 5, "z"), (0, 41, 5, "B"), (41, 42, 5, "same"), (41, 43, 6, "later"), (43, 41, 7, "back")]
    vertices = spark.range(50).select("id")
    g = Graph(vertices, spark.createDataFrame(edges, "src long, dst long, time long, row_key string"))
    found = {r.id: (r.reached_at, r.via) for r in spread.trace_spread(g, 0, F.lit(0).cast("long")).collect()}
    assert found == plain_spread(edges, 0, 0) and found[41][1] == "B" and 43 in found
    assert spread.trace_spread(g, 99, F.lit(0).cast("long")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_queries_on_stored_graphs(spark, scale):
    root = data_dir(scale)
    g = analytics.reader_graph(spark, root, edge_values=analytics.SINCE)
    edges = [tuple(r) for r in g.edges.select("src", "dst", F.unix_micros("since"), "row_key").collect()]
    expected = plain_triangles([e[:2] for e in edges])
    rows = analytics.triangle_counts(spark, root).collect()
    assert {r.id for r in rows} == {r.id for r in g.vertices.select("id").collect()}
    for r in rows:
        neighbours, found = expected.get(r.id, (0, 0))
        share = found / (neighbours * (neighbours - 1) / 2) if neighbours > 1 else None
        assert (r.neighbours, r.triangles, r.clustering) == (neighbours, found, share)
    reached = analytics.trace_spread(spark, root).select("id", F.unix_micros("reached_at").alias("at"), "via").collect()
    present = any(r.id == analytics.HUB for r in rows)
    assert {r.id: (r["at"], r.via) for r in reached} == (plain_spread(edges, analytics.HUB, 1_719_792_000_000_000) if present else {})
