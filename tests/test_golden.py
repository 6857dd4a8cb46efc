"""Small graphs with known results: the four-vertex demo graph and an awkward graph."""

import pytest
from pyspark.sql import functions as F

from veilgraph.graph import Graph, build_graph
from veilgraph.operators import pagerank as pr
from veilgraph.operators import paths, structure
from veilgraph.operators.pregel import pregel


@pytest.fixture(scope="module")
def demo(spark):
    v = spark.createDataFrame(
        [(3, "rxin", "student"), (7, "jgonzal", "postdoc"), (5, "franklin", "prof"), (2, "istoica", "prof")],
        "id bigint, name string, position string",
    )
    e = spark.createDataFrame(
        [(3, 7, "collab", 1.0), (5, 3, "advisor", 1.0), (2, 5, "colleague", 1.0), (5, 7, "pi", 1.0)],
        "src bigint, dst bigint, relation string, weight double",
    )
    return Graph(v, e)


@pytest.fixture(scope="module")
def awkward(spark):
    v = spark.createDataFrame([(1, "a"), (1, "a2"), (2, "b"), (3, "c"), (4, "d"), (5, "e")], "id bigint, attr string")
    e = spark.createDataFrame(
        [(1, 2, "p"), (1, 2, "q"), (2, 3, "r"), (3, 3, "s"), (9, 2, "t"), (2, 1, "u")],
        "src bigint, dst bigint, attr string",
    )
    return build_graph(v, e, order="attr", default={"attr": F.lit("DEF")})


def test_demo_pagerank(demo):
    got = {r["id"]: r["rank"] for r in pr.pagerank(demo).collect()}
    want = {2: 0.5037267912, 3: 0.8997819807, 5: 0.9318945637, 7: 1.6645966644}
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def test_demo_routes_and_landmarks(demo):
    routes = {r["id"]: (r["dist"], r["path"]) for r in paths.shortest_routes(demo, 2).collect()}
    assert routes == {2: (0.0, [2]), 3: (2.0, [2, 5, 3]), 5: (1.0, [2, 5]), 7: (2.0, [2, 5, 7])}
    hops = {r["id"]: r["hops"] for r in paths.landmark_distances(demo, [3]).collect()}
    assert hops == {2: {3: 2}, 3: {3: 0}, 5: {3: 1}, 7: {}}


def test_demo_pregel(demo):
    out = pregel(
        Graph(demo.vertices.select("id"), demo.edges.select("src", "dst")),
        F.lit(0).cast("bigint"), F.lit(100).cast("bigint"),
        lambda s, m: s + m, F.sum, max_iter=1, to_dst=F.lit(1).cast("bigint"),
    )
    assert {r["id"]: r["state"] for r in out.collect()} == {2: 100, 3: 101, 5: 101, 7: 102}


def test_awkward_build(awkward):
    rows = {r["id"]: (r["attr"], r["added"]) for r in awkward.vertices.collect()}
    assert rows == {1: ("a2", False), 2: ("b", False), 3: ("c", False), 4: ("d", False), 5: ("e", False), 9: ("DEF", True)}
    assert awkward.edges.count() == 6


def test_awkward_filter_mask_group(awkward):
    def pre(g):
        return Graph(g.vertices.where("id = 4"), g.edges.where("dst = 2"))

    f = structure.filter_graph(awkward, pre)
    assert sorted(r["id"] for r in f.vertices.collect()) == [1, 2, 4, 9]
    assert sorted(r["attr"] for r in f.edges.collect()) == ["p", "q", "t"]
    other = Graph(awkward.vertices.where("id in (1, 2)"), awkward.edges.where("src = 1 and dst = 2 and attr = 'p'"))
    m = structure.mask(awkward, other)
    assert sorted(r["attr"] for r in m.edges.collect()) == ["p", "q"]
    g = structure.group_edges(awkward, order="attr")
    assert sorted(r["attr"] for r in g.collect()) == ["q", "r", "s", "t", "u"]
    same = structure.mask(awkward, awkward)
    assert same.vertices.count() == awkward.vertices.count() and same.edges.count() == awkward.edges.count()


def test_awkward_landmarks_and_pagerank(awkward):
    hops = {r["id"]: r["hops"] for r in paths.landmark_distances(awkward, [3, 1, 77]).collect()}
    assert hops == {1: {1: 0, 3: 2}, 2: {1: 1, 3: 1}, 3: {3: 0}, 9: {1: 2, 3: 2}, 4: {}, 5: {}}
    ranks = {r["id"]: r["rank"] for r in pr.pagerank(awkward, bucket_edges=1).collect()}
    want = {1: 0.5853780457, 2: 0.8847343682, 3: 3.9017897686, 4: 0.2093659392, 5: 0.2093659392, 9: 0.2093659392}
    for k, v in want.items():
        assert ranks[k] == pytest.approx(v, abs=1e-9)


def test_many_small_deltas_add_up(spark):
    """A chain feeds a vertex that spreads what it gets, round by round, over ten
    others; all ten lead to one. Each single delta of theirs is below the tolerance."""
    edges = [(i, i + 1) for i in range(12)] + [(12, 20 + i) for i in range(10)] + [(20 + i, 40) for i in range(10)]
    ids = sorted({v for e in edges for v in e})
    degree = {v: sum(src == v for src, _ in edges) for v in ids}
    want = dict.fromkeys(ids, 0.15)
    for _ in range(20):  # more rounds than the longest path
        want = {v: 0.15 + 0.85 * sum(want[src] / degree[src] for src, dst in edges if dst == v) for v in ids}
    scale = len(ids) / sum(want.values())
    g = Graph(spark.createDataFrame([(v,) for v in ids], "id bigint"), spark.createDataFrame(edges, "src bigint, dst bigint"))
    got = {r["id"]: r["rank"] for r in pr.pagerank_within(g, relative_error=1.2).collect()}
    tol = 1.2 * 0.15 * 0.15 / 2
    assert max(abs(got[v] / (want[v] * scale) - 1) for v in ids) <= 2 * tol / 0.15
