"""Strong components against a plain search in both directions."""

import random
from collections import Counter, defaultdict

import pytest
from helpers import data_dir

from veilgraph.operators import cycles
from veilgraph.plans import analytics


def plain_components(vertices, edges):
    """The smallest vertex left takes all that it reaches and that reach it."""
    ahead, behind = defaultdict(set), defaultdict(set)
    for a, b in edges:
        ahead[a].add(b)
        behind[b].add(a)

    def reached(start, steps):
        seen, todo = {start}, [start]
        while todo:
            new = steps[todo.pop()] - seen
            seen |= new
            todo += new
        return seen

    component = {}
    for v in sorted(vertices):
        if v not in component:
            together = reached(v, ahead) & reached(v, behind) if ahead[v] and behind[v] else {v}
            component.update(dict.fromkeys(together, v))
    return component


def test_components_of_made_up_graphs(spark):
    dice = random.Random(5)
    ring = [(i, i + 1) for i in range(100, 107)] + [(107, 100)]
    chain = [(i, i - 1) for i in range(-5, 0)]
    edges = [(dice.randrange(60), dice.randrange(60)) for _ in range(75)] + ring + chain + [(103, 3), (-5, 104), (8, 8), ring[0]]
    found = cycles.strong_components(spark.createDataFrame([*edges, (None, 1), (1, None)], "a long, b long")).collect()
    expected = plain_components({v for e in edges for v in e}, edges)
    assert len(found) == len({r.id for r in found})
    assert {v: v for v in expected} | {r.id: r.component for r in found} == expected
    assert Counter(expected.values())[100] == 8 and len(set(Counter(expected.values()).values())) > 2
    assert cycles.strong_components(spark.createDataFrame([(4, 4)], "a long, b long")).isEmpty()


def test_edges_on_no_cycle_are_left_out(spark):
    ring, chain = [(1, 2), (2, 3), (3, 1)], [(3, 4), (4, 5), (7, 6), (6, 1)]
    kept = cycles._inner(spark.createDataFrame(ring + chain, "src long, dst long"))
    assert sorted(map(tuple, kept.select("src", "dst").collect())) == ring


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query_on_stored_graphs(spark, scale):
    root = data_dir(scale)
    g = analytics.reader_graph(spark, root)
    edges = [tuple(r) for r in g.edges.select("src", "dst").collect()]
    expected = plain_components({r.id for r in g.vertices.select("id").collect()}, edges)
    sizes = Counter(expected.values())
    rows = analytics.strong_components(spark, root).collect()
    assert len(rows) == len(expected)
    assert {r.id: (r.component, r.size) for r in rows} == {v: (c, sizes[c]) for v, c in expected.items()}
