"""Message passing against a plain loop over a small graph, in all four directions."""

import random

import pytest
from pyspark.sql import functions as F

from veilgraph.graph import Graph
from veilgraph.operators.pregel import EdgeIndex, pregel

VERTICES = range(12)
RNG = random.Random(5)
# Vertex 0 is a hub; loops and parallel edges occur.
EDGES = [(0 if i % 3 == 0 else RNG.choice(VERTICES), RNG.choice(VERTICES), RNG.randint(1, 5)) for i in range(30)]


def plain(active, rounds):
    """A cheaper source lowers its target; a target tells its source its own state if that is odd."""
    state = {v: v + 100 for v in VERTICES}
    awake = set(VERTICES)
    for _ in range(rounds):
        inbox = {}
        for src, dst, w in EDGES:
            takes_part = {"out": src in awake, "in": dst in awake, "either": src in awake or dst in awake, "both": src in awake and dst in awake}
            if not takes_part[active]:
                continue
            if state[src] + w < state[dst]:
                inbox.setdefault(dst, []).append(state[src] + w)
            if state[dst] % 2:
                inbox.setdefault(src, []).append(state[dst] - 7)
        for v, messages in inbox.items():
            state[v] = min(state[v], min(messages))
        awake = set(inbox)
    return state


@pytest.mark.parametrize("active", ["out", "in", "either", "both"])
def test_messages_see_both_ends(spark, active):
    vertices = spark.createDataFrame([(v,) for v in VERTICES], "id bigint")
    edges = spark.createDataFrame(EDGES, "src bigint, dst bigint, weight bigint")
    reached = F.col("src_state") + F.col("weight")
    out = pregel(
        Graph(vertices, edges), F.col("id") + 100, F.lit(1_000), F.least, F.min,
        max_iter=3, to_dst=F.when(reached < F.col("dst_state"), reached), to_src=F.when(F.col("dst_state") % 2 == 1, F.col("dst_state") - 7),
        active=active, both_ends=True, edge_columns=["weight"],
    )
    assert {r["id"]: r["state"] for r in out.collect()} == plain(active, 3)


def test_three_rounds_forwards(spark):
    vertices = spark.createDataFrame([(v,) for v in range(5)], "id bigint")
    edges = spark.createDataFrame([(0, 1), (1, 2), (2, 3), (3, 4), (1, 2)], "src bigint, dst bigint")
    out = pregel(
        Graph(vertices, edges), F.lit(0).cast("bigint"), F.lit(100).cast("bigint"), lambda s, m: s + m, F.sum,
        max_iter=3, to_dst=F.lit(1).cast("bigint"),
    )
    # a vertex without in-edges is active only at first, so its targets fall silent one after another
    assert {r["id"]: r["state"] for r in out.collect()} == {0: 100, 1: 101, 2: 104, 3: 103, 4: 103}


def test_a_run_until_nothing_changes_ends_on_a_cycle(spark):
    edges = spark.createDataFrame([(i, (i + 1) % 6) for i in range(6)], "src bigint, dst bigint")
    out = pregel(
        Graph(edges.select(F.col("src").alias("id")), edges), F.col("id") + 10, F.lit(100).cast("bigint"), F.least, F.min,
        max_iter=50, to_dst=F.col("src_state"), until_stable=True, with_active=True, partitions=2,
    )
    assert {tuple(r) for r in out.collect()} == {(v, 10, False) for v in range(6)}


@pytest.mark.parametrize("active", ["in", "both"])
def test_a_run_can_be_continued_over_the_same_index(spark, active):
    edges = spark.createDataFrame(EDGES, "src bigint, dst bigint, weight bigint")
    index = EdgeIndex(edges, columns=["weight"], both_ends=True)
    reached = F.col("src_state") + F.col("weight")

    def run(vertices, state, rounds, **options):
        return pregel(
            Graph(vertices, edges), state, F.lit(1_000), F.least, F.min, max_iter=rounds,
            to_dst=F.when(reached < F.col("dst_state"), reached), to_src=F.when(F.col("dst_state") % 2 == 1, F.col("dst_state") - 7),
            active=active, both_ends=True, edge_columns=["weight"], index=index, **options,
        )

    first = run(spark.createDataFrame([(v,) for v in VERTICES], "id bigint"), F.col("id") + 100, 1, with_active=True)
    out = run(first, F.col("state"), 2, start_active=F.col("active"))
    assert {r["id"]: r["state"] for r in out.collect()} == plain(active, 3)


def test_unknown_direction(spark):
    empty = spark.createDataFrame([], "id bigint, src bigint, dst bigint")
    with pytest.raises(ValueError):
        pregel(Graph(empty, empty), F.lit(0), F.lit(0), lambda s, m: s, F.min, 1, to_dst=F.lit(1), active="up")
