"""How something that starts at one vertex can spread along edges that each have a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilgraph.graph import Graph
from veilgraph.operators.pregel import EdgeIndex, RoundKeeper, shuffle_partitions


def trace_spread(g: Graph, start: int, since: Column, time: str = "time") -> DataFrame:
    """``id``, ``reached_at`` and ``via`` of every vertex that a spread from ``start`` reaches.

    An edge passes the spread from ``src`` to ``dst`` at its ``time``, if ``src`` was reached
    before then, not at the same time. Edges without a time pass nothing. ``reached_at`` is the earliest
    time, and ``via`` the ``row_key`` of the edge that brought it, the smallest of several. ``start`` is reached at
    ``since`` by no edge. If it isn't in the graph, the result is empty.

    In each round, vertices that were reached earlier than known before pass it on.
    An earlier time at ``src`` only opens more edges, so every arrival found on the way stays valid, and the loop ends
    with the earliest ones, after no more rounds than the longest such chain has edges.
    """
    n = shuffle_partitions(g.vertices)
    keeper = RoundKeeper(g.vertices.sparkSession)
    timed = g.edges.filter(F.col(time) > since).select("src", "dst", F.col(time).alias("__time"), F.col("row_key").alias("__key"))
    index = EdgeIndex(timed, columns=["__time", "__key"], partitions=n)
    is_start = F.col("id") == F.lit(start).cast("bigint")
    arrival = F.struct(since.alias("at"), F.lit(None).cast("string").alias("via"))
    state = g.vertices.select("id", F.when(is_start, arrival).alias("reached"), is_start.alias("active")).repartition(n, "id")
    state, remaining = keeper.keep(state, F.col("active"))
    while remaining:
        edges = index.leaving(state.filter("active").select("id", F.col("reached.at").alias("__at"))).filter("__time > __at")
        arrivals = edges.select(F.col("__to").alias("id"), F.struct(F.col("__time").alias("at"), F.col("__key").alias("via")).alias("arrival"))
        first = arrivals.groupBy("id").agg(F.min("arrival").alias("arrival"))
        earlier = F.col("arrival").isNotNull() & (F.col("reached").isNull() | (F.col("arrival.at") < F.col("reached.at")))
        better = F.col("arrival").isNotNull() & (F.col("reached").isNull() | (F.col("arrival") < F.col("reached")))
        state = state.join(first, "id", "left").select(
            "id", F.when(better, F.col("arrival")).otherwise(F.col("reached")).alias("reached"), earlier.alias("active")
        )
        state, remaining = keeper.keep(state, F.col("active"))
    return state.filter("reached IS NOT NULL").select("id", F.col("reached.at").alias("reached_at"), "reached.via")
