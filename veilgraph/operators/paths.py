"""Shortest routes and landmark distances as frontier loops over an :class:`EdgeIndex`."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilgraph.graph import Graph
from veilgraph.operators.pregel import EdgeIndex, RoundKeeper, shuffle_partitions


class NegativeCycleError(RuntimeError):
    """Routes still improve after the round limit: a negative cycle is reachable."""


def shortest_routes(
    g: Graph,
    source: int,
    weight: str = "weight",
    with_paths: bool = True,
    max_iter: int | None = None,
    bucket_edges: int | None = None,
    rounds_per_job: int = 1,
) -> DataFrame:
    """Cheapest weighted route from ``source`` to every vertex, along edge direction.

    Edges with a null weight are not used. Returns one row per vertex:
    ``id, dist, hops, path`` (``path`` only when ``with_paths``). Ties are broken
    by least distance, then fewest edges, then the smallest path compared
    element by element; the source has distance 0 and path ``[source]``, and
    unreachable vertices have nulls.

    A label-correcting loop: each round, vertices whose route improved send
    ``(dist + w, hops + 1, path + [target])`` along their out-edges; targets keep
    the least candidate under that order when it beats their current route.
    The order is preserved by extending routes, so the loop ends with the
    optimum; negative weights work, and a negative cycle raises
    :class:`NegativeCycleError` at the round limit (default: vertex count).
    """
    spark = g.vertices.sparkSession
    n = shuffle_partitions(g.vertices)
    keeper = RoundKeeper(spark, rounds_per_job)
    weighted = g.edges.where(F.col(weight).isNotNull()).select(
        "src", "dst", F.col(weight).cast("double").alias("__w")
    )
    index = EdgeIndex(weighted, columns=["__w"], partitions=n, bucket_edges=bucket_edges)
    src_lit = F.lit(source).cast("bigint")
    start_fields = [F.lit(0.0).alias("dist"), F.lit(0).alias("hops")]
    if with_paths:
        start_fields.append(F.array(src_lit).alias("path"))
    route_type = F.struct(*start_fields)
    is_source = F.col("id") == src_lit
    state = g.vertices.select(
        "id",
        F.when(is_source, route_type).alias("route"),
        is_source.alias("active"),
    ).repartition(n, "id")
    state, remaining = keeper.keep(state, F.col("active"))
    if max_iter is None:
        max_iter = max(1, state.count())

    def message(j: DataFrame):
        fields = [
            (F.col("__r")["dist"] + F.col("__w")).alias("dist"),
            (F.col("__r")["hops"] + 1).alias("hops"),
        ]
        if with_paths:
            fields.append(F.array_append(F.col("__r")["path"], F.col("__to")).alias("path"))
        return [F.struct(*fields).alias("cand")]

    rounds = 0
    while remaining:
        if rounds >= max_iter:
            raise NegativeCycleError(f"routes still improve after {max_iter} rounds")
        for _ in range(min(keeper.rounds_per_job, max_iter - rounds)):
            senders = state.where("active").select("id", F.col("route").alias("__r"))
            cands = index.send(senders, message).groupBy("id").agg(F.min("cand").alias("cand"))
            better = F.col("cand").isNotNull() & (
                F.col("route").isNull() | (F.col("cand") < F.col("route"))
            )
            state = state.join(cands, "id", "left").select(
                "id",
                F.when(better, F.col("cand")).otherwise(F.col("route")).alias("route"),
                better.alias("active"),
            )
            rounds += 1
        state, remaining = keeper.keep(state, F.col("active"))
    out = [
        "id",
        F.col("route")["dist"].alias("dist"),
        F.col("route")["hops"].alias("hops"),
    ]
    if with_paths:
        out.append(F.col("route")["path"].alias("path"))
    return state.select(*out)


def landmark_distances(
    g: Graph,
    landmarks: Iterable[int],
    bucket_edges: int | None = None,
    rounds_per_job: int = 1,
) -> DataFrame:
    """Fewest edges from every vertex to each landmark, following edge direction.

    Returns ``id, hops``: a ``map<landmark, hops>`` per vertex holding only the
    reachable landmarks (a landmark is 0 hops from itself; a landmark not in the
    graph is ignored). Weights are ignored.

    A multi-source breadth-first search backwards along the edges: the state is
    one row per vertex holding the map, and each round only the entries first
    reached in the previous round are sent, so every pair is sent once.
    """
    spark = g.vertices.sparkSession
    n = shuffle_partitions(g.vertices)
    keeper = RoundKeeper(spark, rounds_per_job)
    marks = sorted({int(x) for x in landmarks})
    index = EdgeIndex(g.edges, source="dst", target="src", partitions=n, bucket_edges=bucket_edges)
    empty = F.create_map().cast("map<bigint,int>")
    own = F.when(
        F.col("id").isin(marks) if marks else F.lit(False),
        F.create_map(F.col("id"), F.lit(0)),
    ).otherwise(empty)
    state = g.vertices.select("id", own.alias("hops"), own.alias("fresh")).repartition(n, "id")
    fresh = F.size("fresh") > 0
    state, remaining = keeper.keep(state, fresh)
    while remaining:
        for _ in range(keeper.rounds_per_job):
            senders = state.where(fresh).select(
                "id", F.explode("fresh").alias("__landmark", "__hops")
            )
            reached = index.send(
                senders,
                lambda j: [F.col("__landmark").alias("landmark"), (F.col("__hops") + 1).alias("h")],
            ).distinct()
            offers = reached.groupBy("id").agg(
                F.map_from_entries(F.collect_list(F.struct("landmark", "h"))).alias("offer")
            )
            joined = state.join(offers, "id", "left").withColumn(
                "fresh",
                F.map_filter(
                    F.coalesce(F.col("offer"), empty),
                    lambda k, _: ~F.map_contains_key(F.col("hops"), k),
                ),
            )
            state = joined.select("id", F.map_concat("hops", "fresh").alias("hops"), "fresh")
        state, remaining = keeper.keep(state, fresh)
    return state.select("id", "hops")
