"""PageRank to a tolerance, by delta propagation over an :class:`EdgeIndex`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilgraph.graph import Graph
from veilgraph.operators.pregel import EdgeIndex, RoundKeeper, shuffle_partitions


def pagerank(
    g: Graph,
    tol: float = 1e-4,
    reset: float = 0.15,
    max_iter: int | None = None,
    bucket_edges: int | None = None,
    rounds_per_job: int = 3,
    carry: bool = False,
) -> DataFrame:
    """PageRank of every vertex, scaled so the ranks sum to the vertex count.

    Every vertex starts with ``rank = delta = reset``. Each round, every vertex
    whose delta exceeds ``tol`` sends ``delta / outdegree`` along each out-edge
    (parallel edges and loops count); a vertex receiving a sum ``s`` sets
    ``delta = (1 - reset) * s`` and adds it to its rank, and every other delta
    becomes 0. With ``carry``, a delta that was not sent is kept and added to the
    vertex's next one instead. The loop ends when no vertex sends (or after
    ``max_iter`` rounds). Returns ``id, rank``.
    """
    spark = g.vertices.sparkSession
    n = shuffle_partitions(g.vertices)
    keeper = RoundKeeper(spark, rounds_per_job)
    index = EdgeIndex(g.edges, partitions=n, bucket_edges=bucket_edges)
    out_degree = index.degrees()
    state = (
        g.vertices.select("id")
        .join(out_degree, "id", "left")
        .select(
            "id",
            F.coalesce(F.col("degree"), F.lit(0)).alias("degree"),
            F.lit(reset).alias("rank"),
            F.lit(reset).alias("delta"),
        )
        .repartition(n, "id")
    )
    damping = 1.0 - reset
    sending = (F.col("delta") > F.lit(tol)) & (F.col("degree") > 0)
    state, remaining = keeper.keep(state, sending)
    rounds = 0
    while remaining and (max_iter is None or rounds < max_iter):
        step = keeper.rounds_per_job if max_iter is None else min(keeper.rounds_per_job, max_iter - rounds)
        for _ in range(step):
            senders = state.where(sending).select(
                "id", (F.col("delta") / F.col("degree")).alias("__share")
            )
            sums = (
                index.send(senders, lambda j: [F.col("__share").alias("share")])
                .groupBy("id")
                .agg(F.sum("share").alias("s"))
            )
            gain = F.coalesce(F.col("s") * damping, F.lit(0.0))
            unsent = F.when(sending, 0.0).otherwise(F.col("delta")) if carry else F.lit(0.0)
            state = state.join(sums.hint("shuffle_hash"), "id", "left").select(
                "id",
                "degree",
                (F.col("rank") + gain).alias("rank"),
                (unsent + gain).alias("delta"),
            )
            rounds += 1
        state, remaining = keeper.keep(state, sending)
    count, total = state.agg(F.count(F.lit(1)), F.sum("rank")).first()
    scale = (count / total) if total else 1.0
    return state.select("id", (F.col("rank") * F.lit(scale)).alias("rank"))


def pagerank_within(g: Graph, relative_error: float = 0.01, reset: float = 0.15, **kwargs) -> DataFrame:
    """PageRank within ``relative_error`` of its fixed point, relative, per vertex.

    A vertex sends once the deltas it has gathered exceed ``tol``, so in the end it
    holds back ``tol`` at most. Over all hops, what is held back would add at most
    ``tol / reset`` of its own rank to any vertex, and the final scaling can double
    that. ``tol = relative_error * reset^2 / 2`` keeps every rank well within the bound.
    """
    tol = relative_error * reset * reset / 2.0
    return pagerank(g, tol=tol, reset=reset, carry=True, **kwargs)
