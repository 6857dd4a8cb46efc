"""Strong components: vertices that reach each other there and back along edge direction."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilgraph.graph import Graph
from veilgraph.operators.frequent_keys import join_small
from veilgraph.operators.pregel import pregel, shuffle_partitions
from veilgraph.session import stored

IDS = "struct<reached_by: bigint, reaches: bigint>"
TASK_EDGES = 50_000  # a pass over fewer edges runs in one task


def _ids(reached_by: Column, reaches: Column) -> Column:
    return F.struct(reached_by.alias("reached_by"), reaches.alias("reaches")).cast(IDS)


def _inner(edges: DataFrame, times: int = 2) -> DataFrame:
    """The edges, stored, without those that start where no edge ends or end where none starts.

    What is left may have new ones, so this is done ``times`` times.
    """
    edges = stored(edges, "edges")
    for _ in range(times):
        ends = edges.select(F.col("dst").alias("src")).distinct()
        starts = edges.select(F.col("src").alias("dst")).distinct()
        edges = stored(edges.join(ends, "src", "left_semi").join(starts, "dst", "left_semi").select("src", "dst"), "edges")
    return edges


def strong_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every vertex that shares its component with others,
    and of some that are alone; all vertices left out are components of their own.

    ``edges`` has two columns of ids, source first. Repeated edges, loops and nulls do no harm.

    Every vertex learns the smallest id that reaches it and the smallest that it reaches. If they are
    equal, that is its component. Members of one component always agree on both, so only edges between
    unsettled vertices that agree go on to the next pass. Each pass settles at least the component of the
    smallest id left in each connected part. A pass takes as many rounds as the longest of these ways has edges.

    Each edge is laid out in both directions, so that a round reads only edges of vertices that have just learnt
    something. Edges that start where none ends, or end where none starts, are on no cycle and are left out.
    Small passes run in few tasks.
    """
    src, dst = edges.columns
    left = _inner(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where("src <> dst").distinct())
    found = left.select(F.col("src").alias("id"), F.col("src").alias("component")).limit(0)
    none = F.lit(None)
    while size := left.count():
        both_ways = left.withColumn("ahead", F.lit(True)).union(left.select("dst", "src", F.lit(False)))
        ids = pregel(
            Graph(left.select(F.col("src").alias("id")).union(left.select("dst")).distinct(), both_ways),
            initial_state=_ids(F.col("id"), F.col("id")),
            initial_message=_ids(none, none),
            update=lambda now, new: _ids(*(F.least(now[f], new[f]) for f in ("reached_by", "reaches"))),
            merge=lambda new: _ids(F.min(new["reached_by"]), F.min(new["reaches"])),
            max_iter=sys.maxsize,
            to_dst=_ids(F.when(F.col("ahead"), F.col("src_state.reached_by")), F.when(~F.col("ahead"), F.col("src_state.reaches"))),
            edge_columns=["ahead"],
            until_stable=True,
            partitions=min(shuffle_partitions(left), -(-size // TASK_EDGES)),
        )
        settled = F.col("state.reached_by") == F.col("state.reaches")
        found = found.union(ids.where(settled).select("id", "state.reaches"))
        open_ends = ids.where(~settled)
        for end in ("src", "dst"):
            left = join_small(left, open_ends.select(F.col("id").alias(end), F.col("state").alias(f"{end}_ids")), end)
        left = _inner(left.where("src_ids = dst_ids").select("src", "dst"))
    return found
