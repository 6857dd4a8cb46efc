"""Connected components of an undirected graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilgraph.operators.frequent_keys import join_by_frequency
from veilgraph.session import stored


ONE_TASK_EDGES = 2_000_000  # so many pairs of ids may meet in one task


def connected_components(edges: DataFrame, one_task_edges: int = ONE_TASK_EDGES) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every vertex that has an edge to another.

    ``edges`` has two columns of ids, in any direction; repeated edges, self-loops
    and nulls do no harm. Each round links the greater neighbours of a vertex to
    its smallest one, then the smaller ones. Vertices with many edges are reduced
    before the shuffle and, in graphs of more than ``one_task_edges`` edges, joined to their smallest
    neighbour in many tasks. The number of rounds grows with the logarithm of the
    longest path. Every round is written out, so the plan stays short.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter(f"`{a}` <> `{b}`")
    links = stored(links.distinct(), "links")

    def join(rows: DataFrame, least: DataFrame) -> DataFrame:
        return join_by_frequency(rows, least, "u", "n") if size > one_task_edges else rows.join(least, "u")

    while True:
        both = links.select("u", "v").union(links.select("v", "u"))
        ends = both.groupBy("u").agg(F.count_if(F.col("v") < F.col("u")).alias("smaller"), F.count_if(F.col("v") > F.col("u")).alias("greater"))
        between = F.expr("smaller > 1 OR smaller = 1 AND greater > 0")
        unsettled, size = ends.agg(F.count_if(between), F.sum("smaller")).first()
        if not unsettled:  # every vertex has one link, to the smallest of its component
            return links.select(F.col("u").alias("id"), F.col("v").alias("component"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count_if(F.col("v") > F.col("u")).alias("n"))
        greater = join(both.filter("v > u"), least.filter("n > 0")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = greater.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
        smaller = join(greater, least).select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v")
        links = stored(smaller.union(least.select("u", "m")).distinct(), "links")
