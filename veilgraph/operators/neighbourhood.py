"""The part of a graph around one vertex."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilgraph.graph import Graph
from veilgraph.operators.frequent_keys import join_small
from veilgraph.session import stored


def neighbourhood(g: Graph, centre: int, reach: int) -> Graph:
    """Vertices within ``reach`` edges of ``centre``, whatever the edges' direction, and all edges among them.

    Vertices are ``id`` and ``hops``, the fewest edges to the centre. Edges keep their
    columns; parallel edges, loops and edges between two outermost vertices are among
    them. Without the centre in the graph, both tables are empty.

    Each step joins the edges to the vertices reached last, which are broadcast while
    they are few. Otherwise a vertex with very many edges is joined in several tasks.
    """
    ends = stored(g.edges.where("src <> dst").select("src", "dst"), "ends")
    both_ways = ends.select(F.col("src").alias("id"), F.col("dst").alias("next"))
    both_ways = both_ways.unionByName(ends.select(F.col("dst").alias("id"), F.col("src").alias("next")))
    last = stored(g.vertices.where(F.col("id") == F.lit(centre)).select("id", F.lit(0).alias("hops")), "reached")
    reached = last
    for hops in range(1, reach + 1):
        met = join_small(both_ways, last.select("id"), "id").select(F.col("next").alias("id")).distinct()
        last = stored(met.join(reached, "id", "left_anti").select("id", F.lit(hops).alias("hops")), "reached")
        reached = reached.unionByName(last)
    inside = stored(reached, "inside")
    from_inside = join_small(g.edges, inside.select(F.col("id").alias("src")), "src")
    return Graph(inside, join_small(from_inside, inside.select(F.col("id").alias("dst")), "dst").select(*g.edges.columns))
