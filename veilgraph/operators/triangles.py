"""Triangles of an undirected graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilgraph.operators.frequent_keys import join_by_frequency
from veilgraph.session import stored


def triangle_counts(edges: DataFrame) -> DataFrame:
    """``id``, ``neighbours`` and ``triangles`` of every vertex that has an edge to another.

    ``edges`` has two columns of ids, in any direction; repeated and opposite edges
    count once, self-loops and nulls not at all.

    Each pair of neighbours is kept at its end with fewer neighbours (of equals, the smaller id).
    So no vertex lists more than the square root of twice the number of pairs, hubs
    included, and a triangle is found once: where two neighbours' lists meet. The lists are
    written out first, which lets Spark split the join where many lists name one vertex.
    """
    a, b = edges.columns
    pairs = edges.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).filter(f"`{a}` <> `{b}`")
    pairs = stored(pairs.distinct(), "pairs")
    ends = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id")))
    degrees = stored(ends.groupBy("id").agg(F.count("*").alias("neighbours")), "degrees")

    ranked = pairs
    for end in ("a", "b"):
        known = degrees.select(F.col("id").alias(end), F.col("neighbours").alias(f"{end}_neighbours"))
        ranked = join_by_frequency(ranked, known, end, f"{end}_neighbours")
    a_first = F.col("a_neighbours") <= F.col("b_neighbours")  # a is the smaller id
    ranked = ranked.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("id"), F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("next"))
    lists = stored(ranked.groupBy("id").agg(F.collect_list("next").alias("later")), "lists")

    first = lists.filter(F.size("later") > 1).select(F.col("id").alias("first"), F.col("later").alias("others"), F.explode("later").alias("id"))
    met = first.join(lists, "id").select("first", F.col("id").alias("second"), F.array_intersect("others", "later").alias("thirds"))
    found = F.size("thirds").cast("long")
    corners = F.concat(
        F.array(F.struct(F.col("first").alias("id"), found.alias("n")), F.struct(F.col("second").alias("id"), found.alias("n"))),
        F.transform("thirds", lambda third: F.struct(third.alias("id"), F.lit(1).cast("long").alias("n"))),
    )
    counts = met.filter(F.size("thirds") > 0).select(F.inline(corners)).groupBy("id").agg(F.sum("n").alias("triangles"))
    return degrees.join(counts, "id", "left").select("id", "neighbours", F.coalesce("triangles", F.lit(0).cast("long")).alias("triangles"))
