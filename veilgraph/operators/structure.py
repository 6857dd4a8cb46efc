"""Structural graph operators: triplets, masks, filters, edge merging and counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilgraph.graph import Graph, build_graph


def triplets(g: Graph, vertex_columns: list[str] | None = None) -> DataFrame:
    """One row per edge with the attributes of both end vertices.

    Columns: every edge column, plus ``src_<c>`` and ``dst_<c>`` for each vertex
    column ``c`` (all but ``id`` unless ``vertex_columns`` names them). Loops and
    parallel edges each give a row. Both joins are equi-joins on the end id; AQE
    broadcasts the vertex side when it is measured small and otherwise splits
    the partitions of hub vertices.
    """
    cols = vertex_columns or [c for c in g.vertices.columns if c != "id"]
    src = g.vertices.select(F.col("id").alias("src"), *[F.col(c).alias(f"src_{c}") for c in cols])
    dst = g.vertices.select(F.col("id").alias("dst"), *[F.col(c).alias(f"dst_{c}") for c in cols])
    return g.edges.join(src, "src", "left").join(dst, "dst", "left")


def mask(g: Graph, other: Graph) -> Graph:
    """Graph intersection: vertices of ``g`` whose id is in ``other``; edges of ``g``
    whose ``(src, dst)`` pair occurs among ``other``'s edges. Attributes come from
    ``g``; all parallel edges of a matched pair stay; direction counts."""
    vertices = g.vertices.join(other.vertices.select("id"), "id", "left_semi")
    pairs = other.edges.select("src", "dst")
    edges = g.edges.join(pairs, ["src", "dst"], "left_semi")
    return Graph(vertices, edges)


def filter_graph(g: Graph, preprocess: Callable[[Graph], Graph]) -> Graph:
    """Mask ``g`` with the graph ``preprocess`` derives from it.

    The derived vertex and edge tables are rebuilt as a graph first, so the mask
    also holds both ends of every kept edge; the result is therefore not an
    induced subgraph.
    """
    derived = preprocess(g)
    built = build_graph(derived.vertices.select("id", F.lit("").alias("__k")), derived.edges, order="__k")
    return mask(g, built)


def group_edges(g: Graph, order: str = "row_key", carry: list[str] | None = None) -> DataFrame:
    """Merge parallel edges with the same ``(src, dst)``, whatever their labels.

    The edge with the greatest ``order`` value is kept (with the ``carry``
    columns, by default all others); ``merged`` counts the edges of the pair.
    ``(a, b)`` and ``(b, a)`` stay apart; a loop is its own pair. The merge is a
    global hash aggregate, combined map-side, so a pair with many parallel edges
    is reduced before the shuffle.
    """
    carry = carry if carry is not None else [c for c in g.edges.columns if c not in ("src", "dst", order)]
    aggs = [F.max(order).alias(order)] + [F.max_by(c, F.col(order)).alias(c) for c in carry]
    aggs.append(F.count(F.lit(1)).alias("merged"))
    return g.edges.groupBy("src", "dst").agg(*aggs)


def graph_counts(
    g: Graph,
    vertex_conditions: dict[str, Column] | None = None,
    edge_conditions: dict[str, Column] | None = None,
) -> DataFrame:
    """One row: ``vertices``, ``edges`` and one count per named predicate.

    Added vertices, parallel edges and loops all count. The two tables are
    counted by separate global aggregates whose single rows are then summed.
    """
    vertex_conditions = vertex_conditions or {}
    edge_conditions = edge_conditions or {}
    names = ["vertices", "edges", *vertex_conditions, *edge_conditions]
    zero = F.lit(0).cast("bigint")
    v = g.vertices.agg(
        F.count(F.lit(1)).alias("vertices"),
        *[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in vertex_conditions.items()],
    )
    e = g.edges.agg(
        F.count(F.lit(1)).alias("edges"),
        *[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in edge_conditions.items()],
    )
    v = v.select(*[F.col(n) if n in v.columns else zero.alias(n) for n in names])
    e = e.select(*[F.col(n) if n in e.columns else zero.alias(n) for n in names])
    return v.unionByName(e).agg(*[F.sum(n).cast("bigint").alias(n) for n in names])


def degrees(g: Graph) -> DataFrame:
    """In- and out-degree of every vertex (``id, in_degree, out_degree``).

    One aggregate over edge ends and vertex ids: a loop counts once in each
    direction, parallel edges each count, and a vertex with no edges gets 0 and
    0. Map-side combining keeps hub vertices from concentrating in one task.
    """
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    rows = (
        g.edges.select(F.col("src").alias("id"), zero.alias("i"), one.alias("o"))
        .unionByName(g.edges.select(F.col("dst").alias("id"), one.alias("i"), zero.alias("o")))
        .unionByName(g.vertices.select("id", zero.alias("i"), zero.alias("o")))
    )
    counted = rows.groupBy("id").agg(F.sum("i").alias("in_degree"), F.sum("o").alias("out_degree"))
    return counted.join(g.vertices.select("id"), "id", "left_semi")


def dangling_edges(g: Graph) -> DataFrame:
    """Edges whose ``src`` or ``dst`` is an added (bare) vertex.

    Columns: the edge columns plus ``missing_end`` = ``src``, ``dst`` or ``both``.
    """
    added = g.vertices.where(F.col("added")).select("id")
    e = g.edges.join(
        added.select(F.col("id").alias("src"), F.lit(True).alias("__src_missing")), "src", "left"
    ).join(added.select(F.col("id").alias("dst"), F.lit(True).alias("__dst_missing")), "dst", "left")
    s, d = F.coalesce(F.col("__src_missing"), F.lit(False)), F.coalesce(F.col("__dst_missing"), F.lit(False))
    missing = F.when(s & d, "both").when(s, "src").when(d, "dst")
    return e.where(s | d).withColumn("missing_end", missing).drop("__src_missing", "__dst_missing")
