"""Per-element graph operators: recompute, stamp and select vertices and edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilgraph.functions.properties import as_long, as_number, as_string, with_property
from veilgraph.graph import Graph

_ID_COLUMNS = {"vertices": ("id",), "edges": ("src", "dst")}


def map_vertices(g: Graph, **columns: Column) -> Graph:
    """Recompute vertex attributes from id and attributes; ids are protected."""
    if "id" in columns:
        raise ValueError("map_vertices may not change vertex ids")
    return g.with_vertices(g.vertices.withColumns(columns))


def map_edges(g: Graph, **columns: Column) -> Graph:
    """Recompute edge attributes, such as a weight; ``src`` and ``dst`` are protected."""
    if "src" in columns or "dst" in columns:
        raise ValueError("map_edges may not change edge ends")
    return g.with_edges(g.edges.withColumns(columns))


def set_vertex_property(g: Graph, name: str, value: Column) -> Graph:
    """Insert or replace one entry of ``props`` on every vertex (added ones included)."""
    return map_vertices(g, props=with_property("props", name, value))


def set_edge_property(g: Graph, name: str, value: Column) -> Graph:
    """Insert or replace one entry of ``props`` on every edge; parallel edges each get it."""
    return map_edges(g, props=with_property("props", name, value))


def filter_vertices(g: Graph, condition: Column) -> DataFrame:
    """Vertices satisfying ``condition`` (a null result counts as false)."""
    return g.vertices.where(F.coalesce(condition, F.lit(False)))


def filter_edges(g: Graph, condition: Column) -> DataFrame:
    """Edges satisfying ``condition`` (a null result counts as false)."""
    return g.edges.where(F.coalesce(condition, F.lit(False)))


_TYPED = {"integer": as_long, "string": as_string, "number": as_number}


def property_or_default(name: str, value_type: str, default, props: str = "props") -> Column:
    """A typed reading of a folded property, or ``default`` when it is missing,
    hidden or of another type."""
    reader = _TYPED[value_type]
    return F.coalesce(reader(F.col(props)[name]), F.lit(default))


def filter_by_property(
    g: Graph, name: str, value_type: str, default, condition, alias: str | None = None
) -> DataFrame:
    """Vertices whose typed property (``default`` when missing) meets ``condition``.

    ``condition`` maps the typed value column to a boolean column. The tested
    value is kept as column ``alias`` (default: the property name).
    """
    value = property_or_default(name, value_type, default)
    tested = g.vertices.withColumn(alias or name, value)
    return tested.where(F.coalesce(condition(F.col(alias or name)), F.lit(False)))


def preview(df: DataFrame, order: list[str] | str, n: int = 20) -> DataFrame:
    """The first ``n`` rows by ``order``: a top-k, never a full sort."""
    return df.orderBy(order).limit(n)
