"""The analytic graph: two DataFrames, vertices keyed by ``id`` and edges by ``src``/``dst``.

A :class:`Graph` is immutable. Any two tables can form one as long as the
vertex table has a unique ``id`` and the edge table has ``src`` and ``dst``
(64-bit ids; never pass them through a double). Self-loops and parallel edges
are legal. Operators return new graphs or tables and never alter their input.

Graphs loaded from the element store (:func:`load_graph`) carry these columns:

- vertices: ``id, row_key, added, visibility, properties, props``; ``added``
  marks a bare vertex brought in because an edge names it while no visible
  vertex has that id; such a vertex has a null ``row_key`` and an empty
  ``props`` map. ``properties`` is the allowed stored list (all values), and
  ``props`` its fold (one value per name).
- edges: ``row_key, src, dst, from_key, to_key, label, visibility, properties, props``.

Unused columns cost nothing: Catalyst prunes them back to the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilgraph.functions.properties import as_long, folded_value, with_folded
from veilgraph.functions.visibility import allowed_properties_sql, label_allowed_sql, tokens_sql
from veilgraph.schema import IN_ID_PROPERTY, OUT_ID_PROPERTY, PROPS_MAP, VERTEX_ID_PROPERTY
from veilgraph.session import stored
from veilgraph.sources import store


# Column name to (property name, how to read its folded value), such as
# ``{"kind": ("kind", as_string)}``.
Values = Mapping[str, tuple[str, Callable[[Column], Column]]]


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame

    def with_vertices(self, vertices: DataFrame) -> Graph:
        return Graph(vertices, self.edges)

    def with_edges(self, edges: DataFrame) -> Graph:
        return Graph(self.vertices, edges)


def visible_to(elements: DataFrame, tokens: Iterable[str] | str) -> DataFrame:
    """Elements whose own label the tokens allow, each with only its allowed properties.

    A denied element vanishes with all its properties; a denied property
    vanishes alone. An edge is judged by its own label, never by its ends.
    """
    held = tokens_sql(tokens)
    return elements.where(F.expr(label_allowed_sql("visibility", held))).withColumn(
        "properties", F.expr(allowed_properties_sql("properties", held))
    )


def to_vertices(visible: DataFrame) -> DataFrame:
    """Fold each visible vertex's property list into ``props`` (one entry per name)."""
    return with_folded(visible, "properties").select("row_key", "visibility", "props")


def to_edges(visible: DataFrame) -> DataFrame:
    """Fold each visible edge's property list, keeping its ends and label."""
    return with_folded(visible, "properties").select(
        "row_key", "from_key", "to_key", "label", "visibility", "props"
    )


def _staged_visible(rows: DataFrame, envelope: list[str], held: str) -> DataFrame:
    """Per stored row: the envelope, whether its label is allowed, and its allowed
    properties (null on denied rows, which never need them)."""
    allowed = label_allowed_sql("visibility", held)
    staged = rows.select("graph_name", "written_at", *envelope, "properties", F.expr(allowed).alias("allowed"))
    return staged.withColumn(
        "properties", F.when(F.col("allowed"), F.expr(allowed_properties_sql("properties", held)))
    )


def _with_values(df: DataFrame, values: Values, keep: list[str]) -> DataFrame:
    """Add one column per entry of ``values``, read from the folded property.

    Two projections so that each property list is scanned once per name: the
    folded struct is materialised first, then its fields are read.
    """
    structs = df.select(*keep, "properties", *[folded_value("properties", p).alias(f"__{c}") for c, (p, _) in values.items()])
    return structs.select(*keep, "properties", *[read(F.col(f"__{c}")).alias(c) for c, (_, read) in values.items()])


def load_vertices(
    stored: DataFrame, graph: str | None, tokens: Iterable[str] | str, values: Values | None = None, partitions: int | None = None
) -> DataFrame:
    """Current vertices of a named graph visible under ``tokens``, with ids.

    Columns: row_key, visibility, id (null when the folded ``__LongId`` is missing
    or not an integer), properties (allowed only) and props (folded). The id and
    the fold are computed per stored row before the current version is picked,
    so the version shuffle moves narrow values; denied rows carry no properties.
    ``values`` adds columns read from single properties in the same way. A caller that
    uses them instead of ``props`` keeps property maps out of the shuffle. The result is
    partitioned by row key, over ``partitions`` tasks if given.
    """
    held = tokens_sql(tokens)
    rows = store.graph_rows(stored, graph)
    staged = _staged_visible(rows, ["row_key", "visibility"], held)
    keep = ["graph_name", "row_key", "written_at", "visibility", "allowed"]
    typed = _with_values(staged, {"id": (VERTEX_ID_PROPERTY, as_long), **(values or {})}, keep)
    folded = with_folded(typed, "properties")
    current = store.current_versions(
        folded, ["visibility", "allowed", "id", *(values or {}), "properties", "props", "written_at"],
        store.element_keys(graph), partitions=partitions,
    )
    return current.where(F.col("allowed")).drop("allowed", "written_at")


def load_edges(
    stored: DataFrame, graph: str | None, tokens: Iterable[str] | str, values: Values | None = None, partitions: int | None = None
) -> DataFrame:
    """Current edges of a named graph visible under ``tokens``, with end ids.

    Columns: row_key, from_key, to_key, label, visibility, src, dst (null when the
    folded ``__OUTLongId``/``__INLongId`` is missing or not an integer),
    properties (allowed only) and props (folded). An edge is judged by its own
    label only. ``values`` and ``partitions`` are as in :func:`load_vertices`.
    """
    held = tokens_sql(tokens)
    rows = store.graph_rows(stored, graph)
    envelope = ["row_key", "from_key", "to_key", "label", "visibility"]
    staged = _staged_visible(rows, envelope, held)
    keep = ["graph_name", "written_at", *envelope, "allowed"]
    ends = {"src": (OUT_ID_PROPERTY, as_long), "dst": (IN_ID_PROPERTY, as_long)}
    typed = _with_values(staged, {**ends, **(values or {})}, keep)
    folded = with_folded(typed, "properties")
    current = store.current_versions(
        folded,
        ["from_key", "to_key", "label", "visibility", "allowed", "src", "dst", *(values or {}), "properties", "props", "written_at"],
        store.element_keys(graph), partitions=partitions,
    )
    return current.where(F.col("allowed")).drop("allowed", "written_at")


def build_graph(
    vertices: DataFrame,
    edges: DataFrame,
    order: str = "row_key",
    default: dict[str, Column] | None = None,
    partitions: int | None = None,
) -> Graph:
    """Make a graph from a vertex table (``id`` + attributes) and an edge table.

    Duplicate ids collapse to the row with the greatest ``order`` value. Every
    edge end with no vertex is added as a bare vertex with ``added = true``;
    ``default`` gives the attributes of added vertices (null otherwise). Real
    nulls on stored vertices are never replaced.

    One aggregate over the union of vertex rows and edge ends builds the vertex
    table. Edge ends are made distinct first, by their id alone, so a hub named by
    millions of edges is one row, and no task sorts a row for every edge. The vertex
    table is partitioned by id, over ``partitions`` tasks if given.
    """
    attrs = [c for c in vertices.columns if c != "id"]
    if order not in attrs:
        raise ValueError(f"order column {order!r} is not a vertex column")
    marked = vertices.select(
        "id", *attrs, F.lit(True).alias("__stored")
    )
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    end_rows = ends.select(
        "id",
        *[F.lit(None).cast(vertices.schema[a].dataType).alias(a) for a in attrs],
        F.lit(None).cast("boolean").alias("__stored"),
    )
    merged = marked.unionByName(end_rows)
    if partitions:
        merged = merged.repartition(partitions, "id")
    aggs = [F.max(order).alias(order)] + [
        F.max_by(a, F.col(order)).alias(a) for a in attrs if a != order
    ]
    aggs.append(F.max("__stored").alias("__stored"))
    out = merged.groupBy("id").agg(*aggs)
    added = F.col("__stored").isNull()
    cols = [F.col("id")]
    for a in attrs:
        if default and a in default:
            cols.append(F.when(added, default[a]).otherwise(F.col(a)).alias(a))
        else:
            cols.append(F.col(a))
    cols.append(added.alias("added"))
    return Graph(out.select(*cols), edges)


def load_graph(
    stored_vertices: DataFrame,
    stored_edges: DataFrame,
    graph: str,
    tokens: Iterable[str] | str,
    vertex_values: Values | None = None,
    edge_values: Values | None = None,
    ends_only: bool = False,
) -> Graph:
    """The analytic graph of a named graph as a reader holding ``tokens`` sees it.

    Current versions of the named graph are judged by their own label; hidden
    properties are removed before folding. Vertex ids come from ``__LongId``,
    edge ends from ``__OUTLongId`` and ``__INLongId``; elements without them are
    dropped. A visible edge to a hidden, id-less or missing vertex brings that end
    back as a bare vertex with no attribute of the hidden vertex.

    ``vertex_values`` and ``edge_values`` add a column for each property that a caller
    needs by itself (see :func:`load_vertices`); it is null on bare vertices. With ``ends_only``,
    vertices have only ``id``, ``row_key`` and ``added``, and edges their ends; these are kept in the
    shared folder, so that stored edges are read once however often the graph is used.
    """
    v = load_vertices(stored_vertices, graph, tokens, vertex_values)
    e = load_edges(stored_edges, graph, tokens, edge_values)
    v = v.where(F.col("id").isNotNull()).select("id", "row_key", "visibility", *(vertex_values or {}), "properties", "props")
    e = e.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select(
        "row_key", "src", "dst", "from_key", "to_key", "label", "visibility", *(edge_values or {}), "properties", "props"
    )
    if ends_only:
        return build_graph(v.select("id", "row_key"), stored(e.select("src", "dst"), "edges"), order="row_key")
    tasks = store.tasks_for(stored_vertices, ["row_key"])
    return build_graph(v, e, order="row_key", default={"props": F.create_map().cast(PROPS_MAP)}, partitions=tasks)
