"""Whole jobs over the store: load and count, save a graph, stamp and inspect."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilgraph import graph as gr
from veilgraph.functions.properties import make_value
from veilgraph.functions.visibility import fresh_name, renamed_token_sql
from veilgraph.graph import Graph, build_graph
from veilgraph.operators import structure, transform
from veilgraph.operators.ids import parse_key
from veilgraph.plans.analytics import HUB, HUBS, part_around, reader_graph
from veilgraph.plans.reads import user_tokens
from veilgraph.schema import EDGE, PROPERTY, VERTEX
from veilgraph.session import stored, work_dir
from veilgraph.sinks import store as store_sink
from veilgraph.sources import store


def load_and_count_job(spark: SparkSession, root: str, graph: str = "main", user: str = "svc_indexer") -> DataFrame:
    """How many vertices (added ends included) and edges a reader sees in a graph."""
    g = reader_graph(spark, root, graph, user)
    return structure.graph_counts(g).select("vertices", "edges")


def numeric_key_graph(spark: SparkSession, root: str, graph: str = "legacy", user: str = "user_001") -> Graph:
    """The visible graph with ids parsed from row keys; a non-numeric key fails the job."""
    tokens = user_tokens(spark, root, user)
    v = gr.load_vertices(store.stored_vertices(spark, root), graph, tokens)
    e = gr.load_edges(store.stored_edges(spark, root), graph, tokens)
    vertices = v.select(parse_key("row_key").alias("id"), "row_key")
    edges = e.select("row_key", parse_key("from_key").alias("src"), parse_key("to_key").alias("dst"))
    return build_graph(vertices, edges, order="row_key")


def numeric_key_count_job(spark: SparkSession, root: str, graph: str = "legacy", user: str = "user_001") -> DataFrame:
    """Vertex and edge counts of the numerically keyed graph."""
    return structure.graph_counts(numeric_key_graph(spark, root, graph, user)).select("vertices", "edges")


def stamped(g: Graph) -> Graph:
    """The graph with one property set on every vertex and one on every edge."""
    g = transform.set_vertex_property(g, "name", make_value("string", string_value="renamed"))
    return transform.set_edge_property(g, "age", make_value("int", long_value=3333))


def transform_inspect_job(spark: SparkSession, root: str, n: int = 20, counts: str | None = None) -> DataFrame:
    """Stamp a property on every vertex and edge; show twenty of each.

    The returned rows are the ``n`` smallest vertex ids and row keys with their stamped
    props. The numbers of vertices and edges are written to ``counts`` as a table of one row.
    """
    g = stamped(reader_graph(spark, root))
    structure.graph_counts(g).write.parquet(counts or work_dir(spark, "counts"))
    v = transform.preview(g.vertices.select("id", "props"), "id", n).select(
        F.lit("vertex").alias("kind"), F.col("id").cast("string").alias("ref"), "props"
    )
    e = transform.preview(g.edges.select("row_key", "props"), "row_key", n).select(
        F.lit("edge").alias("kind"), F.col("row_key").alias("ref"), "props"
    )
    return v.unionByName(e)


def save_graph(
    spark: SparkSession, root: str, target_root: str, name: str = "main_copy", overwrite: bool = False
) -> Graph:
    """Write the reader's graph as named graph ``name`` under ``target_root``."""
    g = reader_graph(spark, root)
    store_sink.save_vertices(g, target_root, name, overwrite)
    store_sink.save_edges(g, target_root, name, overwrite)
    return g


def save_vertices(spark: SparkSession, root: str, name: str = "main_copy", target_root: str | None = None) -> DataFrame:
    """Save the graph's vertices under a new graph name and read the copy back."""
    target_root = target_root or work_dir(spark, "store")
    store_sink.save_vertices(reader_graph(spark, root), target_root, name)
    return store.scan_vertices(store.stored_vertices(spark, target_root), name).select(
        "row_key", "visibility", "properties"
    )


def save_edges(spark: SparkSession, root: str, name: str = "main_copy", target_root: str | None = None) -> DataFrame:
    """Save the graph's edges under a new graph name and read the copy back."""
    target_root = target_root or work_dir(spark, "store")
    store_sink.save_edges(reader_graph(spark, root), target_root, name)
    return store.scan_edges(store.stored_edges(spark, target_root), name).select(
        "row_key", "from_key", "to_key", "label", "visibility", "properties"
    )


def save_graph_job(spark: SparkSession, root: str, name: str = "main_copy", target_root: str | None = None) -> DataFrame:
    """Store the reader's graph under a new name; one row of written counts."""
    target_root = target_root or work_dir(spark, "store")
    save_graph(spark, root, target_root, name)
    v = store.scan_vertices(store.stored_vertices(spark, target_root), name, ["row_key", "written_at"])
    e = store.scan_edges(store.stored_edges(spark, target_root), name, ["row_key", "written_at"])
    return structure.graph_counts(Graph(v, e)).select("vertices", "edges")


def restructure(g: Graph, filtered: Callable[[Graph], Graph]) -> dict[str, Graph]:
    """A graph after each step of a transform run: stamped with a property, cut down by ``filtered``, masked
    with the stamped graph, and with parallel edges merged."""
    steps = {"loaded": g, "stamped": stamped(g)}
    steps["filtered"] = filtered(steps["stamped"])
    steps["masked"] = structure.mask(steps["filtered"], steps["stamped"])
    steps["merged"] = steps["filtered"].with_edges(structure.group_edges(steps["filtered"], "row_key"))
    return steps


def restructure_job(
    spark: SparkSession, root: str, keep_vertex: int = HUB, into: int = HUBS[1], out: str | None = None
) -> DataFrame:
    """Transform the reader's graph, write the result to ``out``, and tell its size after each step.

    Every step has a row, also one that leaves nothing. The graph is loaded once and kept in the shared folder.
    """
    g = reader_graph(spark, root)
    g = Graph(
        stored(g.vertices.select("id", "row_key", "props"), "vertices"),
        stored(g.edges.select("row_key", "src", "dst", "label", "props"), "edges"),
    )
    steps = restructure(g, lambda h: structure.filter_graph(h, lambda f: part_around(f, keep_vertex, into)))
    out = out or work_dir(spark, "restructured")
    steps["merged"].vertices.write.parquet(f"{out}/vertices")
    steps["merged"].edges.write.parquet(f"{out}/edges")
    sizes = [
        structure.graph_counts(step).select(F.lit(i).alias("position"), F.lit(name).alias("step"), "vertices", "edges")
        for i, (name, step) in enumerate(steps.items(), 1)
    ]
    return reduce(DataFrame.unionByName, sizes)


def relabelled(elements: DataFrame, old: str, new: str) -> DataFrame:
    """Elements in which the visibility token ``old`` reads ``new``.

    Adds ``changed`` (whether any label changed) and ``changed_properties``, how many property values got a new label.
    """
    p, q = fresh_name("p"), fresh_name("q")
    own, value = renamed_token_sql("visibility", old, new), renamed_token_sql(f"{p}.visibility", old, new)
    fields = ", ".join(f"{value if f == 'visibility' else f'{p}.{f}'} AS {f}" for f in PROPERTY.names)
    renamed = elements.select(
        "*", F.expr(own).alias("_visibility"), F.expr(f"transform(properties, {p} -> struct({fields}))").alias("_properties")
    )
    differ = f"size(filter(arrays_zip(properties, _properties), {q} -> NOT ({q}.properties.visibility <=> {q}._properties.visibility)))"
    counted = renamed.withColumn("changed_properties", F.expr(differ).cast("long"))
    changed = (F.col("changed_properties") > 0) | ~F.col("visibility").eqNullSafe(F.col("_visibility"))
    others = [c for c in elements.columns if c not in ("visibility", "properties")]
    return counted.select(
        *others, F.col("_visibility").alias("visibility"), F.col("_properties").alias("properties"), changed.alias("changed"), "changed_properties"
    )


def relabel_visibility_job(
    spark: SparkSession, root: str, old: str = "vis22", new: str = "finance", target_root: str | None = None
) -> DataFrame:
    """Rename a visibility token in all labels and grants, and list the elements that changed.

    All current elements and all grants are written to a new store at ``target_root``. If nothing
    named ``new`` before, every reader sees the same there. A second run changes nothing.
    """
    target_root = target_root or work_dir(spark, "store")
    vertices, edges = relabelled(store.stored_vertices(spark, root), old, new), relabelled(store.stored_edges(spark, root), old, new)
    for table, rows in ((store.VERTEX_TABLE, store.scan_vertices(vertices, None)), (store.EDGE_TABLE, store.scan_edges(edges, None))):
        rows.write.partitionBy("graph_name").parquet(store.table_path(target_root, table))
    auth = F.when(F.col("auth") == old, new).otherwise(F.col("auth"))
    store.grants(spark, root).withColumn("auth", auth).write.parquet(store.table_path(target_root, store.GRANTS_TABLE))
    # Counted for each stored row, so that no properties are shuffled for the list.
    changes = [
        store.current_versions(rows, ["visibility", "changed", "changed_properties"]).where("changed").select(F.lit(kind).alias("kind"), "graph_name", "row_key", "visibility", "changed_properties")
        for kind, rows in ((VERTEX, vertices), (EDGE, edges))
    ]
    return changes[0].unionByName(changes[1])
