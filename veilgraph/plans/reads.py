"""Reading the element store: current versions, visibility, folded properties and ids.

Every function takes the session and the store folder ``root`` (see
:mod:`veilgraph.sources.store`) and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilgraph import graph as gr
from veilgraph.functions.properties import plain_values_sql
from veilgraph.operators.ids import dense_ranks, parse_key
from veilgraph.schema import EDGE, VERTEX
from veilgraph.sources import grants as grants_mod
from veilgraph.sources import store


def user_tokens(spark: SparkSession, root: str, user: str) -> list[str]:
    """The tokens a reader holds, from the store's grant table."""
    return grants_mod.resolve_tokens(store.grants(spark, root), user)


def scan_vertices(spark: SparkSession, root: str, graph: str = "main") -> DataFrame:
    """Current stored vertices of one named graph, no visibility applied."""
    return store.scan_vertices(store.stored_vertices(spark, root), graph)


def scan_edges(spark: SparkSession, root: str, graph: str = "main") -> DataFrame:
    """Current stored edges of one named graph; ends are not checked."""
    return store.scan_edges(store.stored_edges(spark, root), graph)


def visible_to(
    spark: SparkSession, root: str, graph: str = "main", tokens: Iterable[str] = ("vis1", "vis22")
) -> DataFrame:
    """Current vertices a literal token set may see, with only their allowed properties."""
    visible = gr.visible_to(scan_vertices(spark, root, graph), list(tokens))
    return visible.select("row_key", "visibility", "properties")


def visible_to_user(
    spark: SparkSession, root: str, graph: str = "main", user: str = "user_001"
) -> DataFrame:
    """Current edges a named reader may see by the reader's grants."""
    visible = gr.visible_to(scan_edges(spark, root, graph), user_tokens(spark, root, user))
    return visible.select("row_key", "from_key", "to_key", "label", "visibility", "properties")


def visible_vertices_of(spark: SparkSession, root: str, graph: str, user: str) -> DataFrame:
    return gr.load_vertices(store.stored_vertices(spark, root), graph, user_tokens(spark, root, user))


def visible_edges_of(spark: SparkSession, root: str, graph: str, user: str) -> DataFrame:
    return gr.load_edges(store.stored_edges(spark, root), graph, user_tokens(spark, root, user))


def get_elements(
    spark: SparkSession, root: str, user: str = "svc_indexer", requests: DataFrame | None = None
) -> DataFrame:
    """Visible current elements named in the re-index queue (or in ``requests``).

    Each distinct ``(kind, graph_name, row_key)`` request gives the current
    version of that element in that graph if it exists and its label is
    allowed, with only allowed properties. Keys match exactly; unknown or denied
    keys give no row and repeated requests give one.
    """
    tokens = user_tokens(spark, root, user)
    wanted = (requests if requests is not None else store.reindex_requests(spark, root)).select(
        "kind", "graph_name", "row_key"
    ).distinct()
    found = store.current_elements(
        store.requested_rows(store.stored_vertices(spark, root), wanted, VERTEX),
        store.requested_rows(store.stored_edges(spark, root), wanted, EDGE),
    )
    visible = gr.visible_to(found, tokens)
    return visible.select(
        "kind", "graph_name", "row_key", "from_key", "to_key", "label", "visibility", "properties"
    )


def to_vertices(spark: SparkSession, root: str, graph: str = "main", user: str = "user_001") -> DataFrame:
    """Visible vertices with their allowed properties folded into one map entry per name."""
    return visible_vertices_of(spark, root, graph, user).select("row_key", "visibility", "props")


def to_edges(spark: SparkSession, root: str, graph: str = "main", user: str = "user_001") -> DataFrame:
    """Visible edges with folded properties, keeping ends and label."""
    return visible_edges_of(spark, root, graph, user).select(
        "row_key", "from_key", "to_key", "label", "visibility", "props"
    )


def property_values(spark: SparkSession, root: str, graph: str = "main", user: str = "user_001") -> DataFrame:
    """Plain name-to-text map per visible vertex, without key or visibility."""
    return to_vertices(spark, root, graph, user).select("row_key", F.expr(plain_values_sql("props")).alias("values"))


def ids_from_keys(spark: SparkSession, root: str, graph: str = "legacy") -> DataFrame:
    """Numeric ids parsed from row keys of a numerically keyed graph.

    Vertices give ``id``; edges give ``src`` and ``dst`` from their end keys. Any
    key that is not a decimal 64-bit integer fails the whole job.
    """
    v = store.scan_vertices(store.stored_vertices(spark, root), graph, ["row_key", "written_at"])
    e = store.scan_edges(store.stored_edges(spark, root), graph, ["row_key", "from_key", "to_key", "written_at"])
    null = F.lit(None).cast("bigint")
    vertices = v.select(F.lit(VERTEX).alias("kind"), "row_key", parse_key("row_key").alias("id"), null.alias("src"), null.alias("dst"))
    edges = e.select(
        F.lit(EDGE).alias("kind"), "row_key", null.alias("id"),
        parse_key("from_key").alias("src"), parse_key("to_key").alias("dst"),
    )
    return vertices.unionByName(edges)


def ids_from_properties(spark: SparkSession, root: str, graph: str = "main", user: str = "user_001") -> DataFrame:
    """Analytic ids of visible vertices and edges from the reserved id properties."""
    null = F.lit(None).cast("bigint")
    v = visible_vertices_of(spark, root, graph, user).where(F.col("id").isNotNull())
    e = visible_edges_of(spark, root, graph, user).where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    return v.select(F.lit(VERTEX).alias("kind"), "row_key", "id", null.alias("src"), null.alias("dst")).unionByName(
        e.select(F.lit(EDGE).alias("kind"), "row_key", null.alias("id"), "src", "dst")
    )


def assign_ids(spark: SparkSession, root: str, graph: str = "main") -> DataFrame:
    """Dense zero-based ids for current vertices (rank of row key), attached to edge ends.

    No visibility is applied. An edge end that is not a current vertex of the
    graph gets a null id.
    """
    v = store.scan_vertices(store.stored_vertices(spark, root), graph, ["row_key", "written_at"])
    e = store.scan_edges(store.stored_edges(spark, root), graph, ["row_key", "from_key", "to_key", "written_at"])
    ranks = dense_ranks(v.select("row_key"))
    null = F.lit(None).cast("bigint")
    vertices = ranks.select(F.lit(VERTEX).alias("kind"), "row_key", "id", null.alias("src"), null.alias("dst"))
    src = ranks.select(F.col("row_key").alias("from_key"), F.col("id").alias("src"))
    dst = ranks.select(F.col("row_key").alias("to_key"), F.col("id").alias("dst"))
    edges = e.join(src, "from_key", "left").join(dst, "to_key", "left").select(
        F.lit(EDGE).alias("kind"), "row_key", null.alias("id"), "src", "dst"
    )
    return vertices.unionByName(edges)


def grants_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Token set of every reader: distinct tokens sorted ascending."""
    return grants_mod.tokens_by_user(store.grants(spark, root))
