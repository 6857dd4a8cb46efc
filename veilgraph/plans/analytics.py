"""Graph analytics over the graph a reader sees: structure, transforms and algorithms.

Every function takes the session and the store folder ``root`` and loads the
named graph as one reader sees it (:func:`reader_graph`), then applies one
operator and returns a lazy DataFrame with flat columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veilgraph.functions.properties import as_double, as_long, as_number, as_string, as_timestamp, make_value
from veilgraph.functions.text import display_text
from veilgraph.graph import Graph, Values, load_graph
from veilgraph.operators import pagerank as pr
from veilgraph.operators import components, cycles, paths, spread, structure, transform, triangles
from veilgraph.operators.frequent_keys import join_small
from veilgraph.operators.neighbourhood import neighbourhood
from veilgraph.operators.pregel import EdgeIndex
from veilgraph.operators.pregel import pregel as run_pregel
from veilgraph.plans.reads import user_tokens
from veilgraph.session import stored
from veilgraph.sources import store

HUB = 600000000000000001
HUBS = (600000000000000001, 600000000000000008, 600000000000000015, 600000000000000022, 600000000000000029)


# Single properties that queries read, extracted before versions are picked.
NAME = {"name": ("name", as_string)}
KIND = {"kind": ("kind", as_string)}
AGE = {"age": ("age", as_long)}
PRICE = {"price": ("price", as_double)}
WEIGHT = {"weight": ("weight", as_number)}
SINCE = {"since": ("since", as_timestamp)}


def reader_graph(
    spark: SparkSession, root: str, graph: str = "main", user: str = "user_001",
    vertex_values: Values | None = None, edge_values: Values | None = None, ends_only: bool = False,
) -> Graph:
    """The analytic graph of ``graph`` as ``user`` sees it (ids from reserved properties)."""
    return load_graph(
        store.stored_vertices(spark, root), store.stored_edges(spark, root), graph, user_tokens(spark, root, user),
        vertex_values, edge_values, ends_only,
    )


def build_graph(spark: SparkSession, root: str, graph: str = "main", user: str = "user_001") -> DataFrame:
    """Graph vertices: one row per id, ``added`` for bare ends brought in by edges."""
    return reader_graph(spark, root, graph, user).vertices.select("id", "row_key", "added")


def connected_components(spark: SparkSession, root: str, graph: str = "main", user: str = "user_001") -> DataFrame:
    """Every graph vertex with the smallest id that edges, followed both ways, lead to."""
    g = reader_graph(spark, root, graph, user)
    found = components.connected_components(g.edges.select("src", "dst"))
    return g.vertices.select("id").join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def strong_components(spark: SparkSession, root: str, graph: str = "main", user: str = "user_001") -> DataFrame:
    """Circular structures: every graph vertex with the smallest id that it reaches and that reaches it,
    and how many vertices share that id."""
    g = reader_graph(spark, root, graph, user, ends_only=True)
    found = cycles.strong_components(g.edges.select("src", "dst"))
    members = g.vertices.select("id").join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    members = stored(members, "members")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return join_small(members, sizes, "component").select("id", "component", "size")


def triangle_counts(spark: SparkSession, root: str, graph: str = "main", user: str = "user_001") -> DataFrame:
    """How closely knit each vertex's surrounding is: its neighbours, its triangles, and the
    share of its pairs of neighbours that are joined (``clustering``, null below two neighbours)."""
    g = reader_graph(spark, root, graph, user)
    found = triangles.triangle_counts(g.edges.select("src", "dst"))
    none = F.lit(0).cast("long")
    counts = g.vertices.select("id").join(found, "id", "left").select(
        "id", F.coalesce("neighbours", none).alias("neighbours"), F.coalesce("triangles", none).alias("triangles")
    )
    pairs = F.col("neighbours").cast("double") * (F.col("neighbours") - 1) / 2
    return counts.withColumn("clustering", F.when(F.col("neighbours") > 1, F.col("triangles") / pairs))


def trace_spread(spark: SparkSession, root: str, start: int = HUB, since: str = "2024-07-01T00:00:00Z") -> DataFrame:
    """Where something that started at one vertex could have got to, passing along each edge at its time ``since``."""
    g = reader_graph(spark, root, edge_values=SINCE)
    return spread.trace_spread(g, start, F.lit(since).cast("timestamp"), "since")


def map_edges(spark: SparkSession, root: str) -> DataFrame:
    """Each edge's ``weight`` property as a numeric weight (null if not numeric)."""
    return reader_graph(spark, root, edge_values=WEIGHT).edges.select("row_key", "src", "dst", "weight")


def map_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Display name per vertex: the folded ``name`` string trimmed and NFC-normalised."""
    g = reader_graph(spark, root, vertex_values=NAME)
    mapped = transform.map_vertices(g, display=display_text(F.col("name")))
    return mapped.vertices.select("id", "display")


def set_vertex_property(spark: SparkSession, root: str) -> DataFrame:
    """Stamp ``name = 'renamed'`` (public, empty key) on every vertex."""
    g = transform.set_vertex_property(reader_graph(spark, root), "name", make_value("string", string_value="renamed"))
    return g.vertices.select("id", "props")


def set_edge_property(spark: SparkSession, root: str) -> DataFrame:
    """Stamp ``age = 3333`` (int, public, empty key) on every edge."""
    g = transform.set_edge_property(reader_graph(spark, root), "age", make_value("int", long_value=3333))
    return g.edges.select("row_key", "src", "dst", "props")


def filter_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Product vertices: folded ``kind`` is exactly ``product``."""
    g = reader_graph(spark, root, vertex_values=KIND)
    return transform.filter_vertices(g, F.col("kind") == F.lit("product")).select("id", "row_key")


def filter_by_property(spark: SparkSession, root: str) -> DataFrame:
    """Vertices whose integer ``age`` (0 when missing, hidden or not an integer) exceeds 15."""
    g = reader_graph(spark, root, vertex_values=AGE)
    known = transform.map_vertices(g, age=F.coalesce("age", F.lit(0).cast("long")))
    return transform.filter_vertices(known, F.col("age") > 15).select("id", "age")


def filter_edges(spark: SparkSession, root: str) -> DataFrame:
    """Edges with ``src > dst`` as signed 64-bit integers."""
    g = reader_graph(spark, root)
    return transform.filter_edges(g, F.col("src") > F.col("dst")).select("row_key", "src", "dst", "label")


def triplets(spark: SparkSession, root: str) -> DataFrame:
    """One row per edge with the row key and folded name of both ends."""
    g = reader_graph(spark, root, vertex_values=NAME)
    t = structure.triplets(g, ["row_key", "name"])
    return t.select(
        "row_key", "label", "src", "dst", "src_row_key", "dst_row_key", "src_name", "dst_name"
    )


def _element_refs(g: Graph) -> DataFrame:
    null = F.lit(None).cast("bigint")
    return g.vertices.select(
        F.lit("vertex").alias("kind"), F.col("id").cast("string").alias("ref"), null.alias("src"), null.alias("dst")
    ).unionByName(g.edges.select(F.lit("edge").alias("kind"), F.col("row_key").alias("ref"), "src", "dst"))


def mask(spark: SparkSession, root: str, other_user: str = "nobody") -> DataFrame:
    """The reader's graph intersected with the graph a reader without grants sees."""
    g = reader_graph(spark, root)
    other = reader_graph(spark, root, user=other_user)
    return _element_refs(structure.mask(g, other))


def part_around(g: Graph, keep_vertex: int, into: int) -> Graph:
    """One vertex, and the edges into another."""
    return Graph(
        g.vertices.where(F.col("id") == F.lit(keep_vertex).cast("bigint")),
        g.edges.where(F.col("dst") == F.lit(into).cast("bigint")),
    )


def filter_graph(spark: SparkSession, root: str, keep_vertex: int = HUB, into: int = HUBS[1]) -> DataFrame:
    """Mask the graph with one vertex plus the edges into a second hub (and their ends)."""
    g = reader_graph(spark, root)
    return _element_refs(structure.filter_graph(g, lambda h: part_around(h, keep_vertex, into)))


def graph_counts(spark: SparkSession, root: str) -> DataFrame:
    """Vertices, edges, loops, reverse edges and product vertices of the graph."""
    g = reader_graph(spark, root, vertex_values=KIND)
    return structure.graph_counts(
        g,
        vertex_conditions={"product_vertices": F.col("kind") == F.lit("product")},
        edge_conditions={"loops": F.col("src") == F.col("dst"), "reverse_edges": F.col("src") > F.col("dst")},
    ).select("vertices", "edges", "loops", "reverse_edges", "product_vertices")


def group_edges(spark: SparkSession, root: str) -> DataFrame:
    """Parallel edges merged per ``(src, dst)``, keeping the greatest row key."""
    g = reader_graph(spark, root)
    return structure.group_edges(g, "row_key", ["label"]).select("src", "dst", "row_key", "label", "merged")


def pregel(spark: SparkSession, root: str, rounds: int = 3) -> DataFrame:
    """Three rounds of: every vertex adds the count of messages along its in-edges."""
    g = reader_graph(spark, root, ends_only=True)
    out = run_pregel(
        Graph(g.vertices.select("id"), g.edges.select("src", "dst")),
        initial_state=F.lit(0).cast("bigint"),
        initial_message=F.lit(100).cast("bigint"),
        update=lambda state, msg: state + msg,
        merge=F.sum,
        max_iter=rounds,
        to_dst=F.lit(1).cast("bigint"),
    )
    return out.select("id", F.col("state").cast("bigint").alias("state"))


def pregel_either_end(spark: SparkSession, root: str, rounds: int = 3) -> DataFrame:
    """Even out states along edges: each active edge sends 1 to the end with the lower state.

    States start as numbers of out-edges. One run for each rule of which edges are
    active after the first round: those whose source, target, either end or both received a message.
    """
    g = reader_graph(spark, root, ends_only=True)
    degrees = stored(structure.degrees(g).select("id", "out_degree"), "degrees")
    index = EdgeIndex(g.edges, both_ends=True)
    one = F.lit(1).cast("long")

    def run(vertices: DataFrame, state: str, active: str, max_iter: int, **options) -> DataFrame:
        return run_pregel(
            Graph(vertices, g.edges),
            initial_state=F.col(state),
            initial_message=F.lit(0).cast("long"),
            update=lambda state, received: state + received,
            merge=F.sum,
            max_iter=max_iter,
            to_dst=F.when(F.col("dst_state") < F.col("src_state"), one),
            to_src=F.when(F.col("src_state") < F.col("dst_state"), one),
            active=active,
            both_ends=True,
            index=index,
            **options,
        )

    # All edges are active in the first round, so it is the same under each rule.
    first = run(degrees, "out_degree", "either", min(rounds, 1), with_active=True)
    runs = [
        run(first, "state", active, rounds - 1, start_active=F.col("active")).select(F.lit(active).alias("active"), "id", "state")
        for active in ("out", "in", "either", "both")
    ]
    return reduce(DataFrame.unionByName, runs)


def neighbourhood_job(spark: SparkSession, root: str, centre: int = HUBS[2], reach: int = 2) -> DataFrame:
    """Everything within ``reach`` edges of a vertex, and all edges in between."""
    g = reader_graph(spark, root)
    g = Graph(stored(g.vertices.select("id"), "vertices"), stored(g.edges.select("row_key", "src", "dst"), "edges"))
    part = neighbourhood(g, centre, reach)
    null = F.lit(None)
    vertices = part.vertices.select(
        F.lit("vertex").alias("kind"), F.col("id").cast("string").alias("ref"),
        null.cast("long").alias("src"), null.cast("long").alias("dst"), "hops",
    )
    edges = part.edges.select(F.lit("edge").alias("kind"), F.col("row_key").alias("ref"), "src", "dst", null.cast("int").alias("hops"))
    return vertices.unionByName(edges)


def route_graph(spark: SparkSession, root: str) -> Graph:
    """The reader's graph with numeric weights, keeping only positive weights."""
    g = reader_graph(spark, root, edge_values=WEIGHT)
    edges = g.edges.where(F.col("weight") > 0).select("src", "dst", "weight")
    return Graph(g.vertices.select("id"), edges)


def shortest_routes(spark: SparkSession, root: str, source: int = HUB) -> DataFrame:
    """Cheapest weighted route (distance and vertex path) from the hub to every vertex."""
    routes = paths.shortest_routes(route_graph(spark, root), source)
    return routes.select("id", "dist", "path")


def route_tree_depths(spark: SparkSession, root: str, source: int = HUB) -> DataFrame:
    """How many edges the cheapest route from the hub to each vertex has, null if there is none."""
    return paths.shortest_routes(route_graph(spark, root), source, with_paths=False).select("id", "hops")


def route_between(spark: SparkSession, root: str, source: int = HUB, target: int = HUBS[3]) -> DataFrame:
    """Cheapest route between two vertices: one row, nulls when unreachable."""
    routes = paths.shortest_routes(route_graph(spark, root), source)
    hit = routes.where(F.col("id") == F.lit(target).cast("bigint"))
    # A global aggregate always yields one row, null when the target is absent.
    return hit.agg(F.first("dist").alias("dist"), F.first("path").alias("path")).select(
        F.lit(source).cast("bigint").alias("source"),
        F.lit(target).cast("bigint").alias("target"),
        "dist",
        "path",
    )


def route_summary(spark: SparkSession, root: str, source: int = HUB) -> DataFrame:
    """How far the source reaches: counts and totals of cheapest distances."""
    routes = paths.shortest_routes(route_graph(spark, root), source)
    return routes.agg(
        F.count("dist").alias("reached"),
        F.count_if(F.col("dist").isNull()).alias("unreachable"),
        F.max("dist").alias("largest_dist"),
        F.sum("dist").alias("summed_dist"),
        F.max(F.size("path")).cast("int").alias("longest_path"),
    )


def landmark_distances(spark: SparkSession, root: str) -> DataFrame:
    """Hops from every vertex to each reachable hub landmark, along edge direction."""
    g = reader_graph(spark, root)
    return paths.landmark_distances(Graph(g.vertices.select("id"), g.edges.select("src", "dst")), HUBS)


def _plain(g: Graph) -> Graph:
    return Graph(g.vertices.select("id"), g.edges.select("src", "dst"))


def pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank to tolerance 1e-4, reset 0.15, scaled to sum to the vertex count."""
    return pr.pagerank(_plain(reader_graph(spark, root, ends_only=True)), tol=1e-4, reset=0.15)


def pagerank_top_k(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` highest-ranked vertices (ties by smaller id), position 1 first."""
    ranks = pagerank(spark, root)
    top = ranks.orderBy(F.col("rank").desc(), F.col("id").asc()).limit(k)
    # The window runs over at most k rows, after the top-k.
    order = Window.orderBy(F.col("rank").desc(), F.col("id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("position"), "id", "rank")


def pagerank_bounded(spark: SparkSession, root: str, relative_error: float = 0.01) -> DataFrame:
    """PageRank within ``relative_error`` of the fixed point."""
    return pr.pagerank_within(_plain(reader_graph(spark, root, ends_only=True)), relative_error=relative_error)


def preview_vertices(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` vertices with the smallest ids, with row key and folded props."""
    return transform.preview(reader_graph(spark, root).vertices.select("id", "row_key", "props"), "id", n)


def preview_edges(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` edges with the smallest row keys, with ends, label and folded props."""
    return transform.preview(
        reader_graph(spark, root).edges.select("row_key", "src", "dst", "label", "props"), "row_key", n
    )


def vertex_degrees(spark: SparkSession, root: str) -> DataFrame:
    """In- and out-degree of every vertex."""
    return structure.degrees(reader_graph(spark, root)).select("id", "in_degree", "out_degree")


def dangling_edges(spark: SparkSession, root: str) -> DataFrame:
    """Edges whose end had to be added as a bare vertex."""
    return structure.dangling_edges(reader_graph(spark, root)).select("row_key", "src", "dst", "missing_end")


def mixed_kind_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Typed user and product rows from the dynamic properties."""
    g = reader_graph(spark, root, vertex_values=KIND | NAME | AGE | PRICE)
    return g.vertices.where(F.col("kind").isin("user", "product")).select("id", "kind", "name", "age", "price")
