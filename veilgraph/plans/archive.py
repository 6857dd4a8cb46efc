"""Moving elements that are out of use from a graph and its index to an archive graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilgraph.operators.frequent_keys import join_small
from veilgraph.plans.index_jobs import build_index
from veilgraph.schema import EDGE, VERTEX
from veilgraph.session import stored, work_dir
from veilgraph.sinks import index as ix
from veilgraph.sinks import store as store_sink
from veilgraph.sources import store


def stale_elements(vertices: DataFrame, edges: DataFrame, cutoff: str) -> DataFrame:
    """``kind, row_key, written_at`` of current elements that are out of use since ``cutoff``.

    A vertex is, if it and all edges that name it were written before then. An edge is, if a
    vertex at either end is. Edges whose ends aren't stored, and old edges between vertices in use, are not.
    """
    old = F.col("written_at") < F.lit(cutoff).cast("timestamp")
    ends = [F.col("from_key").alias("row_key"), F.col("to_key").alias("row_key")]
    recent = edges.filter(~old)
    in_use = recent.select(ends[0]).unionByName(recent.select(ends[1])).distinct()
    stale = stored(vertices.filter(old).join(in_use, "row_key", "left_anti").select("row_key", "written_at"), "stale")
    keys = stale.select(F.col("row_key").alias("end"))
    named = [
        join_small(edges.filter(old).select(F.col(end).alias("end"), "row_key", "written_at"), keys, "end").drop("end")
        for end in ("from_key", "to_key")
    ]
    of_edges = named[0].unionByName(named[1]).distinct()  # an edge may have two such ends
    return stale.select(F.lit(VERTEX).alias("kind"), "*").unionByName(of_edges.select(F.lit(EDGE).alias("kind"), "*"))


def archive_stale_job(
    spark: SparkSession, root: str, graph: str = "main", cutoff: str = "2026-10-01T00:00:00Z", archive: str = "main_archive",
    target_root: str | None = None, index: str | None = None, index_out: str | None = None,
) -> DataFrame:
    """Archive what has been out of use since ``cutoff``, and list it.

    The store at ``target_root`` gets the current elements: archived ones as the graph ``archive``, the others under the
    graph's own name. The ``index`` table (by default a new one of the graph) is written to ``index_out`` without
    the archived elements. Labels hide nothing from this job. A second run on the new store archives nothing.

    What is archived is found from keys, ends and times alone. Whole elements are read once, to be written.
    """
    if archive == graph:
        raise store_sink.GraphExistsError(f"a graph can't be its own archive: {graph!r}")
    target_root = target_root or work_dir(spark, "store")
    vertices, edges = store.stored_vertices(spark, root), store.stored_edges(spark, root)
    times = store.scan_vertices(vertices, graph, ["row_key", "written_at"])
    ends = stored(store.scan_edges(edges, graph, ["row_key", "from_key", "to_key", "written_at"]), "ends")
    found = stored(stale_elements(times, ends, cutoff), "archived")
    for kind, table, current in (
        (VERTEX, store.VERTEX_TABLE, store.scan_vertices(vertices, graph)), (EDGE, store.EDGE_TABLE, store.scan_edges(edges, graph))
    ):
        keys = found.filter(F.col("kind") == kind).select("row_key", F.lit(True).alias("archived"))
        name = F.when(F.col("archived"), archive).otherwise(graph)
        rows = current.join(keys, "row_key", "left").withColumn("graph_name", name).drop("archived")
        store_sink.write_rows(rows, store.table_path(target_root, table), archive, graph)
    indexed = ix.read_index_table(spark, index) if index else build_index(spark, root, graph)
    ix.write_index_table(indexed.join(found.select("kind", "row_key"), ["kind", "row_key"], "left_anti"), index_out or work_dir(spark, "index"))
    return found
