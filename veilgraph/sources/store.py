"""The element store: stored vertex and edge tables shared by several named graphs.

The store is a folder holding ``graph_vertices``, ``graph_edges``,
``user_grants`` and ``reindex_keys`` as Parquet. Each stored row is one saved
version of an element; an element may be saved many times, rows may repeat
verbatim and may sit in any order. The *current* version of an element is its
row with the greatest ``written_at``.

Current versions are found with one aggregate on the row key using ``max_by``.
Rows are dealt over tasks by key first and then aggregated in place: most elements
are saved once, so combining whole rows before the shuffle would sort a large part of
the table in each reading task for nothing. Callers narrow the row to the columns
they need *before* this step, so wide values (long notes) are only shuffled when
asked for. Only if all columns have a fixed width are rows combined before the shuffle.

A task sorts its whole share of the rows, so large tables are dealt over more tasks than
the session sets for shuffles (see :func:`tasks_for`).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veilgraph.schema import EDGE, GRANTS, REINDEX_KEYS, STORED_EDGE, STORED_VERTEX, VERTEX

VERTEX_TABLE = "graph_vertices"
EDGE_TABLE = "graph_edges"
GRANTS_TABLE = "user_grants"
REINDEX_TABLE = "reindex_keys"

VERTEX_COLUMNS = ("row_key", "visibility", "properties", "written_at")
EDGE_COLUMNS = ("row_key", "from_key", "to_key", "label", "visibility", "properties", "written_at")


TASK_BYTES = 16 << 20  # so much of the files of a table goes to one task
FIXED_WIDTH = (T.BooleanType, T.IntegerType, T.LongType, T.DoubleType, T.TimestampType)


def table_path(root: str, table: str) -> str:
    """Path of one store table under ``root`` (a ``.parquet`` file or folder)."""
    return os.path.join(root, f"{table}.parquet")


SCHEMAS = {
    VERTEX_TABLE: STORED_VERTEX,
    EDGE_TABLE: STORED_EDGE,
    GRANTS_TABLE: GRANTS,
    REINDEX_TABLE: REINDEX_KEYS,
}


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one store table with its declared schema (no footer inference).

    A table written partitioned by ``graph_name`` (see
    :mod:`veilgraph.sinks.store`) reads back the same way.
    """
    reader = spark.read
    if table in SCHEMAS:
        reader = reader.schema(SCHEMAS[table])
    return reader.parquet(table_path(root, table))


def stored_vertices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, VERTEX_TABLE)


def stored_edges(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EDGE_TABLE)


def grants(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, GRANTS_TABLE)


def reindex_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, REINDEX_TABLE)


def tasks_for(rows: DataFrame, keys: Sequence[str]) -> int | None:
    """How many tasks should share ``rows``, or None if the session's number for shuffles is enough.

    Judged by the size of the files that the rows are read from, so nothing is read for it.
    """
    if rows.isStreaming:
        return None
    spark = rows.sparkSession
    n_bytes = 0
    for file in rows.select(*keys).inputFiles():
        path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(file))
        n_bytes += path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).getLen()
    tasks = -(-n_bytes // TASK_BYTES)
    return tasks if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def dealt(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` dealt over tasks by ``keys``, over more of them the larger the files are."""
    tasks = tasks_for(rows, keys)
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


def current_versions(
    stored: DataFrame,
    columns: Sequence[str | Column],
    keys: Sequence[str] = ("graph_name", "row_key"),
    order: str = "written_at",
    partitions: int | None = None,
) -> DataFrame:
    """One row per ``keys``: the given columns of the row with the greatest ``order``.

    Rows equal in keys and ``order`` are verbatim copies, so which one wins does
    not matter. ``columns`` are names or aliased expressions over the stored
    row; computing narrow values here keeps the shuffle small. The result is
    partitioned by ``keys``, over ``partitions`` tasks if given.
    """
    # One max_by per column rather than one over a struct: Catalyst drops the
    # aggregates whose output nobody reads, so unused wide columns are never
    # shuffled. Copies are identical, so the columns always agree.
    aggs = []
    for c in columns:
        if isinstance(c, str) and c in keys:
            continue
        expr = F.col(c) if isinstance(c, str) else c
        if isinstance(c, str) and c == order:
            aggs.append(F.max(order).alias(order))
        else:
            agg = F.max_by(expr, F.col(order))
            aggs.append(agg.alias(c) if isinstance(c, str) else agg)
    fixed = all(isinstance(f.dataType, FIXED_WIDTH) for f in stored.select(*columns).schema if f.name not in keys)
    partitions = partitions or tasks_for(stored, keys)
    if partitions:
        stored = stored.repartition(partitions, *keys)
    elif not fixed:
        stored = stored.repartition(*keys)
    latest = stored.groupBy(*keys).agg(*aggs)
    wanted = [c for c in columns if isinstance(c, str)]
    if wanted and all(isinstance(c, str) for c in columns):
        return latest.select(*keys, *[c for c in wanted if c not in keys])
    return latest


def element_keys(graph: str | None) -> tuple[str, ...]:
    """What tells elements apart in one named graph, or in all graphs when ``graph`` is None."""
    return ("graph_name", "row_key") if graph is None else ("row_key",)


def graph_rows(stored: DataFrame, graph: str | None) -> DataFrame:
    """Rows of one named graph (exact match), or all graphs when ``graph`` is None."""
    if graph is None:
        return stored
    return stored.where(F.col("graph_name") == F.lit(graph))


def scan_vertices(stored: DataFrame, graph: str | None = "main", columns=VERTEX_COLUMNS) -> DataFrame:
    """Current stored vertices of a named graph, columns copied unchanged.

    No visibility is applied. With ``graph=None`` all graphs are read and
    ``graph_name`` is kept.
    """
    return current_versions(graph_rows(stored, graph), list(columns), element_keys(graph))


def scan_edges(stored: DataFrame, graph: str | None = "main", columns=EDGE_COLUMNS) -> DataFrame:
    """Current stored edges of a named graph, columns copied unchanged.

    Ends are not checked against vertices, so edges to missing vertices stay.
    """
    return current_versions(graph_rows(stored, graph), list(columns), element_keys(graph))


def requested_rows(stored: DataFrame, requests: DataFrame, kind: str) -> DataFrame:
    """All stored versions of the elements of ``kind`` that ``requests`` names.

    ``requests`` has ``kind``, ``row_key`` and perhaps ``graph_name``. Filtering comes before
    the current version is picked, so other elements are never shuffled when the requests are few.
    """
    keys = [c for c in ("graph_name", "row_key") if c in requests.columns]
    return stored.join(requests.where(F.col("kind") == F.lit(kind)).select(*keys).distinct(), keys, "left_semi")


def current_elements(
    vertices: DataFrame, edges: DataFrame, graph: str | None = None
) -> DataFrame:
    """Current vertices and edges in one table with a ``kind`` column.

    Columns: kind, graph_name, row_key, from_key, to_key, label, visibility,
    properties, written_at (ends and label null for vertices).
    """
    v = scan_vertices(vertices, None, VERTEX_COLUMNS)
    e = scan_edges(edges, None, EDGE_COLUMNS)
    v = v.select(
        F.lit(VERTEX).alias("kind"),
        "graph_name",
        "row_key",
        F.lit(None).cast("string").alias("from_key"),
        F.lit(None).cast("string").alias("to_key"),
        F.lit(None).cast("string").alias("label"),
        "visibility",
        "properties",
        "written_at",
    )
    e = e.select(
        F.lit(EDGE).alias("kind"),
        "graph_name",
        "row_key",
        "from_key",
        "to_key",
        "label",
        "visibility",
        "properties",
        "written_at",
    )
    both = v.unionByName(e)
    return graph_rows(both, graph)
