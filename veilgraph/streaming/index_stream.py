"""Keeping the index and visible counts current from element writes read as streams.

Both element tables are read with Structured Streaming. Each micro-batch writes a
*delta* for its writes into its own epoch folder: one row for each write, with
``written_at`` and what is to be known of the element, or null if its label hides it.
The stream keeps no state, so nothing grows in it, however many elements there are.

Readers merge on read: of all writes of an element, the newest counts. So a late
older write never replaces a newer one, and a repeated write changes nothing. A restart from
the checkpoint replays at most the last uncommitted epoch, whose writes then merely repeat.
:func:`compact` merges the deltas so far, so that later reads only merge what came after.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilgraph.functions.visibility import allowed_properties_sql, label_allowed_sql, tokens_sql
from veilgraph.plans.reads import user_tokens
from veilgraph.schema import EDGE, INDEX_COLUMNS, STORED_EDGE, STORED_VERTEX, VERTEX
from veilgraph.session import work_dir
from veilgraph.sinks.index import element_documents
from veilgraph.sources.store import EDGE_TABLE, VERTEX_TABLE, current_versions, table_path

ENVELOPE = ["from_key", "to_key", "label", "visibility", "properties"]


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, root: str, table: str, schema, files_per_batch: int = 1_000) -> DataFrame:
    """A store table as a stream of its files, oldest first.

    A table stored as one file is streamed from its folder with a file-name
    filter, since file streams read folders.
    """
    path = table_path(root, table)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def element_stream(spark: SparkSession, root: str, graph: str | None = "main") -> DataFrame:
    """Writes of both element tables as one stream with a ``kind`` column."""
    v = stream_table(spark, root, VERTEX_TABLE, STORED_VERTEX).select(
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
    e = stream_table(spark, root, EDGE_TABLE, STORED_EDGE).select(
        F.lit(EDGE).alias("kind"), "graph_name", "row_key", *ENVELOPE, "written_at"
    )
    both = v.unionByName(e)
    return both if graph is None else both.where(F.col("graph_name") == F.lit(graph))


def _run(spark: SparkSession, root: str, graph: str, out: str, content: Callable[[DataFrame], DataFrame]) -> None:
    """Consume all available writes. ``content`` turns them into ``kind, row_key, written_at, content``."""

    def each_batch(batch: DataFrame, epoch: int) -> None:
        # An epoch that runs again adds its rows again, which changes nothing when they are merged.
        content(batch).write.mode("append").parquet(f"{out}/deltas/epoch={epoch}")

    writer = element_stream(spark, root, graph).writeStream.foreachBatch(each_batch)
    writer.option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start().awaitTermination()


def _compacted(spark: SparkSession, out: str) -> tuple[int, str] | None:
    """Last epoch and path of the newest complete compaction under ``out``, if there is one."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    complete = hadoop.Path(f"{out}/compacted/*/_SUCCESS")
    found = complete.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(complete)
    paths = [f.getPath().getParent() for f in found or []]
    return max(((int(p.getName().split("-")[0]), p.toString()) for p in paths), default=None)


def merged(spark: SparkSession, out: str) -> DataFrame:
    """``kind, row_key, written_at, content`` of the newest write of each element."""
    deltas = spark.read.parquet(f"{out}/deltas")
    if earlier := _compacted(spark, out):
        epoch, path = earlier
        deltas = deltas.where(F.col("epoch") > epoch).drop("epoch").unionByName(spark.read.parquet(path))
    return current_versions(deltas, ["written_at", "content"], ("kind", "row_key"))


def compact(spark: SparkSession, out: str) -> None:
    """Write the merged state of all epochs so far, for later reads to start from.

    Run it between runs of the stream. Hidden elements stay in it, as a late older
    write must not bring them back. Nothing is removed.
    """
    last = spark.read.parquet(f"{out}/deltas").agg(F.max("epoch")).first()[0]
    merged(spark, out).write.parquet(f"{out}/compacted/{last}-{uuid.uuid4().hex}")


def run_index_stream(spark: SparkSession, root: str, out: str, graph: str = "main", user: str = "svc_indexer") -> None:
    """Consume all available element writes and write their index rows as deltas under ``out``."""
    held = tokens_sql(user_tokens(spark, root, user))

    def documents(batch: DataFrame) -> DataFrame:
        visible = batch.withColumn("properties", F.expr(allowed_properties_sql("properties", held)))
        rows = element_documents(visible, "written_at", F.expr(label_allowed_sql("visibility", held)).alias("present"))
        return rows.select("kind", "row_key", "written_at", F.when(F.col("present"), F.col("docs")).alias("content"))

    _run(spark, root, graph, out, documents)


def read_index(spark: SparkSession, out: str) -> DataFrame:
    """The index as of all writes consumed under ``out``."""
    return merged(spark, out).where("content IS NOT NULL").select(F.inline("content")).select(*INDEX_COLUMNS)


def incremental_index_stream(
    spark: SparkSession, root: str, graph: str = "main", user: str = "svc_indexer", out: str | None = None
) -> DataFrame:
    """Keep the index current from the element writes; returns the merged index.

    The stream is run, then started again from its checkpoint (which finds
    nothing new and must not double anything), and the index is read back.
    """
    out = out or work_dir(spark, "index-stream")
    run_index_stream(spark, root, out, graph, user)
    run_index_stream(spark, root, out, graph, user)
    return read_index(spark, out)


def run_visible_counts(spark: SparkSession, root: str, out: str, graph: str = "main", user: str = "user_001") -> None:
    """Consume all available writes, recording for each whether its label is allowed."""
    held = tokens_sql(user_tokens(spark, root, user))
    allowed = F.expr(label_allowed_sql("visibility", held)).alias("content")
    _run(spark, root, graph, out, lambda batch: batch.select("kind", "row_key", "written_at", allowed))


def stream_visible_counts(
    spark: SparkSession, root: str, graph: str = "main", user: str = "user_001", out: str | None = None
) -> DataFrame:
    """Per kind, how many current elements of the graph the reader sees, kept from
    the element streams (run, then restarted from the checkpoint)."""
    out = out or work_dir(spark, "visible-stream")
    run_visible_counts(spark, root, out, graph, user)
    run_visible_counts(spark, root, out, graph, user)
    return merged(spark, out).groupBy("kind").agg(F.count_if("content").alias("visible"))
