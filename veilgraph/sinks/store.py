"""Writing a graph back to an element store in stored form.

A store written here is a folder with ``graph_vertices.parquet`` and
``graph_edges.parquet``, each partitioned by ``graph_name``, so that it reads
back with :mod:`veilgraph.sources.store` and one named graph is one folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilgraph.functions.properties import folded_value
from veilgraph.graph import Graph
from veilgraph.schema import IN_ID_PROPERTY, OUT_ID_PROPERTY, PROPERTY, VERTEX_ID_PROPERTY
from veilgraph.sources.store import EDGE_TABLE, VERTEX_TABLE, table_path


class GraphExistsError(RuntimeError):
    """The target named graph already exists and overwriting was not asked for."""


def _id_property(properties: str, name: str, value) -> F.Column:
    """The id as a property, under the label of the value it was read from (public if new)."""
    label = folded_value(properties, name)["visibility"]
    return F.struct(
        F.lit(name).alias("name"),
        F.lit("").alias("key"),
        F.coalesce(label, F.lit("")).alias("visibility"),
        F.lit("long").alias("value_type"),
        value.cast("bigint").alias("long_value"),
        F.lit(None).cast("double").alias("double_value"),
        F.lit(None).cast("string").alias("string_value"),
        F.lit(None).cast("timestamp").alias("timestamp_value"),
    ).cast(PROPERTY)


def _with_ids(properties: str, ids: dict[str, F.Column]) -> F.Column:
    kept = F.filter(F.coalesce(F.col(properties), F.array()), lambda p: ~p["name"].isin(*ids))
    return F.concat(kept, F.array(*[_id_property(properties, n, v) for n, v in ids.items()]))


def stored_vertices_of(g: Graph, name: str) -> DataFrame:
    """Stored rows for the graph's non-added vertices: all allowed values kept,
    ``__LongId`` set to the vertex id, a null label written as ``''``."""
    v = g.vertices.where(~F.col("added"))
    return v.select(
        F.coalesce(F.col("row_key"), F.col("id").cast("string")).alias("row_key"),
        F.lit(name).alias("graph_name"),
        F.coalesce(F.col("visibility"), F.lit("")).alias("visibility"),
        _with_ids("properties", {VERTEX_ID_PROPERTY: F.col("id")}).alias("properties"),
        F.current_timestamp().alias("written_at"),
    )


def stored_edges_of(g: Graph, name: str) -> DataFrame:
    """Stored rows for every graph edge, with ``__OUTLongId``/``__INLongId`` set to its ends."""
    return g.edges.select(
        "row_key",
        F.lit(name).alias("graph_name"),
        "from_key",
        "to_key",
        "label",
        F.coalesce(F.col("visibility"), F.lit("")).alias("visibility"),
        _with_ids("properties", {OUT_ID_PROPERTY: F.col("src"), IN_ID_PROPERTY: F.col("dst")}).alias("properties"),
        F.current_timestamp().alias("written_at"),
    )


def graph_exists(spark: SparkSession, path: str, name: str) -> bool:
    """Whether the table at ``path`` holds the named graph ``name``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(f"{path}/graph_name={name}")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_rows(df: DataFrame, path: str, *names: str, overwrite: bool = False) -> None:
    """Write stored rows of the named graphs ``names`` to the table at ``path``, beside its other graphs."""
    spark = df.sparkSession
    for name in names:
        if graph_exists(spark, path, name) and not overwrite:
            raise GraphExistsError(f"graph {name!r} already exists under {path}")
    writer = df.write.partitionBy("graph_name")
    if overwrite:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(path)


def save_vertices(g: Graph, root: str, name: str, overwrite: bool = False) -> None:
    """Write the graph's vertices as named graph ``name`` of the store at ``root``."""
    write_rows(stored_vertices_of(g, name), table_path(root, VERTEX_TABLE), name, overwrite=overwrite)


def save_edges(g: Graph, root: str, name: str, overwrite: bool = False) -> None:
    """Write the graph's edges as named graph ``name`` of the store at ``root``."""
    write_rows(stored_edges_of(g, name), table_path(root, EDGE_TABLE), name, overwrite=overwrite)
