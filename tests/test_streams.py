"""Element writes that arrive in several files, late, repeated or newly hidden."""

import datetime as dt

from helpers import data_dir
from veilgraph.schema import STORED_EDGE, STORED_VERTEX
from veilgraph.session import work_dir
from veilgraph.sources import store
from veilgraph.streaming import index_stream

DAY = dt.datetime(2026, 3, 1)


def vertex(key, day, visibility, *values):
    properties = [("name", str(i), "", "string", None, None, v, None) for i, v in enumerate(values)]
    return (key, "main", visibility, properties, DAY + dt.timedelta(days=day))


def arrive(spark, root, vertices=(), edges=()):
    """Add one file to each table."""
    for rows, schema, table in ((vertices, STORED_VERTEX, store.VERTEX_TABLE), (edges, STORED_EDGE, store.EDGE_TABLE)):
        spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("append").parquet(store.table_path(root, table))


def test_waiting_files_are_read_in_one_batch(spark):
    root, out = work_dir(spark, "store"), work_dir(spark, "stream")
    for table in ("graph_vertices", "graph_edges", "user_grants"):
        rows = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet")
        rows.repartition(3).write.parquet(f"{root}/{table}.parquet")
    index_stream.run_index_stream(spark, root, out)
    assert spark.read.parquet(f"{out}/deltas").select("epoch").distinct().count() == 1
