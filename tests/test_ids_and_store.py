"""Dense ids do not depend on partitioning; key parsing fails loudly; save then load is the identity."""

import pytest

from veilgraph.graph import Graph, build_graph, load_graph
from veilgraph.operators.ids import dense_ranks, parse_key
from veilgraph.plans import access, reports, store_jobs
from veilgraph.schema import PROPERTY
from veilgraph.sinks.store import stored_vertices_of
from veilgraph.sources import store

import helpers


def test_dense_ranks_any_partitioning(spark):
    keys = ["b", "a", "c", "aa", "B", "é", "z", "0", "00"]
    df = spark.createDataFrame([(k,) for k in keys], "row_key string")
    want = {k: i for i, k in enumerate(sorted(keys, key=lambda s: s.encode("utf-8")))}
    for n in (1, 3, 8):
        got = {r["row_key"]: r["id"] for r in dense_ranks(df.repartition(n), partitions=n).collect()}
        assert got == want


def test_parse_key_fails_on_non_numeric(spark):
    ok = spark.createDataFrame([("007",), ("-3",)], "k string").select(parse_key("k").alias("id"))
    assert sorted(r["id"] for r in ok.collect()) == [-3, 7]
    bad = spark.createDataFrame([("12",), (" 7",)], "k string").select(parse_key("k").alias("id"))
    with pytest.raises(Exception):
        bad.collect()


def test_save_then_load_is_identity(spark, tmp_path):
    root = helpers.data_dir("sf0.001")
    target = str(tmp_path / "store")
    g = store_jobs.save_graph(spark, root, target, "main_copy")
    # The copy is read with the original store's grants.
    from veilgraph.graph import load_graph
    from veilgraph.plans.reads import user_tokens
    from veilgraph.sources import store

    again = load_graph(
        store.stored_vertices(spark, target), store.stored_edges(spark, target), "main_copy", user_tokens(spark, root, "user_001")
    )
    a = sorted((r["id"], r["row_key"], r["added"]) for r in g.vertices.select("id", "row_key", "added").collect())
    b = sorted((r["id"], r["row_key"], r["added"]) for r in again.vertices.select("id", "row_key", "added").collect())
    assert a == b
    ea = sorted(tuple(r) for r in g.edges.select("row_key", "src", "dst").collect())
    eb = sorted(tuple(r) for r in again.edges.select("row_key", "src", "dst").collect())
    assert ea == eb
    with pytest.raises(Exception):
        store_jobs.save_graph(spark, root, target, "main_copy")


def test_saved_ids_keep_their_label(spark):
    def long_id(label, value):
        return ("__LongId", "", label, "long", value, None, None, None)

    rows = [("a", 1, False, "", [long_id("secret", 1)]), ("b", 2, False, None, []), ("c", 3, True, None, [])]
    schema = f"row_key string, id bigint, added boolean, visibility string, properties array<{PROPERTY.simpleString()}>"
    saved = stored_vertices_of(Graph(spark.createDataFrame(rows, schema), None), "copy").collect()
    assert {r.row_key: [(p["visibility"], p["long_value"]) for p in r.properties] for r in saved} == {"a": [("secret", 1)], "b": [("", 2)]}


def test_every_reader_is_counted_in_an_empty_graph(spark):
    root = helpers.data_dir("sf0.001")
    counts = access.user_visible_counts(spark, root, graph="no such graph").collect()
    assert len(counts) == reports.readers(spark, root).count() > 0
    assert all(tuple(r)[1:] == (0, 0, 0, 0) for r in counts)


def test_large_tables_are_dealt_over_more_tasks(spark, tmp_path, monkeypatch):
    rows = spark.range(3_000).selectExpr("'main' AS graph_name", "CAST(id % 1000 AS STRING) AS row_key", "repeat('x', 20) AS visibility", "TIMESTAMP_SECONDS(id) AS written_at")
    rows.write.parquet(str(tmp_path / "rows"))
    table = spark.read.parquet(str(tmp_path / "rows"))
    assert store.tasks_for(table, ["row_key"]) is None
    monkeypatch.setattr(store, "TASK_BYTES", 1_000)
    tasks = store.tasks_for(table, ["row_key"])
    assert tasks > 8
    current = store.current_versions(table, ["visibility", "written_at"], ["row_key"])
    assert current.rdd.getNumPartitions() == tasks
    assert current.count() == 1_000


def test_vertices_of_large_graphs_are_dealt_over_more_tasks(spark, monkeypatch):
    root = helpers.data_dir("sf0.001")
    tables = store.stored_vertices(spark, root), store.stored_edges(spark, root)
    want = helpers.spark_rows(load_graph(*tables, "main", ["vis1"]).vertices)
    monkeypatch.setattr(store, "TASK_BYTES", 2_000)
    vertices = load_graph(*tables, "main", ["vis1"]).vertices
    assert vertices.rdd.getNumPartitions() == store.tasks_for(tables[0], ["row_key"]) > 8
    assert helpers.spark_rows(vertices) == want


@pytest.mark.parametrize("partitions", [None, 3])
def test_each_edge_end_is_one_vertex(spark, partitions):
    vertices = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "id long, row_key string")
    edges = spark.createDataFrame([(1, 1), (1, 5), (1, 5), (5, 6), (None, 2)], "src long, dst long")
    found = build_graph(vertices, edges, partitions=partitions).vertices.collect()
    assert sorted(map(tuple, found), key=str) == [(1, "b", False), (2, "c", False), (5, None, True), (6, None, True), (None, None, True)]
