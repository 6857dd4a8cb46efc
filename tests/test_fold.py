"""Property fold: greatest key, then greatest visibility; hidden values never shadow."""

from pyspark.sql import functions as F

from veilgraph import graph as gr
from veilgraph.functions.properties import with_folded
from veilgraph.schema import STORED_VERTEX


def prop(name, key, vis, s):
    return (name, key, vis, "string", None, None, s, None)


def test_fold_order_and_hidden_values(spark):
    rows = [
        ("v1", "main", "", [prop("tag", "a", "", "x"), prop("tag", "b", "vis1", "y"), prop("tag", "c", "secret", "z")], None),
        ("v2", "main", "", [prop("n", "", None, "p"), prop("n", "", "vis1", "q")], None),
        ("v3", "main", "", [], None),
        ("v4", "main", None, None, None),
    ]
    df = spark.createDataFrame(rows, STORED_VERTEX).withColumn("written_at", F.current_timestamp())
    visible = gr.visible_to(df, ["vis1"])
    folded = {r["row_key"]: r["props"] for r in with_folded(visible, "properties").collect()}
    assert folded["v1"]["tag"]["string_value"] == "y"
    assert folded["v1"]["tag"]["key"] == "b"
    assert folded["v2"]["n"]["string_value"] == "q"
    assert folded["v3"] == {}
    assert folded["v4"] == {}


def test_current_version_wins(spark):
    import datetime as dt

    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    rows = [
        ("k", "main", "", [prop("name", "", "", "new")], t1),
        ("k", "main", "", [prop("name", "", "", "old")], t0),
        ("k", "main", "", [prop("name", "", "", "new")], t1),
        ("h", "main", "secret", [prop("name", "", "", "hidden-now")], t1),
        ("h", "main", "", [prop("name", "", "", "public-before")], t0),
    ]
    df = spark.createDataFrame(rows, STORED_VERTEX)
    out = {r["row_key"]: r for r in gr.load_vertices(df, "main", ["vis1"]).collect()}
    assert out["k"]["props"]["name"]["string_value"] == "new"
    assert "h" not in out
