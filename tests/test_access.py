"""What readers see: grants against plain Python, and counts against the graphs that readers build."""

from collections import defaultdict

import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from veilgraph.functions.visibility import label_allowed
from veilgraph.operators import structure
from veilgraph.plans import access, analytics, reports
from veilgraph.session import work_dir
from veilgraph.sources import store


def plain_review(spark, elements, grants):
    """``elements`` are (label, labels of values). Every label is judged by itself for every token set."""
    held = defaultdict(set)
    for user, auth in grants:
        held[user].add(auth)
    sets = {frozenset(s) for s in held.values()} | {frozenset(s - {a}) for s in held.values() for a in s}
    labels = {x for label, values in elements for x in (label, *values)}
    rows = [(label, sorted(s)) for label in labels for s in sets]
    judged = spark.createDataFrame(rows, "label string, auths array<string>").select("label", "auths", label_allowed("label", "auths").alias("ok"))
    ok = {(r.label, frozenset(r.auths)): r.ok for r in judged.collect()}

    def seen(tokens):
        visible = [values for label, values in elements if ok[label, tokens]]
        return len(visible), sum(ok[x, tokens] for values in visible for x in values)

    totals = {s: seen(s) for s in sets}
    lost = {}
    for user, tokens in held.items():
        for auth in tokens:
            a, b = totals[frozenset(tokens)], totals[frozenset(tokens - {auth})]
            lost[user, auth] = (a[0] - b[0], a[1] - b[1])
    return lost


def found(review):
    rows = review.collect()
    assert all(r.needed == bool(r.elements or r["values"]) for r in rows)
    assert len(rows) == len({(r.user_name, r.auth) for r in rows})
    return {(r.user_name, r.auth): (r.elements, r["values"]) for r in rows}


def test_grants_of_made_up_readers(spark):
    elements = [("", ["", "a", "a&b"]), ("a|b", ["b", "", ""]), ("a", ["a", "a"]), ("(a&b)|c", ["", "c"]), ("a&", ["a"]), ("A", []), ("ab", ["a"])]
    grants = [("one", "a"), ("one", "a"), ("two", "a"), ("two", "b"), ("three", "c"), ("three", "a"), ("three", "b"), ("idle", "no such"), ("idle", "x y")]
    e = spark.createDataFrame(elements, "label string, values array<string>")
    g = spark.createDataFrame(grants, "user_name string, auth string")
    expected = plain_review(spark, elements, grants)
    assert found(access.grant_review(e, g)) == expected
    assert expected["one", "a"] == (2, 5) and expected["idle", "x y"] == (0, 0)
    assert set(found(access.grant_review(e.limit(0), g)).values()) == {(0, 0)}
    assert access.grant_review(e, g.limit(0)).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_grant_review_job(spark, scale):
    root = data_dir(scale)
    current = store.current_elements(store.stored_vertices(spark, root), store.stored_edges(spark, root))
    elements = [
        (r.visibility or "", [x or "" for x in r.labels or []])
        for r in current.select("visibility", F.col("properties.visibility").alias("labels")).collect()
    ]
    grants = [(r.user_name, r.auth) for r in store.grants(spark, root).collect()]
    assert found(access.grant_review_job(spark, root)) == plain_review(spark, elements, grants)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_counts_are_those_of_the_graphs(spark, scale):
    root = data_dir(scale)
    counts = {r.user_name: r for r in access.user_visible_counts(spark, root).collect()}
    by_tokens = {tuple(r.auths): r.user_name for r in reports.readers(spark, root).collect()}
    for user in sorted(by_tokens.values())[:6]:
        built = structure.graph_counts(analytics.reader_graph(spark, root, user=user)).first()
        assert (counts[user].graph_vertices, counts[user].graph_edges) == (built.vertices, built.edges)


def test_more_token_sets_than_bits_in_a_word(spark):
    source, root = data_dir("sf0.001"), work_dir(spark, "store")
    for table in (store.VERTEX_TABLE, store.EDGE_TABLE):
        store.read_table(spark, source, table).write.parquet(store.table_path(root, table))
    grants = spark.range(150).select(
        F.concat(F.lit("reader "), "id").alias("user_name"), F.explode(F.array(F.lit("vis1"), F.concat(F.lit("own"), "id"))).alias("auth"),
        F.current_timestamp().alias("granted_at"),
    )
    grants.write.parquet(store.table_path(root, store.GRANTS_TABLE))
    rows = access.user_visible_counts(spark, root).collect()
    built = structure.graph_counts(analytics.reader_graph(spark, root, user="reader 7")).first()
    assert len(rows) == 150 and {(r.graph_vertices, r.graph_edges) for r in rows} == {(built.vertices, built.edges)}
