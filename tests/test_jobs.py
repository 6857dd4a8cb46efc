"""Whole jobs against plain Python over the same rows."""

import math
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from helpers import data_dir
from pyspark.sql import functions as F
from test_visibility import plain_allowed

from veilgraph.graph import Graph
from veilgraph.operators import frequent_keys
from veilgraph.operators.drift import drift
from veilgraph.operators.neighbourhood import neighbourhood
from veilgraph.plans import analytics, imports, reads, store_jobs
from veilgraph.session import work_dir
from veilgraph.sinks import text_index
from veilgraph.sinks.store import GraphExistsError
from veilgraph.sources import store

INDEX = "kind string, row_key string, label string, field string, key string, value string, value_type string, element_visibility string, visibility string"


def plain_search(index_rows, words, held):
    texts = defaultdict(Counter)
    for r in index_rows:
        if r["value_type"] != "string" or not (plain_allowed(r["element_visibility"], held) and plain_allowed(r["visibility"], held)):
            continue
        letters = "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in r["value"] or "")
        if letters.split():
            texts[r["kind"], r["row_key"]].update(w.lower() for w in letters.split())
    mean = sum(sum(c.values()) for c in texts.values()) / max(1, len(texts))
    holders = {w: sum(w in c for c in texts.values()) for w in words}
    scores = {}
    for element, counts in texts.items():
        parts = [
            math.log(1 + (len(texts) - holders[w] + 0.5) / (holders[w] + 0.5)) * 2.2 * counts[w]
            / (counts[w] + 1.2 * (0.25 + 0.75 * sum(counts.values()) / mean))
            for w in words if counts[w]
        ]
        if parts:
            scores[element] = sum(parts)
    return scores


def test_hidden_text_never_changes_a_score(spark):
    seen = [("vertex", "a", None, "n", "", "Red red Änderung", "string", "", None), ("edge", "b", "x", "n", "", "red-hot 7 days", "string", "t", "t"),
            ("edge", "b", "x", "n", "", "red", "long", "t", "t"), ("vertex", "c", None, None, None, None, None, "", None)]
    hidden = [("vertex", "a", None, "m", "", "red red red", "string", "", "secret"), ("vertex", "d", None, "m", "", "red", "string", "secret", ""),
              ("vertex", "c", None, "m", "", "blue", "string", "", "t&")]
    scores = []
    for rows in (seen, seen + hidden):
        path = work_dir(spark, "text")
        text_index.write_text_index(spark.createDataFrame(rows, INDEX), path)
        scores.append({r.row_key: r.score for r in text_index.search_text(spark, path, ["RED", "änderung", "red"], ["t"]).collect()})
        assert text_index.search_text(spark, path, ["absent"], ["t"]).count() == 0
    assert scores[0] == scores[1] and set(scores[0]) == {"a", "b"}


def test_drift_of_made_up_rows(spark):
    earlier = [("e1", "x", None), ("e1", "x", None), ("e2", None, "x"), ("e3", "a", "b"), ("e3", "c", "d"), ("e4", "x", "y"), ("e6", "", None)]
    expected = [("e1", "x", None), ("e2", "x", None), ("e3", "c", "d"), ("e3", "a", "b"), ("e5", "x", "y"), ("e6", None, "")]
    tables = [spark.createDataFrame(rows, "row_key string, a string, b string") for rows in (earlier, expected)]
    found = {tuple(r) for r in drift(*tables, ["row_key"]).collect()}
    assert found == {("e1", "stale", 2, 1), ("e2", "stale", 1, 1), ("e4", "surplus", 1, 0), ("e5", "missing", 0, 1), ("e6", "stale", 1, 1)}


def by_element(index):
    found = defaultdict(list)
    for r in index.collect():
        found[r["kind"], r.row_key].append(r)
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_purchases_add_up_to_all_line_items(spark, scale):
    root, target = data_dir(scale), work_dir(spark, "store")
    made = imports.import_purchases_job(spark, root, target_root=target)
    customers, parts, orders, lines = (store.read_table(spark, root, t).collect() for t in ("customer", "part", "orders", "lineitem"))
    buyer = {o.o_orderkey: o.o_custkey for o in orders if o.o_custkey in {c.c_custkey for c in customers}}
    known = {p.p_partkey for p in parts}
    weights = Counter((buyer[x.l_orderkey], x.l_partkey) for x in lines if x.l_orderkey in buyer and x.l_partkey in known)
    expected = [("vertex", f"customer:{c.c_custkey}", None, None, None, "user", c.c_name, None, None) for c in customers]
    expected += [("vertex", f"part:{p.p_partkey}", None, None, None, "product", p.p_name, p.p_retailprice, None) for p in parts]
    expected += [("edge", f"bought:{c}:{p}", f"customer:{c}", f"part:{p}", "bought", None, None, None, n) for (c, p), n in weights.items()]
    assert sorted(map(tuple, made.collect()), key=repr) == sorted(expected, key=repr)
    quarantined = spark.read.parquet(store.table_path(target, "quarantined_purchases"))
    assert weights.total() + quarantined.count() == len(lines)

    loaded = analytics.load_graph(store.stored_vertices(spark, target), store.stored_edges(spark, target), "purchases", [])
    assert loaded.vertices.where("added").count() == 0 and loaded.vertices.count() == len(customers) + len(parts)
    assert loaded.edges.count() == len(weights)
    with pytest.raises(GraphExistsError):
        imports.import_purchases_job(spark, root, target_root=target)
    assert imports.import_purchases_job(spark, root, target_root=target, overwrite=True).count() == len(expected)


def test_line_items_without_part_order_or_customer(spark):
    customers = spark.createDataFrame([(1, "A"), (2, None)], "c_custkey long, c_name string")
    parts = spark.createDataFrame([(1, "p", 2.5)], "p_partkey long, p_name string, p_retailprice double")
    orders = spark.createDataFrame([(10, 1), (11, None), (12, 9), (13, 2)], "o_orderkey long, o_custkey long")
    lines = [(10, 1, "a"), (10, 1, "a"), (10, None, "b"), (10, 7, "c"), (11, 1, "d"), (12, 1, "e"), (99, 1, "f"), (13, 1, "g"), (99, None, "h")]
    made = imports.purchases(customers, parts, orders, spark.createDataFrame(lines, "l_orderkey long, l_partkey long, note string"))
    assert sorted(r.note for r in made.quarantine.collect()) == list("bcdefh")
    assert sorted(r.row_key for r in made.edges.collect()) == ["bought:1:1", "bought:2:1"]


@pytest.mark.parametrize("broadcast_rows", [500_000, 1])
def test_neighbourhood_in_both_directions(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frequent_keys.join_small, "__defaults__", (broadcast_rows, 3))
    edges = [("a", 1, 2), ("a2", 1, 2), ("b", 3, 1), ("c", 2, 4), ("d", 3, 4), ("e", 4, 5), ("f", 4, 4), ("g", 1, 1), ("h", 6, 5), ("i", 5, 5)]
    vertices = spark.createDataFrame([(i,) for i in range(1, 9)], "id long")
    g = Graph(vertices, spark.createDataFrame(edges, "row_key string, src long, dst long").withColumn("props", F.create_map(F.lit("a"), F.lit("b"))))
    part = neighbourhood(g, 1, 2)
    assert {r.id: r.hops for r in part.vertices.collect()} == {1: 0, 2: 1, 3: 1, 4: 2}
    assert sorted(r.row_key for r in part.edges.collect()) == ["a", "a2", "b", "c", "d", "f", "g"]
    assert {r.id for r in neighbourhood(g, 8, 2).vertices.collect()} == {8}
    nothing = neighbourhood(g, 77, 2)
    assert nothing.vertices.count() == 0 and nothing.edges.count() == 0


def plain_rename(label, old="vis22", new="finance"):
    if not label or not plain_allowed(label, set(re.findall(r"[\w\-:./]+", label, re.ASCII))):
        return label
    return re.sub(r"[\w\-:./]+", lambda m: new if m[0] == old else m[0], label, flags=re.ASCII)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_renamed_token_changes_labels_but_not_what_readers_see(spark, scale):
    root, first, second = data_dir(scale), work_dir(spark, "store"), work_dir(spark, "store")
    expected = set()
    for kind, rows in (("vertex", store.scan_vertices(store.stored_vertices(spark, root), None)), ("edge", store.scan_edges(store.stored_edges(spark, root), None))):
        for r in rows.select("graph_name", "row_key", "visibility", "properties").collect():
            n = sum(plain_rename(p.visibility) != p.visibility for p in r.properties)
            if n or plain_rename(r.visibility) != r.visibility:
                expected.add((kind, r.graph_name, r.row_key, plain_rename(r.visibility), n))
    assert {tuple(r) for r in store_jobs.relabel_visibility_job(spark, root, target_root=first).collect()} == expected
    for user in ("user_001", "svc_indexer"):
        before, after = (
            sorted((r.row_key, sorted((p.name, p.key) for p in r.properties)) for r in reads.visible_to_user(spark, where, "main", user).collect())
            for where in (root, first)
        )
        assert before == after
    assert store_jobs.relabel_visibility_job(spark, first, target_root=second).count() == 0


def test_sizes_after_each_step(spark):
    root = data_dir("sf0.001")
    rows = [tuple(r) for r in store_jobs.restructure_job(spark, root).orderBy("position").collect()]
    loaded, part = analytics.reader_graph(spark, root), analytics.filter_graph(spark, root).groupBy("kind").count().collect()
    part = {r["kind"]: r["count"] for r in part}
    n = (loaded.vertices.count(), loaded.edges.count())
    assert rows[:4] == [(1, "loaded", *n), (2, "stamped", *n), (3, "filtered", part["vertex"], part["edge"]), (4, "masked", part["vertex"], part["edge"])]
    assert rows[4][:3] == (5, "merged", part["vertex"]) and 0 < rows[4][3] < part["edge"]
    empty = store_jobs.restructure_job(spark, root, keep_vertex=-5, into=-5)
    assert [tuple(r)[2:] for r in empty.orderBy("position").collect()] == [n, n, (0, 0), (0, 0), (0, 0)]


def test_states_even_out_along_edges(spark):
    root = data_dir("sf0.001")
    g = analytics.reader_graph(spark, root)
    ids, edges = [r.id for r in g.vertices.select("id").collect()], [tuple(r) for r in g.edges.select("src", "dst").collect()]
    expected = set()
    takes_part = {"out": lambda s, d: s, "in": lambda s, d: d, "either": lambda s, d: s or d, "both": lambda s, d: s and d}
    for active, rule in takes_part.items():
        state, awake = Counter({i: 0 for i in ids}), set(ids)
        state.update(s for s, _ in edges)
        for _ in range(3):
            inbox = Counter()
            for s, d in edges:
                if state[s] != state[d] and rule(s in awake, d in awake):
                    inbox[min(s, d, key=state.__getitem__)] += 1
            state.update(inbox)
            awake = set(inbox)
        expected |= {(active, i, state[i]) for i in ids}
    assert {tuple(r) for r in analytics.pregel_either_end(spark, root).collect()} == expected
