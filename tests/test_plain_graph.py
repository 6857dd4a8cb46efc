"""Queries that read or transform the graph, against the same steps in plain Python."""

import unicodedata
from collections import Counter
from types import SimpleNamespace

import pytest
from helpers import data_dir, spark_rows
from test_visibility import plain_allowed

from veilgraph.plans import analytics, reads, store_jobs
from veilgraph.session import work_dir
from veilgraph.sources import store


def fold(properties):
    """The last value of each name by key and label."""
    def order(p):
        return p.key or "", p.visibility or "", p.value_type, *((v is not None, v or 0) for v in (p.long_value, p.double_value)), p.string_value or ""
    return {p.name: p for p in sorted(properties, key=order)}


def whole(value):
    return value.long_value if value and value.value_type in ("long", "int") else None


def text(value):
    return value.string_value if value and value.value_type == "string" else None


def visible(rows, held):
    for r in rows:
        if plain_allowed(r.visibility, held):
            yield r, [p for p in r.properties if plain_allowed(p.visibility, held)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def plain(request, spark):
    """The graph main as user_001 sees it: vertices by id, and edges."""
    root, held = data_dir(request.param), {"vis1", "vis22"}
    vertices, edges = {}, []
    for r, properties in visible(reads.scan_vertices(spark, root).collect(), held):
        props = fold(properties)
        number = whole(props.get("__LongId"))
        if number is not None and r.row_key > vertices.get(number, ("",))[0]:
            vertices[number] = (r.row_key, props)
    for r, properties in visible(reads.scan_edges(spark, root).collect(), held):
        props = fold(properties)
        src, dst = whole(props.get("__OUTLongId")), whole(props.get("__INLongId"))
        if src is not None and dst is not None:
            edges.append((r.row_key, src, dst, r.label, props))
    for _, src, dst, _, _ in edges:
        vertices.setdefault(src, (None, {})), vertices.setdefault(dst, (None, {}))
    return SimpleNamespace(root=root, vertices=vertices, edges=edges)


def number(value):
    if value is None:
        return None
    if value.value_type in ("long", "int"):
        return float(value.long_value)
    if value.value_type == "double":
        return value.double_value
    try:
        return float(value.string_value.strip()) if value.value_type == "string" else None
    except ValueError:
        return None


def same(df, expected):
    assert Counter(map(tuple, df.collect())) == Counter(expected)


def test_edge_weights(spark, plain):
    same(analytics.map_edges(spark, plain.root), [(k, s, d, number(p.get("weight"))) for k, s, d, _, p in plain.edges])


def test_display_names(spark, plain):
    shown = {i: unicodedata.normalize("NFC", (text(p.get("name")) or "").strip()).strip() or None for i, (_, p) in plain.vertices.items()}
    same(analytics.map_vertices(spark, plain.root), shown.items())


def test_triplets_name_both_ends(spark, plain):
    def end(i):
        key, props = plain.vertices[i]
        return key, text(props.get("name"))
    expected = [(k, label, s, d, end(s)[0], end(d)[0], end(s)[1], end(d)[1]) for k, s, d, label, _ in plain.edges]
    same(analytics.triplets(spark, plain.root), expected)


def test_typed_vertices(spark, plain):
    expected = []
    for i, (_, p) in plain.vertices.items():
        price = p.get("price")
        if text(p.get("kind")) in ("user", "product"):
            price = price.double_value if price and price.value_type == "double" else None
            expected.append((i, text(p.get("kind")), text(p.get("name")), whole(p.get("age")), price))
    same(analytics.mixed_kind_vertices(spark, plain.root), expected)


def test_stamps_replace_one_property_and_keep_the_others(spark, plain):
    found = {r.id: r.props for r in analytics.set_vertex_property(spark, plain.root).collect()}
    assert found.keys() == plain.vertices.keys()
    for i, props in found.items():
        assert props["name"]["string_value"] == "renamed" and set(props) == {"name", *plain.vertices[i][1]}
    found = analytics.set_edge_property(spark, plain.root).collect()
    assert Counter((r.row_key, r.src, r.dst, frozenset(r.props)) for r in found) == Counter(
        (k, s, d, frozenset({"age", *p})) for k, s, d, _, p in plain.edges)
    assert all(r.props["age"]["long_value"] == 3333 for r in found)


def test_previews_are_the_first_twenty(spark, plain):
    first = sorted(plain.vertices)[:20]
    assert [r.id for r in analytics.preview_vertices(spark, plain.root).collect()] == first
    keys = sorted(k for k, *_ in plain.edges)[:20]
    assert [r.row_key for r in analytics.preview_edges(spark, plain.root).collect()] == keys
    counts = work_dir(spark, "counts")
    shown = store_jobs.transform_inspect_job(spark, plain.root, counts=counts).collect()
    assert {(r["kind"], r.ref) for r in shown} == {("vertex", str(i)) for i in first} | {("edge", k) for k in keys}
    assert [tuple(r) for r in spark.read.parquet(counts).collect()] == [(len(plain.vertices), len(plain.edges))]


def test_requested_elements(spark, plain):
    wanted = {(r["kind"], r.graph_name, r.row_key) for r in store.reindex_requests(spark, plain.root).collect()}
    held = set(reads.user_tokens(spark, plain.root, "svc_indexer"))
    expected = []
    for kind, rows in (("vertex", store.scan_vertices(store.stored_vertices(spark, plain.root), None)), ("edge", store.scan_edges(store.stored_edges(spark, plain.root), None))):
        for r, properties in visible(rows.collect(), held):
            if (kind, r.graph_name, r.row_key) in wanted:
                expected.append((kind, r.graph_name, r.row_key, len(properties)))
    found = reads.get_elements(spark, plain.root).collect()
    assert expected and Counter((r["kind"], r.graph_name, r.row_key, len(r.properties)) for r in found) == Counter(expected)
