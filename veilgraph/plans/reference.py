"""Reference SQL (DuckDB) for queries whose result plain SQL can state.

Each constant computes, over views named after the store tables
(``graph_vertices``, ``graph_edges``, ``user_grants``, ``reindex_keys``), what
the query of the same name returns. They are written independently of the
Spark code (window functions, brute-force per-reader evaluation) and are used
by the tests to check the Spark plans.
"""

from __future__ import annotations

from veilgraph.plans.reference_labels import duck_allowed


def _tokens(user: str) -> str:
    return (
        f"tok AS (SELECT coalesce((SELECT list(DISTINCT auth ORDER BY auth) FROM user_grants "
        f"WHERE user_name = '{user}'), []::VARCHAR[]) AS tok)"
    )


def _current(table: str, alias: str) -> str:
    return (
        f"{alias} AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY graph_name, row_key ORDER BY written_at DESC) AS rn FROM {table}) WHERE rn = 1)"
    )


CUR = "WITH " + _current("graph_vertices", "cv") + ", " + _current("graph_edges", "ce")


def _fold_pick(props: str, name: str) -> str:
    """DuckDB: the folded value struct of one name (greatest key, then visibility)."""
    return (
        f"list_sort(list_transform(list_filter({props}, lambda p: p.name = '{name}'), "
        f"lambda p: {{'k': p.key, 's': coalesce(p.visibility, ''), 'v': p.visibility, 't': p.value_type, "
        f"'l': p.long_value, 'd': p.double_value, 'x': p.string_value, 'ts': p.timestamp_value}}), 'DESC')[1]"
    )


def _int_of(pick: str) -> str:
    return f"(CASE WHEN ({pick}).t IN ('long', 'int') THEN ({pick}).l END)"


def _allowed_props(props: str) -> str:
    return f"list_filter({props}, lambda p: {duck_allowed('p.visibility', 'tok')})"


def _graph(user: str, graph: str = "main") -> str:
    """CTEs gv (id, row_key, added, vis, props) and ge (row_key, src, dst, label,
    vis, props) for the graph a reader builds."""
    return (
        CUR
        + ", "
        + _tokens(user)
        + f""",
vv AS (SELECT cv.row_key, cv.visibility AS vis, {_allowed_props('cv.properties')} AS props
       FROM cv, tok WHERE cv.graph_name = '{graph}' AND {duck_allowed('cv.visibility', 'tok')}),
vi AS (SELECT row_key, vis, props, {_int_of(_fold_pick('props', '__LongId'))} AS id FROM vv),
ev AS (SELECT ce.row_key, ce.label, ce.from_key, ce.to_key, ce.visibility AS vis,
              {_allowed_props('ce.properties')} AS props
       FROM ce, tok WHERE ce.graph_name = '{graph}' AND {duck_allowed('ce.visibility', 'tok')}),
ge AS (SELECT row_key, label, vis, props, {_int_of(_fold_pick('props', '__OUTLongId'))} AS src,
              {_int_of(_fold_pick('props', '__INLongId'))} AS dst FROM ev),
ge2 AS (SELECT * FROM ge WHERE src IS NOT NULL AND dst IS NOT NULL),
vk AS (SELECT id, max(row_key) AS row_key FROM vi WHERE id IS NOT NULL GROUP BY id),
ends AS (SELECT src AS id FROM ge2 UNION SELECT dst FROM ge2),
gv AS (SELECT coalesce(vk.id, ends.id) AS id, vk.row_key, vk.row_key IS NULL AS added
       FROM vk FULL OUTER JOIN ends ON vk.id = ends.id),
gvp AS (SELECT gv.*, vi.props FROM gv LEFT JOIN vi ON gv.row_key = vi.row_key)"""
    )


SCAN_VERTICES_SQL = CUR + """
SELECT row_key, visibility, properties, written_at FROM cv WHERE graph_name = 'main'"""

SCAN_EDGES_SQL = CUR + """
SELECT row_key, from_key, to_key, label, visibility, properties, written_at FROM ce WHERE graph_name = 'main'"""

VISIBLE_TO_SQL = CUR + f""", tok AS (SELECT ['vis1', 'vis22'] AS tok)
SELECT row_key, visibility, {_allowed_props('properties')} AS properties
FROM cv, tok WHERE graph_name = 'main' AND {duck_allowed('visibility', 'tok')}"""

VISIBLE_TO_USER_SQL = CUR + ", " + _tokens("user_001") + f"""
SELECT row_key, from_key, to_key, label, visibility, {_allowed_props('properties')} AS properties
FROM ce, tok WHERE graph_name = 'main' AND {duck_allowed('visibility', 'tok')}"""

GRANTS_BY_USER_SQL = """
SELECT user_name, list_sort(list_distinct(list(auth))) AS auths FROM user_grants GROUP BY user_name"""

GRAPH_CATALOG_COUNTS_SQL = """
WITH r AS (SELECT 'vertex' AS kind, graph_name, row_key, written_at FROM graph_vertices
           UNION ALL SELECT 'edge', graph_name, row_key, written_at FROM graph_edges)
SELECT graph_name,
       count(DISTINCT CASE WHEN kind = 'vertex' THEN row_key END) AS vertices,
       count(DISTINCT CASE WHEN kind = 'edge' THEN row_key END) AS edges,
       count(*) AS stored_rows, max(written_at) AS last_write
FROM r GROUP BY graph_name"""

ELEMENT_VERSIONS_SQL = """
WITH r AS (SELECT 'vertex' AS kind, graph_name, row_key, written_at FROM graph_vertices
           UNION ALL SELECT 'edge', graph_name, row_key, written_at FROM graph_edges)
SELECT kind, graph_name, row_key, count(DISTINCT written_at) AS versions,
       min(written_at) AS first_write, max(written_at) AS last_write
FROM r GROUP BY kind, graph_name, row_key"""

IDS_FROM_KEYS_SQL = CUR + """
SELECT 'vertex' AS kind, row_key, CAST(row_key AS BIGINT) AS id, NULL::BIGINT AS src, NULL::BIGINT AS dst
FROM cv WHERE graph_name = 'legacy'
UNION ALL
SELECT 'edge', row_key, NULL::BIGINT, CAST(from_key AS BIGINT), CAST(to_key AS BIGINT)
FROM ce WHERE graph_name = 'legacy'"""

ASSIGN_IDS_SQL = CUR + """,
r AS (SELECT row_key, row_number() OVER (ORDER BY row_key) - 1 AS id FROM cv WHERE graph_name = 'main')
SELECT 'vertex' AS kind, row_key, id, NULL::BIGINT AS src, NULL::BIGINT AS dst FROM r
UNION ALL
SELECT 'edge', ce.row_key, NULL::BIGINT, a.id, b.id
FROM ce LEFT JOIN r a ON a.row_key = ce.from_key LEFT JOIN r b ON b.row_key = ce.to_key
WHERE ce.graph_name = 'main'"""

BUILD_GRAPH_SQL = _graph("user_001") + """
SELECT id, row_key, added FROM gv"""

GRAPH_COUNTS_SQL = _graph("user_001") + """
SELECT (SELECT count(*) FROM gv) AS vertices, (SELECT count(*) FROM ge2) AS edges,
       (SELECT count(*) FROM ge2 WHERE src = dst) AS loops,
       (SELECT count(*) FROM ge2 WHERE src > dst) AS reverse_edges,
       (SELECT count(*) FROM gvp WHERE props IS NOT NULL AND """ + f"""({_fold_pick('props', 'kind')}).t = 'string'
          AND ({_fold_pick('props', 'kind')}).x = 'product') AS product_vertices"""

LOAD_AND_COUNT_JOB_SQL = _graph("svc_indexer") + """
SELECT (SELECT count(*) FROM gv) AS vertices, (SELECT count(*) FROM ge2) AS edges"""

FILTER_EDGES_SQL = _graph("user_001") + """
SELECT row_key, src, dst, label FROM ge2 WHERE src > dst"""

GROUP_EDGES_SQL = _graph("user_001") + """
SELECT src, dst, max(row_key) AS row_key, arg_max(label, row_key) AS label, count(*) AS merged
FROM ge2 GROUP BY src, dst"""

VERTEX_DEGREES_SQL = _graph("user_001") + """
SELECT gv.id, (SELECT count(*) FROM ge2 WHERE ge2.dst = gv.id) AS in_degree,
       (SELECT count(*) FROM ge2 WHERE ge2.src = gv.id) AS out_degree FROM gv"""

DANGLING_EDGES_SQL = _graph("user_001") + """
SELECT ge2.row_key, ge2.src, ge2.dst,
       CASE WHEN a.added AND b.added THEN 'both' WHEN a.added THEN 'src' ELSE 'dst' END AS missing_end
FROM ge2 JOIN gv a ON a.id = ge2.src JOIN gv b ON b.id = ge2.dst WHERE a.added OR b.added"""

FILTER_BY_PROPERTY_SQL = _graph("user_001") + f""",
aged AS (SELECT id, coalesce(CASE WHEN props IS NOT NULL THEN {_int_of(_fold_pick('props', 'age'))} END, 0) AS age FROM gvp)
SELECT id, age FROM aged WHERE age > 15"""

FILTER_VERTICES_SQL = _graph("user_001") + f"""
SELECT id, row_key FROM gvp WHERE props IS NOT NULL AND ({_fold_pick('props', 'kind')}).t = 'string'
  AND ({_fold_pick('props', 'kind')}).x = 'product'"""

HIDDEN_BY_READER_SQL = CUR + ", " + _tokens("user_001") + f""",
e AS (SELECT 'vertex' AS kind, visibility, properties FROM cv WHERE graph_name = 'main'
      UNION ALL SELECT 'edge', visibility, properties FROM ce WHERE graph_name = 'main'),
j AS (SELECT kind, {duck_allowed('visibility', 'tok')} AS ok,
             len(list_filter(properties, lambda p: NOT {duck_allowed('p.visibility', 'tok')})) AS hp FROM e, tok)
SELECT kind, count(*) FILTER (WHERE ok) AS visible, count(*) FILTER (WHERE NOT ok) AS hidden,
       coalesce(sum(hp) FILTER (WHERE ok), 0) AS hidden_properties FROM j GROUP BY kind"""

EDGE_COUNTS_BY_LABEL_SQL = CUR + ", " + _tokens("user_001") + f"""
SELECT lower(trim(label)) AS label, count(*) AS edges, count(DISTINCT from_key) AS distinct_sources
FROM ce, tok WHERE graph_name = 'main' AND {duck_allowed('visibility', 'tok')} GROUP BY 1"""

PROPERTY_PROFILE_SQL = CUR + """,
e AS (SELECT 'vertex' AS kind, row_key, unnest(properties) AS p FROM cv WHERE graph_name = 'main'
      UNION ALL SELECT 'edge', row_key, unnest(properties) FROM ce WHERE graph_name = 'main')
SELECT kind, p.name AS name, p.value_type AS value_type, count(DISTINCT row_key) AS elements,
       count(*) AS "values", count(*) FILTER (WHERE coalesce(p.visibility, '') <> '') AS hidden_values
FROM e GROUP BY 1, 2, 3"""

USER_VISIBLE_COUNTS_SQL = CUR + f""",
u AS (SELECT user_name, list(DISTINCT auth) AS tok FROM user_grants GROUP BY user_name),
v AS (SELECT u.user_name, cv.row_key, {duck_allowed('cv.visibility', 'u.tok')} AS ok,
             list_filter(cv.properties, lambda p: {duck_allowed('p.visibility', 'u.tok')}) AS props
      FROM u, cv WHERE cv.graph_name = 'main'),
e AS (SELECT u.user_name, ce.row_key, {duck_allowed('ce.visibility', 'u.tok')} AS ok,
             list_filter(ce.properties, lambda p: {duck_allowed('p.visibility', 'u.tok')}) AS props
      FROM u, ce WHERE ce.graph_name = 'main'),
vi AS (SELECT user_name, {_int_of(_fold_pick('props', '__LongId'))} AS id FROM v WHERE ok),
ei AS (SELECT user_name, {_int_of(_fold_pick('props', '__OUTLongId'))} AS src,
              {_int_of(_fold_pick('props', '__INLongId'))} AS dst FROM e WHERE ok),
eg AS (SELECT * FROM ei WHERE src IS NOT NULL AND dst IS NOT NULL),
ids AS (SELECT user_name, id FROM vi WHERE id IS NOT NULL UNION SELECT user_name, src FROM eg
        UNION SELECT user_name, dst FROM eg)
SELECT u.user_name,
       (SELECT count(*) FROM v WHERE v.user_name = u.user_name AND ok) AS vertices,
       (SELECT count(*) FROM e WHERE e.user_name = u.user_name AND ok) AS edges,
       (SELECT count(*) FROM ids WHERE ids.user_name = u.user_name) AS graph_vertices,
       (SELECT count(*) FROM eg WHERE eg.user_name = u.user_name) AS graph_edges
FROM u"""

LATE_ARRIVAL_REPORT_SQL = """
WITH r AS (SELECT 'vertex' AS kind, graph_name, row_key, written_at, row_number() OVER () AS pos FROM graph_vertices
           UNION ALL SELECT 'edge', graph_name, row_key, written_at, row_number() OVER () FROM graph_edges),
w AS (SELECT *, max(written_at) OVER (PARTITION BY kind, graph_name, row_key ORDER BY pos
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before FROM r)
SELECT kind, graph_name, row_key, written_at, newest_before FROM w WHERE written_at < newest_before"""

REFERENCE_SQL = {
    "scan_vertices": SCAN_VERTICES_SQL,
    "scan_edges": SCAN_EDGES_SQL,
    "visible_to": VISIBLE_TO_SQL,
    "visible_to_user": VISIBLE_TO_USER_SQL,
    "grants_by_user": GRANTS_BY_USER_SQL,
    "graph_catalog_counts": GRAPH_CATALOG_COUNTS_SQL,
    "element_versions": ELEMENT_VERSIONS_SQL,
    "ids_from_keys": IDS_FROM_KEYS_SQL,
    "assign_ids": ASSIGN_IDS_SQL,
    "build_graph": BUILD_GRAPH_SQL,
    "graph_counts": GRAPH_COUNTS_SQL,
    "load_and_count_job": LOAD_AND_COUNT_JOB_SQL,
    "filter_edges": FILTER_EDGES_SQL,
    "group_edges": GROUP_EDGES_SQL,
    "vertex_degrees": VERTEX_DEGREES_SQL,
    "dangling_edges": DANGLING_EDGES_SQL,
    "filter_by_property": FILTER_BY_PROPERTY_SQL,
    "filter_vertices": FILTER_VERTICES_SQL,
    "hidden_by_reader": HIDDEN_BY_READER_SQL,
    "edge_counts_by_label": EDGE_COUNTS_BY_LABEL_SQL,
    "property_profile": PROPERTY_PROFILE_SQL,
    "user_visible_counts": USER_VISIBLE_COUNTS_SQL,
}
