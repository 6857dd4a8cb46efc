"""Reports over the stored data: versions, data problems, properties and access.

All of them are aggregates: per-element work happens in one pass, and grouping
is done in two levels (per element, then per report key) so that partial
aggregation keeps hot keys from landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilgraph.functions.text import normalised_label
from veilgraph.functions.visibility import denied_properties_sql, label_allowed, label_malformed
from veilgraph.operators.ids import parse_key
from veilgraph.plans.reads import user_tokens, visible_edges_of
from veilgraph.schema import EDGE, IN_ID_PROPERTY, OUT_ID_PROPERTY, VERTEX, VERTEX_ID_PROPERTY
from veilgraph.session import work_dir
from veilgraph.sources import grants as grants_mod
from veilgraph.sources import store


def _stored_rows(spark: SparkSession, root: str) -> DataFrame:
    """Both stored tables as ``kind, graph_name, row_key, written_at``."""
    v = store.stored_vertices(spark, root).select(F.lit(VERTEX).alias("kind"), "graph_name", "row_key", "written_at")
    e = store.stored_edges(spark, root).select(F.lit(EDGE).alias("kind"), "graph_name", "row_key", "written_at")
    return v.unionByName(e)


def graph_catalog_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per named graph: current vertices and edges, all stored rows, last write."""
    per_element = _stored_rows(spark, root).groupBy("kind", "graph_name", "row_key").agg(
        F.count(F.lit(1)).alias("rows"), F.max("written_at").alias("last")
    )
    return per_element.groupBy("graph_name").agg(
        F.count_if(F.col("kind") == VERTEX).alias("vertices"),
        F.count_if(F.col("kind") == EDGE).alias("edges"),
        F.sum("rows").alias("stored_rows"),
        F.max("last").alias("last_write"),
    )


def element_versions(spark: SparkSession, root: str) -> DataFrame:
    """Per element: distinct saved versions, first and last write."""
    versions = store.dealt(_stored_rows(spark, root), ["kind", "graph_name", "row_key"]).distinct()
    return versions.groupBy("kind", "graph_name", "row_key").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("written_at").alias("first_write"),
        F.max("written_at").alias("last_write"),
    )


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows older than an earlier row of the same element in file order.

    File order is the file path and the row index inside the Parquet file.
    """
    from pyspark.sql import Window

    def rows(table: str, kind: str) -> DataFrame:
        df = store.read_table(spark, root, table)
        return df.select(
            F.lit(kind).alias("kind"),
            "graph_name",
            "row_key",
            "written_at",
            F.col("_metadata.file_path").alias("__file"),
            F.col("_metadata.row_index").alias("__row"),
        )

    both = rows(store.VERTEX_TABLE, VERTEX).unionByName(rows(store.EDGE_TABLE, EDGE))
    earlier = (
        Window.partitionBy("kind", "graph_name", "row_key")
        .orderBy("__file", "__row")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    marked = both.withColumn("newest_before", F.max("written_at").over(earlier))
    return marked.where(F.col("written_at") < F.col("newest_before")).select(
        "kind", "graph_name", "row_key", "written_at", "newest_before"
    )


def _has(properties: str, *names: str) -> Column:
    return F.exists(F.coalesce(F.col(properties), F.array()), lambda p: p["name"].isin(*names))


def _has_each(properties: str, *names: str) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & _has(properties, n)
    return cond


def element_problems(spark: SparkSession, root: str) -> DataFrame:
    """Current elements of all graphs with their problem names: ``kind, graph_name, row_key, problems``.

    malformed_label: the element's own label is malformed; missing_id: a vertex
    without any ``__LongId``, or an edge lacking ``__OUTLongId`` or
    ``__INLongId``; dangling_end: an edge end that is not a current vertex row
    key of the edge's graph.

    Labels and properties are judged for each stored row, so only the verdicts are shuffled.
    """
    malformed = label_malformed("visibility")
    vertices = store.stored_vertices(spark, root).withColumns(
        {"malformed": malformed, "missing": ~_has("properties", VERTEX_ID_PROPERTY)}
    )
    edges = store.stored_edges(spark, root).withColumns(
        {"malformed": malformed, "missing": ~_has_each("properties", OUT_ID_PROPERTY, IN_ID_PROPERTY)}
    )
    vertices = store.current_versions(vertices, ["malformed", "missing"])
    edges = store.current_versions(edges, ["from_key", "to_key", "malformed", "missing"])
    for end in ("from", "to"):
        found = vertices.select("graph_name", F.col("row_key").alias(f"{end}_key"), F.lit(True).alias(f"{end}_found"))
        edges = edges.join(found, ["graph_name", f"{end}_key"], "left")
    dangling = F.col("from_found").isNull() | F.col("to_found").isNull()
    verdicts = ["graph_name", "row_key", "malformed", "missing"]
    checked = vertices.select(F.lit(VERTEX).alias("kind"), *verdicts, F.lit(False).alias("dangling")).unionByName(
        edges.select(F.lit(EDGE).alias("kind"), *verdicts, dangling.alias("dangling"))
    )
    problems = F.array_compact(
        F.array(F.when(F.col("dangling"), "dangling_end"), F.when(F.col("malformed"), "malformed_label"), F.when(F.col("missing"), "missing_id"))
    )
    return checked.select("kind", "graph_name", "row_key", problems.alias("problems"))


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows per ``(kind, graph_name, problem)``, problems with no rows left out.

    repeated_row counts extra verbatim copies; superseded counts distinct stored
    versions that are not current; the other problems are counted on current
    elements (see :func:`element_problems`).
    """
    rows = store.dealt(_stored_rows(spark, root), ["kind", "graph_name", "row_key"])
    copies = rows.groupBy("kind", "graph_name", "row_key", "written_at").agg(F.count(F.lit(1)).alias("n"))
    history = copies.groupBy("kind", "graph_name", "row_key").agg(
        F.sum(F.col("n") - 1).alias("repeated_row"), (F.count(F.lit(1)) - 1).alias("superseded")
    )
    history_rows = history.select(
        "kind", "graph_name", F.explode(F.array(
            F.struct(F.lit("repeated_row").alias("problem"), F.col("repeated_row").cast("bigint").alias("n")),
            F.struct(F.lit("superseded").alias("problem"), F.col("superseded").cast("bigint").alias("n")),
        )).alias("x")
    ).select("kind", "graph_name", "x.problem", "x.n")
    current_rows = element_problems(spark, root).select(
        "kind", "graph_name", F.explode("problems").alias("problem"), F.lit(1).cast("bigint").alias("n")
    )
    report = history_rows.unionByName(current_rows).groupBy("kind", "graph_name", "problem").agg(
        F.sum("n").alias("rows")
    )
    return report.where(F.col("rows") > 0)


def quarantine_bad_elements(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split current elements into clean ones and a quarantine with reasons.

    Writes ``clean`` (vertices and edges in stored form, partitioned by kind)
    and ``quarantine`` under ``out`` and returns the quarantine read back:
    ``kind, graph_name, row_key, reasons`` (distinct problems, sorted).
    """
    out = out or work_dir(spark, "quarantine")
    checked = element_problems(spark, root).withColumn("reasons", F.array_sort(F.array_distinct("problems")))
    checked.where(F.size("reasons") > 0).drop("problems").write.parquet(f"{out}/quarantine")
    bad = spark.read.parquet(f"{out}/quarantine")
    elements = store.current_elements(store.stored_vertices(spark, root), store.stored_edges(spark, root))
    clean = elements.join(bad, ["kind", "graph_name", "row_key"], "left_anti")
    clean.write.partitionBy("kind").parquet(f"{out}/clean")
    return bad


def id_collision_report(spark: SparkSession, root: str, parsed_graph: str = "legacy") -> DataFrame:
    """Numeric ids claimed by two or more distinct ``(graph_name, row_key)``.

    ``parsed``: row keys of the numerically keyed graph; ``reserved``: any
    integer ``__LongId`` value on a current vertex of any graph.
    """
    current = store.scan_vertices(store.stored_vertices(spark, root), None, ["row_key", "properties", "written_at"])
    parsed = current.where(F.col("graph_name") == F.lit(parsed_graph)).select(
        F.lit("parsed").alias("source"), parse_key("row_key").alias("id"), "graph_name", "row_key"
    )
    reserved = current.select(
        "graph_name", "row_key", F.explode(F.coalesce("properties", F.array())).alias("p")
    ).where((F.col("p.name") == VERTEX_ID_PROPERTY) & F.col("p.value_type").isin("long", "int")).select(
        F.lit("reserved").alias("source"), F.col("p.long_value").alias("id"), "graph_name", "row_key"
    )
    claims = parsed.unionByName(reserved).where(F.col("id").isNotNull()).distinct()
    grouped = claims.groupBy("source", "id").agg(
        F.count(F.lit(1)).alias("claims"), F.array_sort(F.collect_list("row_key")).alias("keys")
    )
    return grouped.where(F.col("claims") >= 2).select("source", "id", "keys")


def hidden_by_reader(spark: SparkSession, root: str, graph: str = "main", user: str = "user_001") -> DataFrame:
    """Per kind: visible and hidden current elements, and hidden property values on
    visible elements. Labels are judged for each stored row, so no properties are shuffled."""
    tokens = user_tokens(spark, root, user)
    allowed = label_allowed("visibility", tokens)
    denied = F.when(allowed, F.expr(denied_properties_sql("properties", tokens))).otherwise(0)

    def judged(stored: DataFrame, kind: str) -> DataFrame:
        rows = store.graph_rows(stored, graph).withColumns({"ok": allowed, "hp": denied})
        return store.current_versions(rows, ["ok", "hp"], store.element_keys(graph)).select(F.lit(kind).alias("kind"), "ok", "hp")

    per = judged(store.stored_vertices(spark, root), VERTEX).unionByName(judged(store.stored_edges(spark, root), EDGE))
    return per.groupBy("kind").agg(
        F.count_if("ok").alias("visible"),
        F.count_if(~F.col("ok")).alias("hidden"),
        F.sum("hp").cast("bigint").alias("hidden_properties"),
    )


def property_fold_conflicts(spark: SparkSession, root: str, graph: str = "main", user: str = "user_001") -> DataFrame:
    """Vertex properties with several visible values, and which one the fold keeps."""
    from veilgraph.plans.reads import visible_vertices_of

    v = visible_vertices_of(spark, root, graph, user).select("row_key", "properties", "props")
    per_name = v.select(
        "row_key",
        "props",
        "properties",
        F.explode(F.array_distinct(F.transform("properties", lambda p: p["name"]))).alias("name"),
    )
    counted = per_name.select(
        "row_key",
        "name",
        F.size(F.filter("properties", lambda p: p["name"] == F.col("name"))).cast("bigint").alias("values"),
        F.col("props")[F.col("name")].alias("kept"),
    )
    return counted.where(F.col("values") >= 2).select(
        "row_key", "name", "values", F.col("kept.key").alias("kept_key"), F.col("kept.visibility").alias("kept_visibility")
    )


def edge_counts_by_label(spark: SparkSession, root: str, graph: str = "main", user: str = "user_001") -> DataFrame:
    """Visible edges per relation label (trimmed, lower-cased) and distinct sources."""
    e = visible_edges_of(spark, root, graph, user).select(normalised_label(F.col("label")).alias("label"), "from_key")
    per_source = e.groupBy("label", "from_key").agg(F.count(F.lit(1)).alias("n"))
    return per_source.groupBy("label").agg(
        F.sum("n").alias("edges"), F.count("from_key").alias("distinct_sources")
    )


def property_profile(spark: SparkSession, root: str, graph: str = "main") -> DataFrame:
    """Per ``(kind, name, value_type)``: elements holding such a value, values, hidden values."""
    elements = store.current_elements(store.stored_vertices(spark, root), store.stored_edges(spark, root), graph)
    values = elements.select("kind", "row_key", F.explode(F.coalesce("properties", F.array())).alias("p")).select(
        "kind",
        "row_key",
        F.col("p.name").alias("name"),
        F.col("p.value_type").alias("value_type"),
        (F.coalesce(F.col("p.visibility"), F.lit("")) != "").alias("hidden"),
    )
    per_element = values.groupBy("kind", "row_key", "name", "value_type").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("hidden").alias("h")
    )
    return per_element.groupBy("kind", "name", "value_type").agg(
        F.count(F.lit(1)).alias("elements"), F.sum("n").alias("values"), F.sum("h").alias("hidden_values")
    )


def readers(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """``user_name, auths`` for every reader with grants, plus ``extra`` readers
    holding no tokens."""
    known = grants_mod.tokens_by_user(store.grants(spark, root))
    if not extra:
        return known
    others = spark.createDataFrame([(u, []) for u in extra], "user_name string, auths array<string>")
    return known.unionByName(others.join(known, "user_name", "left_anti"))


def label_access_matrix(spark: SparkSession, root: str) -> DataFrame:
    """For every reader (plus ``nobody``) and every distinct stored label: allowed,
    and how many current elements and properties carry it."""
    elements = store.current_elements(store.stored_vertices(spark, root), store.stored_edges(spark, root))
    own = elements.select(F.coalesce("visibility", F.lit("")).alias("label"))
    props = elements.select(F.explode(F.coalesce("properties", F.array())).alias("p")).select(
        F.coalesce(F.col("p.visibility"), F.lit("")).alias("label")
    )
    labels = own.unionByName(props).groupBy("label").agg(F.count(F.lit(1)).alias("elements"))
    # Every reader against every distinct label is the report itself; both sides
    # are aggregated sets.
    pairs = readers(spark, root, ("nobody",)).crossJoin(labels)
    return pairs.select("user_name", "label", label_allowed("label", "auths").alias("allowed"), "elements")
