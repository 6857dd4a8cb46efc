"""What readers may see, judged once for each combination of labels.

Elements carry few different combinations of labels, and readers hold few different sets of
tokens. So elements are counted by their labels, and only these counts meet the token sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilgraph.functions.properties import sorted_values_sql
from veilgraph.functions.visibility import TOKEN_CHARS, fresh_name, label_allowed, label_allowed_sql
from veilgraph.operators.frequent_keys import join_small
from veilgraph.operators.ids import dense_ranks
from veilgraph.plans.reports import readers
from veilgraph.schema import EDGE, IN_ID_PROPERTY, OUT_ID_PROPERTY, VERTEX, VERTEX_ID_PROPERTY
from veilgraph.session import stored
from veilgraph.sources import grants as grants_mod
from veilgraph.sources import store

READERS_IN_WORD = 64  # bits of a long


def _id_values(name: str) -> str:
    """SQL: the values of an id property in the order in which a fold prefers them, the kept one last."""
    x = fresh_name("x")
    whole = f"coalesce({x}.value_type IN ('long', 'int') AND {x}.long_value IS NOT NULL, false)"
    value = f"struct(coalesce({x}.visibility, '') AS label, {whole} AS whole, {x}.long_value AS id)"
    return f"transform({sorted_values_sql('properties', name)}, {x} -> {value})"


def _without_ids(values: str) -> str:
    x = fresh_name("x")
    return f"transform({values}, {x} -> struct({x}.label AS label, {x}.whole AS whole))"


def _kept_at(values: str, tokens: str) -> str:
    """SQL: where the value is that a fold keeps for ``tokens``; null if there is none or it is no integer."""
    x, i = fresh_name("x"), fresh_name("i")
    last = f"array_max(filter(transform({values}, ({x}, {i}) -> IF({label_allowed_sql(f'{x}.label', tokens)}, {i}, -1)), {x} -> {x} >= 0))"
    return f"transform(array({last}), {x} -> IF(get({values}, {x}).whole, {x}, NULL))[0]"


def _signed_elements(spark: SparkSession, root: str, graph: str) -> DataFrame:
    """Current elements as ``first`` and ``second``, the values of their id properties (a vertex has no
    second), and ``sign``: all that decides who sees them and under which id."""
    parts = []
    for kind, rows, first, second in (
        (VERTEX, store.stored_vertices(spark, root), VERTEX_ID_PROPERTY, None),
        (EDGE, store.stored_edges(spark, root), OUT_ID_PROPERTY, IN_ID_PROPERTY),
    ):
        narrow = store.graph_rows(rows, graph).select(
            "graph_name", "row_key", "written_at", F.coalesce("visibility", F.lit("")).alias("label"),
            F.expr(_id_values(first)).alias("first"), F.expr(_id_values(second or "")).alias("second"),
        )
        current = store.current_versions(narrow, ["label", "first", "second"])
        parts.append(current.select(F.lit(kind).alias("kind"), "label", "first", "second"))
    sign = f"struct(kind, label, {_without_ids('first')} AS first, {_without_ids('second')} AS second)"
    return parts[0].unionByName(parts[1]).select("first", "second", F.expr(sign).alias("sign"))


def user_visible_counts(spark: SparkSession, root: str, graph: str = "main") -> DataFrame:
    """Per reader: visible current vertices and edges of the graph, and the vertex
    and edge counts of the graph that reader builds.

    No graph is built. Token sets are numbered, and a bitmap says which of them see an
    element under which id. The bitmaps of all elements that name an id are combined
    with ``bit_or``, so the state of an id has a fixed size, a long for each 64 token sets.
    """
    people = readers(spark, root)
    numbered = stored(dense_ranks(people.select("auths"), "auths").withColumnRenamed("id", "number"), "token-sets")
    elements = stored(_signed_elements(spark, root, graph), "signed")
    signs = elements.groupBy("sign").agg(F.count(F.lit(1)).alias("n"))

    # Each combination of labels against each token set: both are small aggregated sets.
    seen = signs.crossJoin(numbered).where(label_allowed("sign.label", "auths"))
    judged = stored(
        seen.select(
            "number", "sign", "n", (F.col("sign.kind") == EDGE).alias("edge"),
            F.expr(_kept_at("sign.first", "auths")).alias("first_at"), F.expr(_kept_at("sign.second", "auths")).alias("second_at"),
        ).withColumn("in_graph", F.col("first_at").isNotNull() & (~F.col("edge") | F.col("second_at").isNotNull())),
        "judged",
    )
    own = judged.groupBy("number").agg(
        F.sum(F.when(~F.col("edge"), F.col("n"))).alias("vertices"),
        F.sum(F.when(F.col("edge"), F.col("n"))).alias("edges"),
        F.sum(F.when(F.col("edge") & F.col("in_graph"), F.col("n"))).alias("graph_edges"),
    )

    bit = F.expr(f"shiftleft(1L, CAST(number % {READERS_IN_WORD} AS INT))")
    ends = F.array(
        F.struct(F.lit("first").alias("end"), F.col("first_at").alias("at")), F.struct(F.lit("second").alias("end"), F.col("second_at").alias("at"))
    )
    word = F.expr(f"number DIV {READERS_IN_WORD}").alias("word")
    bitmaps = (
        judged.where("in_graph").select("sign", word, bit.alias("bit"), F.explode(ends).alias("id"))
        .where("id.at IS NOT NULL").groupBy("sign", "word", "id").agg(F.bit_or("bit").alias("seen_by"))
        .groupBy("sign").agg(F.collect_list(F.struct("word", "id", "seen_by")).alias("bitmaps"))
    )
    named = join_small(elements, bitmaps, "sign").select("first", "second", F.explode("bitmaps").alias("b")).select(
        F.expr("get(IF(b.id.end = 'first', first, second), b.id.at).id").alias("id"), "b.word", "b.seen_by"
    )
    by_id = named.groupBy("id", "word").agg(F.bit_or("seen_by").alias("seen_by"))
    alike = by_id.groupBy("word", "seen_by").agg(F.count(F.lit(1)).alias("n"))
    in_graph = alike.join(numbered.select("number", word, bit.alias("bit")), "word").where(F.col("seen_by").bitwiseAND(F.col("bit")) != 0)
    graph_vertices = in_graph.groupBy("number").agg(F.sum("n").alias("graph_vertices"))

    # Who sees nothing still has a row.
    counts = people.join(numbered, "auths").join(own, "number", "left").join(graph_vertices, "number", "left")
    names = ("vertices", "edges", "graph_vertices", "graph_edges")
    return counts.select("user_name", *(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in names))


def grant_review(elements: DataFrame, grants: DataFrame) -> DataFrame:
    """For each reader and token: what the reader sees only because of that token.

    ``elements`` has ``label`` and ``values``, the labels of an element's property values; ``grants`` has
    ``user_name`` and ``auth``. ``elements`` and ``values`` of the result count what would vanish without
    the token; a value vanishes with its element, too. ``needed`` tells whether anything would. Tokens that
    open nothing have a row with zeros. Labels meet only the tokens that they name.
    """
    people = grants_mod.tokens_by_user(grants)
    parts = elements.select("label", F.explode(F.concat(F.array(F.lit(None).cast("string")), "values")).alias("value"))
    counted = parts.groupBy("label", "value").agg(F.count(F.lit(1)).alias("n"))
    named = F.regexp_extract_all(F.concat_ws("|", "label", "value"), F.lit(f"[{TOKEN_CHARS}]+"), F.lit(0))
    by_token = counted.withColumn("auth", F.explode(F.array_distinct(named)))

    held = people.select("auths").distinct().select("auths", F.explode("auths").alias("auth"))
    held = held.withColumn("others", F.array_remove("auths", F.col("auth")))

    def seen(tokens: str) -> str:
        return f"({label_allowed_sql('label', tokens)} AND (value IS NULL OR {label_allowed_sql('value', tokens)}))"

    lost = held.join(by_token, "auth").where(f"{seen('auths')} AND NOT {seen('others')}").groupBy("auths", "auth").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("elements"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("values")
    )
    rows = people.select("user_name", "auths", F.explode("auths").alias("auth")).join(lost, ["auths", "auth"], "left")
    counts = rows.select("user_name", "auth", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("elements", "values")))
    return counts.withColumn("needed", (F.col("elements") > 0) | (F.col("values") > 0))


def grant_review_job(spark: SparkSession, root: str) -> DataFrame:
    """Which grants can be revoked without loss, over the current elements of all graphs."""
    parts = []
    for rows in (store.stored_vertices(spark, root), store.stored_edges(spark, root)):
        labels = F.transform(F.coalesce("properties", F.array()), lambda p: F.coalesce(p["visibility"], F.lit("")))
        narrow = rows.select("graph_name", "row_key", "written_at", F.coalesce("visibility", F.lit("")).alias("label"), labels.alias("values"))
        parts.append(store.current_versions(narrow, ["label", "values"]).select("label", "values"))
    return grant_review(parts[0].unionByName(parts[1]), store.grants(spark, root))
