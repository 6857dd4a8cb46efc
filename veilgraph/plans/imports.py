"""Making stored graphs from tables that are not graphs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilgraph.functions.properties import as_double, as_long, as_string, folded_value, stored_properties
from veilgraph.schema import EDGE, IN_ID_PROPERTY, OUT_ID_PROPERTY, VERTEX, VERTEX_ID_PROPERTY
from veilgraph.session import stored, work_dir
from veilgraph.sinks.store import GraphExistsError, graph_exists, write_rows
from veilgraph.sources import store


@dataclass(frozen=True)
class Purchases:
    """Stored rows of vertices and edges without a graph name, and line items that give no edge."""

    vertices: DataFrame
    edges: DataFrame
    quarantine: DataFrame


def _customer_id(key):
    """Customers have even ids and parts odd ones, so ids depend on nothing but the key."""
    return key * 2


def _part_id(key):
    return key * 2 + 1


def _key(kind: str, key):
    return F.concat(F.lit(kind), F.lit(":"), key.cast("string"))


def purchases(customers: DataFrame, parts: DataFrame, orders: DataFrame, lines: DataFrame) -> Purchases:
    """A graph of customers, parts and who bought what.

    Two vertices are joined by one edge, whose weight is the number of line items. A line
    item gives no edge if its part, its order or the order's customer is null or missing; it is quarantined with the
    ``reason``. Every line item is either in one weight or in quarantine.

    Line items are counted by order and part before they are joined, so only these two keys are moved.
    """
    buyer = orders.join(customers.select(F.col("c_custkey").alias("o_custkey")), "o_custkey", "left_semi")
    buyer = buyer.select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey")
    known = parts.select(F.col("p_partkey").alias("l_partkey"), F.lit(True).alias("known"))
    counted = lines.groupBy("l_orderkey", "l_partkey").agg(F.count(F.lit(1)).alias("items"))
    joined = stored(counted.join(buyer, "l_orderkey", "left").join(known, "l_partkey", "left"), "purchases")

    complete = F.col("o_custkey").isNotNull() & F.col("known").isNotNull()
    reason = F.when(F.col("known").isNull(), "no such part").otherwise("no such order or customer")
    bad = joined.where(~complete).select(F.struct("l_orderkey", "l_partkey").alias("_keys"), reason.alias("reason"))
    # Structs compare null keys as equal. Bad pairs are few; they are broadcast when they measure small.
    quarantine = lines.join(bad, F.struct("l_orderkey", "l_partkey") == F.col("_keys")).drop("_keys")

    customer, part = F.col("o_custkey"), F.col("l_partkey")
    weights = joined.where(complete).groupBy("o_custkey", "l_partkey").agg(F.sum("items").alias("weight"))
    edges = weights.select(
        F.concat(F.lit("bought:"), customer.cast("string"), F.lit(":"), part.cast("string")).alias("row_key"),
        _key("customer", customer).alias("from_key"), _key("part", part).alias("to_key"), F.lit("bought").alias("label"),
        F.lit("").alias("visibility"),
        stored_properties(**{
            OUT_ID_PROPERTY: ("long", _customer_id(customer)), IN_ID_PROPERTY: ("long", _part_id(part)), "weight": ("long", F.col("weight")),
        }).alias("properties"),
    )
    users = customers.select(
        _key("customer", F.col("c_custkey")).alias("row_key"), F.lit("").alias("visibility"),
        stored_properties(**{
            VERTEX_ID_PROPERTY: ("long", _customer_id(F.col("c_custkey"))), "kind": ("string", F.lit("user")), "name": ("string", F.col("c_name")),
        }).alias("properties"),
    )
    products = parts.select(
        _key("part", F.col("p_partkey")).alias("row_key"), F.lit("").alias("visibility"),
        stored_properties(**{
            VERTEX_ID_PROPERTY: ("long", _part_id(F.col("p_partkey"))), "kind": ("string", F.lit("product")),
            "name": ("string", F.col("p_name")), "price": ("double", F.col("p_retailprice")),
        }).alias("properties"),
    )
    return Purchases(users.unionByName(products), edges, quarantine)


def import_purchases_job(
    spark: SparkSession, root: str, name: str = "purchases", target_root: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Write the purchases in the sales tables under ``root`` as a named graph, and list its elements.

    The graph goes to the store at ``target_root`` (by default a new one), quarantined line items to
    ``quarantined_<name>.parquet`` beside it. An existing graph is only replaced if ``overwrite`` says so.
    """
    target_root = target_root or work_dir(spark, "store")
    paths = {table: store.table_path(target_root, table) for table in (store.VERTEX_TABLE, store.EDGE_TABLE)}
    if not overwrite and any(graph_exists(spark, path, name) for path in paths.values()):
        raise GraphExistsError(f"graph {name!r} already exists under {target_root}")
    made = purchases(*(store.read_table(spark, root, t) for t in ("customer", "part", "orders", "lineitem")))
    for table, rows in ((store.VERTEX_TABLE, made.vertices), (store.EDGE_TABLE, made.edges)):
        write_rows(rows.select("*", F.lit(name).alias("graph_name"), F.current_timestamp().alias("written_at")), paths[table], name, overwrite=overwrite)
    made.quarantine.write.mode("overwrite" if overwrite else "error").parquet(store.table_path(target_root, f"quarantined_{name}"))

    vertices = store.scan_vertices(store.stored_vertices(spark, target_root), name)
    edges = store.scan_edges(store.stored_edges(spark, target_root), name)
    null = F.lit(None).cast("string")
    return vertices.select(
        F.lit(VERTEX).alias("kind"), "row_key", null.alias("from_key"), null.alias("to_key"), null.alias("label"),
        as_string(folded_value("properties", "kind")).alias("type"), as_string(folded_value("properties", "name")).alias("name"),
        as_double(folded_value("properties", "price")).alias("price"), F.lit(None).cast("long").alias("weight"),
    ).unionByName(edges.select(
        F.lit(EDGE).alias("kind"), "row_key", "from_key", "to_key", "label", null.alias("type"), null.alias("name"),
        F.lit(None).cast("double").alias("price"), as_long(folded_value("properties", "weight")).alias("weight"),
    ))
