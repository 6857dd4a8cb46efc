"""Types of the stored element tables, the folded property map and the index table.

A stored element carries its dynamic properties as a list of structs, one per
stored value. ``value_type`` names the field that holds the value; the other
value fields are null.
"""

from __future__ import annotations

from pyspark.sql import types as T

VALUE_FIELDS = ("long_value", "double_value", "string_value", "timestamp_value")

PROPERTY = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("visibility", T.StringType()),
        T.StructField("value_type", T.StringType()),
        T.StructField("long_value", T.LongType()),
        T.StructField("double_value", T.DoubleType()),
        T.StructField("string_value", T.StringType()),
        T.StructField("timestamp_value", T.TimestampType()),
    ]
)

PROPERTIES = T.ArrayType(PROPERTY)

# The value kept for one property name after folding: the property without its name.
PROP_VALUE = T.StructType([f for f in PROPERTY.fields if f.name != "name"])
PROPS_MAP = T.MapType(T.StringType(), PROP_VALUE)

STORED_VERTEX = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("graph_name", T.StringType()),
        T.StructField("visibility", T.StringType()),
        T.StructField("properties", PROPERTIES),
        T.StructField("written_at", T.TimestampType()),
    ]
)

STORED_EDGE = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("graph_name", T.StringType()),
        T.StructField("from_key", T.StringType()),
        T.StructField("to_key", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("visibility", T.StringType()),
        T.StructField("properties", PROPERTIES),
        T.StructField("written_at", T.TimestampType()),
    ]
)

GRANTS = T.StructType(
    [
        T.StructField("user_name", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("granted_at", T.TimestampType()),
    ]
)

REINDEX_KEYS = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("graph_name", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

INDEX = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("value_type", T.StringType()),
        T.StructField("element_visibility", T.StringType()),
        T.StructField("visibility", T.StringType()),
    ]
)

INDEX_COLUMNS = tuple(f.name for f in INDEX.fields)

# Reserved property names that hold the 64-bit analytic ids.
VERTEX_ID_PROPERTY = "__LongId"
OUT_ID_PROPERTY = "__OUTLongId"
IN_ID_PROPERTY = "__INLongId"

VERTEX = "vertex"
EDGE = "edge"
