"""Column expressions over dynamic properties: folding, typed access and rendering.

A stored element holds a list of property values; several values may share a
name and differ by ``key``. Folding turns the list into a map with one entry per
name. The kept value is the one with the greatest ``key``, then the greatest
``visibility`` (null counted as empty); remaining ties are broken on the value
fields so the result never depends on list order. Visibility must be applied
before folding, so that a hidden value never shadows a visible one.

The list work is generated as SQL text (parsed once by Spark); the small typed
accessors are ordinary column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilgraph.functions.visibility import fresh_name, sql_string
from veilgraph.schema import PROP_VALUE, PROPERTY, PROPS_MAP, VALUE_FIELDS

PROPS_MAP_SQL = PROPS_MAP.simpleString()
VALUE_SQL = PROP_VALUE.simpleString()


def order_struct_sql(p: str) -> str:
    """Sort key of one stored value: name, then the fold's preference order."""
    return (
        f"struct({p}.name AS name, {p}.key AS key, coalesce({p}.visibility, '') AS sort_visibility, "
        f"{p}.visibility AS visibility, {p}.value_type AS value_type, {p}.long_value AS long_value, "
        f"{p}.double_value AS double_value, {p}.string_value AS string_value, "
        f"{p}.timestamp_value AS timestamp_value)"
    )


def _value_struct_sql(s: str) -> str:
    return (
        f"struct({s}.key AS key, {s}.visibility AS visibility, {s}.value_type AS value_type, "
        f"{s}.long_value AS long_value, {s}.double_value AS double_value, "
        f"{s}.string_value AS string_value, {s}.timestamp_value AS timestamp_value)"
    )


def sorted_values_sql(properties: str, name: str | None = None) -> str:
    """SQL: the values (all names, or one name) as sort structs in fold order."""
    p, q = fresh_name("p"), fresh_name("p")
    keep = f"{p}.name IS NOT NULL" if name is None else f"{p}.name = {sql_string(name)}"
    return (
        f"array_sort(transform(filter(coalesce({properties}, array()), {p} -> {keep}), "
        f"{q} -> {order_struct_sql(q)}))"
    )


def fold_sorted_sql(ordered: str) -> str:
    """SQL: fold an already sorted column (see :func:`sorted_values_sql`) into a map.

    The last entry of each name is the greatest, so it is the one kept.
    ``ordered`` should be a column reference: it is read once per entry.
    """
    s, i, t = fresh_name("s"), fresh_name("i"), fresh_name("s")
    last = f"filter({ordered}, ({s}, {i}) -> {i} = size({ordered}) - 1 OR get({ordered}, {i} + 1).name <> {s}.name)"
    entries = f"transform({last}, {t} -> struct({t}.name AS key, {_value_struct_sql(t)} AS value))"
    return f"coalesce(map_from_entries({entries}), CAST(map() AS {PROPS_MAP_SQL}))"


def with_folded(df: DataFrame, properties: str, out: str = "props") -> DataFrame:
    """Add ``out``: the fold of the property list in column ``properties``.

    Done in two projections so the sorted list is built once per row.
    """
    tmp = fresh_name("sorted")
    staged = df.withColumn(tmp, F.expr(sorted_values_sql(properties)))
    return staged.withColumn(out, F.expr(fold_sorted_sql(tmp))).drop(tmp)


def folded_value_sql(properties: str, name: str) -> str:
    """SQL: the value a fold keeps for one name, or null when absent.

    The result has the value fields (``key, visibility, value_type,
    long_value, double_value, string_value, timestamp_value``). Cheaper than
    folding the whole list when only a name or two are needed.
    """
    return f"array_max({sorted_values_sql(properties, name)})"


def folded_value(properties: str, name: str) -> Column:
    return F.expr(folded_value_sql(properties, name))


def as_long(value: Column) -> Column:
    """The integer held by a value struct of type ``long`` or ``int``, else null."""
    return F.when(value["value_type"].isin("long", "int"), value["long_value"])


def as_string(value: Column) -> Column:
    """The string held by a value struct of type ``string``, else null."""
    return F.when(value["value_type"] == F.lit("string"), value["string_value"])


def as_double(value: Column) -> Column:
    """The double held by a value struct of type ``double``, else null."""
    return F.when(value["value_type"] == F.lit("double"), value["double_value"])


def as_timestamp(value: Column) -> Column:
    """The time held by a value struct of type ``timestamp``, else null."""
    return F.when(value["value_type"] == F.lit("timestamp"), value["timestamp_value"])


def as_number(value: Column) -> Column:
    """A numeric reading of a value: long and int as double, a double as is, and a
    string that is a decimal number after trimming spaces as that number."""
    text = F.trim(value["string_value"])
    numeric_text = text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$")
    return (
        F.when(value["value_type"].isin("long", "int"), value["long_value"].cast("double"))
        .when(value["value_type"] == F.lit("double"), value["double_value"])
        .when((value["value_type"] == F.lit("string")) & numeric_text, text.try_cast("double"))
    )


TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def value_text_sql(v: str) -> str:
    """SQL: a property value rendered as text.

    Integers in decimal, doubles in shortest round-trip form, strings unchanged,
    timestamps as ISO-8601 UTC with microseconds whatever the session time zone.
    """
    ts = f"date_format(to_utc_timestamp({v}.timestamp_value, current_timezone()), {sql_string(TIMESTAMP_FORMAT)})"
    return (
        f"(CASE WHEN {v}.value_type IN ('long', 'int') THEN CAST({v}.long_value AS STRING) "
        f"WHEN {v}.value_type = 'double' THEN CAST({v}.double_value AS STRING) "
        f"WHEN {v}.value_type = 'string' THEN {v}.string_value "
        f"WHEN {v}.value_type = 'timestamp' THEN {ts} END)"
    )


def value_text(v: str) -> Column:
    return F.expr(value_text_sql(v))


def make_value(
    value_type: str,
    key: str = "",
    visibility: str = "",
    long_value: int | None = None,
    double_value: float | None = None,
    string_value: str | None = None,
) -> Column:
    """A literal value struct of the folded map's value type."""
    return F.struct(
        F.lit(key).cast("string").alias("key"),
        F.lit(visibility).cast("string").alias("visibility"),
        F.lit(value_type).cast("string").alias("value_type"),
        F.lit(long_value).cast("bigint").alias("long_value"),
        F.lit(double_value).cast("double").alias("double_value"),
        F.lit(string_value).cast("string").alias("string_value"),
        F.lit(None).cast("timestamp").alias("timestamp_value"),
    )


def stored_properties(**values: tuple[str, Column]) -> Column:
    """A stored property list from ``name=(value_type, value)``: public, with empty keys. Null values are left out."""
    entries = [
        F.struct(
            F.lit(name).alias("name"), F.lit("").alias("key"), F.lit("").alias("visibility"), F.lit(value_type).alias("value_type"),
            *((value if field == f"{value_type}_value" else F.lit(None)).alias(field) for field in VALUE_FIELDS),
        ).cast(PROPERTY)
        for name, (value_type, value) in values.items()
    ]
    return F.filter(F.array(*entries), lambda p: reduce(Column.__or__, (p[f].isNotNull() for f in VALUE_FIELDS)))


def with_property(props: Column | str, name: str, value: Column) -> Column:
    """Insert or replace one entry of a folded map; a null map counts as empty."""
    props = F.col(props) if isinstance(props, str) else props
    props = F.coalesce(props, F.create_map().cast(PROPS_MAP))
    return F.map_concat(
        F.map_filter(props, lambda k, _: k != F.lit(name)), F.create_map(F.lit(name), value)
    )


def plain_values_sql(props: str) -> str:
    """SQL: ``map<name, text>`` of a folded map, without key or visibility."""
    k, v, k2, v2 = fresh_name("k"), fresh_name("v"), fresh_name("k"), fresh_name("v")
    return f"map_filter(transform_values({props}, ({k}, {v}) -> {value_text_sql(v)}), ({k2}, {v2}) -> {v2} IS NOT NULL)"
