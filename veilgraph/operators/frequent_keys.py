"""Joins to a table of keys when a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_KEYS = 100_000
BROADCAST_ROWS = 500_000
SALTS = 32
FREQUENT_ROWS = 100_000  # a key with more rows is joined in several tasks


def join_by_frequency(rows: DataFrame, table: DataFrame, key: str, frequency: str, most: int = BROADCAST_KEYS) -> DataFrame:
    """Inner join of ``rows`` to ``table``, which has each ``key`` once.

    ``frequency`` is a column of ``table`` that tells how often its key occurs in
    ``rows``. At most ``most`` keys are broadcast: the whole table if it is that
    small, else every key that holds at least one of ``most`` equal shares of the
    rows. The others are joined by a shuffle, in which no key has a larger share.
    """
    size = table.agg(F.count(F.lit(1)).alias("keys"), F.sum(frequency).alias("rows")).first()
    if size.keys <= most:
        return rows.join(F.broadcast(table), key)
    frequent = F.col(frequency) >= F.lit(size.rows / most)
    hot, others = table.filter(frequent), table.filter(~frequent)
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(rest.join(others, key))


def join_small(rows: DataFrame, table: DataFrame, key: str, most: int = BROADCAST_ROWS, salts: int = SALTS) -> DataFrame:
    """Inner join of ``rows`` to a ``table`` that is usually small.

    Up to ``most`` rows of ``table`` are broadcast. A larger table is joined by a
    shuffle. The rows of each key that has more than ``FREQUENT_ROWS`` are dealt over
    ``salts`` tasks, and only that key's part of ``table`` is repeated for them.
    """
    if table.count() <= most:
        return rows.join(F.broadcast(table), key)
    frequent = F.broadcast(rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > FREQUENT_ROWS))
    hashed = [f.name for f in rows.schema if "map<" not in f.dataType.simpleString()]  # maps have no hash
    salt = F.when(F.col("_n").isNotNull(), F.pmod(F.xxhash64(*hashed), F.lit(salts)).cast("int")).otherwise(0)
    dealt = rows.join(frequent, key, "left").withColumn("_salt", salt).drop("_n")
    last = F.when(F.col("_n").isNotNull(), salts - 1).otherwise(0)
    repeated = table.join(frequent, key, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), last))).drop("_n")
    return dealt.join(repeated, [key, "_salt"]).drop("_salt")
