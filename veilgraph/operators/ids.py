"""Numeric ids for elements: parsed from row keys, or assigned densely."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veilgraph.session import stored

DECIMAL_KEY = r"^-?[0-9]+\z"


def parse_key(key: Column | str) -> Column:
    """A row key parsed as a signed 64-bit integer; fails the job otherwise.

    Only an optional minus sign and decimal digits are accepted (leading zeros
    allowed, no spaces); a key outside the 64-bit range also fails, through the
    ANSI cast. Different keys may parse to the same number (``007`` and ``7``).
    """
    key = F.col(key) if isinstance(key, str) else key
    return F.when(key.rlike(DECIMAL_KEY), key.cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit("row key is not a decimal integer: "), F.coalesce(key, F.lit("null"))))
    ).cast("bigint")


def dense_ranks(keys: DataFrame, key: str = "row_key", partitions: int | None = None) -> DataFrame:
    """``key, id``: the zero-based rank of each distinct key in binary order.

    Range partitioning puts contiguous key ranges in order across partitions.
    Inside a sorted partition, ``monotonically_increasing_id`` is the partition
    index in the upper bits and the row position in the lower 33 bits. Counting
    rows per partition and adding the running total of the earlier partitions
    gives the global rank, with no single-partition window over elements (the
    only window runs over one row per partition). The ranks do not depend on the
    partitioning or on file order.
    """
    n = partitions or int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored, since offsets and positions must come from the same partitioning.
    ordered = stored(
        keys.select(key)
        .distinct()
        .repartitionByRange(n, key)
        .sortWithinPartitions(key)
        .withColumn("__mid", F.monotonically_increasing_id())
        .select(
            key,
            F.shiftright(F.col("__mid"), 33).alias("__part"),
            F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1)).alias("__pos"),
        ),
        "ranks",
    )
    counts = ordered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        (
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, 0))
            - F.col("__n")
        ).alias("__offset"),
    )
    # One row per partition: a size bounded by the partition count.
    return ordered.join(F.broadcast(offsets), "__part").select(
        key, (F.col("__offset") + F.col("__pos")).alias("id")
    )
