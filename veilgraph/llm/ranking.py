"""Ranks over a table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veilgraph.session import stored

POSITION_BITS = 33  # monotonically_increasing_id numbers the rows of a partition in its lower bits


def ranked(rows: DataFrame, *order, name: str = "rank") -> DataFrame:
    """``rows`` with their place (from 1) in ``order``, which should leave no ties.

    Rows are dealt to partitions by ranges of ``order`` and sorted there. Each
    partition then starts after the rows of all partitions before it, so only one
    row for each partition is ever summed in one task. An order by several columns splits a range of equal
    first columns too.
    """
    place = F.monotonically_increasing_id()
    # Written, so that places and sizes come from the same partitions.
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place), "ranked")
    placed = placed.withColumn("_part", F.shiftright("_place", POSITION_BITS))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    inside = F.col("_place").bitwiseAND(F.lit((1 << POSITION_BITS) - 1))
    return placed.join(F.broadcast(starts), "_part").select(*rows.columns, (F.col("_before") + inside + 1).alias(name))
