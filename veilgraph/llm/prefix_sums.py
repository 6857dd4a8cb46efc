"""Running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prefix_sums(
    rows: DataFrame, group: str, bucket: str, order: Sequence[str | Column], sums: dict[str, str]
) -> DataFrame:
    """Add, per entry ``new: column`` of ``sums``, the total of ``column`` over the
    earlier rows of the same ``group``.

    ``bucket`` numbers stretches of a group's order, nulls last. Only stretches are sorted in
    one task, and only their totals are summed along the group, so a group that
    holds a large part of the table is spread over many tasks. Nulls are a group.
    """
    totals = rows.groupBy(group, bucket).agg(*(F.sum(c).alias(f"{new}_total") for new, c in sums.items()))
    along = Window.partitionBy(group).orderBy(F.col(bucket).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        F.col(group).alias("_group"), F.col(bucket).alias("_bucket"),
        *(F.coalesce(F.sum(f"{new}_total").over(along), F.lit(0)).alias(f"_{new}") for new in sums),
    )
    keys = [F.col(group).eqNullSafe(F.col("_group")), F.col(bucket).eqNullSafe(F.col("_bucket"))]
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = rows.join(before, reduce(Column.__and__, keys))
    return joined.select(
        *(rows[c] for c in rows.columns),
        *((F.col(f"_{new}") + F.coalesce(F.sum(c).over(inside), F.lit(0))).alias(new) for new, c in sums.items()),
    )
