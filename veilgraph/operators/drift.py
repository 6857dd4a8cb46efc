"""Compare two tables of rows that belong to elements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _fingerprint(columns: Sequence[str], seed: int) -> Column:
    """A hash of a row that tells nulls from each other and from empty values, wide enough to be added up."""
    parts = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]
    return F.xxhash64(F.lit(seed), *parts).cast("decimal(38,0)")


def drift(earlier: DataFrame, expected: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The elements whose rows differ between two tables with the same columns.

    Rows are compared as often as they occur, null equal to null, in any order.
    Returns ``keys``, ``drift`` (``missing`` from the earlier table, ``surplus`` in it, or ``stale``),
    and the numbers of rows, ``indexed`` in the earlier and ``expected`` in the other.

    Two independent sums of 64-bit hashes stand for the rows of an element, so the
    tables are never joined: both are reduced to one row for each element before the one shuffle.
    """
    columns = sorted(expected.columns)
    both = earlier.select(*columns, F.lit(1).alias("_old")).unionByName(expected.select(*columns, F.lit(0).alias("_old")))
    sign = F.when(F.col("_old") == 1, 1).otherwise(-1)
    counted = both.groupBy(*keys).agg(
        F.count_if(F.col("_old") == 1).alias("indexed"), F.count_if(F.col("_old") == 0).alias("expected"),
        *(F.sum(sign * _fingerprint(columns, seed)).alias(f"_sum{seed}") for seed in (1, 2)),
    )
    kind = (
        F.when(F.col("indexed") == 0, "missing").when(F.col("expected") == 0, "surplus")
        .when((F.col("indexed") != F.col("expected")) | (F.col("_sum1") != 0) | (F.col("_sum2") != 0), "stale")
    )
    return counted.select(*keys, kind.alias("drift"), "indexed", "expected").where("drift IS NOT NULL")
