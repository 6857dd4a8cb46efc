"""Mixing sources to target weights.

Every document gets a hash-random key. Within its source, documents are taken in
order of that key until the source's budget is spent; a budget above the size of
the source repeats whole epochs first. The cut is found with distributed prefix
sums over ranges of the key, so no task sorts a whole source. A source is then
described by one row (epochs and the key where it is cut), and applying a mix
moves no text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veilgraph.llm.prefix_sums import prefix_sums
from veilgraph.llm.text import word_count
from veilgraph.session import stored

KEY_RANGE_BITS = 10


def _key(id_col: str, seed: int) -> Column:
    """Uniform over the non-negative longs, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col).cast("string")), 1)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add a ``target`` to rows of ``source`` and ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn, repeating.
    They divide ``share`` times the total size by weight. No target exceeds
    ``most`` times its source's size; what is cut off goes to the others by weight.
    All windows here run over one row for each source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    rows = sizes.select("source", "source_size", weight.alias("weight"), (most * F.col("source_size")).alias("limit"))
    # Sources reach their limits in order of limit / weight. The level that spends the
    # total is the highest of those found with the first 0, 1, 2... sources at their limits.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    spent = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everyone = Window.partitionBy(F.lit(0))
    level = (share * F.sum("source_size").over(everyone) - spent) / open_weight
    rows = rows.select("*", level.alias("level"))
    target = F.least("limit", F.max("level").over(everyone) * F.col("weight"))
    return rows.select("source", "source_size", target.alias("target"))


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often each document is used: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (of its source) and ``copies``.

    Whole documents are taken: the one at the cut counts if its middle lies before
    it. Null texts have size 0, and a null source is a source. Rows with one id
    share their key and are taken or left together. An empty table gives an empty mix.
    """
    sized = stored(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"), _key(id_col, seed).alias("key"),
    ))
    cuts = _source_cuts(sized, weights, share, most)
    return sized.join(cuts.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", _copies(F.col("key")).alias("copies")
    )


def apply_mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The rows of ``docs`` that the mix of :func:`plan_mix` takes, repeated where it repeats them."""
    sized = stored(docs.select(
        F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), _key(id_col, seed).alias("key")
    ))
    cuts = _source_cuts(sized, weights, share, most).select(
        F.col("source").alias("_source"), F.col("epochs").alias("_epochs"), F.col("cut").alias("_cut")
    )
    rows = docs.join(cuts, docs[source_col].eqNullSafe(F.col("_source")))
    copies = _copies(_key(id_col, seed), F.col("_epochs"), F.col("_cut")).cast("int")
    return rows.select(*(docs[c] for c in docs.columns), F.explode(F.array_repeat(F.lit(0), copies)).alias("_copy")).drop("_copy")


def _copies(key: Column, epochs: Column | None = None, cut: Column | None = None) -> Column:
    epochs = F.col("epochs") if epochs is None else epochs
    cut = F.col("cut") if cut is None else cut
    return epochs + F.when(key <= cut, 1).otherwise(0)


def _source_cuts(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row for each source: its size and target, whole ``epochs``, and the last
    key of the epoch that is cut short (-1: none)."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(source_targets(sizes, weights, share, most).withColumn("epochs", epochs))
    ranged = sized.withColumn("range", F.shiftright("key", 63 - KEY_RANGE_BITS))
    placed = prefix_sums(ranged, "source", "range", ["key", "size"], {"before": "size"})
    rest = targets.select(
        F.col("source").alias("_source"), (F.col("target") - F.col("epochs") * F.col("source_size")).alias("rest")
    )
    inside = F.col("before") + F.col("size") / 2 < F.col("rest")
    last = (
        placed.join(rest, F.col("source").eqNullSafe(F.col("_source"))).filter(inside)
        .groupBy("_source").agg(F.max("key").alias("last"))
    )
    return stored(targets.join(last, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", "target", "epochs", F.coalesce("last", F.lit(-1)).alias("cut")
    ))
