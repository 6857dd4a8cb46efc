"""A text index: which words occur in which elements, and how often.

The index is a folder with two tables made from the rows of a search index
(:mod:`veilgraph.sinks.index`):

- ``postings``: ``word, kind, row_key, element_visibility, visibility, times``, in ranges
  of words, so that a search reads only the files that may hold its words;
- ``lengths``: ``kind, row_key, element_visibility, visibility, words``.

Both keep the two labels of the text they count. A search adds up only what its
reader may see, so neither a score nor the statistics behind it depend on hidden text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilgraph.functions.visibility import label_allowed

WORD = r"[\p{L}\p{Nd}]+"
ELEMENT = ("kind", "row_key")
LABELS = ("element_visibility", "visibility")

# How fast a repeated word stops adding to a score, and how much long texts count less.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def postings(index: DataFrame) -> DataFrame:
    """How often each word, lower-cased, occurs in the string values of an element under each pair of labels."""
    found = index.where("value_type = 'string'").select(
        *ELEMENT, *LABELS, F.explode(F.regexp_extract_all("value", F.lit(WORD), F.lit(0))).alias("found")
    )
    words = found.select(F.lower("found").alias("word"), *ELEMENT, *LABELS)
    return words.groupBy("word", *ELEMENT, *LABELS).agg(F.count(F.lit(1)).alias("times"))


def write_text_index(index: DataFrame, path: str) -> None:
    """Write both tables of the text index of ``index`` to fresh folders under ``path``."""
    spark = index.sparkSession
    # The element is part of the order, so a word that is in most elements is spread over several files.
    ordered = postings(index).repartitionByRange("word", *ELEMENT).sortWithinPartitions("word", *ELEMENT)
    ordered.write.parquet(f"{path}/postings")
    lengths = spark.read.parquet(f"{path}/postings").groupBy(*ELEMENT, *LABELS).agg(F.sum("times").alias("words"))
    lengths.write.parquet(f"{path}/lengths")


def search_text(spark: SparkSession, path: str, words: Iterable[str], tokens: Iterable[str]) -> DataFrame:
    """``kind, row_key, score`` of every element that holds one of ``words`` for a reader holding ``tokens``.

    The score is BM25: rare words count more, repeats less and less, and words in long
    texts less. Case doesn't matter, and a word named twice counts once. A reader who sees no text gets no rows.
    """
    wanted = sorted({w.lower() for w in words})
    tokens = list(tokens)
    allowed = label_allowed("element_visibility", tokens) & label_allowed("visibility", tokens)
    lengths = spark.read.parquet(f"{path}/lengths").where(allowed).groupBy(*ELEMENT).agg(F.sum("words").alias("words"))
    hits = spark.read.parquet(f"{path}/postings").where(F.col("word").isin(wanted)).where(allowed)
    hits = hits.groupBy("word", *ELEMENT).agg(F.sum("times").alias("times"))
    corpus = lengths.agg(F.count(F.lit(1)).alias("elements"), F.avg("words").alias("mean_words"))  # one row
    holders = hits.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))  # one row for each word

    rarity = F.log(1 + (F.col("elements") - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("words") / F.col("mean_words")
    weight = (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * length)
    joined = hits.join(F.broadcast(holders), "word").join(lengths, list(ELEMENT)).join(F.broadcast(corpus))
    return joined.groupBy(*ELEMENT).agg(F.sum(rarity * weight).alias("score"))
