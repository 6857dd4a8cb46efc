"""Exact duplicates by progressive refinement.

Texts are compared without white space. One cheap pass takes each text's length
and a hash of its beginning. Only rows that share both with another row are
hashed in full, in a second pass. Grouping moves narrow rows, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilgraph.llm.text import SPACES
from veilgraph.operators.frequent_keys import join_by_frequency
from veilgraph.session import stored

HEAD_CHARS = 256
BROADCAST_GROUPS = 1_000_000  # rows of two longs


def _bare(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, "")


def exact_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hash_all: bool = False
) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256`` (of the text without white space) and ``text_hash``.

    Of equal texts, the row with the most code points stays, then the smallest id
    (null first). Null texts are empty. Rows that repeat an id are members of their
    own; only rows equal to the kept one in id and text are kept with it. ``text_hash`` tells
    rows of one id apart. ``text_sha256`` is null for texts that the first pass found
    unique, unless ``hash_all`` asks for it.
    """
    bare = _bare(F.col(text_col))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("chars"), bare.alias("bare"),
        F.xxhash64(text_col).alias("text_hash"),
    )
    keyed = rows.select(
        "doc_id", "chars", "text_hash", "bare", F.char_length("bare").alias("length"), F.xxhash64(F.substring("bare", 1, HEAD_CHARS)).alias("head")
    )
    light = stored(keyed.select("length", "head"))
    lengths = light.groupBy("length").count().filter("count > 1").select("length")
    shared = stored(
        light.join(lengths, "length", "left_semi").groupBy("length", "head").count().filter("count > 1")
        .select("length", "head", F.lit(True).alias("shared"))
    )
    if shared.count() <= BROADCAST_GROUPS:
        shared = F.broadcast(shared)
    digest = F.sha2("bare", 256)
    hashed = stored(keyed.join(shared, ["length", "head"], "left").select(
        "doc_id", "chars", "text_hash", F.coalesce("shared", F.lit(False)).alias("shared"),
        (digest if hash_all else F.when(F.col("shared"), digest)).alias("text_sha256"),
    ))
    # Only rows that may have a copy are joined, and large groups in many tasks.
    members = hashed.filter("shared")
    best = F.min(F.struct((-F.col("chars")).alias("order"), F.col("doc_id").alias("keep_id"), F.col("text_hash").alias("keep_hash")))
    groups = stored(members.groupBy("text_sha256").agg(F.count("*").alias("group_size"), best.alias("best")), "groups")
    kept = F.col("best.keep_id").eqNullSafe(F.col("doc_id")) & F.col("best.keep_hash").eqNullSafe(F.col("text_hash"))
    grouped = join_by_frequency(members, groups, "text_sha256", "group_size").select(
        "doc_id", "best.keep_id", "group_size", kept.alias("kept"), "text_sha256", "text_hash"
    )
    return grouped.unionByName(hashed.filter("NOT shared").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256", "text_hash"
    ))
