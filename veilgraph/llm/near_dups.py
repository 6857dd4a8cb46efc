"""Near-duplicates from an inverted join of MinHash signatures.

Each distinct set of shingles has a signature of COORDINATES values. Sets with a
similarity of 0.8 agree in about 51 of 64 of them. This and the sketch below miss
about one of 200,000 such pairs, and fewer of more similar ones. Sets are posted under their values, and only some
values need a posting: ordered from rare to frequent, two signatures with that
many values in common share one among the first COORDINATES - MATCHES + 1. Most
sets have that many values of their own and drop out at once.

Groups are joined without listing their pairs. In each round, every value has a
random leader, and every set is compared with up to LEADERS of its values' leaders,
those of its own component left out.
Linked sets become one component, and values whose sets are all in one component
are done. When a round no longer settles much, the components left under a value
are compared with each other. Only pairs that agree in MATCHES values and in a longer
sketch of single bits leave that join, once each. Every link is confirmed on full sets.
"""

from __future__ import annotations

import hashlib
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilgraph.llm.text import encoded
from veilgraph.operators.components import connected_components
from veilgraph.operators.frequent_keys import join_by_frequency
from veilgraph.session import stored

COORDINATES = 64
MATCHES = 36  # at a similarity of 0.8, four pairs in a million agree in fewer
SKETCH_BITS = 4096
DIFFERENT_BITS = 505  # of those; at a similarity of 0.8, less than one pair in a million differs in more
LEADERS = 8
LEAST_LINKED = 0.04  # a round that links fewer of its sets is the last
BROADCAST_ROWS = 1_000_000  # rows of one or two longs
FACTORS = np.random.default_rng(7).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SKETCH_FACTORS = np.random.default_rng(8).integers(1, 1 << 63, SKETCH_BITS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``words`` words, A-Z lower-cased.

    A text with fewer words is one run; a text without words has none.
    """
    tokens = encoded(text).lower().split()
    if not tokens:
        return np.zeros(0, np.uint64)
    hashes = pd.util.hash_array(np.array(tokens, dtype=object), categorize=False)
    length = min(words, len(tokens))
    runs = np.zeros(len(tokens) - length + 1, np.uint64)
    for i in range(length):
        runs = (runs ^ (runs >> np.uint64(29))) * STEP + hashes[i : i + len(runs)]
    return np.unique(runs)


def signature(hashes: np.ndarray, factors: np.ndarray = FACTORS) -> np.ndarray:
    """The least value of the hashes under the permutation that each factor makes."""
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    rows = (1 << 18) // len(factors)
    for i in range(0, len(hashes), rows):  # a long text never needs a large table
        least = np.minimum(least, (hashes[i : i + rows, None] * factors).min(axis=0))
    return least


def sketch(hashes: np.ndarray) -> np.ndarray:
    """One bit of each of many least values: similar sets differ in few bits."""
    least = signature(hashes, SKETCH_FACTORS)
    return np.packbits((((least ^ (least >> np.uint64(17))) * STEP) >> np.uint64(63)).astype(bool)).view(np.int64)


def _sketched(text: Column, words: int) -> Column:
    return F.arrow_udf(
        lambda texts: pa.array([sketch(shingle_hashes(t.as_py(), words)) for t in texts], pa.list_(pa.int64())), "array<bigint>"
    )(text)


def _signed(text: Column, words: int) -> Column:
    """Number of shingles, a digest of their set (null without any) and its signature."""

    @F.arrow_udf("n bigint, digest binary, signature array<bigint>")
    def signed(texts: pa.Array) -> pa.Array:
        sizes, digests, signatures = [], [], []
        for text in texts:
            hashes = shingle_hashes(text.as_py(), words)
            sizes.append(len(hashes))
            digests.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None)
            signatures.append(signature(hashes).view(np.int64))
        values = np.concatenate([np.zeros(0, np.int64), *signatures])
        ends = np.arange(0, len(values) + 1, COORDINATES, dtype=np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(ends, values)],
            names=["n", "digest", "signature"],
        )

    return signed(text)


def _similar(a: Column, b: Column, words: int, percent: int) -> Column:
    """Whether two texts share at least ``percent`` of their shingles."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        found, last, own = [], None, None
        for x, y in zip(left, right):
            x = x.as_py()
            if x != last:  # a leader's pairs come one after another
                last, own = x, shingle_hashes(x, words)
            other = shingle_hashes(y.as_py(), words)
            both = len(np.intersect1d(own, other, assume_unique=True))
            found.append(100 * both >= percent * (len(own) + len(other) - both))
        return pa.array(found, pa.bool_())

    return similar(a, b)


def _bounded(rows: DataFrame) -> DataFrame:
    """Mark stored narrow rows for a broadcast if they are few enough."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def near_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links lead to),
    ``kept`` (whether this row has it) and ``text_hash`` for each row of ``docs``.

    Two texts are linked if their sets of ``words``-word shingles share at least
    ``percent`` of their union, 80 or more. Texts without words link with nothing.
    Rows that repeat an id are judged each by its own text, which ``text_hash`` tells apart; of those with the
    smallest id, one text is kept. A null id stands alone. Other columns are ignored.
    """
    if percent < 80:
        raise ValueError("signatures are compared for similarities of 80 percent and more")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    signed = stored(texts.select("doc_id", "text_hash", _signed(F.col("text"), words).alias("s")).select("doc_id", "text_hash", "s.*"), "signed")
    has_set = F.col("digest").isNotNull() & F.col("doc_id").isNotNull()
    sets = stored(
        signed.filter(has_set).groupBy("digest").agg(
            F.min(F.struct("doc_id", "text_hash")).alias("row"), F.count("*").alias("copies"),
            F.first("n").alias("n"), F.first("signature").alias("signature"),
        ).withColumn("id", F.monotonically_increasing_id()),
        "sets",
    )
    labels = connected_components(_links(texts, sets, words, percent)).withColumnRenamed("id", "_id")
    labelled = sets.join(labels, F.col("id") == F.col("_id"), "left").select("digest", "copies", "row", F.coalesce("component", "id").alias("component"))
    labelled = stored(labelled, "labelled")
    first = labelled.groupBy("component").agg(F.min("row").alias("first"), F.count("*").alias("sets"))
    named = stored(join_by_frequency(labelled, first, "component", "sets").select("digest", "copies", "first"), "named")
    linked = join_by_frequency(signed.filter(has_set), named, "digest", "copies").select(
        "doc_id", F.col("n").alias("n_shingles"), F.col("first.doc_id").alias("component_id"),
        (F.col("first") == F.struct("doc_id", "text_hash")).alias("kept"), "text_hash",
    )
    return linked.unionByName(signed.filter(~has_set).select(
        "doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"), "text_hash"
    ))


def _postings(sets: DataFrame) -> DataFrame:
    """``value, id`` for the values that a set must be posted under and shares with another."""
    values = sets.select("id", F.explode("signature").alias("value"))
    shared = values.groupBy("value").count().filter("count > 1")
    by_set = values.join(shared, "value").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("count", "value"))).alias("common"))
    # values of its own come first in a set's order and need no posting
    length = F.size("common") - (MATCHES - 1)
    posted = by_set.filter(length > 0).select("id", F.explode(F.slice("common", F.lit(1), length)).alias("common"))
    return posted.select("common.value", "id")


def _links(texts: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Enough links between sets to give every component; ids are those of the sets."""
    members = stored(_postings(sets).select("value", "id", F.col("id").alias("component")), "postings")
    posted = _bounded(stored(members.select("id").distinct(), "posted"))
    rows = _bounded(stored(sets.join(posted, "id", "left_semi").select("id", "row.*"), "rows"))
    own = stored(texts.join(rows, ["doc_id", "text_hash"]).select("id", "text").dropDuplicates(["id"]), "texts")
    sketches = own.select("id", _sketched(F.col("text"), words).alias("sketch"))
    signatures = stored(sets.join(posted, "id", "left_semi").select("id", "n", "signature").join(sketches, "id"), "signatures")
    links = texts.sparkSession.createDataFrame([], "a bigint, b bigint")
    for turn in count():
        leader = F.min(F.struct(F.xxhash64("id", "value", F.lit(turn)).alias("order"), "id", "component")).alias("leader")
        met = members.join(members.groupBy("value").agg(leader), "value").filter("component <> leader.component")
        leaders = F.slice(F.collect_set("leader.id"), 1, LEADERS)  # a set has few values
        pairs = met.groupBy("id").agg(leaders.alias("leaders")).select(F.explode("leaders").alias("a"), F.col("id").alias("b"))
        found = stored(_confirmed(_agreeing(pairs, signatures, percent), own, words, percent), "links")
        links = connected_components(links.union(found))  # one link for each set that has any
        compared = members.agg(F.count_distinct("id")).first()[0]
        members = stored(_still_open(members.select("value", "id"), links), "postings")
        if members.isEmpty():
            return links
        if found.count() < LEAST_LINKED * compared:
            return links.union(_confirmed(_remaining(members, signatures, percent), own, words, percent))


def _still_open(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Postings with their sets' components, under values that several components share."""
    labels = labels.withColumnRenamed("id", "_id")
    members = postings.join(labels, F.col("id") == F.col("_id"), "left").select("value", "id", F.coalesce("component", "id").alias("component"))
    several = members.groupBy("value").agg(F.min("component").alias("x"), F.max("component").alias("y"))
    return members.join(several.filter("x < y").select("value"), "value", "left_semi")


def _agree(percent: int) -> Column:
    """Whether two sets can be similar enough, by their sizes (n, n2), signatures and sketches."""
    same = F.aggregate(
        F.zip_with("signature", "signature2", lambda x, y: F.when(x == y, 1).otherwise(0)), F.lit(0), lambda total, x: total + x
    )
    bits = F.aggregate(
        F.zip_with("sketch", "sketch2", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x
    )
    alike = 100 * F.least("n", "n2") >= percent * F.greatest("n", "n2")
    return alike & (same >= MATCHES) & (bits <= DIFFERENT_BITS)


def _second(signatures: DataFrame) -> DataFrame:
    return signatures.select(F.col("id").alias("b"), F.col("n").alias("n2"), F.col("signature").alias("signature2"), F.col("sketch").alias("sketch2"))


def _agreeing(pairs: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    first = signatures.withColumnRenamed("id", "a")
    return pairs.join(first, "a").join(_second(signatures), "b").filter(_agree(percent)).select("a", "b")


def _remaining(members: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """Pairs under one value, of different components, whose signatures agree.

    One side leaves out the largest component, which holds most of a large group.
    """
    sizes = members.groupBy("value", "component").count()
    largest = sizes.groupBy("value").agg(F.max(F.struct("count", "component")).alias("top")).select("value", F.col("top.component").alias("largest"))
    values = members.groupBy("id").agg(F.collect_set("value").alias("values"))  # COORDINATES at most
    sides = members.join(largest, "value").join(signatures.join(values, "id"), "id")
    first = sides.filter("component <> largest").select("value", F.col("id").alias("a"), "component", "n", "signature", "sketch", "values")
    second = sides.select(
        F.col("value").alias("value2"), F.col("id").alias("b"), F.col("component").alias("component2"), "largest",
        F.col("n").alias("n2"), F.col("signature").alias("signature2"), F.col("sketch").alias("sketch2"), F.col("values").alias("values2"),
    )
    match = (F.col("value") == F.col("value2")) & (F.col("component") != F.col("component2"))
    one_way = (F.col("component2") == F.col("largest")) | (F.col("a") < F.col("b"))
    first_value = F.col("value") == F.array_min(F.array_intersect("values", "values2"))
    return first.join(second, match & one_way & _agree(percent) & first_value).select("a", "b")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full sets of shingles are similar enough."""
    pairs = _bounded(stored(pairs, "pairs"))
    second = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")).join(pairs, "b")
    both = second.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return both.filter(_similar(F.col("text_a"), F.col("text_b"), words, percent)).select("a", "b")
