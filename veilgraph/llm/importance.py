"""Draw the documents of a corpus that look most like a target collection.

Texts are hashed into buckets of word n-grams. A bucket's gain is the log of its
share in the target over its share in the corpus; a document's weight is the sum
of the gains of its n-grams, looked up in one array. Adding Gumbel noise to the
weights turns "take the highest scores" into drawing without replacement, with
odds that follow the weights.

The score that just gets drawn is found without sorting the corpus. Quantile
sketches give a bracket of scores around it. Counting the scores outside shows
whether the bracket holds the cutoff; if not, it is widened. Only the bracket is sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilgraph.llm.letter_words import words_of
from veilgraph.llm.ranking import ranked
from veilgraph.session import stored

BUCKETS = 10_000
SKETCH_ACCURACY = 10_000  # the sketch errs by at most 1 / this share of the rows
WIDTH = 2 / SKETCH_ACCURACY


def buckets_of(text: str | None, buckets: int = BUCKETS) -> tuple[np.ndarray, int]:
    """Buckets of all runs of one to three words, by the CRC-32 of the run, and the number of words."""
    words = words_of(text)
    spaced = [b" " + w for w in words[1:]]
    ones = list(map(crc32, words))
    twos = list(map(crc32, spaced, ones))  # goes on from the sum of the words before
    threes = map(crc32, spaced[1:], twos)
    size = max(0, 3 * len(words) - 3) or len(words)
    return np.fromiter(chain(ones, twos, threes), np.int64, size) % buckets, len(words)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall in each bucket. Each task sends one row per bucket at most."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(buckets_of(text.as_py(), buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(counted, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of its smoothed share in the target over that in the corpus, rounded down."""
    all_corpus, all_target, n = int(corpus.sum()), int(target.sum()), len(corpus)
    shares = (
        (float(t + 1) * float(all_corpus + n)) / (float(s + 1) * float(all_target + n))
        for s, t in zip(corpus.tolist(), target.tolist())
    )
    return np.array([math.floor(1000 * math.log(share)) for share in shares], np.int64)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """1000 times a standard Gumbel value, rounded down, that depends on seed and id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def cutoff(rows: DataFrame, n_rows: int, n: int) -> int:
    """The ``n``-th highest ``score`` of ``n_rows`` rows with a ``doc_id``."""
    width = WIDTH
    while True:
        share = 1 - n / n_rows
        ends = [max(0.0, share - width), min(1.0, share + width)]
        low, high = rows.agg(F.percentile_approx("score", ends, SKETCH_ACCURACY)).first()[0]
        in_bracket = F.col("score").between(low, high)
        counts = rows.agg(F.count_if(F.col("score") > high).alias("above"), F.count_if(in_bracket).alias("inside")).first()
        if counts.above < n <= counts.above + counts.inside:
            break
        width *= 4  # in the end the bracket reaches from the lowest score to the highest
    bracket = ranked(rows.filter(in_bracket).select("score", "doc_id"), F.desc("score"), F.asc("doc_id"))
    return bracket.filter(F.col("rank") == n - counts.above).first().score


def draw_like_target(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of each row; ``rank`` is null for rows that are not drawn.

    ``target`` is a table with a column ``text``. Of the rows with at least ``least_words`` words,
    ``percent`` in a hundred (rounded down) are drawn by highest score, ties to the smaller id.
    Null and empty texts have no features and weight 0. Rows repeated with one id have the same noise;
    if their scores tie too, any of them comes first. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    gain = gains(bucket_counts(rows.select("text")), bucket_counts(target.select(F.col("text").cast("string"))))

    @F.arrow_udf("struct<n_words: bigint, n_features: bigint, weight: bigint>")
    def weighed(texts: pa.Array) -> pa.Array:
        found = [(n, len(b), int(gain[b].sum())) for b, n in (buckets_of(t.as_py()) for t in texts)]
        columns = np.array(found, np.int64).reshape(-1, 3).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_features", "weight"])

    weights = rows.select("doc_id", weighed("text").alias("found")).select("doc_id", "found.*")
    scored = stored(weights.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "scored")
    eligible = scored.filter(F.col("n_words") >= least_words)
    n_rows = eligible.count()
    n = percent * n_rows // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not n:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    near = (F.col("n_words") >= least_words) & (F.col("score") >= cutoff(eligible, n_rows, n))
    drawn = ranked(scored.filter(near).select(*columns), F.desc("score"), F.asc("doc_id"))
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= n, F.col("rank")))  # more rows may tie with the last one
    return drawn.unionByName(scored.filter(~near).select(*columns, F.lit(None).cast("long").alias("rank")))
