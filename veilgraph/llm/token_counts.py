"""Token counts from a two-tier table of pre-token lengths.

A byte-level tokenizer cuts a text at white space before it merges anything, so
the tokens of a text are the sum over such chunks, and chunks repeat a lot. A
sample of a few thousand texts tells the frequent ones, and their lengths go to all
workers as one small table. Other chunks are encoded when met and kept in a cache of
bounded size in the worker. No chunk is shuffled, and the counts do not depend on
the sample: it only decides what is encoded beforehand.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT_CHUNKS = 50_000
SAMPLED_TEXTS = 5_000
COUNTED_AT_ONCE = 200_000
CACHED_CHUNKS = 300_000
LONGEST_CHUNK = 64

# White space as Unicode has it; Python's own \s takes four control characters more.
SPACE = "\t-\r \x85\xa0  -     　"
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


class ChunkLengths(dict):
    """Number of tokens of each chunk, for a byte-level tokenizer."""

    def __init__(self, path: str, limit: int = CACHED_CHUNKS):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.limit = limit

    def __missing__(self, chunk: str) -> int:
        word = chunk[1:] if chunk[0] == " " else chunk
        if word.isascii() and word.isalpha():  # a single piece; the model's alphabet writes a space as Ġ
            n = len(self.model.tokenize(chunk.replace(" ", "Ġ")))
        else:
            n = self.whole(chunk)
        if len(self) < self.limit and len(chunk) <= LONGEST_CHUNK:
            self[chunk] = n
        return n

    def whole(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def of_text(self, text: str) -> int:
        if any(a in text for a in self.added):  # cuts the text before white space does
            return self.whole(text)
        return sum(map(self.__getitem__, CHUNK.findall(text)))


@lru_cache(maxsize=2)
def chunk_lengths(path: str) -> ChunkLengths:
    """One cache for each Python worker."""
    return ChunkLengths(path)


def frequent_chunks(texts: DataFrame) -> list[str]:
    """The most frequent chunks of about SAMPLED_TEXTS whole texts, at most FREQUENT_CHUNKS."""

    def most_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(c for c in CHUNK.findall(text.as_py() or "") if len(c) <= LONGEST_CHUNK)
                if len(counts) > COUNTED_AT_ONCE:  # what is rare so far starts again
                    counts = Counter(dict(counts.most_common(COUNTED_AT_ONCE // 4)))
        yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in counts.most_common(FREQUENT_CHUNKS)], pa.string())], names=["chunk"])

    share = min(1.0, SAMPLED_TEXTS / max(texts.count(), 1))
    sample = texts.sample(share, seed=1).repartition(1)  # one task, as the sample is small at every size
    return [row.chunk for row in sample.mapInArrow(most_common, "chunk string").collect()]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for each row.

    ``tokenizer`` is the path of a byte-level tokenizer file. Counts are those of
    the library for the whole text, without added special tokens. Null texts are
    empty; repeated rows are counted each; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    spark = docs.sparkSession
    known = ChunkLengths(tokenizer)
    table: Broadcast = spark.sparkContext.broadcast({c: known[c] for c in frequent_chunks(rows.select("text"))})

    @F.arrow_udf("bigint")
    def n_tokens(texts: pa.Array) -> pa.Array:
        lengths = chunk_lengths(tokenizer)
        if not lengths:
            lengths.update(table.value)
        return pa.array([lengths.of_text(t.as_py() or "") for t in texts], pa.int64())

    counted = rows.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n_tokens("text").alias("n_tokens")
    )
    return counted.select("*", (F.col("n_tokens") > limit).alias("over_limit"))
