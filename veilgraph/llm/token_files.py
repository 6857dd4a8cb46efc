"""Token ids of a corpus in compact files that many tasks can decode at once.

Documents are sorted by id over partitions of their own ranges, encoded, and
written as frames of about four million tokens. A frame holds whole documents:
their ids and lengths, one table of token frequencies, and blocks that share
the table but are decoded independently (see :mod:`veilgraph.llm.rans`). A task
holds one frame at a time, whatever the size of its partition.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veilgraph.llm.text import encoded

FRAME_TOKENS = 1 << 22
BLOCK_TOKENS = 1 << 20
CACHED_WORDS = 400_000

FIRST_ODD_LETTER = "\u0130"  # up to here, lower case is one letter and no letter is taken apart
END_MARKS = ".,;:!?"
# Bytes that are not printable Latin-1 characters, as the vocabulary writes them: from U+0100 on, in turn.
HIDDEN_BYTES = {b: 256 + i for i, b in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}

FRAME_SCHEMA = (
    "part int, frame int, tokens_before bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "frequencies binary, blocks array<binary>"
)
FRAME_ARROW = pa.schema([
    ("part", pa.int32()), ("frame", pa.int32()), ("tokens_before", pa.int64()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("frequencies", pa.binary()), ("blocks", pa.list_(pa.binary())),
])


class WordIds(dict):
    """Packed token ids of words, for a tokenizer that drops white space.

    Such a tokenizer never joins two words, so the ids of a text are those of its
    words in turn. Words are encoded when first met; up to ``limit`` are kept.
    """

    def __init__(self, path: str, limit: int = CACHED_WORDS):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.limit = limit

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        plain = max(text) < FIRST_ODD_LETTER
        if plain and text.isalpha():  # a single piece for the merge table
            letters = text.lower().encode().decode("latin-1").translate(HIDDEN_BYTES)
            ids = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
        elif plain and text[-1] in END_MARKS and text[:-1].isalpha():  # the tokenizer cuts between letters and marks
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = self.whole(word)
        if len(self) < self.limit and len(word) < 64:
            self[word] = ids
        return ids

    def whole(self, text: bytes) -> bytes:
        return array("I", self.tokenizer.encode(text.decode(), add_special_tokens=False).ids).tobytes()

    def of_text(self, text: bytes) -> bytes:
        if any(a in text for a in self.added):  # these may reach over white space
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One cache of words for each Python worker."""
    return WordIds(path)


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, append ``end_id`` and write the frames to ``path``.

    ``tokenizer`` is the path of a tokenizer file that drops white space. Null
    texts count as empty and give the end id alone. Rows are written in order of
    id, nulls first, and rows that share an id in order of text; repeated rows are
    all written. An empty table gives a folder without frames. Other columns are
    ignored.
    """

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from veilgraph.llm.rans import Frequencies, encode_block

        cache, end = word_ids(tokenizer), array("I", [end_id]).tobytes()
        part, number, before = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        texts: list[bytes] = []
        size = 0

        def frame() -> pa.RecordBatch:
            nonlocal number, before, size
            tokens = np.frombuffer(b"".join(texts), "<u4")
            table = Frequencies.of(tokens)
            blocks = [encode_block(tokens[i : i + BLOCK_TOKENS], table) for i in range(0, len(tokens), BLOCK_TOKENS)]
            row = [part, number, before, len(tokens), list(doc_ids), [len(t) // 4 for t in texts], table.to_bytes(), blocks]
            number, before, size = number + 1, before + len(tokens), 0
            doc_ids.clear()
            texts.clear()
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, FRAME_ARROW)], schema=FRAME_ARROW)

        for batch in batches:
            for i in range(batch.num_rows):
                doc_ids.append(batch.column(0)[i].as_py())
                texts.append(cache.of_text(encoded(batch.column(1)[i].as_py())) + end)
                size += len(texts[-1]) // 4
                if size >= FRAME_TOKENS:
                    yield frame()
        if texts:
            yield frame()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(frames, FRAME_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files at ``path``: ``doc_id``, ``start`` (tokens of all
    documents before it), ``n_tokens`` and ``ids`` (little-endian, four bytes each).
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from veilgraph.llm.rans import Frequencies, decode_block

        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                table = Frequencies.from_bytes(row["frequencies"].as_py())
                tokens = np.concatenate([decode_block(b.as_py(), table) for b in row["blocks"]]).astype("<u4")
                lengths = row["lengths"].values.to_numpy()
                ends = np.cumsum(lengths)
                ids = pa.Array.from_buffers(
                    pa.large_binary(), len(ends),
                    [None, pa.py_buffer(np.concatenate([[0], 4 * ends]).astype("<i8")), pa.py_buffer(tokens)],
                ).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ends), row["part"].as_py(), np.int32)), row["doc_ids"].values,
                     pa.array(row["tokens_before"].as_py() + ends - lengths), pa.array(lengths), ids],
                    names=["part", "doc_id", "start_in_part", "n_tokens", "ids"],
                )

    frames = spark.read.schema(FRAME_SCHEMA).parquet(path)
    # one row for each part, so the window and the broadcast stay small
    parts = frames.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("part_start"))
    rows = frames.mapInArrow(documents, "part int, doc_id bigint, start_in_part bigint, n_tokens bigint, ids binary")
    start = (F.col("part_start") + F.col("start_in_part")).alias("start")
    return rows.join(F.broadcast(parts), "part").select("doc_id", start, "n_tokens", "ids")
