"""SentencePiece encoding and decoding with a unigram model.

A text is cut into the pieces whose log scores have the greatest sum, found by
the Viterbi algorithm over a double-array trie of the pieces' bytes. A character
that no piece covers becomes byte pieces. White space is part of the text: a
space is written as the marker ``▁``, and one more is put in front, so decoding
gives back every text exactly.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

MARKER = "▁"
CACHED_CHUNKS = 200_000
LONGEST_CHUNK = 64
ROWS_AT_ONCE = 256  # ids take more room than their text, so few rows' ids are held together
# A run of markers and the text up to the next run. No piece reaches over the end of such a chunk.
CHUNK = re.compile(f"{MARKER}+[^{MARKER}]*|[^{MARKER}]+")


class DoubleArrayTrie:
    """Byte strings with values. From state ``s``, byte ``c`` leads to
    ``base[s] + c + 1`` if ``owner`` of that place is ``s``."""

    def __init__(self, values: Mapping[bytes, int]):
        children: list[dict[int, int]] = [{}]
        ends = {}
        for key, value in values.items():
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends[node] = value
        size = len(children) * 2 + 512
        self.base, self.owner, self.value = [0] * size, [-1] * size, [-1] * size
        free, wide = 1, 0  # where nodes with one child and with several look for room
        todo = [(0, 0)]
        while todo:
            node, state = todo.pop()
            self.value[state] = ends.get(node, -1)
            if not children[node]:
                continue
            if len(children[node]) == 1:
                (byte,) = children[node]
                while free <= byte or self._owner(free) >= 0:
                    free += 1
                base = free - byte - 1
            else:
                while any(self._owner(wide + byte + 1) >= 0 for byte in children[node]):
                    wide += 1
                base = wide
            self.base[state] = base
            for byte, child in children[node].items():
                self.owner[base + byte + 1] = state
                todo.append((child, base + byte + 1))
        self._owner(max(self.base) + 256)  # so that every byte leads from every state to some place

    def _owner(self, place: int) -> int:
        if place >= len(self.owner):
            more = place + 512 - len(self.owner)
            self.base += [0] * more
            self.owner += [-1] * more
            self.value += [-1] * more
        return self.owner[place]


class Unigram:
    """Pieces with log scores. ``byte_ids`` are the ids of the 256 byte pieces."""

    def __init__(self, pieces: Sequence[str], scores: Sequence[float], byte_ids: Sequence[int], unused: Sequence[int] = ()):
        skip = {*byte_ids, *unused}
        if any(MARKER in p.lstrip(MARKER) for i, p in enumerate(pieces) if i not in skip):
            raise ValueError("a piece with a marker after other text would reach over two chunks")
        if MARKER not in pieces:
            raise ValueError("without a piece for the marker, a space can't be told from a marker in the text")
        self.trie = DoubleArrayTrie({p.encode(): i for i, p in enumerate(pieces) if i not in skip and p})
        self.longest = max(len(p.encode()) for i, p in enumerate(pieces) if i not in skip)
        # Two characters that no piece has side by side: every segmentation is cut between them.
        self.joined = {p[j : j + 2] for i, p in enumerate(pieces) if i not in skip for j in range(len(p) - 1)}
        self.scores = list(scores)
        self.byte_ids = list(byte_ids)
        self.byte_score = min(s for i, s in enumerate(scores) if i not in skip) - 10.0
        self.bytes = [p.replace(MARKER, " ").encode() if i not in skip else b"" for i, p in enumerate(pieces)]
        for byte, i in enumerate(byte_ids):
            self.bytes[i] = bytes([byte])
        self.cache: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, path: str) -> Unigram:
        """Pieces of a SentencePiece model file.

        Models made by merging store ranks instead of log probabilities. Ranks
        become the log shares of Zipf's law, by which frequent pieces come first.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(n)]
        scores = [model.get_score(i) for i in range(n)]
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        unused = [i for i in range(n) if model.is_control(i) or model.is_unknown(i)]
        normal = sorted(set(range(n)) - {*byte_ids, *unused})
        if all(float(scores[i]).is_integer() for i in normal):
            total = math.log(sum(1 / (rank + 1) for rank in range(1, len(normal) + 1)))
            for rank, i in enumerate(sorted(normal, key=lambda i: -scores[i]), 1):
                scores[i] = -math.log(rank + 1) - total
        return cls(pieces, scores, byte_ids, unused)

    def best_pieces(self, chunk: str) -> list[int]:
        """Ids of the best segmentation; of equal ones, that with the longest last pieces."""
        raw = chunk.encode()
        base, owner, value, scores = self.trie.base, self.trie.owner, self.trie.value, self.scores
        n = len(raw)
        best = [-math.inf] * (n + 1)
        best[0] = 0.0
        cut: list[tuple[int, int]] = [(0, -1)] * (n + 1)
        steps = [byte + 1 for byte in raw]
        i = 0
        while i < n:  # at the start of each character
            here = best[i]
            state, end = 0, i
            for step in steps[i : i + self.longest]:
                after = base[state] + step
                if owner[after] != state:
                    break
                state = after
                end += 1
                piece = value[state]
                if piece >= 0:
                    total = here + scores[piece]
                    if total > best[end]:
                        best[end] = total
                        cut[end] = (i, piece)
            lead = raw[i]
            end = i + (1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4)
            if here + (end - i) * self.byte_score > best[end]:
                best[end] = here + (end - i) * self.byte_score
                cut[end] = (i, -1)
            i = end
        ids: list[int] = []
        while n:
            i, piece = cut[n]
            ids.extend([piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(raw[i:n])])
            n = i
        ids.reverse()
        return ids

    def _packed(self, chunk: str) -> bytes:
        ids = self.cache.get(chunk)
        if ids is None:
            if len(chunk) > 1 and chunk[-2:] not in self.joined:  # mostly a word and the mark after it
                ids = self._packed(chunk[:-1]) + self._packed(chunk[-1])
            else:
                ids = array("i", self.best_pieces(chunk)).tobytes()
            if len(self.cache) < CACHED_CHUNKS and len(chunk) <= LONGEST_CHUNK:
                self.cache[chunk] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; an empty text has none. Markers in the text itself become bytes."""
        if not text:
            return np.zeros(0, np.int32)
        parts = []
        for i, part in enumerate(text.split(MARKER)):
            if i:
                parts.append(array("i", [self.byte_ids[b] for b in MARKER.encode()]).tobytes())
            marked = part.replace(" ", MARKER)
            parts.extend(map(self._packed, CHUNK.findall(marked if i else MARKER + marked)))
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: Sequence[int]) -> str:
        """The text that gave these ids."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode()[1:]


@lru_cache(maxsize=2)
def unigram(path: str) -> Unigram:
    """One model, with its cache of chunks, for each Python worker."""
    return Unigram.from_file(path)


def _lists(found: Sequence[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *found]))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _rows(docs: DataFrame, id_col: str, text_col: str, *added: StructField) -> tuple[DataFrame, StructType]:
    """Ids and texts (null: empty), and the schema of ids with ``added`` columns."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows, StructType([StructField("doc_id", rows.schema["doc_id"].dataType), *added])


PIECES = StructField("pieces", ArrayType(IntegerType()))


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``pieces`` (ids) for each row. ``model`` is the path of a SentencePiece file.

    Null and empty texts have no pieces. Repeated rows are encoded each; other columns are ignored.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = unigram(model)
        for part in _parts(batches):
            pieces = _lists([own.encode(t.as_py()) for t in part.column(1)])
            yield pa.RecordBatch.from_arrays([part.column(0), pieces], names=["doc_id", "pieces"])

    rows, schema = _rows(docs, id_col, text_col, PIECES)
    return rows.mapInArrow(encoded, schema)


def decode_pieces(rows: DataFrame, model: str, pieces_col: str = "pieces") -> DataFrame:
    """Add the ``decoded`` text of a column of piece ids."""

    @F.arrow_udf("string")
    def decoded(pieces: pa.Array) -> pa.Array:
        own = unigram(model)
        return pa.array([own.decode(p.as_py()) if p.is_valid else None for p in pieces], pa.string())

    return rows.select("*", decoded(F.col(pieces_col)).alias("decoded"))


def encode_documents(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``pieces`` and ``restored``: whether decoding them gives the text (null: empty) back."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = unigram(model)
        for part in _parts(batches):
            found = [own.encode(t.as_py()) for t in part.column(1)]
            restored = [own.decode(ids.tolist()) == t.as_py() for ids, t in zip(found, part.column(1))]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), _lists(found), pa.array(restored, pa.bool_())], names=["doc_id", "pieces", "restored"]
            )

    rows, schema = _rows(docs, id_col, text_col, PIECES, StructField("restored", BooleanType()))
    return rows.mapInArrow(coded, schema)
