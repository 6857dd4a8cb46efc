"""How the tokens of two tokenizers line up in the same texts.

Tokenizer A is byte-level, tokenizer B a SentencePiece model. Equal texts are
brought together by a shuffle of the full text, so each distinct text is
tokenised and aligned once, and its counts are weighted by its number of copies.
Measures then return to the documents through a digest of the text.

Both tokenizers see one space before the text. Where a token of A and a token of
B end at the same byte, a group ends. Two tokens are linked if they share a byte.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veilgraph.operators.frequent_keys import join_by_frequency
from veilgraph.session import stored

TEXTS_AT_ONCE = 128
MARKER = "▁"

# The published split pattern of this family of byte-level tokenizers.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

ALIGNED = (
    "digest binary, copies bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, "
    "links array<struct<pair: bigint, times: bigint>>"
)


def byte_alphabet() -> dict[str, int]:
    """Characters that stand for bytes in a byte-level vocabulary: printable Latin-1
    characters for themselves, characters from U+0100 on for the other bytes in turn."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Two tokenizers, with the bytes of each of their tokens."""

    def __init__(self, byte_level: str, pieces: str):
        import sentencepiece
        import tiktoken

        with open(byte_level, encoding="utf-8") as file:
            spec = json.load(file)
        alphabet = byte_alphabet()
        added = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(map(alphabet.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in added}
        merged = [m if isinstance(m, str) else " ".join(m) for m in spec["model"]["merges"]]
        order = [spec["model"]["vocab"][m.replace(" ", "")] for m in merged]
        if order != sorted(order):
            raise ValueError("ids of merged tokens must follow the order of merges")
        # The same merges as in the file, by a faster encoder.
        self.a = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [
            bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace(MARKER, " ").encode()
            for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.sizes_a = np.array([len(t) for t in self.bytes_a])
        self.sizes_b = np.array([len(t) for t in self.bytes_b])
        # Every id as text with the mark after it: A's before another of A or before B, B's before another of B or a new group.
        na, nb = len(self.bytes_a), len(self.bytes_b)
        self.words = [f"{i}{mark}" for mark, n in ((",", na), ("|", na), (",", nb), (";", nb)) for i in range(n)]

    def tokens(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both tokenizers; none if either does not give back the bytes of the text."""
        if not text:
            return [], []
        whole = f" {text}".encode()
        a, b = self.a.encode_ordinary(f" {text}"), self.b.encode(text)
        same = b"".join(map(self.bytes_a.__getitem__, a)) == whole == b"".join(map(self.bytes_b.__getitem__, b))
        return (a, b) if same else ([], [])

    def align(self, texts: list[str]) -> dict[str, pa.Array]:
        """Measures, groups and links of each text, computed for all of them together."""
        found = [self.tokens(t) for t in texts]
        n_a, n_b = (np.array([len(f[side]) for f in found]) for side in (0, 1))
        a, b = (np.array([i for f in found for i in f[side]], np.int64) for side in (0, 1))
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        # The token of the other side that holds a token's last byte. Texts end on both sides at once.
        b_of_a, a_of_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
        last_a, last_b = ends_b[b_of_a] == ends_a, ends_a[a_of_b] == ends_b
        text_a = np.repeat(np.arange(len(texts)), n_a)
        n_groups = np.bincount(text_a[last_a], minlength=len(texts))

        # Written order: a token comes after its own side's earlier tokens and the other side's of earlier groups.
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + last_a * len(self.bytes_a)
        order[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = (
            b + last_b * len(self.bytes_b) + 2 * len(self.bytes_a)
        )
        words = list(map(self.words.__getitem__, order.tolist()))
        stops = np.cumsum(n_a + n_b).tolist()
        groups = ["".join(words[i:j])[:-1] for i, j in zip([0, *stops], stops)]

        # Each stretch between two ends, of either side, lies in one token of A and one of B.
        inner = ~last_b
        pairs = np.concatenate([(a << 32) + b[b_of_a], (a[a_of_b[inner]] << 32) + b[inner]])
        of_text = np.concatenate([text_a, text_a[a_of_b[inner]]])
        by_text = np.lexsort((pairs, of_text))
        pairs, of_text = pairs[by_text], of_text[by_text]
        first = np.flatnonzero(np.diff(pairs, prepend=-1) | np.diff(of_text, prepend=-1))
        times = np.diff(first, append=len(pairs))
        offsets = np.searchsorted(of_text[first], np.arange(len(texts) + 1)).astype(np.int32)
        links = pa.StructArray.from_arrays([pa.array(pairs[first]), pa.array(times.astype(np.int64))], ["pair", "times"])
        return {
            "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(n_groups), "groups": pa.array(groups, pa.string()),
            "links": pa.ListArray.from_arrays(offsets, links),
        }


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """One pair of tokenizers for each Python worker."""
    return Aligner(byte_level, pieces)


def align_texts(docs: DataFrame, byte_level: str, pieces: str, text_col: str = "text") -> DataFrame:
    """One row for each distinct text that is not null: ``digest`` (SHA-256), ``copies``,
    the numbers of tokens and groups, ``groups`` and ``links``.

    ``groups`` lists ids as ``a1,a2|b1;a3|b2,b3``. ``links`` has each linked pair of ids
    once, A's in the upper and B's in the lower 32 bits, with its number of occurrences.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(byte_level, pieces)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                found = own.align(part.column(2).to_pylist())
                yield pa.RecordBatch.from_pydict({"digest": part.column(0), "copies": part.column(1), **found})

    texts = docs.select(F.col(text_col).cast("string").alias("text")).filter("text IS NOT NULL")
    distinct = texts.groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    return distinct.select(F.unhex(F.sha2("text", 256)).alias("digest"), "copies", "text").mapInArrow(aligned, ALIGNED)


def count_pairs(texts: DataFrame) -> DataFrame:
    """``pair``, ``documents`` (how many hold it) and ``best``: whether no other pair of the same id of A is in more."""
    counts = texts.select("copies", F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("documents"))
    highest = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.select("pair", "documents", (F.col("documents") == highest).alias("best"))


def align_documents(
    docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text", groups: Column | None = None
) -> DataFrame:
    """Alignment of two tokenizers in every document, and how usual its links are in all of them.

    ``byte_level`` and ``pieces`` are paths of a byte-level tokenizer file and a
    SentencePiece model. Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best,
    count_sum, groups``. The count of a link is the number of documents that hold
    its pair of ids. ``n_best`` counts the links whose count is the highest for their
    id of A, ties included; ``count_sum`` adds up the counts of all links. ``groups``
    is an expression over the column ``groups`` of :func:`align_texts` to keep instead of it.

    A text that is null or empty, or that either tokenizer changes, has no tokens: its numbers are 0
    and its groups are empty. Repeated rows each count and each get a row. Other columns are ignored.
    """
    kept = (F.col("groups") if groups is None else groups).alias("groups")
    texts = stored(align_texts(docs, byte_level, pieces, text_col).withColumn("groups", kept), "aligned")
    pairs = stored(count_pairs(texts), "pairs")

    links = texts.select("digest", F.inline("links"))
    usual = join_by_frequency(links, pairs, "pair", "documents").groupBy("digest").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    )
    measured = stored(texts.drop("links").join(usual, "digest", "left"), "measured")

    rows = docs.select(F.col(id_col).alias("doc_id"), F.unhex(F.sha2(F.col(text_col).cast("string"), 256)).alias("digest"))
    with_text = join_by_frequency(rows.filter("digest IS NOT NULL"), measured, "digest", "copies")
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    nothing = rows.filter("digest IS NULL").select("doc_id", *(F.lit(0).cast("long").alias(n) for n in numbers), F.lit("").alias("groups"))
    return with_text.select("doc_id", *(F.coalesce(n, F.lit(0)).alias(n) for n in numbers), "groups").unionByName(nothing)
