"""Quality rules as a short-circuit cascade.

A rule looks at one text and rejects it or not. Rules differ in cost and in how
much they reject, so both are measured on a sample, and the rules run in order of
rejections per second. A text stops at the first rule that rejects it. The order
decides only how long that takes: a text is kept if no rule rejects it.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilgraph.llm.text import encoded

WHITE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
LOWER = bytes(range(ord("a"), ord("z") + 1))
WIDE_LEADS = bytes(range(0xE0, 0xF5))  # first bytes of characters from U+0800 on
LEADS = bytes(range(0xC2, 0xF5))  # of all characters beyond ASCII
# Thai, Lao, Tibetan, Burmese, Khmer, Chinese and Japanese, with their punctuation.
UNSPACED = re.compile(r"[\u0e00-\u109f\u1780-\u17ff\u3001-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff01-\uff9f\U00020000-\U000323af]+")
UNSPACED_WORD = 2  # characters that count as a word there
REPEAT_WINDOW = 8
SAMPLE_ROWS = 2_000


class Text:
    """Measures of one text, each taken when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""
        self.raw = encoded(text)
        self.n_chars = len(self.text)

    def count(self, chars: bytes) -> int:
        return len(self.raw) - len(self.raw.translate(None, chars))

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()

    @cached_property
    def word_chars(self) -> int:
        return self.n_chars - self.count(WHITE)

    @cached_property
    def n_unspaced(self) -> int:
        """Characters of scripts that put no spaces between words."""
        return sum(map(len, UNSPACED.findall(self.text))) if self.count(WIDE_LEADS) else 0

    @cached_property
    def length(self) -> int:
        """Number of words, estimated where no spaces set them off."""
        return max(len(self.words), self.n_unspaced // UNSPACED_WORD)

    @cached_property
    def mostly_capitals(self) -> bool:
        """Whether more than half of the letters, of any script, are capitals."""
        upper, lower = self.count(UPPER), self.count(LOWER)
        others = self.count(LEADS)
        if upper + others <= lower or not others:  # whatever the others are
            return upper > lower
        return 2 * sum(map(str.isupper, self.text)) > sum(map(str.isalpha, self.text))

    @cached_property
    def n_symbols(self) -> int:
        return self.count(SYMBOLS)

    @cached_property
    def n_echoes(self) -> int:
        """Words that equal the word before them."""
        return sum(map(eq, self.words, self.words[1:]))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines with a word."""
        return [line for line in self.raw.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def dup_line_share(self) -> float:
        """Share of the text of all lines that lies in copies of earlier lines."""
        if not self.n_dup_lines:
            return 0.0
        return 1 - sum(map(len, set(self.lines))) / sum(map(len, self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside 8-word windows that occur twice or more."""
        n = len(self.words) - REPEAT_WINDOW + 1
        if n < 2:
            return 0
        hashes = pd.util.hash_array(np.array(self.words, dtype=object), categorize=False)
        windows = np.zeros(n, np.uint64)
        for i in range(REPEAT_WINDOW):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
        ordered = np.sort(windows)
        repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if not len(repeated):
            return 0
        starts = np.flatnonzero(np.isin(windows, repeated))
        marks = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(marks, starts, 1)
        np.add.at(marks, starts + REPEAT_WINDOW, -1)
        return int(np.count_nonzero(np.cumsum(marks)))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Text], bool]


BASE_RULES = (
    Rule("few words", lambda t: t.length < 20),
    Rule("repeated passages", lambda t: 100 * t.n_repeat_words > 30 * len(t.words)),
)
# The same by the plain number of words, whatever the script.
COUNTED_BASE_RULES = (Rule("few words", lambda t: len(t.words) < 20), *BASE_RULES[1:])
STYLE_RULES = (
    Rule("symbols", lambda t: 10 * t.n_symbols > t.length),
    Rule("capitals", lambda t: t.mostly_capitals),
    Rule("repeated lines", lambda t: t.dup_line_share > 0.3),
    Rule("repeated words", lambda t: 100 * t.n_echoes > 30 * len(t.words)),
    Rule("word length", lambda t: 2 * t.n_unspaced <= t.word_chars and not 2 * len(t.words) <= t.word_chars <= 20 * len(t.words)),
)


def cascade_order(docs: DataFrame, rules: Sequence[Rule], text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second, measured on about ``sample_rows`` rows."""

    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = [1e-9] * len(rules), [0] * len(rules)
        for batch in batches:
            for text in batch.column(0):
                for i, rule in enumerate(rules):
                    view = Text(text.as_py())
                    began = time.perf_counter()
                    rejected[i] += rule.rejects(view)
                    seconds[i] += time.perf_counter() - began
        columns = [pa.array(range(len(rules)), pa.int32()), pa.array(seconds), pa.array(rejected, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["rule", "seconds", "rejected"])

    fraction = min(1.0, sample_rows / max(1, docs.count()))
    sample = docs.select(text_col).sample(fraction, seed=1)
    measured = sample.mapInArrow(trial, "rule int, seconds double, rejected bigint").groupBy("rule")
    worth = {r.rule: r.worth for r in measured.agg((F.sum("rejected") / F.sum("seconds")).alias("worth")).collect()}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: (-worth.get(i, 0.0), i))]


def keep_good(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + STYLE_RULES, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose text no rule rejects.

    A null text counts as empty, which the rule on few words rejects.
    """
    ordered = cascade_order(docs, rules, text_col)

    @F.arrow_udf("boolean")
    def good(texts: pa.Array) -> pa.Array:
        views = (Text(t.as_py()) for t in texts)
        return pa.array([not any(r.rejects(v) for r in ordered) for v in views], pa.bool_())

    return docs.filter(good(F.col(text_col)))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the measures of its text, ``base_failed`` and ``kept`` for each row.

    All measures are taken of every text; texts that pass the base rules go
    through the cascade of the others. The base rules take words as spaces set them
    off, so a text without spaces has one word and fails. Null texts are empty, repeated rows are
    measured each, and other columns are ignored.
    """
    ordered = cascade_order(docs, STYLE_RULES, text_col)
    fields = [pa.field(m, pa.int64()) for m in MEASURES] + [pa.field(v, pa.bool_()) for v in ("base_failed", "kept")]

    @F.arrow_udf(", ".join(f"{f.name} {'bigint' if f.type == pa.int64() else 'boolean'}" for f in fields))
    def measured(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            t = Text(text.as_py())
            failed = any(r.rejects(t) for r in COUNTED_BASE_RULES)
            kept = not failed and not any(r.rejects(t) for r in ordered)
            rows.append((len(t.words), t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words, failed, kept))
        columns = list(zip(*rows)) or [[] for _ in fields]
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], fields=fields)

    found = docs.select(F.col(id_col).alias("doc_id"), measured(F.col(text_col)).alias("found"))
    return found.select("doc_id", "found.*")
