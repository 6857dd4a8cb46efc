"""Find passages of test items in training documents, by winnowing.

A passage counts when a window of consecutive words of an item occurs in a
document. Each window is known by its fingerprint: the smallest hash of the word
k-grams inside it. Equal windows have equal fingerprints, so joining those of
documents and items finds every shared window. Neighbouring windows mostly have
the same smallest k-gram, so a document has about one fingerprint for every three
words. Each hit is then extended to the windows that it stands for, which are
compared word by word.

Only SQL expressions are used, so all work stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilgraph.operators.frequent_keys import join_small
from veilgraph.llm.letter_words import words
from veilgraph.session import stored

WINDOW = 10
GRAM = 5


def _over_neighbours(values: str, size: int, combine: Callable[..., Column]) -> Column:
    """``combine`` over each run of ``size`` neighbours in the array column ``values``."""
    starts = F.slice(values, 1, F.greatest(F.size(values) - size + 1, F.lit(0)))
    return F.transform(starts, lambda x, i: combine(x, *(F.get(values, i + j) for j in range(1, size))))


def fingerprints(texts: DataFrame, length: int) -> DataFrame:
    """Replace the column ``words`` by ``fingerprints``: one for each window of ``length`` words, in order."""
    gram = min(GRAM, length)
    per_window = length - gram + 1
    hashed = texts.withColumn("words", F.transform("words", lambda w: F.xxhash64(w)))
    grams = hashed.withColumn("words", _over_neighbours("words", gram, F.xxhash64))
    smallest = _over_neighbours("words", per_window, F.least) if per_window > 1 else F.col("words")
    return grams.select(*(c for c in texts.columns if c != "words"), smallest.alias("fingerprints"))


def fingerprint_runs(texts: DataFrame, length: int) -> DataFrame:
    """One row for each run of neighbouring windows with one ``fingerprint``: the run goes from window
    ``first`` to the one before ``stop``, counted from 0. Other columns than ``words`` stay."""
    found = fingerprints(texts, length)
    kept = [c for c in found.columns if c != "fingerprints"]
    numbered = F.transform("fingerprints", lambda f, i: F.struct(i.alias("first"), f.alias("fingerprint")))
    is_new = F.filter(numbered, lambda w: ~w["fingerprint"].eqNullSafe(F.get("fingerprints", w["first"] - 1)))
    runs = found.select(*kept, F.size("fingerprints").alias("windows"), is_new.alias("runs"))
    with_stop = F.transform("runs", lambda r, i: F.struct(
        r["first"].alias("first"), F.coalesce(F.get("runs", i + 1)["first"], F.col("windows")).alias("stop"),
        r["fingerprint"].alias("fingerprint"),
    ))
    return runs.select(*kept, F.inline(with_stop))


def _passage(words_col: str, first: Column, length: Column | int) -> Column:
    """``length`` words from number ``first`` (from 0), joined by spaces, which no word contains."""
    return F.array_join(F.slice(words_col, first + 1, length), " ")


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id``, ``length`` and ``passage`` of every window of every item. A shorter item is one window."""
    rows = items.select("item_id", words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    rows = rows.withColumn("length", F.least(F.size("words"), F.lit(window)))
    each = rows.withColumn("first", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length"))))
    return each.select("item_id", "length", _passage("words", F.col("first"), F.col("length")).alias("passage")).distinct()


def shared_windows(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``key``, ``first`` (number of its first word, from 0), ``length`` and ``item_id`` of every window of an
    item in the texts of ``docs``, which has the columns ``key`` and ``text``."""
    known = stored(item_windows(items, window), "windows")
    found = [docs.select("key", F.lit(0).alias("first"), F.lit(0).alias("length")).join(known.select("item_id").limit(0))]
    for (length,) in known.select("length").distinct().collect():  # at most ``window`` lengths
        wanted = known.filter(F.col("length") == length).select("passage", "item_id")
        in_items = fingerprints(wanted.select(F.split("passage", " ").alias("words")), length)
        wanted_prints = in_items.select(F.col("fingerprints")[0].alias("fingerprint")).distinct()
        runs = fingerprint_runs(docs.select("key", words(F.col("text")).alias("words")), length)
        hits = join_small(runs, wanted_prints, "fingerprint").groupBy("key").agg(F.collect_set(F.struct("first", "stop")).alias("hits"))
        # The few texts with a hit are cut into words again, which takes less than keeping the words of all.
        candidates = docs.join(hits, "key").select("key", "hits", words(F.col("text")).alias("words"))
        starts = F.flatten(F.transform("hits", lambda h: F.sequence(h["first"], h["stop"] - 1)))
        passages = F.transform(starts, lambda s: F.struct(s.alias("first"), _passage("words", s, length).alias("passage")))
        same = join_small(candidates.select("key", F.inline(passages)), wanted, "passage")
        found.append(same.select("key", "first", F.lit(length).alias("length"), "item_id"))
    return reduce(DataFrame.unionByName, found)


def find_leaks(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_words, n_hit, spans, items`` of each row of ``docs``.

    ``items`` is a table with ``item_id`` and ``text``. ``spans`` are the stretches of words, numbered from 0,
    that windows of items cover: ``first`` and ``last`` word of each. ``n_hit`` is the number of words in them, and
    ``items`` holds the ids of these items as text, sorted.

    Null texts and texts without words have no spans. Items without words match nothing, and items
    without an id are found but not named. Repeated rows each get a row, and rows that share an id are judged
    by their own texts. Other columns are ignored.
    """
    text = F.col(text_col).cast("string")
    key = F.struct(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.xxhash64(text).alias("text"))
    rows = docs.select(F.col(id_col).alias("doc_id"), key.alias("key"), text.alias("text"))
    found = shared_windows(rows.select("key", "text"), items, window)
    covered = F.flatten(F.transform(
        F.collect_set(F.struct("first", "length")), lambda w: F.sequence(w["first"], w["first"] + w["length"] - 1)
    ))
    leaks = found.groupBy("key").agg(
        F.array_sort(F.array_distinct(covered)).alias("hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")
    )
    firsts = F.filter("hit", lambda w, i: ~(w - 1).eqNullSafe(F.get("hit", i - 1)))
    lasts = F.filter("hit", lambda w, i: ~(w + 1).eqNullSafe(F.get("hit", i + 1)))
    leaks = leaks.select("key", "items", F.size("hit").alias("n_hit"), F.arrays_zip(firsts.alias("first"), lasts.alias("last")).alias("spans"))
    counted = rows.select("doc_id", "key", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(leaks, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("spans", F.array().cast(leaks.schema["spans"].dataType)).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
