"""Passages of test items in documents, against a plain search for every window."""

import random
import re

import pytest

from veilgraph.operators import frequent_keys
from veilgraph.llm.decontamination import find_leaks


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_leaks(text, items, window=10):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        item_words = plain_words(item)
        n = min(window, len(item_words))
        windows = {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item_id))
    return len(words), sorted(hit), sorted(found)


@pytest.fixture(scope="module")
def corpus():
    """Made up: texts over few words, so that windows repeat, with whole items, parts and near misses inside."""
    rng = random.Random(3)
    vocabulary = ["Aa", "b", "ünd", "7", "dé", "F", "梦想", "x"]

    def some(n):
        return " ".join(rng.choices(vocabulary, k=n))

    items = [(i, some(n)) for i, n in enumerate([2, 3, 4, 5, 6, 9, 10, 11, 14, 25, 40, 60])]
    items += [(20, items[9][1]), (21, None), (22, "  ,;"), (9, some(12)), (23, "b " * 30)]
    texts = [None, "", "--", "b", "b " * 300, some(3000)]
    for _ in range(60):
        _, item = rng.choice([i for i in items if i[1]])
        part = item.split()
        a = rng.randrange(len(part))
        cut = " \n".join(part[a : a + rng.randint(1, 30)]) if part else ""
        texts.append(f"{some(rng.randint(0, 12))}, {cut.upper() if rng.random() < 0.3 else cut}. {some(rng.randint(0, 12))}")
    return texts, items


@pytest.mark.parametrize("broadcast_rows", [500_000, 3])
def test_leaks_equal_a_plain_search(spark, corpus, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frequent_keys.join_small, "__defaults__", (broadcast_rows, 4))
    texts, items = corpus
    docs = spark.createDataFrame([(i % 50, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id long, key string")
    found = find_leaks(docs.repartition(4), spark.createDataFrame(items, "item_id long, text string"))
    rows = [
        (r.doc_id, r.n_words, r.n_hit, [w for s in r.spans for w in range(s["first"], s["last"] + 1)], list(r["items"]))
        for r in found.collect()
    ]
    expected = []
    for i, text in enumerate(texts):
        n, hit, names = plain_leaks(text, items)
        expected.append((i % 50, n, len(hit), hit, names))
    assert sorted(rows) == sorted(expected)


def test_empty_tables_and_items_without_id(spark):
    docs = spark.createDataFrame([(1, "one two three"), (None, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "One, two")], "item_id long, text string")
    assert [(r.n_hit, list(r["items"])) for r in find_leaks(docs, items).collect()] == [(2, []), (2, [])]
    assert [r.n_hit for r in find_leaks(docs, items.limit(0)).collect()] == [0, 0]
    assert find_leaks(docs.limit(0), items).count() == 0
    one_word = spark.createDataFrame([(5, "Two")], "item_id long, text string")
    assert [[tuple(s) for s in r.spans] for r in find_leaks(docs, one_word).collect()] == [[(1, 1)], [(1, 1)]]
