"""Drawing documents like a target, against a plain version in one loop."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

from veilgraph.llm import importance
from veilgraph.llm.ranking import ranked


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_draw(rows, target, percent):
    def features(text):
        words = plain_words(text)
        runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return [crc32(r.encode()) % 10000 for r in runs], len(words)

    s, t = (Counter(b for text in texts for b in features(text)[0]) for texts in ([r[1] for r in rows], target))
    n_s, n_t = sum(s.values()), sum(t.values())
    scored, order = {}, []
    for doc_id, text in rows:
        buckets, n_words = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (n_s + 10000) / ((s[b] + 1) * (n_t + 10000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored[doc_id] = [len(buckets), weight, score, None]
        if n_words >= 20:
            order.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(order)[: percent * len(order) // 100], 1):
        scored[doc_id][3] = rank
    return {k: tuple(v) for k, v in scored.items()}


def test_draw_equals_a_plain_loop(spark, docs, texts):
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    target = [t for t in texts[:20] if t] + ["", None]
    for percent in (5, 60, 100):
        found = importance.draw_like_target(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent)
        assert {r[0]: tuple(r)[1:] for r in found.collect()} == plain_draw(rows, target, percent)


def test_bracket_is_widened_until_it_holds_the_cutoff(spark, monkeypatch):
    monkeypatch.setattr(importance, "SKETCH_ACCURACY", 2)  # a sketch this coarse misses
    monkeypatch.setattr(importance, "WIDTH", 1e-9)
    scores = [(i * 7919) % 1000 // 3 for i in range(1000)]
    rows = spark.createDataFrame(list(enumerate(scores)), "doc_id long, score long")
    for n in (1, 50, 500, 999, 1000):
        assert importance.cutoff(rows, 1000, n) == sorted(scores, reverse=True)[n - 1]


def test_repeated_rows_and_nothing_to_draw(spark):
    rows = [(1, "word " * 30)] * 40 + [(None, "other " * 30), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([("word",)], "text string")
    found = importance.draw_like_target(docs, target, percent=10)
    assert found.count() == 42 and sorted(r["rank"] for r in found.filter("rank IS NOT NULL").collect()) == [1, 2, 3, 4]
    assert importance.draw_like_target(docs.filter("doc_id = 2"), target).first()["rank"] is None
    assert importance.draw_like_target(docs.limit(0), target).count() == 0
    assert importance.draw_like_target(docs, target.limit(0)).count() == 42


def test_ranks_run_over_all_partitions(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v"), F.lit("x").alias("rank_of"))
    assert all(r["rank"] == 5000 - r["v"] for r in ranked(rows.repartition(7), F.desc("v")).collect())
