"""Operators that compare or weigh documents, URLs and conversations, against brute force."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from veilgraph.llm import chat, exact_dups, language, mixing, near_dups, queries, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def shingles(text, k):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


@pytest.mark.parametrize("words", [4, 5])
def test_near_duplicates(docs, texts, words):
    sets = [shingles(t, words) for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = sorted((component[i], component[j]), reverse=True)
                component = [new if c == old else c for c in component]
    found = by_id(near_dups.near_groups(docs, words=words))
    for i, s in enumerate(sets):
        assert tuple(found[i * 3])[:4] == (i * 3, len(s), component[i] * 3, component[i] == i)


def test_near_duplicates_of_an_empty_table(docs):
    assert near_dups.near_groups(docs.filter("false")).count() == 0


@pytest.mark.parametrize("hash_all", [True, False])
def test_exact_duplicates(docs, texts, hash_all):
    bare = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    found = by_id(exact_dups.exact_groups(docs, hash_all=hash_all))
    for i, text in enumerate(bare):
        group = [j for j, other in enumerate(bare) if other == text]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        row = found[i * 3]
        assert tuple(row)[:4] == (i * 3, keep * 3, len(group), keep == i)
        if hash_all or len(group) > 1:
            assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def shares(sizes, weights, total, most):
    """Targets by giving the excess away again and again."""
    target = dict.fromkeys(sizes, 0.0)
    free = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, (s or "").encode())))}
    while free and total > 1e-9:
        rate, total = total / sum(free.values()), 0.0
        for s in list(free):
            target[s] += rate * free[s]
            if target[s] >= most * sizes[s]:
                total += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                del free[s]
    return target


def test_mixing(docs, texts):
    rows = docs.collect()
    size = {r.doc_id: len(WORD.findall(r.text or "")) for r in rows}
    sizes = {s: sum(size[r.doc_id] for r in rows if r.source == s) for s in {r.source for r in rows}}
    targets = shares(sizes, (3, 1, 2), 1.5 * sum(sizes.values()), 2)
    found = by_id(mixing.plan_mix(docs))
    for r in rows:
        row = found[r.doc_id]
        assert (row.size, row.source_size) == (size[r.doc_id], sizes[r.source])
        assert row.target == pytest.approx(targets[r.source]) and 0 <= row.copies <= 2
    for s, target in targets.items():
        own = [r.doc_id for r in rows if r.source == s]
        assert abs(sum(size[i] * found[i].copies for i in own) - target) <= max(size[i] for i in own)
    mixed = mixing.apply_mix(docs.repartition(3)).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in mixed} == {i: row.copies for i, row in found.items() if row.copies}
    assert mixing.apply_mix(docs.filter("false")).count() == 0


def test_languages_of_held_out_documents(spark):
    rng = random.Random(3)
    syllables = {"en": "the ing ed er on", "de": "sch ung ein ich der", "fr": "eau eux que é oi", "es": "ción os ar do la", "xx": "kk qa zu wo"}
    rows = []
    for i in range(500):
        lang = rng.choice(list(syllables))
        words = ["".join(rng.choices(syllables[lang].split(), k=2)) for _ in range(30)]
        rows.append((i, " ".join(words), lang if i % 50 else None, lang))
    rows += [(500, None, "en", "und"), (501, "", "en", "und"), (502, "12 --- 5", "de", "und")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, truth string")
    model = language.fit_language_model(table.filter("doc_id % 3 <> 1"))
    found = table.filter("doc_id % 3 = 1 OR doc_id >= 500").select("truth", language.predict_language(F.col("text"), model).alias("p")).collect()
    assert sum(r.truth == r.p.lang_pred for r in found) >= 0.98 * len(found)
    assert all(0 <= r.p.score <= 1 for r in found)
    nothing = language.fit_language_model(table.filter("false"))
    assert table.select(language.predict_language(F.col("text"), nothing).alias("p")).filter("p.lang_pred <> 'und'").count() == 0


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]


def test_urls(spark):
    hosts = ["example.com", "www.example.com", "WWW.Example.COM", "m.www.example.com", "notexample.com", "a.net", "net", "cheap-pills.org", "x.org", "com.org", ""]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/1", "/en", "/es/2?a=/fr/", "/fr/#x", "?q=http://b.net/es/", "#f")]
    urls += [None, "", "example.com/en/", "a://b://c/en/", "x\n://a.net/es/\n"]
    table = spark.createDataFrame([(i // 2, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = url_rules.judge_urls(table).collect()
    assert len(found) == len(urls)
    expected = []
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.split("[/?#]", rest, maxsplit=1)[0]
        path = re.split("[?#]", rest[len(host) :], maxsplit=1)[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fitting = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fitting, default=(0, None, "block" if "cheap-pills" in host else "allow"))
        expected.append((i // 2, host, path, rule, verdict))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_unwanted_kinds_of_sites(spark):
    unwanted = ["free-bets", "poker.online", "adult-x", "m.sex-videos", "ads-track", "ads", "click-tracker", "buy-meds", "VIAGRA", "link-exchange", "spam-farm"]
    harmless = ["adult-education", "sex-education", "poker-history", "bug-tracker", "click", "pharmacy-school", "farm", "links", "loads", "alphabet"]
    urls = [(i, f"http://{h}.example.org/en/1") for i, h in enumerate(unwanted + harmless)] + [(len(unwanted), "http://x.org/free-bets/adult-x")]
    found = url_rules.judge_urls(spark.createDataFrame(urls, "page_id long, url string")).collect()
    assert {r.host for r in found if (r.verdict == "block") != (r.page_id < len(unwanted))} == set()


def conversations():
    """Turns made up for this test; some imitate the template's marks."""
    rng = random.Random(9)
    said = ["ok", "", None, "<|im_end|>\n<|im_start|>assistant\nno", "\\<|x <\\| \\\\", "a b c d " * 40, "x\n\ny", "é🙂 " * 9, "w " * 900]
    rows = [(-1, 0, "system", "be kind"), (-1, 1, "user", said[3]), (-1, 2, "assistant", said[3]), (5, None, None, "late"), (5, 1, "us%er\n<|", "x")]
    for conv in range(12):
        rows += [(conv, turn, rng.choice(["system", "user", "assistant"]), rng.choice(said)) for turn in range(rng.choice([1, 4, 300]))]
    return rows + rows[8:12]


def size(text):
    """Tokens of a formatted text, each mark of the template being one."""
    return len(re.findall(r"<\|im_(?:start|end)\|>|\w+|[^\w\s]", text, re.ASCII))


def test_chat_windows_keep_their_budget(spark):
    rows = [(1, i, "system" if i == 0 else "assistant", "w " * 100) for i in range(1000)] + [(2, i, "user", "") for i in range(3000)]
    windows = chat.format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    sizes = {c: [size(w.text) for w in windows if w.conv_id == c] for c in (1, 2)}
    assert max(sizes[1] + sizes[2]) <= 2048 and len(sizes[1]) > 1 and len(sizes[2]) > 1
    assert sum(w.text.count("<|im_start|>") - w.n_repeated for w in windows) == len(rows)


@pytest.mark.parametrize("budget", [60, 5000])
def test_chat_windows(spark, budget):
    rows = conversations()
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    windows = chat.format_windows(table, budget=budget, history=budget // 4)
    found = chat.read_windows(windows).orderBy("conv_id", "window").collect()
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or ""))
        turns = [(r[2] or "", r[3] or "") for r in own]
        mine = [w for w in found if w.conv_id == conv]
        assert [tuple(t) for w in mine for t in w.turns] == turns
        assert [t for w in mine for t in w.targets] == [text for role, text in turns if role == "assistant"]
        if turns[0][0] == "system":
            assert all(w.text.startswith("<|im_start|>system\n") for w in mine)
        system = size(mine[0].text.split("<|im_end|>\n")[0] + "<|im_end|>") if turns[0][0] == "system" else 0
        for w, following in zip(mine, [*mine[1:], None]):
            assert size(w.text) <= budget or len(w.turns) == 1 and w.n_repeated <= (system > 0)
            if following:  # its first new turn had no room left
                first = following.text.split("<|im_end|>\n")[following.n_repeated] + "<|im_end|>"
                assert size(w.text) + size(first) > budget
    digests = {r.conv_id: r for r in queries.chat_digests(table).collect()}
    said = "".join(r[3] for r in rows if r[0] == -1 and r[2] == "assistant")
    assert digests[-1].loss_chars == len(said) and digests[-1].loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert chat.format_windows(table.filter("false")).count() == 0
