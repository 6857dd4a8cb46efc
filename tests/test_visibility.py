"""Label evaluation against a plain recursive-descent evaluator."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from veilgraph.functions.visibility import label_allowed, label_malformed

TOKEN = re.compile(r"[A-Za-z0-9_\-:./]+")


def plain_allowed(label, held):
    """Reference evaluator: None on malformed labels, else the boolean value."""
    if label is None or label == "":
        return True
    pos = 0

    def term():
        nonlocal pos
        if pos < len(label) and label[pos] == "(":
            pos += 1
            value = expr()
            if value is None or pos >= len(label) or label[pos] != ")":
                return None
            pos += 1
            return value
        m = TOKEN.match(label, pos)
        if not m:
            return None
        pos = m.end()
        return m.group(0) in held

    def expr():
        nonlocal pos
        first = term()
        if first is None:
            return None
        op, value = None, first
        while pos < len(label) and label[pos] in "&|":
            if op is not None and label[pos] != op:
                return None
            op = label[pos]
            pos += 1
            nxt = term()
            if nxt is None:
                return None
            value = (value and nxt) if op == "&" else (value or nxt)
        return value

    result = expr()
    if result is None or pos != len(label):
        return False
    return result


FIXED = [
    "", None, "vis1", "vis1&vis22", "vis1|secret", "((vis1&vis22)&vis1)", "(secret|(vis1&vis22))&vis1",
    "secret", "secret&(vis1|vis22)", "vis", "1", "vis1&vis22|secret", "vis1)|(secret", "vis1&",
    " vis1 ", "VIS1", "(vis1)", "()", "vis1&&vis22", "(vis1&vis22)|audit", "pii&(vis1|vis22)",
    "((((vis1))))", "(vis1|secret)&(vis22|secret)", "a.b/c:d-e_f", "vis1|", "|vis1", "(vis1", "vis1)",
]


def _check(spark, labels, held):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(labels)], "i int, label string")
    got = {r["i"]: r["ok"] for r in df.select("i", label_allowed("label", held).alias("ok")).collect()}
    for i, x in enumerate(labels):
        assert got[i] == plain_allowed(x, set(held)), (x, held)


def test_fixed_labels(spark):
    _check(spark, FIXED, ["vis1", "vis22"])
    _check(spark, FIXED, [])
    _check(spark, FIXED, ["vis1", "vis22", "secret", "audit", "pii"])


def test_malformed(spark):
    df = spark.createDataFrame([(x,) for x in FIXED], "label string")
    rows = df.select("label", label_malformed("label").alias("bad")).collect()
    for r in rows:
        every = set(TOKEN.findall(r["label"] or ""))
        assert r["bad"] == (not plain_allowed(r["label"], every)), r["label"]


def test_column_tokens(spark):
    df = spark.createDataFrame(
        [("vis1&vis22", ["vis1", "vis22"]), ("vis1&vis22", ["vis1"]), ("(a|b)&c", ["b", "c"]), ("x", [])],
        "label string, auths array<string>",
    )
    got = [r["ok"] for r in df.select(label_allowed("label", "auths").alias("ok")).collect()]
    assert got == [True, False, True, False]


tokens = st.sampled_from(["vis1", "vis22", "secret", "a", "b"])


def labels_strategy():
    leaf = tokens
    tree = st.recursive(
        leaf,
        lambda inner: st.tuples(st.lists(inner, min_size=2, max_size=3), st.sampled_from("&|")).map(
            lambda t: "(" + t[1].join(t[0]) + ")"
        ),
        max_leaves=6,
    )
    noisy = st.text(alphabet="ab1&|() ", max_size=8)
    return st.one_of(tree, tree.map(lambda s: s[1:-1] if s.startswith("(") else s), noisy)


@settings(max_examples=5, deadline=None)
@given(st.lists(labels_strategy(), min_size=20, max_size=40), st.sets(tokens, max_size=3))
def test_random_labels(spark, labels, held):
    _check(spark, labels, sorted(held))
