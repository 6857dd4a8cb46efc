"""Alignment of two tokenizers against a plain version that walks over all pairs of tokens."""

import os
from collections import Counter

import pytest

from veilgraph.llm.alignment import align_documents
from veilgraph.operators.frequent_keys import join_by_frequency, join_small

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_tokens(text, a, b):
    """(id, first byte, last byte) of each token of both tokenizers, or nothing."""
    if not text:
        return [], []
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [i for i in range(256) if i not in printable]
    raw_a = [
        (i, bytes(ord(c) if ord(c) < 256 else hidden[ord(c) - 256] for c in a.id_to_token(i)))
        for i in a.encode(" " + text, add_special_tokens=False).ids
    ]
    raw_b = [
        (i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
        for i in b.encode(text)
    ]
    out = []
    for raw in (raw_a, raw_b):
        if b"".join(t for _, t in raw) != (" " + text).encode():
            return [], []
        tokens, at = [], 0
        for i, token in raw:
            tokens.append((i, at, at + len(token)))
            at += len(token)
        out.append(tokens)
    return tuple(out)


def plain_alignment(texts):
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    counts, found = Counter(), []
    for text in texts:
        ta, tb = plain_tokens(text, a, b)
        links, start = [], 0
        for i, s, e in ta:
            while start < len(tb) and tb[start][2] <= s:
                start += 1
            links += [(i, j) for j, s2, e2 in tb[start : start + e - s + 1] if s < e2 and s2 < e]
        groups, ends = [], sorted({t[2] for t in ta} & {t[2] for t in tb})
        for first, last in zip([0, *ends], ends):
            sides = [",".join(str(t[0]) for t in side if first < t[2] <= last) for side in (ta, tb)]
            groups.append("|".join(sides))
        counts.update(set(links))
        found.append((len(ta), len(tb), groups, links))
    best = Counter()
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return [
        (na, nb, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), ";".join(groups))
        for na, nb, groups, links in found
    ]


@pytest.fixture(scope="module")
def short_texts(texts):
    """The plain version takes the square of a text's length for its groups."""
    return [t if t is None or len(t) < 5000 else t[:3000] for t in texts] + ["a\x00b", "one ▁ marker", "<s>x</s><unk>", "a\r\n\tb"]


def test_alignment_equals_a_plain_walk_over_all_tokens(spark, short_texts):
    rows = [(i, t, 7, "x") for i, t in enumerate(short_texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a long, pair string").repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in align_documents(docs, *FILES).collect()}
    assert [found[i] for i in range(len(rows))] == plain_alignment(short_texts)


def test_repeated_ids_and_an_empty_table(spark):
    rows = [(1, "the cat"), (1, "the cat"), (1, "a dog"), (None, "the cat"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = align_documents(docs, *FILES)
    assert sorted((r.n_a, r.count_sum) for r in found.collect()) == [(0, 0), (2, 2), (2, 6), (2, 6), (2, 6)]
    assert align_documents(docs.limit(0), *FILES).count() == 0
    hashed = align_documents(docs.filter("doc_id = 2"), *FILES).collect()
    assert [tuple(r) for r in hashed] == [(2, 0, 0, 0, 0, 0, 0, "")]


def test_joins_give_the_same_rows_when_the_table_is_too_large_to_broadcast(spark):
    rows = spark.range(1000).selectExpr("if(id % 3 = 0, 0, id % 50) AS key", "id").filter("key <> 13")
    table = rows.groupBy("key").count().withColumnRenamed("count", "n")
    expected = sorted(map(tuple, rows.join(table, "key").select("key", "id", "n").collect()))
    for most in (5, 1000):
        assert sorted(map(tuple, join_by_frequency(rows, table, "key", "n", most).select("key", "id", "n").collect())) == expected
        assert sorted(map(tuple, join_small(rows, table, "key", most).select("key", "id", "n").collect())) == expected
