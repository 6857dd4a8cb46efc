"""A small corpus made up for these tests, with rows that are odd on purpose."""

import random

import pytest

ODD_TEXTS = [
    None, "", " ", "\n\n", "x", "Eén  woord\u00a0of\u2003twee\u3000", "tab\tand\x0bvertical\x0cfeed\r\n", "a\x1cb\x85c\u200bd",
    "it's I'LL don't 123 4,567 --- !!", "naïve café H\u0331 İstanbul ΣΑΣ", "🙂🙂 梦想 ▁marker ▁▁", "<|endoftext|>  <|startoftext|> <| \\ <\\|",
    "  leading and trailing  ", "two  spaces   three\n\n\nlines \n x", "12.5 % $ # & |", "word " * 400, "ab" * 30000,
    "这里写的是一段没有空格的长文字。" + "".join(map(chr, range(0x4E00, 0x4F00))),
]


def prose(rng: random.Random, n: int) -> list[str]:
    parts = ["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Prose, exact and near copies of some of it in groups up to 40, a passage that many share, and odd texts."""
    rng = random.Random(5)
    out: list[str | None] = [" ".join(prose(rng, rng.randint(1, 250))) for _ in range(60)]
    passage = prose(rng, 60)
    out += [" ".join(prose(rng, rng.randint(2, 60)) + passage + prose(rng, rng.randint(2, 20))) for _ in range(40)]
    for size in (2, 3, 40):
        base = prose(rng, 150)
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = "changed"
            out.append(" ".join(copy))
    out += [out[0], out[0].upper(), out[1].replace(" ", "\n "), *ODD_TEXTS, *ODD_TEXTS[:6]]
    rng.shuffle(out)
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The corpus with a null source, and columns named like those that operators make."""
    rows = [(i * 3, t, ["b", "a", None, "ä"][i % 4], i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_tokens long, value string").repartition(5)
