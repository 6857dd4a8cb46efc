"""Operators that look at one text at a time, against plain evaluations of the whole text."""

import os
import re
import zlib
from array import array
from collections import Counter

import numpy as np
import pytest

from veilgraph.llm import quality, rans, token_counts, token_files, unigram
from veilgraph.session import work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library(name):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(tokenizer(name))
    return lambda text: own.encode(text, add_special_tokens=False).ids


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


@pytest.mark.parametrize("n", [1, 5, 255, 257, 70_001, 700_000])
def test_blocks_of_token_ids_survive_a_round_trip(n):
    tokens = np.random.default_rng(n).zipf(1.3, n).clip(0, 49_000).astype(np.uint32)
    table = rans.Frequencies.from_bytes(rans.Frequencies.of(tokens).to_bytes())
    block = rans.encode_block(tokens, table)
    assert (rans.decode_block(block, table) == tokens).all()
    lanes, checkpoints = rans.HEADER.unpack_from(block)[1:3]
    stretch = lanes * rans.CHECKPOINT_ROWS
    for i in range(checkpoints):
        assert (rans.decode_block(block, table, i, i + 1) == tokens[i * stretch : (i + 1) * stretch]).all()


def test_a_damaged_block_is_noticed():
    tokens = np.arange(5000, dtype=np.uint32) % 700
    table = rans.Frequencies.of(tokens)
    block = bytearray(rans.encode_block(tokens, table))
    block[-len(block) // 3] ^= 1
    with pytest.raises((ValueError, IndexError)):
        rans.decode_block(bytes(block), table)


@pytest.mark.parametrize("frame_tokens", [1 << 22, 500])
def test_token_files_hold_what_the_library_gives(spark, docs, texts, monkeypatch, frame_tokens):
    monkeypatch.setattr(token_files, "FRAME_TOKENS", frame_tokens)
    path = work_dir(spark, "tokens")
    token_files.write_token_files(docs, path, tokenizer("word_bpe_49k.json"), 1)
    found = by_id(token_files.read_token_files(spark, path))
    encode, start = library("word_bpe_49k.json"), 0
    for i, text in enumerate(texts):
        ids = array("I", [*encode(text or ""), 1])
        row = found[i * 3]
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids), ids.tobytes()), repr(text)[:80]
        start += len(ids)


def test_words_with_their_own_way_have_the_ids_of_the_library():
    own = token_files.WordIds(tokenizer("word_bpe_49k.json"))
    words = [w for c in range(0x21, 0x600) for w in (chr(c), f"a{chr(c)}B", f"a{chr(c)}.", f"É{chr(c)}!") if len(w.encode().split()) == 1]
    assert [w for w in words if own[w.encode()] != own.whole(w.encode())] == []


def test_token_files_of_an_empty_table(spark, docs):
    path = work_dir(spark, "tokens")
    token_files.write_token_files(docs.filter("false"), path, tokenizer("word_bpe_49k.json"), 1)
    assert token_files.read_token_files(spark, path).count() == 0


def test_token_counts_are_those_of_the_library(docs, texts):
    found = by_id(token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json"), limit=100))
    encode = library("byte_bpe_50k.json")
    for i, text in enumerate(texts):
        n = len(encode(text or ""))
        assert tuple(found[i * 3]) == (i * 3, len((text or "").encode()), n, n > 100), repr(text)[:80]
    assert token_counts.count_tokens(docs.filter("false"), tokenizer("byte_bpe_50k.json")).count() == 0


def plain_measures(text):
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_measures(docs, texts):
    found = by_id(quality.measure(docs))
    for i, text in enumerate(texts):
        row, expected = found[i * 3], plain_measures(text or "")
        assert tuple(row)[1:6] == expected, repr(text)[:80]
        failed = expected[0] < 20 or 100 * expected[4] > 30 * expected[0]
        assert row.base_failed == failed and not (failed and row.kept)


def test_the_cascade_keeps_the_same_rows_in_any_order(docs, texts):
    kept = {r.doc_id for r in quality.keep_good(docs).collect()}
    assert kept == {r.doc_id for r in quality.keep_good(docs, tuple(reversed(quality.BASE_RULES + quality.STYLE_RULES))).collect()}
    counted = {r.doc_id for r in quality.keep_good(docs, quality.COUNTED_BASE_RULES + quality.STYLE_RULES).collect()}
    assert counted == {r.doc_id for r in quality.measure(docs).filter("kept").collect()}
    assert {texts[i // 3][0] for i in kept - counted} == {"这"}  # measured in words as spaces set them off
    assert quality.keep_good(docs.filter("false")).columns == docs.columns


def rejecting(text):
    """Names of the rules that reject a text."""
    return {r.name for r in quality.BASE_RULES + quality.STYLE_RULES if r.rejects(quality.Text(text))}


def test_repeated_lines_are_judged_by_their_share_of_the_text():
    long = " ".join(f"word{i}" for i in range(120))
    assert rejecting(f"A short line.\n{long}\nA short line.") == set()
    lines = [" ".join(f"{a}{i}" for i in range(7)) for a in ("one", "two", "three")]
    assert "repeated lines" in rejecting("\n".join(lines * 2))


def test_rules_fit_other_scripts():
    russian = "Компания IBM сегодня открыла новый центр, где {} инженеров будут изучать языки и писать программы для школ, больниц и библиотек всей страны."
    assert rejecting(russian) == set()
    assert "capitals" in rejecting(russian.upper())
    assert rejecting("今天天气很好，我们一起去公园散步。孩子们在湖边放风筝，老人坐在树下喝茶聊天，大家都觉得这个周末过得非常愉快。") == set()
    assert rejecting("วันนี้อากาศดีมาก เราไปเดินเล่นที่สวนสาธารณะด้วยกัน เด็กๆเล่นว่าวอยู่ริมทะเลสาบ") == set()
    assert "few words" in rejecting("今天天气很好。")
    assert "word length" in rejecting(" ".join(["ж" * 30] * 5 + [f"{i}" + "ы" * 30 for i in range(20)]))


def test_words_repeated_in_a_row():
    words = [f"word{i}" for i in range(30)]
    assert rejecting(" ".join(w for w in words for _ in range(5))) == {"repeated words"}
    assert rejecting(" ".join([*words, "that", "that", *words[:5]])) == set()


def test_viterbi_finds_the_best_of_all_segmentations():
    pieces = ["▁", "a", "b", "ab", "▁a", "ba", "aba", "bb", "é"]
    scores = [-3.0, -2.0, -2.5, -3.1, -3.3, -3.2, -5.0, -4.0, -6.0]
    own = unigram.Unigram([*pieces, *(f"<{i}>" for i in range(256))], [*scores, *[0.0] * 256], range(len(pieces), len(pieces) + 256))

    def best(text):
        if not text:
            return 0.0
        options = [s + best(text[len(p) :]) for p, s in zip(pieces, scores) if text.startswith(p)]
        return max([*options, own.byte_score * len(text[0].encode()) + best(text[1:])])

    for text in ("abab", "bbab", "abéab", "xaba", "ü", "baab"):
        ids = own.encode(text)
        total = sum(scores[i] if i < len(pieces) else own.byte_score for i in ids)
        assert total == pytest.approx(best("▁" + text)) and own.decode(ids.tolist()) == text


def test_pieces_decode_to_the_text(docs, texts):
    model = tokenizer("piece_bpe_32k.model")
    rows = by_id(unigram.decode_pieces(unigram.encode_pieces(docs, model), model))
    assert [rows[i * 3].decoded for i in range(len(texts))] == [t or "" for t in texts]
    assert all(r.restored for r in unigram.encode_documents(docs, model).collect())


def test_checksums_are_unsigned(spark, docs):
    from veilgraph.llm.queries import F

    ids = array("I", [5, 6, 7]).tobytes()
    assert spark.range(1).select(F.crc32(F.lit(bytearray(ids)))).first()[0] == zlib.crc32(ids)
