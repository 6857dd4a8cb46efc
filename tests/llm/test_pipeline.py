"""The whole pipeline, and which rows stay when ids or whole rows repeat."""

import random

import corpus_pipeline
from veilgraph.llm import exact_dups, near_dups, unigram
from veilgraph.llm.keeping import keep_one_of_each
from veilgraph.llm.queries import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ba", "lo", "ne", "ti", "su"], k=3)) for _ in range(n))


def kept(spark, rows, search):
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], SCHEMA).repartition(3)
    out = keep_one_of_each(docs, search(docs))
    assert out.columns == docs.columns
    return sorted((r.doc_id is not None, r.doc_id, r.text or "") for r in out.collect())


def test_texts_that_share_an_id_are_judged_apart(spark):
    a, b = prose(1), prose(2)
    rows = [(3, a), (5, a + " end"), (5, b), (9, b + " end"), (7, prose(3)), (7, prose(3)), (None, prose(4)), (None, None)]
    near = kept(spark, rows, near_dups.near_groups)
    assert near == sorted((i is not None, i, t or "") for i, t in [(3, a), (5, b), (7, prose(3)), (None, prose(4)), (None, None)])
    rows = [(3, a), (5, a), (5, b), (9, b.replace(" ", "  ")), (7, prose(3)), (7, prose(3))]
    exact = kept(spark, rows, exact_dups.exact_groups)
    assert exact == sorted((True, i, t) for i, t in [(3, a), (9, b.replace(" ", "  ")), (7, prose(3))])


def test_pipeline_from_documents_to_pieces(spark, tmp_path):
    texts = [prose(i).capitalize() + "." for i in range(30)]
    rows = list(enumerate(texts))
    rows += [(100 + i, t.replace(" ", "\n", 1)) for i, t in rows[:5]] + [(200 + i, t + " more") for i, t in rows[5:10]]
    rows += [(300, "too short"), (301, "# % | " * 50), (302, None), rows[20]]
    table = spark.createDataFrame([(i, t, "en", f"src{i % 3}", len(t or "")) for i, t in rows], SCHEMA)
    table.repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = {(r.doc_id, r.decoded) for r in unigram.decode_pieces(found, model).collect()}
    assert decoded and {t for _, t in decoded} <= set(texts) and all(texts[i] == t for i, t in decoded)
    kept_texts = corpus_pipeline.drop_near_copies(spark, corpus_pipeline.drop_exact_copies(
        spark, corpus_pipeline.drop_poor_texts(spark, table, ""), ""), "")
    assert sorted(r.doc_id for r in kept_texts.collect()) == list(range(30))
