"""The operators of this package applied to whole tables, each from ``root``, the
folder of a corpus."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilgraph.llm import alignment, chat, decontamination, exact_dups, importance, language, mixing, near_dups, quality, token_counts, token_files, unigram, url_rules
from veilgraph.session import work_dir

END_OF_DOCUMENT = 1


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and describe each document as read back:
    its place in the corpus, its number of tokens and a checksum of their ids."""
    path = work_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document. A third of the documents, by a checksum of
    their ids, is held out: the model learns from the others."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit_language_model(docs.filter(~held_out))
    found = language.predict_language(F.col("text"), model)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def token_counts_by_document(spark: SparkSession, root: str) -> DataFrame:
    """How many tokens every document has, and which exceed a context of 1,024."""
    return token_counts.count_tokens(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def quality_measures(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document, and whether the rules keep it."""
    return quality.measure(_table(spark, root, "documents"))


def pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether decoding gave its text back."""
    docs = _table(spark, root, "documents")
    model = tokenizer_file("piece_bpe_32k.model")
    return unigram.encode_documents(docs, model).select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "restored")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return near_dups.near_groups(_table(spark, root, "documents"), words=4)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages the URL rules allow or block, and by which rule."""
    return url_rules.judge_urls(_table(spark, root, "pages"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe each as read back from its windows: its
    turns, the texts under the loss mask, and the size of the formatted text."""
    read = chat.read_windows(chat.format_windows(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    part = F.struct("window", turns.alias("turns"), F.array_join("targets", "").alias("targets"))
    whole = read.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"), F.sum(F.char_length("text")).alias("formatted_chars"),
        F.sort_array(F.collect_list(part)).alias("parts"),
    )
    loss = F.array_join("parts.targets", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars",
    )


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources takes of each document."""
    mix = mixing.plan_mix(_table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are copies of others but for white space, and which one stays."""
    return exact_dups.exact_groups(_table(spark, root, "documents"), hash_all=True)


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a SentencePiece model line up in every document."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    digest = F.when(F.length("groups") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.align_documents(_table(spark, root, "documents"), *files, groups=digest).withColumnRenamed("groups", "groups_sha256")


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Draw the twentieth of all documents that looks most like the texts of the benchmark."""
    return importance.draw_like_target(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents contain ten words in a row, or all words, of a benchmark item."""
    leaks = decontamination.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return leaks.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
