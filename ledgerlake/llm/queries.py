"""Corpus jobs over the stored tables: each reads whole tables and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerlake.llm import html_text, mixing, packing, passages, quality, simhash, token_files, toxicity, url_filter, vectors
from ledgerlake.llm.url_filter import Rule
from ledgerlake.session import new_run_dir

#: Which hosts and paths are blocked or allowed whatever links to them.
URL_RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
             Rule("allow", "org", "/fr/")]

#: Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = (3, 1, 2)


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies that it belongs to."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", simhash.fingerprint_hex(groups["fingerprint"]).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, and list each document as the files hold it."""
    manifest = token_files.write_token_files(_table(spark, folder, "documents"), new_run_dir(spark, "tokens"),
                                             tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_files.read_documents(spark, manifest)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and a verdict for every document, by base rules and by its distance from its language."""
    return quality.score_quality(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, by rules for its url or by how its host is linked."""
    return url_filter.filter_urls(_table(spark, folder, "pages"), URL_RULES)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(_table(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times the corpus."""
    mix, sources = mixing.mix_sources(_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    targets = spark.createDataFrame(sources, "name string, source_size long, target double")
    return (mix.join(F.broadcast(targets), F.get("sources", F.lit(0)).eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")))


def _held_out() -> Column:
    """A fifth of the ids, whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of four fifths of the ids."""
    docs = _table(spark, folder, "documents").withColumn("held_out", F.coalesce(_held_out(), F.lit(False)))
    labels = _table(spark, folder, "labels").where(~_held_out())
    model = toxicity.train(docs, labels)
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Where each passage lies that several documents share, and which document keeps it."""
    return passages.repeated_passages(_table(spark, folder, "documents")).drop("row_key")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """How many near duplicates each embedding has, and the group that it belongs to."""
    return vectors.near_duplicate_vectors(_table(spark, folder, "embeddings"))
