"""Turns raw documents into packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.llm import mixing, packing, passages, simhash, toxicity
from ledgerlake.llm.queries import SOURCE_WEIGHTS, tokenizer_file
from ledgerlake.session import new_run_dir


ROW = "__row"


def with_row_key(docs: DataFrame) -> DataFrame:
    """Rows by a hash of id and text, so that repeated or missing ids cannot mix them up."""
    return docs.withColumn(ROW, F.xxhash64("doc_id", "text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the labels does not find toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_toxicity(docs, model, score_col="__toxicity").where("__toxicity < 0.5").drop("__toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked: that with the smallest id."""
    keyed = with_row_key(docs)
    groups = simhash.near_duplicates(keyed.withColumn("__place", F.struct("doc_id", ROW)), id_col="__place")
    first = groups.select(F.col(f"component_id.{ROW}").alias(ROW)).distinct()
    return keyed.join(first, ROW, "left_semi").dropDuplicates([ROW]).drop(ROW)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each passage that several share left only in the first of them."""
    cut = passages.remove_passages(docs, passages.repeated_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: left out, once or repeated."""
    keyed = with_row_key(docs)
    mix, _ = mixing.mix_sources(keyed, SOURCE_WEIGHTS, id_col=ROW)
    repeats = mix.where("repeats > 0").groupBy(ROW).agg(F.max("repeats").cast("int").alias("__repeats"))
    return (keyed.join(repeats, ROW).withColumn("__repeat", F.explode(F.sequence(F.lit(1), "__repeats")))
            .select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all pieces of the documents in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [("toxicity", drop_toxic), ("near copies", drop_near_copies), ("repeated passages", cut_repeated_passages),
          ("source mix", mix_to_weights), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each is written in the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
