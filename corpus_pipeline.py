"""Preparing a raw document table for training, stage by stage.

Documents that fail the quality rules go; of near copies one stays; passages
that an earlier document has are cut; documents with benchmark passages go;
what is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.bpe import read_vocabulary, round_trip
from cumulus.llm.decontamination import without_leaks
from cumulus.llm.near_duplicates import near_duplicates
from cumulus.llm.passages import remove_repeats
from cumulus.llm.quality import keep_good
from cumulus.llm.staging import stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every rule of the standard policy."""
    return keep_good(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    others = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that a document with a smaller id has too."""
    cut = remove_repeats(docs).select(docs.columns)
    return cut.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def no_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    # A digest stands for the text, which then need not wait beside its tokens.
    digest = lambda text: F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)
    named = docs.select("doc_id", "lang", "source", "text", digest("text").alias("digest"))
    return round_trip(named, read_vocabulary("byte_bpe_50k.json")).select(
        "doc_id", "lang", "source", F.size("tokens").alias("n_tokens"), "tokens",
        (digest("decoded") == F.col("digest")).alias("decodes"))


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", one_of_each_group),
    ("repeated passages", new_passages),
    ("benchmark passages", no_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each stored before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
