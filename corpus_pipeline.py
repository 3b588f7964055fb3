"""Prepare a text collection for training: each stage works on the documents that the one before it kept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelink.llm.decontamination import find_benchmark_passages, hit_words, is_contaminated
from cinelink.llm.exact_copies import drop_copies
from cinelink.llm.near_copies import drop_near_copies
from cinelink.llm.pieces import encode_texts, read_vocabulary
from cinelink.llm.quality import keep_good_texts, train_quality_model
from cinelink.workspace import fresh_dir


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the folder's labels."""
    return keep_good_texts(docs, train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose texts are equal but for white space."""
    return drop_copies(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def uncontaminated_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are passages of the folder's benchmark; others stay as they are."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    spoilt = found.where(is_contaminated(hit_words(F.col("spans")), F.col("n_words"))).select(F.col("id").alias("doc_id")).checkpoint()
    return docs.join(spoilt, "doc_id", "left_anti").select(docs.columns)


def encoded_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of each document that is left, and the text they give back."""
    return encode_texts(docs, read_vocabulary(), decode=True).withColumnRenamed("id", "doc_id")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_texts),
    ("exact_copies", distinct_texts),
    ("near_copies", dissimilar_texts),
    ("benchmark", uncontaminated_texts),
    ("encode", encoded_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written as Parquet and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}-{name}")
        docs = spark.read.parquet(f"{folder}/{number}-{name}")
    return docs
