"""Jobs over a folder of text tables; each takes (spark, data_dir) and returns a row per input row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelink.llm.decontamination import find_benchmark_passages, hit_words, is_contaminated
from cinelink.llm.exact_copies import find_copies
from cinelink.llm.near_copies import find_near_copies
from cinelink.llm.pieces import count_pieces, encode_texts, read_vocabulary
from cinelink.llm.quality import is_held_out, score_quality, train_quality_model
from cinelink.llm.repeats import remove_earlier_passages
from cinelink.llm.secrets import find_secrets
from cinelink.llm.top_matches import top_matches
from cinelink.llm.toxicity import score_toxicity
from cinelink.llm.warc import read_captures, write_archives
from cinelink.workspace import fresh_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def removed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of 50 bytes or more from earlier documents, with a digest of the rest."""
    return remove_earlier_passages(_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: counts of the basic kinds, a digest of their spans, and all spans."""
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = {f"n_{kind}": F.size(of(kind)).cast("long") for kind in ("assign", "access", "hex")}
    return (
        find_secrets(_table(spark, data_dir, "documents"))
        .withColumns(counts)
        .select(F.col("id").alias("doc_id"), *counts, F.sha2(_span_list(of("assign", "access", "hex")), 256).alias("base_sha256"), _span_list(F.col("spans")).alias("spans"))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document are passages of benchmark items, of which items, and whether that spoils it."""
    found = find_benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.withColumn("n_hit", hit_words(F.col("spans"))).select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each group of texts that are equal but for white space."""
    return find_copies(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files, read these back, and tell how each page was recorded."""
    path = fresh_dir(spark, "page-archive")
    write_archives(_table(spark, data_dir, "pages"), path)
    page = lambda column: F.regexp_extract(column, "^<urn:page:(-?[0-9]+)>$", 1)
    return read_captures(spark, path, with_payload=False).select(
        F.col("metadata.fields")["page-id"].cast("long").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.type").alias("record_type"),
        page(F.col("response.refers_to")).cast("long").alias("refers_to"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and which one stands for each group."""
    found = find_near_copies(_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")


def _judged(scores: DataFrame, least: float) -> DataFrame:
    return scores.select(F.col("id").alias("doc_id"), is_held_out("id").alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is of good quality, learnt from the labels that are not held out."""
    documents = _table(spark, data_dir, "documents")
    return _judged(score_quality(documents, train_quality_model(documents, _table(spark, data_dir, "labels"))), 0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is toxic, learnt from the labels that are not held out."""
    return _judged(score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")), 0.5)


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of each document, and the text that they give back."""
    encoded = encode_texts(_table(spark, data_dir, "documents"), read_vocabulary(), decode=True)
    return encoded.select(F.col("id").alias("doc_id"), F.size("pieces").cast("long").alias("n_pieces"), "pieces", "text")


def piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of pieces in each document."""
    return count_pieces(_table(spark, data_dir, "documents"), read_vocabulary()).withColumnRenamed("id", "doc_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors by inner product for every twentieth vector id."""
    return top_matches(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0).withColumnRenamed("match_id", "vec_id")
