"""Streaming linkage and running counts.

New film deliveries are linked to a static, staged article table as they
arrive. The articles are reduced once, before the stream starts, to their best
candidates per title key and year slot, stored as two tables bucketed by their
join keys (dated tier-1 candidates by key and year, fallback candidates by key).
Each micro-batch then joins its new films to those tables: the bucketed scans
need no shuffle, so only the batch's own rows move, and the dump is never re-read.

Running counts use stateful aggregation in update mode. Each batch's changed
counts are written to their own folder named by batch id (rewriting the same
folder if a batch is replayed), and the current counts are the values from the
latest batch per group.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelink.functions.fields import release_year
from cinelink.functions.text import film_title_key
from cinelink.operators.linkage import FALLBACK_SLOT, article_candidates, article_title_keys, lookup_candidates
from cinelink.sources.csv import parse_film_records
from cinelink.sources.xml import parse_xml_documents
from cinelink.streaming.staging import DOCUMENTS_DDL, FILM_RECORDS_DDL, read_raw_stream

LINK_COLUMNS = ["id", "title_key", "year", "tier", "url", "abstract"]


@contextmanager
def candidate_tables(articles: DataFrame, target: str, buckets: int | None = None) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Reduce staged articles to best candidates, in two tables below ``target`` for as long as a stream runs.

    Gives (dated, fallback): tables bucketed by (title_key, slot) and by title_key, in
    ``buckets`` buckets (default: the session's shuffle partitions) of one file each, registered
    in the session catalog under names unique to this call. The articles are scanned once. At the
    end the tables leave the catalog; their files stay.
    """
    spark = articles.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cands = article_candidates(article_title_keys(articles)).persist()
    tag = uuid.uuid4().hex[:12]
    dated = cands.where(F.col("slot") != FALLBACK_SLOT).select("title_key", "slot", "b1")
    fallback = cands.where(F.col("slot") == FALLBACK_SLOT).select("title_key", "b2", "b3")
    tables = {name: f"cinelink_candidates_{name}_{tag}" for name in ("dated", "fallback")}
    try:
        for name, frame, keys in (("dated", dated, ["title_key", "slot"]), ("fallback", fallback, ["title_key"])):
            # Dealt out as the buckets are, so that each bucket is one task's single file.
            out = frame.repartition(n, *keys).write.mode("overwrite").bucketBy(n, *keys).sortBy(*keys)
            out.option("path", f"{target}/{name}").saveAsTable(tables[name])
        cands.unpersist()
        yield spark.table(tables["dated"]), spark.table(tables["fallback"])
    finally:
        cands.unpersist()
        for table in tables.values():
            spark.sql(f"DROP TABLE IF EXISTS {table}")


def new_film_triples(records: DataFrame) -> DataFrame:
    """Distinct (id, title_key, year) of delivered film records with a known id (stateful dedupe)."""
    films = parse_film_records(records)
    triples = films.where(F.col("id").isNotNull()).select(
        "id", film_title_key("title").alias("title_key"), release_year("release_date").alias("year")
    )
    return triples.dropDuplicates(["id", "title_key", "year"])


def linked_stream(spark: SparkSession, source: str, candidates: tuple[DataFrame, DataFrame],
                  pattern: str | None = None, max_files: int | None = None) -> DataFrame:
    """New, deduplicated (id, title_key, year) film triples from a stream of raw records, linked."""
    raw = read_raw_stream(spark, source, FILM_RECORDS_DDL, pattern, max_files)
    dated, fallback = candidates
    return lookup_candidates(new_film_triples(raw), dated, fallback).select(*LINK_COLUMNS)


def start_film_linking(
    spark: SparkSession, source: str, candidates: tuple[DataFrame, DataFrame], sink: str, checkpoint: str,
    pattern: str | None = None, max_files: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Link arriving film records; each new (id, title_key, year) is appended to ``sink`` once."""
    linked = linked_stream(spark, source, candidates, pattern, max_files)
    return (
        linked.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
        .queryName("link_new_films").trigger(**(trigger or {"availableNow": True})).start(sink)
    )


def _versioned_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")

    return write


def _start_running_counts(counts: DataFrame, sink: str, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    return (
        counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).queryName(name)
        .foreachBatch(_versioned_writer(sink)).trigger(**(trigger or {"availableNow": True})).start()
    )


def latest_counts(spark: SparkSession, sink: str, keys: list[str], value: str) -> DataFrame:
    """Current running counts: per group, the value written by the latest batch."""
    rows = spark.read.option("basePath", sink).parquet(f"{sink.rstrip('/')}/batch_id=*")
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(*keys, value)


def start_match_funnel(
    spark: SparkSession, source: str, candidates: tuple[DataFrame, DataFrame], sink: str, checkpoint: str,
    pattern: str | None = None, max_files: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Running count of newly delivered, deduplicated films per winning tier (null: unmatched)."""
    linked = linked_stream(spark, source, candidates, pattern, max_files)
    counts = linked.groupBy("tier").agg(F.count(F.lit(1)).alias("films"))
    return _start_running_counts(counts, sink, checkpoint, trigger, "match_funnel")


def start_article_key_counts(
    spark: SparkSession, source: str, sink: str, checkpoint: str,
    pattern: str | None = None, max_files: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Running count of arriving dump documents per article title key (null is one group)."""
    raw = read_raw_stream(spark, source, DOCUMENTS_DDL, pattern, max_files)
    keyed = article_title_keys(parse_xml_documents(raw).select("title"))
    counts = keyed.groupBy("title_key").agg(F.count(F.lit(1)).alias("articles"))
    return _start_running_counts(counts, sink, checkpoint, trigger, "article_key_counts")
