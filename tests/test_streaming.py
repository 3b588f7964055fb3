import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cinelink import jobs
from cinelink.sources.csv import parse_film_records
from cinelink.sources.staging import article_rows
from cinelink.streaming import linking

from helpers import bag
from test_sources import record


def drop_files(spark, folder, rows, ddl, start):
    """Deliver rows as one Parquet file per row, named in arrival order."""
    names = [part.split()[0] for part in ddl.split(",")]
    types = {"bigint": pa.int64(), "string": pa.string()}
    schema = pa.schema([(n, types[part.split()[1]]) for n, part in zip(names, ddl.split(","))])
    os.makedirs(folder, exist_ok=True)
    for i, row in enumerate(rows):
        table = pa.Table.from_pylist([dict(zip(names, row))], schema=schema)
        pq.write_table(table, f"{folder}/part-{start + i:05d}.parquet")


def test_candidate_tables_have_a_file_per_bucket_and_leave_the_catalog(spark, scratch):
    arts = spark.createDataFrame([(f"Wikipedia: T{i}{' (1999 film)' * (i % 2)}", f"u{i}", "a") for i in range(400)],
                                 "title string, url string, abstract string")
    with linking.candidate_tables(arts.repartition(16), scratch + "/cands", buckets=4) as (dated, fallback):
        assert (dated.count(), fallback.count()) == (200, 200)
        for name in ("dated", "fallback"):
            assert len([f for f in os.listdir(f"{scratch}/cands/{name}") if f.endswith(".parquet")]) <= 4
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("cinelink_candidates_")]


@pytest.fixture(params=["file", "folder"])
def deliveries(request, spark, scratch):
    """Both raw tables, each as one file or as a folder of three, and staged tables without rows of the same titles."""
    parts = 3 if request.param == "folder" else 1
    records = [(i, record(id=str(i), title=f"T{i}", budget="2000000", revenue="9000000", release_date="1999-01-01")) for i in range(6)]
    docs = [(i, f"<doc><title>Wikipedia: T{i} (1999 film)</title><url>u{i}</url><abstract>a</abstract></doc>") for i in range(6)]
    for name, rows, keys in (("film_csv", records, ("record_no", "record")), ("article_xml", docs, ("doc_no", "doc"))):
        tables = [pa.Table.from_pylist([dict(zip(keys, row)) for row in rows[i::parts]]) for i in range(parts)]
        if parts > 1:
            os.makedirs(f"{scratch}/{name}.parquet")
        for i, table in enumerate(tables):
            pq.write_table(table, f"{scratch}/{name}.parquet" + f"/part-{i}.parquet" * (parts > 1))
    spark.createDataFrame([("Wikipedia: T0 (1999 film)", "s", "a")], "title string, url string, abstract string").write.parquet(f"{scratch}/articles.parquet")
    parse_film_records(spark.createDataFrame([(0, record(id="9", title="Staged"))], "record_no bigint, record string")).write.parquet(f"{scratch}/films.parquet")
    return scratch


def test_key_counts_of_a_delivered_table(spark, deliveries):
    assert bag(jobs.stream_article_key_counts(spark, deliveries).collect()) == bag([(f"t{i}", 1) for i in range(6)])


def test_links_of_a_delivered_table(spark, deliveries):
    rows = jobs.stream_link_new_films(spark, deliveries).select("id", "url").collect()
    assert bag(rows) == bag([(0, "s"), *[(i, None) for i in range(1, 6)]])


def test_match_funnel_of_a_delivered_table(spark, deliveries):
    assert bag(jobs.stream_match_funnel(spark, deliveries).collect()) == bag([(1, 1), (2, 0), (3, 0), (None, 5)])


def test_report_after_delivered_tables(spark, deliveries, monkeypatch):
    published = f"{deliveries}/published"  # files take the place of the database table
    monkeypatch.setattr(jobs, "publish", lambda report, url: report.write.mode("overwrite").parquet(published))
    monkeypatch.setattr(jobs, "read_report", lambda spark, url: spark.read.parquet(published))
    rows = jobs.stream_publish_report(spark, deliveries).select("id", "url").collect()
    assert bag(rows) == bag([(0, "s"), *[(i, f"u{i}") for i in range(1, 6)]])


def test_staging_of_a_delivered_article_table(spark, deliveries):
    assert bag(jobs.stream_stage_article_xml(spark, deliveries).select("url").collect()) == bag([(f"u{i}",) for i in range(6)])


def test_staging_of_a_delivered_film_table(spark, deliveries):
    assert bag(jobs.stream_stage_film_csv(spark, deliveries).select("id").collect()) == bag([(i,) for i in range(6)])
