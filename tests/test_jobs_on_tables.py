"""Approximate, validation and streaming jobs against exact answers on the sample tables."""

import os
from collections import Counter

import pytest

from cinelink import jobs
from cinelink.operators.linkage import article_title_keys
from cinelink.plans import films as P
from cinelink.schemas import FILM_COLUMNS, FILM_NAMES

import reference_parsers as ref
from helpers import bag


@pytest.fixture(params=["sf0.1", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_article_keys(spark, folder):
    keyed = jobs.article_title_keys(spark, folder)
    exact = Counter(r.title_key for r in keyed.select("title_key").collect())
    n = sum(exact.values())
    distinct = len([k for k in exact if k is not None])
    est = jobs.approx_distinct_article_keys(spark, folder).first().keys
    assert abs(est - distinct) <= 0.05 * distinct
    heavy = {r.title_key: r.articles for r in jobs.approx_top_article_keys(spark, folder).collect()}
    for key, count in exact.items():
        if key is not None and count > 0.002 * n:
            assert key in heavy
    for key, count in heavy.items():
        assert exact[key] >= 0.0005 * n and abs(count - exact[key]) <= 0.001 * n


def test_approx_ratio_quantiles(spark, folder):
    ratios = sorted(r.ratio for r in P.eligible_films(spark.read.parquet(os.path.join(folder, "films.parquet"))).collect())
    n = len(ratios)
    rows = jobs.approx_ratio_quantiles(spark, folder).collect()
    assert sorted(r.q for r in rows) == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for r in rows:
        assert r.ratio in ratios
        lo = ratios.index(r.ratio) + 1
        hi = n - ratios[::-1].index(r.ratio)
        assert lo - 0.01 * n - 1 <= r.q * n <= hi + 0.01 * n + 1


def test_film_csv_rejects(spark, folder):
    raw = spark.read.parquet(os.path.join(folder, "film_csv.parquet")).collect()
    want = []
    for rec in raw:
        fields = ref.csv_fields(rec.record)
        bad = [name for i, (name, kind) in enumerate(FILM_COLUMNS)
               if i < len(fields) and fields[i] != "" and ref.typed_value(fields[i], kind) is None]
        if len(fields) < 24 or bad:
            want.append((rec.record_no, len(fields) < 24, bad))
    got = [(r.record_no, r.short, list(r.bad_columns)) for r in jobs.film_csv_rejects(spark, folder).collect()]
    assert sorted(got) == sorted(want)


def test_article_xml_rejects(spark, folder):
    import xml.etree.ElementTree as ET

    want = {}
    for rec in spark.read.parquet(os.path.join(folder, "article_xml.parquet")).collect():
        try:
            root = ET.fromstring(rec.doc)
        except ET.ParseError:
            want[rec.doc_no] = "malformed"
            continue
        title, url = root.find("title"), root.find("url")
        if root.tag != "doc":
            want[rec.doc_no] = "malformed"
        elif title is None or not (title.text or "").strip():
            want[rec.doc_no] = "no_title"
        elif url is None or not (url.text or "").strip():
            want[rec.doc_no] = "no_url"
    assert {r.doc_no: r.problem for r in jobs.article_xml_rejects(spark, folder).collect()} == want


def test_untyped_records(spark, folder):
    raw = spark.read.parquet(os.path.join(folder, "film_csv.parquet")).collect()
    want = []
    for rec in raw:
        fields = ref.csv_fields(rec.record)
        want.append(tuple((fields[i] or None) if i < len(fields) else None for i in range(len(FILM_NAMES))))
    assert bag(jobs.read_film_csv_untyped(spark, folder).collect()) == bag(want)


def test_streams_match_batch_jobs(spark, folder):
    delivered = jobs.read_film_csv_typed(spark, folder)
    arts = spark.read.parquet(os.path.join(folder, "articles.parquet"))
    batch = P.link_all_films(delivered, arts).collect()
    assert bag(jobs.stream_link_new_films(spark, folder).collect()) == bag(batch)
    tiers = Counter(r.tier for r in batch)
    assert {r.tier: r.films for r in jobs.stream_match_funnel(spark, folder).collect()} == {
        t: tiers.get(t, 0) for t in (1, 2, 3, None)}
    staged = jobs.stream_stage_article_xml(spark, folder)
    assert bag(staged.collect()) == bag(jobs.stage_article_xml(spark, folder).collect())
    want_counts = Counter(r.title_key for r in article_title_keys(staged).collect())
    got_counts = {r.title_key: r.articles for r in jobs.stream_article_key_counts(spark, folder).collect()}
    assert got_counts == dict(want_counts)
    assert bag(jobs.stream_stage_film_csv(spark, folder).collect()) == bag(jobs.stage_film_csv(spark, folder).collect())


def test_exports_return_the_report(spark, folder):
    import json

    report = jobs.film_report(spark, folder).collect()
    as_json = [tuple(json.dumps(v, separators=(",", ":"), ensure_ascii=False) if isinstance(v, list) else v for v in r)
               for r in report]
    assert bag(jobs.write_report_csv(spark, folder).collect()) == bag(as_json)
    assert bag(jobs.write_report_jdbc(spark, folder).collect()) == bag(report)
    assert bag(jobs.read_report_jdbc(spark, folder).collect()) == bag(report)


def test_publish_builds_the_report_from_raw_deliveries(spark, folder):
    from cinelink.sources.csv import parse_film_records
    from cinelink.sources.staging import article_rows

    films = parse_film_records(spark.read.parquet(os.path.join(folder, "film_csv.parquet")))
    articles = article_rows(spark.read.parquet(os.path.join(folder, "article_xml.parquet")))
    want = P.film_report(films, articles).collect()
    assert bag(jobs.publish_film_report(spark, folder).collect()) == bag(want)
    assert bag(jobs.publish_film_report(spark, folder).collect()) == bag(want)
