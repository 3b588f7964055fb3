"""What is stored and updated by deliveries: links and dump profiles; and estimated revenues."""

import math
import os
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from cinelink import jobs
from cinelink.plans import films as P
from cinelink.plans.estimates import estimate_film_revenue
from cinelink.sources import staging
from cinelink.sources.csv import parse_film_records

import reference_parsers as ref
from helpers import bag
from test_brute_force import article_parts, sample
from test_returns import kept_films


def test_links_after_deliveries(spark, sample):
    folder = sample[0]
    rows = jobs.relink_changed_films(spark, folder).collect()
    merged = P.link_all_films(jobs.merge_new_films(spark, folder), jobs.merge_new_articles(spark, folder)).collect()
    before = {tuple(r) for r in jobs.link_all_films(spark, folder).collect()}
    assert bag(rows) == bag([(*r, tuple(r) not in before) for r in merged])
    assert {r.changed for r in rows} == {True, False}


@pytest.mark.parametrize("stop_at", [0, 1, 2, 3])
def test_links_in_either_order_and_after_a_stop(spark, data_root, scratch, monkeypatch, stop_at):
    """Two deliveries of each kind, the articles first; one replacement of a table fails and its delivery is repeated."""
    folder = os.path.join(data_root, "sf0.001")
    films, articles = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("films", "articles"))
    records, docs = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("film_csv", "article_xml"))
    typed = parse_film_records(records)
    # The catalog's own films and articles come again under other titles, so links are won and lost.
    moved = films.withColumn("title", F.when(F.col("id") % 3 == 0, F.lit("Lantern Road")).otherwise(F.concat("title", F.lit("s")))).where("id % 2 = 0")
    first, second = docs.where("doc_no % 2 = 0"), docs
    steps = [(jobs.deliver_articles, first), (jobs.deliver_films, moved), (jobs.deliver_articles, second), (jobs.deliver_films, typed)]
    jobs.new_link_store(films, articles, scratch)
    replace, done = staging.replace_staged, []

    def stop(*args):
        done.append(args[1])
        if len(done) == stop_at + 2:
            raise KeyboardInterrupt
        return replace(*args)

    monkeypatch.setattr(staging, "replace_staged", stop)
    for deliver, delivery in steps:
        try:
            links = deliver(spark, scratch, delivery)
        except KeyboardInterrupt:
            links = deliver(spark, scratch, delivery)
    want = P.link_all_films(spark.read.parquet(f"{scratch}/films"), spark.read.parquet(f"{scratch}/articles"))
    assert bag(links.collect()) == bag(want.collect())


def test_dump_statistics(spark, sample):
    folder, _, articles = sample
    docs = [ref.xml_doc(r.doc) for r in spark.read.parquet(f"{folder}/article_xml.parquet").collect()]
    deliveries = {"articles": [(a["title"], a["url"], a["abstract"]) for a in articles], "article_xml": [d for d in docs if d[0] and d[1]]}
    deliveries["all"] = [*deliveries["articles"], *deliveries["article_xml"]]
    got = {(r.delivery, r.tier): r for r in jobs.dump_statistics(spark, folder).collect()}
    assert len(got) == 9
    for name, rows in deliveries.items():
        for tier in (1, 2, 3):
            mine, r = [x for x in rows if article_parts(x[0])[2] == tier], got[name, tier]
            assert r.articles == len(mine)
            for found, exact in ((r.urls, {x[1] for x in mine}), (r.title_keys, {article_parts(x[0])[0] for x in mine})):
                assert abs(found - len(exact - {None})) <= 0.05 * len(exact)
            lengths = sorted(len(x[2]) for x in mine if x[2] is not None)
            if not lengths:
                assert r.median_length is None
                continue
            ranks = [i for i, n in enumerate(lengths) if n == r.median_length]
            assert ranks and min(abs(i - len(lengths) / 2) for i in ranks) <= 0.02 * len(lengths) + 1


def test_revenue_estimates(spark, data_root):
    films = spark.read.parquet(os.path.join(data_root, "sf0.1", "films.parquet"))
    rows = estimate_film_revenue(films).collect()
    known = {f["id"]: f["revenue"] for f, _ in kept_films([r.asDict() for r in films.collect()])}
    enough = {r.id for r in films.where("budget >= 1000000 and not isnan(budget) and id is not null").collect()}
    assert {r.id: r.actual for r in rows} == {i: known.get(i) for i in enough if i not in known or i % 5 == 0} and len(rows) == len({r.id for r in rows})
    assert all(r.estimate > 0 and math.isfinite(r.estimate) for r in rows)
    usual = median(v for i, v in known.items() if i % 5)
    error = lambda guess: mean(abs(math.log(guess(r)) - math.log(r.actual)) for r in rows if r.actual)
    assert error(lambda r: r.estimate) <= 0.85 * error(lambda r: usual)
    # Other revenues of the held-out films change no estimate.
    changed = films.withColumn("revenue", F.when(F.col("id") % 5 == 0, F.col("revenue") * 3).otherwise(F.col("revenue")))
    again = {r.id: r.estimate for r in estimate_film_revenue(changed).collect()}
    assert all(math.isclose(again[r.id], r.estimate, rel_tol=1e-6) for r in rows if r.id in again)


def test_revenue_estimates_of_few_films(spark, data_root):
    films = spark.read.parquet(os.path.join(data_root, "odd", "films.parquet")).where("budget >= 1000000 and not isnan(budget) and id is not null")
    unknown = films.withColumn("revenue", F.lit(None).cast("long"))
    assert estimate_film_revenue(unknown).where("estimate > 0").count() == films.select("id").distinct().count()
    few = unknown.unionByName(films.where("revenue > 0 and id % 5 = 1").limit(1))
    assert estimate_film_revenue(few).where("not (estimate > 0 and estimate < 1e300)").count() == 0
    assert estimate_film_revenue(films.limit(0)).count() == 0
