import os

import pytest

from cinelink import jobs
from cinelink.plans.films import film_report
from cinelink.sources.csv import parse_film_records
from cinelink.sources.staging import sound_articles

from helpers import bag
from test_sources import record

RECORDS_DDL, DOCS_DDL = "record_no bigint, record string", "doc_no bigint, doc string"


def film(no, id, title, budget="2000000.0", revenue="9000000"):
    return no, record(id=id, title=title, budget=budget, revenue=revenue, release_date="2000-01-01")


def page(no, title, url, abstract):
    return no, f"<doc><title>Wikipedia: {title}</title><url>{url}</url><abstract>{abstract}</abstract></doc>"


FILMS = [film(0, "1", "Old name"), film(1, "2", "Second"), film(2, "1", "New name"), film(3, "", "No id"),
         film(4, "3", "Third"), film(5, "3", "Third", revenue="1")]
PAGES = [page(0, "New name", "n", "first text"), page(1, "Second", "s", "text"), page(2, "New name", "n", "later text"),
         page(3, "Moved away", "staged", "x"), (4, "<doc><title>broken")]


def test_published_table_holds_the_report_over_the_latest_rows(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = jobs.stream_publish_report(spark, folder).collect()
    # The given deliveries hold each id and url in any number of rows; plain Python picks the last of each.
    films, pages = {}, {}
    for r in parse_film_records(jobs.load(spark, folder, "film_csv"), keep=["record_no"]).orderBy("record_no").collect():
        films[r.id] = r[1:]
    for r in sound_articles(jobs.load(spark, folder, "article_xml"), keep=["doc_no"]).orderBy("doc_no").collect():
        pages[r.url] = r[1:]
    films.pop(None, None)
    staged_films, staged_pages = jobs.load(spark, folder, "films"), jobs.load(spark, folder, "articles")
    held_films = [tuple(r) for r in staged_films.collect() if r.id not in films] + list(films.values())
    held_pages = [(r.title, r.url, r.abstract) for r in staged_pages.collect() if r.url not in pages] + list(pages.values())
    want = film_report(spark.createDataFrame(held_films, staged_films.schema),
                       spark.createDataFrame(held_pages, "title string, url string, abstract string"))
    assert bag(got) == bag(want.collect())
