import datetime
import os
from decimal import Decimal

import pytest

from cinelink.schemas import FILM_NAMES
from cinelink.sources import csv as csvsrc
from cinelink.sources import staging
from cinelink.sources import xml as xmlsrc
from cinelink.sources.parquet import read_parquet, write_parquet

from helpers import bag


def record(**values):
    fields = []
    for name in FILM_NAMES:
        fields.append(values.get(name, ""))
    return ",".join(fields)


def records_df(spark, recs):
    return spark.createDataFrame([(i, r) for i, r in enumerate(recs)], "record_no bigint, record string")


def test_typed_csv_records(spark):
    # Made-up film records, some with deliberately bad integers, dates and a short row.
    recs = [
        record(adult="True", id="5", budget="NaN", title='"Say ""Hi"", Bob"', release_date="2019-01-05",
               overview='"line one\nline two"', video="false", vote_count="7", revenue="99"),
        record(adult="TRUE", id="5a", budget="1.5", release_date="1/2/1999", title=" spaced ", revenue="1.0"),
        record(id="99999999999", release_date="2019-02-30", vote_count="3"),
        "True,,100.0,[],,42",
    ]
    rows = csvsrc.parse_film_records(records_df(spark, recs), keep=["record_no"]).orderBy("record_no").collect()
    a, b, c, d = rows
    assert a.adult is True and a.id == 5 and str(a.budget) == "nan" and a.title == 'Say "Hi", Bob'
    assert a.release_date == datetime.date(2019, 1, 5) and a.overview == "line one\nline two"
    assert a.video is False and a.vote_count == 7 and a.revenue == 99
    assert b.adult is True and b.id is None and b.budget == 1.5 and b.release_date is None
    assert b.title == " spaced " and b.revenue is None
    assert c.id is None and c.release_date is None and c.vote_count == 3
    assert d.adult is True and d.budget == 100.0 and d.genres == "[]" and d.id == 42 and d.title is None


def test_untyped_csv_records_and_rejects(spark):
    # Made-up records with deliberately mistyped fields and a short row.
    recs = [record(id="5", title='"A ""B"""'), record(id="x7", release_date="2020-13-01", adult="yes"), "False,,3"]
    df = records_df(spark, recs)
    text = csvsrc.parse_film_records_text(df, keep=["record_no"]).orderBy("record_no").collect()
    assert text[0].id == "5" and text[0].title == 'A "B"' and text[0].budget is None
    assert text[1].id == "x7" and text[1].adult == "yes"
    checked = {r.record_no: (r.short, r.bad_columns)
               for r in staging.film_record_problems(df, keep=["record_no"]).collect()}
    assert checked == {0: (False, []), 1: (False, ["adult", "id", "release_date"]), 2: (True, [])}


def test_csv_field_count_ignores_quoted_commas(spark):
    df = spark.createDataFrame([('a,"b,c",d',), ('"x\n,y"',), ("",)], "r string")
    assert [r.n for r in df.select(csvsrc.csv_field_count("r").alias("n")).collect()] == [3, 1, 1]


def test_csv_round_trip_keeps_values(spark, scratch):
    rows = [(1, 'Quote "q", comma', "line\nbreak", ["a", "b"]), (2, None, "", []), (3, "  Ünïcode  ", None, None)]
    df = spark.createDataFrame(rows, "id int, title string, abstract string, genres array<string>")
    csvsrc.write_csv(df, scratch + "/out", single_file=True)
    parts = [f for f in os.listdir(scratch + "/out") if f.endswith(".csv")]
    assert len(parts) == 1
    back = csvsrc.read_written_csv(spark, scratch + "/out", "id int, title string, abstract string, genres string")
    assert bag(back.collect()) == bag([(1, 'Quote "q", comma', "line\nbreak", '["a","b"]'), (2, None, "", "[]"),
                                       (3, "  Ünïcode  ", None, None)])


# Made-up dump documents for the tests, some deliberately broken: a truncated one, a blank
# title, a missing url and a foreign root element.
DOCS = [
    '<doc>\n<title>Wikipedia: A &amp; B (2001 film)</title>\n<url>  https://x/a  </url>\n<abstract/>\n'
    '<links><sublink linktype="nav"><anchor>History</anchor><link>https://x/a#h</link></sublink>'
    '<sublink linktype="nav"><anchor>Plot</anchor><link>https://x/a#p</link></sublink></links>\n</doc>',
    '<doc lang="en"><title>\n  Padded\n</title><url>https://x/b</url><links></links></doc>',
    '<doc><title>Cut off</title><url>https://x/c</url><abstract>never clo',
    '<doc><title>   </title><url>https://x/d</url></doc>',
    '<doc><title>No url</title></doc>',
    '<page><title>Other root</title><url>https://x/e</url></page>',
]


def docs_df(spark):
    return spark.createDataFrame(list(enumerate(DOCS)), "doc_no bigint, doc string")


def test_xml_documents(spark):
    rows = xmlsrc.parse_xml_documents(docs_df(spark), keep=["doc_no"]).orderBy("doc_no").collect()
    assert rows[0].title == "Wikipedia: A & B (2001 film)" and rows[0].url == "https://x/a" and rows[0].abstract == ""
    assert [(s._linktype, s.anchor) for s in rows[0].links.sublink] == [("nav", "History"), ("nav", "Plot")]
    assert rows[1].title == "Padded" and rows[1].abstract is None
    for broken in (rows[2], rows[5]):
        assert (broken.title, broken.url, broken.abstract, broken.links) == (None, None, None, None)
    links = xmlsrc.sublinks(xmlsrc.parse_xml_documents(docs_df(spark), keep=["doc_no"]), keep=["doc_no"]).collect()
    assert bag(links) == bag([(0, "https://x/a", "nav", "History", "https://x/a#h"),
                              (0, "https://x/a", "nav", "Plot", "https://x/a#p")])


def test_xml_rejects_and_quarantine(spark, scratch):
    got = staging.quarantine_article_documents(docs_df(spark), scratch + "/q")
    assert {r.doc_no: r.problem for r in got.collect()} == {2: "malformed", 3: "no_title", 4: "no_url", 5: "malformed"}
    assert read_parquet(spark, scratch + "/q").where("doc is not null").count() == 4


def test_xml_files_typed_and_inferred(spark, scratch):
    path = scratch + "/dump.xml"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("<feed>\n" + "\n".join(DOCS) + "\n</feed>\n")
    typed = xmlsrc.read_xml(spark, path).collect()
    # The truncated document is its own row of nulls and does not swallow the next one;
    # the element with another root is not a document of the dump.
    assert sorted(r.title or "-" for r in typed) == ["-", "-", "No url", "Padded", "Wikipedia: A & B (2001 film)"]
    assert [r.title for r in typed].count(None) == 1
    inferred = xmlsrc.read_xml_inferred(spark, path)
    assert "_lang" in inferred.columns and "links" in inferred.columns and inferred.count() == 5


def test_one_large_dump_file_is_read_by_many_tasks(spark, scratch):
    path = scratch + "/big.xml"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("<feed>\n")
        for i in range(3000):
            fh.write(f"<doc><title>T{i}</title><url>u{i}</url><abstract>{'x' * 200}</abstract></doc>\n")
            if i == 1500:
                # A deliberately truncated, made-up document in the middle of the file.
                fh.write("<doc><title>cut</title><url>u</url><abstract>never closed\n")
        fh.write("</feed>\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        docs = xmlsrc.read_dump_documents(spark, path)
        assert docs.rdd.getNumPartitions() > 4
        rows = xmlsrc.read_xml(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 3001 and sum(r.title is None for r in rows) == 1
    assert sorted(r.title for r in rows if r.title) == sorted(f"T{i}" for i in range(3000))


def test_stage_once_reuses_complete_and_rebuilds_partial(spark, scratch):
    raw = records_df(spark, [record(id=str(i), title=f"T{i}") for i in range(5)])
    target = scratch + "/films"
    calls = []

    def build():
        calls.append(1)
        return csvsrc.parse_film_records(raw)

    first = {r.dataset: r.rows for r in staging.stage_once(spark, {"films": (build, target)}).collect()}
    assert first == {"films": 5} and len(calls) == 1
    again = {r.dataset: r.rows for r in staging.stage_once(spark, {"films": (build, target)}).collect()}
    assert again == first and len(calls) == 1
    # A folder without the completion marker, as a stopped job leaves it, is rebuilt.
    partial = scratch + "/partial"
    write_parquet(csvsrc.parse_film_records(raw).limit(2), partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    rebuilt = staging.stage_once(spark, {"films": (build, partial)}).collect()
    assert rebuilt[0].rows == 5 and len(calls) == 2
    with pytest.raises(FileNotFoundError):
        staging.stage_once(spark, {"films": (None, scratch + "/missing")})


def test_merge_delivery_replaces_ids(spark, scratch):
    staged = scratch + "/staged"
    base = records_df(spark, [record(id="1", title="old"), record(id="2", title="keep"), record(id="2", title="keep"),
                              record(title="no id")])
    write_parquet(csvsrc.parse_film_records(base), staged)
    delivery = csvsrc.parse_film_records(records_df(spark, [record(id="1", title="new"), record(title="new no id")]))
    merged = staging.refresh_staged_films(spark, staged, delivery)
    want = bag([(1, "new"), (2, "keep"), (2, "keep"), (None, "no id"), (None, "new no id")])
    assert bag(merged.select("id", "title").collect()) == want
    # Delivered rows with an id replace themselves on a second merge; rows without an id are added again.
    twice = staging.refresh_staged_films(spark, staged, delivery)
    assert bag(twice.select("id", "title").collect()) == want + bag([(None, "new no id")])
    keyed_only = delivery.where("id is not null")
    once = bag(staging.refresh_staged_films(spark, staged, keyed_only).collect())
    assert bag(staging.refresh_staged_films(spark, staged, keyed_only).collect()) == once


@pytest.mark.parametrize("renamings", [0, 1])
def test_a_merge_that_stops_is_repaired_by_the_next_one(spark, scratch, monkeypatch, renamings):
    staged = scratch + "/staged"
    write_parquet(csvsrc.parse_film_records(records_df(spark, [record(id="1", title="old"), record(title="no id")])), staged)
    delivery = csvsrc.parse_film_records(records_df(spark, [record(id="1", title="new"), record(title="new no id")]))
    done, rename = [], staging._rename

    def stop(*args):
        if len(done) == renamings:
            raise KeyboardInterrupt
        done.append(rename(*args))

    with monkeypatch.context() as patched:
        patched.setattr(staging, "_rename", stop)
        with pytest.raises(KeyboardInterrupt):
            staging.refresh_staged_films(spark, staged, delivery)
    merged = staging.refresh_staged_films(spark, staged, delivery)
    assert sorted(r.title for r in merged.collect()) == ["new", "new no id", "no id"]
    before = [f for f in os.listdir(scratch) if f.startswith("staged-before-")]
    assert sorted(r.title for f in before for r in read_parquet(spark, f"{scratch}/{f}").collect()) == ["no id", "old"]


def test_each_record_is_parsed_once(spark):
    # The plan may hold the parser once per schema, however many columns are taken from it.
    df = records_df(spark, [record(id="1")])
    for parsed, parsers in ((csvsrc.parse_film_records(df), 1), (staging.film_record_problems(df), 2)):
        plan = parsed._jdf.queryExecution()
        assert plan.analyzed().toString().count("from_csv(") == plan.optimizedPlan().toString().count("from_csv(") == parsers


def test_csv_files_read_like_records(spark, scratch):
    recs = [record(adult="True", id="5", title='"Say ""Hi"", Bob"', overview='"two\nlines"', release_date="2019-01-05"),
            record(id="7x", budget="NaN", release_date="2019-1-5"), "False,,3"]
    path = scratch + "/films.csv"
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(",".join(FILM_NAMES) + "\n" + "\n".join(recs) + "\n")
    from_files = csvsrc.read_csv(spark, path).collect()
    from_records = csvsrc.parse_film_records(records_df(spark, recs)).collect()
    assert bag(from_files) == bag(from_records)
    text = csvsrc.read_csv_text(spark, path).collect()
    assert bag(text) == bag(csvsrc.parse_film_records_text(records_df(spark, recs)).collect())
    staged = staging.stage_film_csv_files(spark, path, scratch + "/staged")
    assert staged.columns == FILM_NAMES and bag(staged.collect()) == bag(from_records)


def test_parquet_write_honors_file_count_and_replaces(spark, scratch):
    df = spark.range(0, 100).selectExpr("CAST(id AS INT) AS id", "CAST(id / 3 AS FLOAT) AS x", "CAST(NULL AS STRING) AS s")
    write_parquet(df, scratch + "/t", files=3)
    assert len([f for f in os.listdir(scratch + "/t") if f.endswith(".parquet")]) == 3
    write_parquet(df.limit(10), scratch + "/t")
    back = read_parquet(spark, scratch + "/t")
    assert back.count() == 10 and back.schema.simpleString() == df.schema.simpleString()


def test_merge_refuses_an_incomplete_staged_table(spark, scratch):
    staged = scratch + "/staged"
    write_parquet(csvsrc.parse_film_records(records_df(spark, [record(id="1", title="a")])), staged)
    os.remove(os.path.join(staged, "_SUCCESS"))
    delivery = csvsrc.parse_film_records(records_df(spark, [record(id="1", title="b")]))
    with pytest.raises(RuntimeError):
        staging.refresh_staged_films(spark, staged, delivery)


def test_publish_from_raw_files(spark, scratch):
    from cinelink import jobs
    from cinelink.plans import films as P

    recs = [record(id=str(i), title=f"Film {i}", budget="2000000.0", revenue=str(4_000_000 + i),
                   release_date="2001-05-01") for i in range(5)]
    csv_path = scratch + "/films.csv"
    with open(csv_path, "w", encoding="utf-8", newline="") as fh:
        fh.write(",".join(FILM_NAMES) + "\n" + "\n".join(recs) + "\n")
    xml_path = scratch + "/dump.xml"
    with open(xml_path, "w", encoding="utf-8") as fh:
        fh.write("<feed>\n" + "\n".join(
            f"<doc><title>Wikipedia: Film {i} (2001 film)</title><url>u{i}</url><abstract>a</abstract></doc>"
            for i in range(0, 5, 2)) + "\n</feed>\n")
    url = "jdbc:derby:memory:cinelink_files_test;create=true"
    got = jobs.publish_from_files(spark, csv_path, xml_path, scratch + "/staged", url)
    films = csvsrc.read_csv(spark, csv_path)
    articles = xmlsrc.read_xml(spark, xml_path).select("title", "url", "abstract")
    assert bag(got.collect()) == bag(P.film_report(films, articles).collect())
    assert sorted((r.id, r.url) for r in got.collect()) == [(0, "u0"), (1, None), (2, "u2"), (3, None), (4, "u4")]
    with pytest.raises(FileNotFoundError):
        staging.stage_once(spark, staging.file_staging_plan(spark, scratch + "/none.csv", xml_path,
                                                            scratch + "/s2/films", scratch + "/s2/articles"))


def test_stage_once_uses_a_complete_copy_when_raw_input_is_gone(spark, scratch):
    target = scratch + "/films"
    write_parquet(csvsrc.parse_film_records(records_df(spark, [record(id="1"), record(id="2")])), target)
    got = {r.dataset: r.rows for r in staging.stage_once(spark, {"films": (None, target)}).collect()}
    assert got == {"films": 2}
