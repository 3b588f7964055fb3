"""Inputs that deliveries may hold but tidy samples do not. All records are made up for the tests."""

import math

import pytest

from cinelink.functions.fields import list_names
from cinelink.plans.films import link_all_films
from cinelink.schemas import FILM_NAMES
from cinelink.sources.csv import csv_field_count, parse_film_records, read_csv
from cinelink.sources.staging import film_record_problems
from cinelink.sources.xml import parse_xml_documents, xml_problems

from test_linkage import articles_df, films_df


def test_fields_of_a_record_with_a_very_long_quoted_text(spark):
    record = 'a,"' + 'x, ""quoted"" ' * 8000 + '",b'
    assert spark.createDataFrame([(record,)], "record string").select(csv_field_count("record")).first()[0] == 3


@pytest.mark.parametrize(
    "text,value",
    [("1e40", None), ("-1e40", None), ("1.5f", None), ("0x1p3", None), ("Infinity", None), ("1.5", 1.5), (" 2 ", 2.0), ("-.5e1", -5.0), ("3.", 3.0), ("NaN", math.nan)],
)
def test_float_columns_take_plain_numbers_only(spark, scratch, text, value):
    fields = [""] * len(FILM_NAMES)
    fields[FILM_NAMES.index("budget")] = text
    records = spark.createDataFrame([(1, ",".join(fields))], "record_no int, record string")
    with open(f"{scratch}/films.csv", "w") as file:
        file.write(",".join(FILM_NAMES) + "\n" + ",".join(fields) + "\n")
    for budget in (parse_film_records(records).first().budget, read_csv(spark, f"{scratch}/films.csv").first().budget):
        assert str(budget) == str(value)
    assert film_record_problems(records).first().bad_columns == ([] if value is not None else ["budget"])


def test_text_after_an_embedded_list_makes_it_unparsable(spark):
    texts = {"[{'name':'A'}] junk": None, "{'name': 'A'} x": None, "[{'name': 'A'}]": ["A"], "{}": [None], "[]": [], "": None, " {'name': 'B'} ": ["B"], "[1]]": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", list_names("t").alias("names")).collect()
    assert {r.t: r.names for r in rows} == texts


def test_a_document_has_one_root(spark):
    doc = "<doc><title>T</title><url>u</url></doc>"
    texts = {doc: None, doc + doc: "malformed", "<!-- c --> " + doc: None, "<?xml version='1.0'?><!-- a --><!-- b -->" + doc + "\n": None, doc + "x": "malformed"}
    docs = spark.createDataFrame([(t,) for t in texts], "doc string")
    assert {r.doc: r.problem for r in xml_problems(docs).collect()} == texts
    assert {r.doc: r.title for r in parse_xml_documents(docs, keep=["doc"]).collect()} == {t: None if p else "T" for t, p in texts.items()}


def test_a_title_of_half_the_films_can_be_split(spark, scratch):
    films = spark.range(2000).selectExpr("cast(id as int) id", "if(id % 2 = 0, 'Hot', concat('F', id)) title", "date'2001-01-01' release_date")
    films.write.parquet(f"{scratch}/films")
    articles_df(spark, [("Wikipedia: Hot (2001 film)", "u", "a")]).write.parquet(f"{scratch}/articles")
    linked = link_all_films(spark.read.parquet(f"{scratch}/films"), spark.read.parquet(f"{scratch}/articles"), with_abstract=False)
    assert sum(r.url == "u" for r in linked.collect()) == 1000
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = linked.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    # Spark splits a skewed partition where both sides of a join are shuffled for that join alone.
    assert "Exchange hashpartitioning(coalesce(title_key" in plan and "Exchange hashpartitioning(coalesce(_k" in plan
    assert "abstract:string" not in plan
