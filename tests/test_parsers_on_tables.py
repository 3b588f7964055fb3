"""Spark readers against plain-Python references over every row of the sample tables."""

import math
import os
from collections import Counter

import numpy as np
import pytest

from cinelink.functions.fields import list_names
from cinelink.schemas import FILM_COLUMNS, FILM_LIST_COLUMNS
from cinelink.sources.csv import parse_film_records
from cinelink.sources.staging import article_rows

import reference_parsers as ref


@pytest.fixture(params=["sf0.1", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_list_names_on_every_film_list(spark, folder):
    films = spark.read.parquet(os.path.join(folder, "films.parquet"))
    for column in FILM_LIST_COLUMNS:
        rows = films.select(column, list_names(column).alias("names")).collect()
        for r in rows:
            assert r.names == ref.list_names(r[column]), r[column]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or abs(a - b) <= 1e-6 * max(1.0, abs(b))
    return a == b


def test_typed_csv_records_on_every_record(spark, folder):
    raw = spark.read.parquet(os.path.join(folder, "film_csv.parquet"))
    got = {r.record_no: r for r in parse_film_records(raw, keep=["record_no"]).collect()}
    for rec in raw.collect():
        fields = ref.csv_fields(rec.record)
        row = got[rec.record_no]
        for i, (name, kind) in enumerate(FILM_COLUMNS):
            text = fields[i] if i < len(fields) else None
            want = ref.typed_value(text, kind)
            if kind == "float" and want is not None and not math.isnan(want):
                want = float(np.float32(want))
            assert _same(row[name], want), (rec.record_no, name, text, row[name])


def test_xml_documents_on_every_document(spark, folder):
    raw = spark.read.parquet(os.path.join(folder, "article_xml.parquet"))
    staged = article_rows(raw).collect()
    want = [ref.xml_doc(r.doc) for r in raw.collect()]
    assert Counter(tuple(r) for r in staged) == Counter(want)
