"""Each job against its reference SQL (DuckDB, tier by tier) on the sample tables."""

import os

import duckdb
import pytest

from cinelink import jobs
from cinelink.oracles import oracle_queries

from helpers import bag

TABLES = ["films", "articles", "film_csv", "article_xml"]
ORACLES = oracle_queries()


def folders(root):
    return [os.path.join(root, "sf0.01"), os.path.join(root, "odd")]


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for folder in folders(data_root):
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
        cons[os.path.basename(folder)] = (folder, con)
    return cons


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, duck, name, sample):
    folder, con = duck[sample]
    got = bag(getattr(jobs, name)(spark, folder).collect())
    want = bag(con.execute(ORACLES[name]).fetchall())
    assert got == want
