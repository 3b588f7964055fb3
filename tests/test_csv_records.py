import random

import pytest

from cinelink.sources.csv_records import read_csv_records

SPLIT_SETTINGS = {"spark.sql.files.openCostInBytes": "1", "spark.sql.files.minPartitionNum": "1"}


@pytest.fixture()
def split_size(spark):
    """Sets the bytes of a file split for one test."""
    names = [*SPLIT_SETTINGS, "spark.sql.files.maxPartitionBytes"]
    before = {name: spark.conf.get(name, None) for name in names}

    def set_size(size):
        for name, value in (SPLIT_SETTINGS | {names[-1]: str(size)}).items():
            spark.conf.set(name, value)

    yield set_size
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def write(path, text):
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write(text)


def random_records(seed, n):
    r = random.Random(seed)

    def field():
        if r.random() < 0.4:
            return r.choice(["", "x y", "17", "é"])
        return '"' + "".join(r.choice(["a", ",", "\n", "\r\n", "\r", '""', "é"]) for _ in range(r.randint(0, 15))) + '"'

    return [",".join([str(i), field(), field()]) for i in range(n)]


@pytest.mark.parametrize("size", [1000, 10**8])
def test_records_do_not_depend_on_the_splits(spark, scratch, split_size, size):
    records = random_records(size, 300)
    records[200] = '200,"' + "many lines\n" * 300 + '",end'  # longer than several splits
    for name in ("a", "b"):
        write(f"{scratch}/{name}.csv", 'no,"two\nlines",last\n' + "".join(r + "\n" for r in records))
    split_size(size)
    assert sorted(r.record for r in read_csv_records(spark, scratch).collect()) == sorted(records * 2)


def test_header_blank_lines_and_line_ends(spark, scratch, split_size):
    split_size(20)
    write(f"{scratch}/a.csv", '"a header\nof\nmany\nlines, one after another",b\r\n1,"x\r\ny"\r\n\r\n  \n\n2,no line end')
    assert sorted(r.record for r in read_csv_records(spark, scratch).collect()) == ['1,"x\r\ny"', "2,no line end"]
    assert read_csv_records(spark, scratch, header=False).count() == 3
    write(f"{scratch}/a.csv", "")
    assert read_csv_records(spark, scratch).count() == 0


def test_a_quote_that_is_never_closed_keeps_the_rest(spark, scratch, split_size):
    split_size(20)
    write(f"{scratch}/a.csv", 'a,b\n1,"open\nsecond line of it\nthird line of it\n')
    assert [r.record for r in read_csv_records(spark, scratch).collect()] == ['1,"open\nsecond line of it\nthird line of it']
