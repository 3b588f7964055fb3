import hashlib
import re

from cinelink.llm.exact_copies import _maybe_repeated, _repeat_filter, drop_copies, find_copies

SCHEMA = "doc_id long, text string, key int, id string"


def test_groups_match_normalised_texts(spark):
    texts = ["a b", "ab", "a b", " a\tb\n", "", None, " \r\n", "éa", "é a", "once", "x" * 50_000, "x" * 50_000 + " "]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, "very common") for i in range(500)] + [(None, "twice"), (77, "twice ")]
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i is not None, i or 0, i))
    expected = set()
    for normal, members in groups.items():
        keep = min(members)[3]
        expected |= {(i, keep, len(members), i == keep, hashlib.sha256(normal.encode()).hexdigest()) for *_, i in members}
    documents = spark.createDataFrame([(i, t, 1, "z") for i, t in rows], SCHEMA)
    for bits in (12, 27):  # a full filter sends more rows through the shuffle, with the same result
        assert {tuple(r) for r in find_copies(documents, max_filter_bits=bits).collect()} == expected
        kept = drop_copies(documents, max_filter_bits=bits)
        assert kept.schema == documents.schema
        assert sorted(map(str, kept.collect())) == sorted(str(r) for r in documents.collect() if (r.doc_id, True) in {(e[0], e[3]) for e in expected})


def test_one_of_wholly_repeated_rows_stays(spark):
    documents = spark.createDataFrame([(1, "a", 1, "z")] * 5, SCHEMA)
    assert drop_copies(documents).count() == 1
    assert [(r.group_size, r.kept) for r in find_copies(documents).collect()] == [(5, True)] * 5


def test_empty_table(spark):
    documents = spark.createDataFrame([], SCHEMA)
    assert find_copies(documents).count() == drop_copies(documents).count() == 0


def test_few_single_texts_are_shuffled_however_many_there_are(spark):
    for n in (2_000, 60_000):
        texts = spark.range(n).selectExpr("concat('text ', id) as text")
        repeated = _repeat_filter(texts.unionByName(texts.limit(20)), 14)
        share = _maybe_repeated([b"text%d" % i for i in range(n)], repeated).mean()
        assert 20 / n <= share < 20 / n + 0.02
