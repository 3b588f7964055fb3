"""Periodic runs against a plain search of every start and period."""

import hashlib
import random
import re

from cinelink.llm.periodic_runs import find_periodic_runs, summarize_runs

SCHEMA = "doc_id long, text string, runs int, id string"


def by_search(text, least=12):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end > start and end + q - start >= max(least, 2 * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    runs = sorted((s, length, q) for (s, length), q in found.items())
    dropped = {i for s, length, q in runs for i in range(s + q, s + length)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


def check(spark, texts):
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA)
    found = find_periodic_runs(documents)
    rows = {r.id: r for r in found.collect()}
    assert len(rows) == len(texts)
    for row in summarize_runs(found).collect():
        runs, kept = by_search(texts[row.id])
        assert ([tuple(r) for r in rows[row.id].runs], rows[row.id].kept) == (runs, kept), texts[row.id]
        best = min(((-length, s, q) for s, length, q in runs), default=None)
        lines = "".join(f"{s},{length},{q}\n" for s, length, q in runs)
        want = (len(runs), *((best[1], -best[0], best[2], 1000 * -best[0] // best[2]) if best else (None,) * 4))
        assert tuple(row)[1:] == (*want, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest())
    return rows


def test_runs_match_a_plain_search(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "a " * 11, "a " * 12, "a b " * 6, "x a b c d e f a b c d e f y", "a b c d e f a b c d e g", "a b " * 13]
    for _ in range(400):
        # Few different words, with repeated parts of any length between them.
        words = []
        while len(words) < rng.randint(0, 120):
            part = rng.choices("abcde"[: rng.randint(1, 5)], k=rng.randint(1, 14))
            words += part * rng.choice([1, 1, 2, 3, 7]) + part[: rng.randint(0, len(part))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    check(spark, texts)


def test_very_long_texts(spark):
    rng = random.Random(5)
    loop = " ".join(str(rng.randint(0, 3000)) for _ in range(70_000))
    texts = ["a b " * 200_000, f"{loop} {loop} {loop}", "z" * 3_000_000]
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA)
    rows = {r.id: r for r in find_periodic_runs(documents).collect()}
    assert [tuple(r) for r in rows[0].runs] == [(0, 400_000, 2)] and rows[0].kept == "a b"
    assert (0, 210_000, 70_000) in [tuple(r) for r in rows[1].runs] and rows[1].kept == loop
    assert rows[2].runs == [] and rows[2].kept == texts[2]


def test_repeated_rows_and_an_empty_table(spark):
    documents = spark.createDataFrame([(None, "a b " * 9, 1, "x")] * 3, SCHEMA)
    assert [(r.id, r.kept) for r in find_periodic_runs(documents).collect()] == [(None, "a b")] * 3
    assert summarize_runs(find_periodic_runs(documents.limit(0))).count() == 0
