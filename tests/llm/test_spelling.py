"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from cinelink.llm.spelling import group_spellings

SCHEMA = "doc_id long, text string, word int, n string"


def one_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def by_pairs(texts, least=3):
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t.translate(small)) if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= least}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * n else None
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), form[w] and counts[form[w]]))
    return rows


def found(spark, texts):
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA)
    rows = [tuple(r) for r in group_spellings(documents).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_variants_match_all_pairs(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abé", k=rng.randint(4, 8))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(300)], k=60)) for _ in range(90)]
    assert found(spark, texts) == by_pairs(texts)


def test_chains_ties_and_odd_texts(spark):
    # Each spelling is twice as frequent as the one before it, so the forms are a chain.
    chain = ["aaaaa", "aaaab", "aaabb", "aabbb", "abbbb", "bbbbb"]
    texts = [f"{w} " * (3 * 2**i) for i, w in enumerate(chain)]
    texts += ["Hello, HELLO hello? hallo×hallo hallo helloo-helloo helloo helo helo helo", None, "", " \n", "x" * 70_000, ("Étude étude " * 3), "letter leter lettter " * 3]
    texts += ["y" * 5000 + " " + "y" * 5001] * 3
    rows = found(spark, texts)
    assert rows == by_pairs(texts)
    assert {r[2] for r in rows if r[0] in chain} == {"bbbbb"}


def test_empty_table(spark):
    assert found(spark, []) == set()
