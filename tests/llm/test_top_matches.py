"""Exact top matches against scores of all pairs."""

import math
import random

from pyspark.sql import functions as F

from cinelink.llm import top_matches as tm

SCHEMA = "vec_id long, embedding array<float>, label int, key string, score int"


def by_pairs(rows, k, every):
    sound = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    want = []
    for i, v in sound:
        if i % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in sound if j != i)[:k]
            want += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores, 1)]
    return sorted(want)


def check(spark, rows, k=20, every=5):
    vectors = spark.createDataFrame([(i, v, 1, "x", 2) for i, v in rows], SCHEMA).repartition(3)
    found = tm.top_matches(vectors, F.col("vec_id") % every == 0, k)
    assert sorted(tuple(r) for r in found.collect()) == by_pairs(rows, k, every)


def exact(x):
    """The nearest number that a float column holds."""
    return round(x * 1024) / 1024


def test_matches_all_pairs(spark):
    rng = random.Random(2)
    rows = [(i, [exact(rng.gauss(0, 0.125)) for _ in range(24)]) for i in range(700)]
    # Copies of one vector, near copies, and vectors along it make ties and early stops.
    rows += [(1000 + i, rows[7][1]) for i in range(200)] + [(2000 + i, [exact(3 * x) for x in rows[i % 9][1]]) for i in range(150)]
    check(spark, rows)
    check(spark, rows, k=3, every=1)


def test_searches_stop_early_and_stay_exact():
    """In this process: a later block with nothing near is left before its last level."""
    import pyarrow as pa

    rng = random.Random(4)
    near = [[round(rng.gauss(0, 9)) + 60 for _ in range(16)] for _ in range(300)]
    far = [[round(rng.gauss(0, 5)) for _ in range(16)] for _ in range(300)]

    def block(first, vectors):
        batch = pa.RecordBatch.from_arrays([pa.array(range(first, first + len(vectors))), pa.array(vectors, pa.list_(pa.int64()))], ["id", "vector"])
        return next(tm._index_blocks(5)(iter([batch]))).to_pylist()[0]

    queries = pa.RecordBatch.from_arrays([pa.array(range(20)), pa.array(range(20)), pa.array(near[:20], pa.list_(pa.int64()))], ["key", "id", "vector"])
    best = tm._Best(**{c[2:]: v for c, v in next(tm._query_blocks(iter([queries]))).to_pylist()[0].items()}, k=5)
    best.search(block(0, near))
    spoilt = block(300, far)
    spoilt["ends"], spoilt["rests"] = spoilt["ends"][:1] + [None], spoilt["rests"][:1] + [None]  # reading a second level would fail
    best.search(spoilt)
    rows = list(enumerate(near + far))
    scores = [sorted((-sum(a * b for a, b in zip(near[i], w)), j) for j, w in rows if j != i)[:5] for i in range(20)]
    assert list(zip((-best.score).tolist(), best.match.tolist())) == [s for q in scores for s in q]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, -2.0]), (5, None), (1, [nan, 1.0]), (2, [1.0, None]), (3, [-inf, 0.0]), (4, []), (10, [0.0]), (6, [-0.01, 0.01]), (None, [1.0, 1.0]), (15, [])]
    check(spark, rows)
    check(spark, [(0, [1.0])])
    check(spark, [])
