"""The jobs over text tables, with their digests and columns, against plain Python on a sample with odd rows."""

import hashlib
import math
import os
import re

import pytest

from cinelink.llm import queries
from cinelink.llm.pieces import read_vocabulary


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_nearest_vectors(spark, folder):
    sound = {r.vec_id: [math.floor(64 * x) for x in r.embedding] for r in table(spark, folder, "embeddings") if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)}
    want = set()
    for query, vector in sound.items():
        if query % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, other in sound.items() if i != query)
            want |= {(query, rank, i, -less) for rank, (less, i) in enumerate(scores[:20], 1)}
    found = queries.nearest_vectors(spark, folder)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert want and {tuple(r) for r in found.collect()} == want


def test_benchmark_overlap(spark, folder):
    def words(text):
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)

    windows = {}
    for r in table(spark, folder, "benchmark"):
        item = words(r.text)
        for i in range(max(1, len(item) - 12)) if item else ():
            windows.setdefault(tuple(item[i : i + 13]), set()).add(str(r.item_id))
    lengths, want = {len(w) for w in windows}, []
    for r in table(spark, folder, "documents"):
        text, hit, items = words(r.text), set(), set()
        for n in lengths:
            for i in range(len(text) - n + 1):
                if tuple(text[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    items |= windows[tuple(text[i : i + n])]
        want.append((r.doc_id, len(text), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(text)))
    assert sorted(map(tuple, queries.benchmark_overlap(spark, folder).collect())) == sorted(want)


def test_piece_counts(spark, folder):
    rows, processor = table(spark, folder, "documents"), read_vocabulary().processor()
    want = {r.doc_id: len(pieces) for r, pieces in zip(rows, processor.encode([r.text or "" for r in rows]))}
    assert dict(map(tuple, queries.piece_counts(spark, folder).collect())) == want
    assert {r.doc_id: r.n_pieces for r in queries.encoded_texts(spark, folder).collect()} == want
