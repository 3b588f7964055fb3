import random
import re

from cinelink.llm.decontamination import find_benchmark_passages, hit_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def by_sets(documents, items, window):
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(window, len(w))
        for i in range(len(w) - n + 1) if n and item is not None else ():
            windows.setdefault(tuple(w[i : i + n]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    out = {}
    for i, text in documents:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for at in range(len(w) - n + 1):
                if (items_found := windows.get(tuple(w[at : at + n]))) is not None:
                    hit.update(range(at, at + n))
                    found |= items_found
        out[i] = len(w), len(hit), sorted(found)
    return out


def found(spark, documents, items, **options):
    documents = spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id long, text string, spans string")
    items = spark.createDataFrame([(i, t, 3) for i, t in items], "item_id long, text string, item int")
    rows = find_benchmark_passages(documents, items, **options)
    return {r.id: (r.n_words, r.n_hit, sorted(r["items"])) for r in rows.withColumn("n_hit", hit_words(rows.spans)).collect()}, rows


def test_matches_sets_of_all_windows(spark):
    rng = random.Random(5)
    vocabulary = ["Über", "the", "of", "x1", "Word", "é", "a-b", "don't"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(i, text(rng.randint(0, 30))) for i in range(40)] + [(50, "two words"), (51, ""), (52, None), (None, text(20)), (3, text(15))]
    known = [t for _, t in items if t]
    documents = [(i, text(rng.randint(0, 40)) + rng.choice(known) + text(rng.randint(0, 9))) for i in range(200)]
    documents += [(300, None), (301, ""), (302, "two"), (303, "words. Two words two"), (304, "... !"), (305, known[0] * 400)]
    for window in (13, 4):
        expected = by_sets(documents, items, window)
        for options in ({}, {"shard_bytes": 500}, {"block_bytes": 600}):
            assert found(spark, documents, items, window=window, **options)[0] == expected


def test_one_row_per_row_at_every_benchmark_size(spark):
    rng = random.Random(8)
    text = lambda n: " ".join(rng.choice("abcdefgh") for _ in range(n))
    items = [(i, text(20)) for i in range(30)]
    texts = [text(9) + " " + rng.choice(items)[1] + " " + rng.choice(items)[1] for _ in range(20)] + [text(30), "", None]
    # Repeated rows, and different texts of as many words under one id or none.
    documents = spark.createDataFrame([(rng.choice([None, 1, 2]), t) for t in texts * 3], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    once = sorted(str((r.id, r.n_words, r.spans, sorted(r["items"]))) for r in find_benchmark_passages(documents, benchmark, window=5).collect())
    assert len(once) == len(texts) * 3
    for size in (900, 200):
        blocks = find_benchmark_passages(documents, benchmark, window=5, block_bytes=size).collect()
        assert sorted(str((r.id, r.n_words, r.spans, sorted(r["items"]))) for r in blocks) == once


def test_spans_are_byte_ranges(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen"
    result, rows = found(spark, [(1, f"É, {item.upper()}! And {item}")], [(9, item)])
    assert result == {1: (28, 26, ["9"])}
    data = f"É, {item.upper()}! And {item}".encode()
    assert [data[s.start : s.end].decode().lower() for s in rows.first().spans] == [item, item]


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a b")])[0] == {}
    assert found(spark, [(1, "a b")], [])[0] == {1: (2, 0, [])}
