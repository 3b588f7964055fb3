import random
import re
from itertools import combinations

import pytest

from cinelink.llm.components import connected_components
from cinelink.llm.near_copies import drop_near_copies, find_near_copies

SCHEMA = "doc_id long, text string, id string, set int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def reachable(links, ids):
    least = {i: i for i in ids}

    def root(i):
        while least[i] != i:
            i = least[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        least[b] = a
    return {i: root(i) for i in ids}


def by_pairs(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    least = reachable(links, sets)
    return {(i, len(s), least[i], least[i] == i) for i, s in sets.items()}


def test_matches_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{k}é" for k in range(400)]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    common = text(12)  # a passage that many documents share
    rows, bases = [], [text(rng.randint(30, 120)) for _ in range(25)]
    for i in range(260):
        words = list(rng.choice(bases)) if i % 3 else text(rng.randint(1, 60)) + common
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        rows.append((i * 7, " ".join(w.upper() if rng.random() < 0.1 else w for w in words)))
    large = text(150)  # a large group of near copies
    for i in range(150):
        words = list(large)
        words[rng.randrange(150)] = rng.choice(vocabulary)
        words[rng.randrange(150)] = rng.choice(vocabulary)
        rows.append((5000 + i, "\n".join(words)))
    rows += [(9000 + i, t) for i, t in enumerate([None, "", " \t", "one", "ONE ", "one two three four", "one two three four five", "a" * 9000, "a" * 9000, "b " * 3000, "b b b b b"])]
    documents = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    expected = by_pairs(rows)
    assert {tuple(r) for r in find_near_copies(documents).collect()} == expected
    kept = drop_near_copies(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _, _, keep in expected if keep}


@pytest.mark.parametrize("shared", [60, 80, 110])
def test_a_passage_in_every_document_hides_no_link(spark, shared):
    """Documents of 170 to 220 words have ``shared`` words in common; every tenth is a near copy of the one before it."""
    rng = random.Random(shared)
    word = lambda: f"{rng.getrandbits(40):x}"
    passage, rows, copies, own = [word() for _ in range(shared)], [], set(), []
    for i in range(6000):
        if i % 10 == 1:
            own = own[:-4] + [word() for _ in range(4)]
            copies.add((i - 1, i))
        else:
            own = [word() for _ in range(110)]
        rows.append((i, " ".join(passage + own), "x", 1))
    found = find_near_copies(spark.createDataFrame(rows, SCHEMA)).where("not kept").select("component", "id")
    assert {tuple(r) for r in found.collect()} == copies


def test_null_and_repeated_ids(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (None, None)]
    found = find_near_copies(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).collect()
    assert sorted((str(r.id), r.component) for r in found if r.n_shingles) == [("3", 3), ("3", 3), ("None", 3)]


def test_empty_table(spark):
    assert find_near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_random_links(spark):
    rng = random.Random(8)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(k, k + 1) for k in range(400, 480)] + [(500, k) for k in range(501, 600)]
    found = dict(map(tuple, connected_components(spark.createDataFrame([*links, (1, None)], "a long, b long")).collect()))
    assert found == {i: c for i, c in reachable(links, range(600)).items() if i != c}
