"""Groups of linked nodes and of film ids against a plain union of sets."""

import random
from collections import defaultdict

from cinelink import jobs
from cinelink.operators.graph import connected_components
from cinelink.plans.identity import group_same_films

from helpers import bag
from test_brute_force import film_key, sample


def roots(links):
    above = {}

    def root(x):
        above.setdefault(x, x)
        while above[x] != x:
            above[x] = above[above[x]]
            x = above[x]
        return x

    for a, b in links:
        above[root(a)] = root(b)
    return {x: root(x) for x in list(above)}


def parts(pairs):
    groups = defaultdict(set)
    for node, component in pairs:
        groups[component].add(node)
    assert all(c in members for c, members in groups.items())
    return {frozenset(g) for g in groups.values()}


def test_components(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(3000)]
    star = [(10_000, 10_000 + i) for i in range(1, 2000)]
    loose = [(rng.randrange(20_000, 21_000), rng.randrange(20_000, 21_000)) for _ in range(450)]
    links = chain + star + loose + loose[:50] + [(b, a) for a, b in loose[:50]]
    df = spark.createDataFrame(links + [(7, None), (None, None)], "a int, b int")
    assert parts(connected_components(df).collect()) == parts(roots([x for x in links if x[0] != x[1]]).items())
    assert connected_components(df.where("a = b")).count() == connected_components(df.limit(0)).count() == 0


def rows_of(films):
    keys = [[k for k in (f["id"] is not None and ("id", f["id"]), f["imdb_id"] and ("imdb", f["imdb_id"]),
                         film_key(f["title"]) and f["release_date"] and (film_key(f["title"]), f["release_date"].year)) if k] for f in films]
    root = roots([(k[0], other) for k in keys if k for other in k])
    ids, records = defaultdict(set), defaultdict(int)
    for f, k in zip(films, keys):
        if k:
            records[root[k[0]]] += 1
            ids[root[k[0]]] |= {f["id"]} - {None}
    return [(i, min(group), len(group), records[r]) for r, group in ids.items() for i in group]


def test_same_films(spark, sample):
    folder, films, _ = sample
    assert bag(jobs.group_same_films(spark, folder).collect()) == bag(rows_of(films))


def test_chains_of_films(spark):
    import datetime

    day = datetime.date(2001, 5, 1)
    # A chain through an imdb id, a row without an id, and a title with a year.
    rows = [(5, "tt1", "A", None), (4, "tt1", "B", day), (None, "tt9", "b!", day), (3, "tt9", None, None), (3, "tt9", None, None),
            (2, "", "", day), (1, "", "", day), (9, None, "B", None), (None, None, None, None), (None, "tt7", None, None)]
    films = spark.createDataFrame(rows, "id int, imdb_id string, title string, release_date date")
    want = rows_of([dict(zip(films.columns, r)) for r in rows])
    assert bag(group_same_films(films).collect()) == bag(want) and (5, 3, 3, 5) in want and (2, 2, 1, 1) in want
