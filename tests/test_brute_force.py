"""List-valued jobs against plain-Python computations over every row of the sample tables."""

import math
import os
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from cinelink import jobs

import reference_parsers as ref
from helpers import bag

FLOOR = 1_000_000


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    films = [r.asDict() for r in spark.read.parquet(os.path.join(folder, "films.parquet")).collect()]
    articles = [r.asDict() for r in spark.read.parquet(os.path.join(folder, "articles.parquet")).collect()]
    return folder, films, articles


def ratio(f):
    b, r = f["budget"], f["revenue"]
    if r is None or r <= 0 or b is None or math.isnan(b) or math.isinf(b):
        return None
    q = Decimal(repr(float(b) / float(r))).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return q if q < Decimal("100000000000") else None


def nulls_first(v):
    return (0, "") if v is None else (1, v)


def eligible(films):
    best = {}
    for f in films:
        q = ratio(f)
        if f["id"] is None or f["budget"] is None or math.isnan(f["budget"]) or f["budget"] < FLOOR:
            continue
        if f["revenue"] in (None, 0) or q is None or not q < 1:
            continue
        key = (q, f["budget"], f["revenue"]) + tuple(
            nulls_first(f[c]) for c in ("release_date", "title", "production_companies", "genres"))
        if f["id"] not in best or key < best[f["id"]][0]:
            best[f["id"]] = (key, f, q)
    return sorted(((q, i, f) for i, (_, f, q) in best.items()), key=lambda t: (t[0], t[1]))


def film_key(t):
    if t is None:
        return None
    k = t.lower().strip(" ")
    return "".join(c for c in k if c not in '!":;,.-').replace("  ", " ")


def article_parts(t):
    if t is None:
        return None, None, 3
    flag = re.search(r"\(.*film\)", t, re.S) is not None
    m = re.search(r"\(([0-9]{4}) film\)", t)
    year = int(m.group(1)) if m else None
    k = re.sub(r"\(.*film\)", "", t.replace("Wikipedia: ", ""), flags=re.S)
    k = "".join(c for c in k if c not in '!":;,.-').replace("  ", " ").lower().strip(" ")
    return k, year, 1 if flag and year is not None else 2 if flag else 3


def link(key, year, articles):
    best = None
    for a in articles:
        k, y, tier = a["_parts"]
        if key is None or k != key or (tier == 1 and (year is None or y != year)):
            continue
        cand = (tier, nulls_first(a["url"]), nulls_first(a["abstract"]), a["url"], a["abstract"])
        best = cand if best is None or cand < best else best
    return (best[0], best[3], best[4]) if best else (None, None, None)


def report_rows(films, articles, limit):
    for a in articles:
        a["_parts"] = article_parts(a["title"])
    by_key = defaultdict(list)
    for a in articles:
        by_key[a["_parts"][0]].append(a)
    rows = []
    chosen = eligible(films)
    if limit is not None:
        chosen = chosen[:limit]
    for rank, (q, i, f) in enumerate(chosen, start=1):
        key = film_key(f["title"])
        year = f["release_date"].year if f["release_date"] else None
        tier, url, abstract = link(key, year, by_key.get(key, []))
        rows.append((i, f["title"], f["budget"], rank, f["revenue"], q, True, year, url,
                     ref.list_names(f["production_companies"]), ref.list_names(f["genres"]), abstract))
    return rows


def test_film_report(spark, sample):
    folder, films, articles = sample
    assert bag(jobs.film_report(spark, folder).collect()) == bag(report_rows(films, articles, 1000))


def test_film_report_all(spark, sample):
    folder, films, articles = sample
    assert bag(jobs.film_report_all(spark, folder).collect()) == bag(report_rows(films, articles, None))


def test_top_films(spark, sample):
    folder, films, _ = sample
    want = []
    for q, i, f in eligible(films)[:1000]:
        want.append((i, film_key(f["title"]), f["budget"], f["revenue"], q, True,
                     f["release_date"].year if f["release_date"] else None,
                     ref.list_names(f["production_companies"]), ref.list_names(f["genres"])))
    assert bag(jobs.top_films(spark, folder).collect()) == bag(want)


def test_link_top_films(spark, sample):
    folder, films, articles = sample
    want = [(r[0], r[2], r[4], r[5], r[6], r[7], None, r[8], r[11], r[9], r[10]) for r in report_rows(films, articles, 1000)]
    got = [(r.id, r.budget, r.revenue, r.ratio, r.profit, r.year, None, r.url, r.abstract,
            r.production_companies, r.genres) for r in jobs.link_top_films(spark, folder).collect()]
    assert bag(got) == bag(want)


@pytest.mark.parametrize("column,job", [("genres", "top_films_per_genre"), ("production_companies", "top_films_per_company")])
def test_top_films_per_name(spark, sample, column, job):
    folder, films, _ = sample
    per_name = defaultdict(list)
    for q, i, f in eligible(films):
        for name in set(ref.list_names(f[column]) or []):
            if name is not None:
                per_name[name].append((q, i))
    want = [(name, rank, i, q) for name, items in per_name.items()
            for rank, (q, i) in enumerate(sorted(items)[:10], start=1)]
    assert bag(getattr(jobs, job)(spark, folder).collect()) == bag(want)


@pytest.mark.parametrize("column,job", [("genres", "films_per_genre"), ("production_companies", "films_per_company")])
def test_films_per_name(spark, sample, column, job):
    folder, films, _ = sample
    ids = defaultdict(set)
    for f in films:
        if f["id"] is None:
            continue
        for name in ref.list_names(f[column]) or []:
            if name is not None:
                ids[name].add(f["id"])
    assert bag(getattr(jobs, job)(spark, folder).collect()) == bag([(n, len(s)) for n, s in ids.items()])


def test_names_and_unparsable_lists(spark, sample):
    folder, films, _ = sample
    assert bag(jobs.company_names(spark, folder).collect()) == bag(
        [(f["id"], ref.list_names(f["production_companies"])) for f in films])
    assert bag(jobs.genre_names(spark, folder).collect()) == bag([(f["id"], ref.list_names(f["genres"])) for f in films])
    want = [(f["id"], c, f[c]) for f in films
            for c in ("genres", "production_companies", "production_countries", "spoken_languages")
            if f[c] is not None and ref.list_names(f[c]) is None]
    assert bag(jobs.films_with_unparsable_lists(spark, folder).collect()) == bag(want)
    assert Counter(r[1] for r in want)  # the samples do hold unparsable lists


def test_film_report_by_decade(spark, sample):
    folder, films, articles = sample
    rows = report_rows(films, articles, None)
    by_decade = defaultdict(list)
    for r in rows:
        by_decade[None if r[7] is None else r[7] // 10 * 10].append(r)
    want = []
    for decade, items in by_decade.items():
        for rank, r in enumerate(sorted(items, key=lambda r: (r[5], r[0]))[:10], start=1):
            want.append((decade, rank, r[0], r[1], r[5], r[7], r[8]))
    got = [(r.decade, r.rank, r.id, r.title, r.ratio, r.year, r.url)
           for r in jobs.film_report_by_decade(spark, folder).collect()]
    assert bag(got) == bag(want)
