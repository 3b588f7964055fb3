"""Returns of studios and series, and what deliveries change, against plain Python over every row."""

import ast
from collections import defaultdict

from cinelink import jobs
from cinelink.plans import returns

import reference_parsers as ref
from helpers import bag
from test_brute_force import FLOOR, nulls_first, ratio, sample


def kept_films(films, last="belongs_to_collection"):
    best = {}
    order = ["budget", "revenue", "release_date", "title", "production_companies", "genres", last]
    for f in films:
        r = ratio(f)
        if f["id"] is None or r is None or not f["budget"] >= FLOOR:
            continue
        rank = (r, *[nulls_first(f[c]) for c in order])
        if f["id"] not in best or rank < best[f["id"]][0]:
            best[f["id"]] = (rank, f, r)
    return [(f, r) for _, f, r in best.values()]


def series_of(text):
    try:
        value = ast.literal_eval((text or "").strip())
    except (ValueError, SyntaxError):
        return None
    return value.get("id") if isinstance(value, dict) else None


def test_company_returns(spark, sample):
    folder, films, _ = sample
    want = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for f, r in kept_films(films):
        for name in set(ref.list_names(f["production_companies"]) or []) - {None}:
            total = want[name]
            total[0] += 1
            total[1] += r < 1
            total[2] += f["budget"]
            total[3] += f["revenue"]
    rows = [(name, *total, total[2] / total[3]) for name, total in want.items()]
    assert rows and bag(jobs.company_returns(spark, folder).collect()) == bag(rows)


def test_series_returns(spark, sample):
    folder, films, _ = sample
    series = defaultdict(list)
    for f, r in kept_films(films):
        number = series_of(f["belongs_to_collection"])
        if number is not None and f["release_date"] is not None:
            series[number].append((f["release_date"], f["id"], r))
    rows = []
    for number, members in series.items():
        members.sort()
        for i, (_, film, r) in enumerate(members):
            rows.append((number, i + 1, film, r, members[i - 1][2] if i else None))
    assert rows and bag(jobs.series_returns(spark, folder).collect()) == bag(rows)


def test_new_dump(spark, sample):
    folder, _, articles = sample
    docs = [ref.xml_doc(r.doc) for r in spark.read.parquet(f"{folder}/article_xml.parquet").collect()]
    sound = [d for d in docs if d[0] and d[1]]
    urls = {d[1] for d in sound}
    want = [(a["title"], a["url"], a["abstract"]) for a in articles if a["url"] is None or a["url"] not in urls] + sound
    assert bag(jobs.merge_new_articles(spark, folder).collect()) == bag(want)

    keys = {r.title: (r.title_key, r.tier) for r in jobs.article_title_keys(spark, folder).collect()}
    delivered = jobs.linkage.article_title_keys(jobs.stage_article_xml(spark, folder)).collect()
    old, new = defaultdict(set), defaultdict(set)
    for a in articles:
        if a["url"] is not None:
            old[keys[a["title"]]].add(a["url"])
    for a in delivered:
        if a.url is not None:
            new[a.title_key, a.tier].add(a.url)
    want = [(*k, len(old[k] | new[k]), len(new[k] - old[k]), len(old[k] - new[k])) for k in {*old, *new}]
    assert bag(jobs.article_revision_counts(spark, folder).collect()) == bag(want)


def test_report_after_a_refresh(spark, sample):
    import json

    folder = sample[0]
    before = {r.id: r for r in jobs.film_report(spark, folder).collect()}
    after = {r.id: r for r in jobs.refresh_film_report(spark, folder).collect()}
    want = []
    for film in {*before, *after}:
        old, new = before.get(film), after.get(film)
        differs = [c for c in old.__fields__ if old[c] != new[c]] if old and new else None
        want.append((film, (new or old).title, old and old.rating, new and new.rating, differs))
    assert bag(jobs.film_report_changes(spark, folder).collect()) == bag(want)

    as_text = {r.id: r for r in jobs.publish_report_without_arrays(spark, folder).collect()}
    assert {i: (r.genres and json.loads(r.genres), r.abstract) for i, r in as_text.items()} == {i: (r.genres, r.abstract) for i, r in before.items()}
    first = next((r.title for r in before.values() if r.rating == 1), None)
    assert bag(jobs.lookup_published_films(spark, folder).collect()) == bag([r for r in before.values() if first is not None and r.title == first])


def test_published_titles_compare_exactly(spark):
    table = spark.createDataFrame([(t,) for t in ["It's", "it's", "It's ", None]], "title string")
    assert [r.title for r in jobs.find_published(table, "It's").collect()] == ["It's"]
    assert jobs.find_published(table, None).count() == 0


def names_of(film, column):
    return set(ref.list_names(film[column]) or []) - {None}


def test_rival_releases(spark, sample):
    folder, films, _ = sample
    kept = [(f, r, names_of(f, "genres")) for f, r in kept_films(films) if f["release_date"]]
    want = []
    for f, r, genres in kept:
        rivals = [(g, s) for g, s, others in kept if g is not f and genres & others and abs((g["release_date"] - f["release_date"]).days) <= 14]
        want.append((f["id"], len(rivals), float(sum(g["budget"] for g, _ in rivals)), sum(s > r for _, s in rivals)))
    assert sum(w[1] for w in want) and bag(jobs.rival_releases(spark, folder).collect()) == bag(want)


def test_studio_track_record(spark, sample):
    folder, films, _ = sample
    studios = defaultdict(list)
    for f, r in kept_films(films):
        for name in names_of(f, "production_companies") if f["release_date"] else ():
            studios[name].append((f["release_date"], f["id"], r < 1))
    want = []
    for name, members in studios.items():
        for day, film, profit in members:
            earlier = sorted(m for m in members if m[0] < day)
            streak = next((i for i, m in enumerate(reversed(earlier)) if not m[2]), len(earlier))
            want.append((name, film, profit, len(earlier), next((m[1] for m in reversed(earlier) if m[2]), None), streak))
    assert want and bag(jobs.studio_track_record(spark, folder).collect()) == bag(want)


def test_greatest_before_carries_over_blocks(spark):
    from pyspark.sql import functions as F

    from cinelink.operators.relational import greatest_before

    values = [None, 5, None, 3, None, None, 9, 1, None, None, None]
    rows = spark.createDataFrame(list(enumerate(values, 1)), "n int, v int").repartition(4)
    want = {n: max((v for v in values[: n - 1] if v is not None), default=None) for n in range(1, len(values) + 1)}
    for block in (1, 3, 100):
        assert dict(greatest_before(rows, "n", {"before": F.col("v")}, block).select("n", "before").collect()) == want


def test_returns_by_genre_decade_language(spark, sample):
    folder, films, _ = sample
    want = defaultdict(lambda: [0, 0.0, 0.0])
    for f, _ in kept_films(films, "original_language"):
        decade = f["release_date"] and f["release_date"].year // 10 * 10
        for level in ([], ["decade"], ["language"], ["decade", "language"]):
            cells = [("", [None])] + [("genre", names_of(f, "genres") or [None])]
            for genre, names in cells:
                for name in names:
                    key = (",".join([genre] * bool(genre) + level), name, decade if "decade" in level else None, f["original_language"] if "language" in level else None)
                    want[key][0] += 1
                    want[key][1] += f["budget"]
                    want[key][2] += f["revenue"]
    rows = [(*key, *sums, sums[1] / sums[2]) for key, sums in want.items()]
    assert rows and bag(jobs.returns_by_genre_decade_language(spark, folder).collect()) == bag(rows)
    assert returns.returns_by_genre_decade_language(spark.read.parquet(f"{folder}/films.parquet").limit(0)).count() == 0
