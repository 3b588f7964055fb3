"""Suggested articles against plain Python over every film and article."""

import math
import re
import unicodedata
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cinelink import jobs
from cinelink.plans import suggestions

from helpers import bag
from test_brute_force import article_parts, film_key, nulls_first, sample


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def words(text):
    """Runs of letters, marks and numbers, found without a regular expression."""
    kept = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in (text or "").lower())
    return kept.split(" ") and [w for w in kept.split(" ") if w]


def year_of(film):
    return film["release_date"].year if film["release_date"] else None


def overview_words(films):
    found = defaultdict(set)
    for f in films:
        found[f["id"], film_key(f["title"]), year_of(f)] |= set(words(f["overview"]))
    return found


def near_rows(lost, articles):
    pages = {(*article_parts(a["title"]), a["url"]) for a in articles}
    rows = []
    for i, key, year in lost:
        if key is None or len(key) < 8:
            continue
        fits = []
        for k, y, tier, url in pages:
            if k is None or tier == 3 or (tier == 1 and y != year) or abs(len(k) - len(key)) > 2:
                continue
            # Each edit changes two letter counts at most.
            if sum(((Counter(k) - Counter(key)) + (Counter(key) - Counter(k))).values()) <= 4 and (n := edits(key, k)) <= 2:
                fits.append((n, tier, nulls_first(url), k, url))
        if fits:
            n, tier, _, k, url = min(fits)
            rows.append((i, key, year, k, n, tier, url))
    return rows


def test_near_titles(spark, sample):
    folder, films, articles = sample
    lost = [tuple(r) for r in jobs.unmatched_films(spark, folder).collect()]
    assert bag(jobs.near_title_matches(spark, folder).collect()) == bag(near_rows(lost, articles))


def test_near_titles_with_every_kind_of_edit(spark):
    # Each title differs from "silver harbour" by up to three letters added, lost or replaced anywhere.
    title = "silver harbour"
    changed = {title[:i] + x + title[i + cut:] for i in range(len(title) + 1) for x in ("", "q", "qz", "é") for cut in (0, 1, 2)}
    changed |= {x[:j] + y + x[j + 1:] for x in sorted(changed)[::7] for j in range(0, len(x), 3) for y in ("", "k", x[j] + "k")}
    # One film and one article of its year for each changed title, so that no other article fits.
    years = dict(enumerate(sorted(changed - {title}), 1000))
    films = spark.createDataFrame([(y, title, f"{y}-01-01") for y in years], "id int, title string, release_date string")
    articles = spark.createDataFrame([(f"Wikipedia: {t} ({y} film)", "u", "") for y, t in years.items()], "title string, url string, abstract string")
    want = {y: edits(title, article_parts(f"{t} ({y} film)")[0]) for y, t in years.items()}
    assert {r.id: r.edits for r in suggestions.near_title_matches(films, articles).collect()} == {y: n for y, n in want.items() if 1 <= n <= 2}


def test_near_titles_broadcast_no_probes(spark, capsys):
    films = spark.createDataFrame([(1, "silver harbour", "1999-01-01")], "id int, title string, release_date string")
    articles = spark.createDataFrame([("Wikipedia: Silver Harbor (film)", "u", "")], "title string, url string, abstract string")
    suggestions.near_title_matches(films, articles).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [slot#" in plan and "BroadcastHashJoin [slot#" not in plan


def test_ambiguous_links(spark, sample):
    folder, films, articles = sample
    texts = overview_words(films)
    pages = defaultdict(set)
    for a in articles:
        key, year, tier = article_parts(a["title"])
        pages[key, tier, year].add((a["url"], a["abstract"]))
    rows = []
    for r in jobs.ambiguous_matches(spark, folder).collect():
        have = texts[r.id, r.title_key, r.year]
        choices = []
        for url, abstract in pages[r.title_key, r.tier, r.year if r.tier == 1 else None]:
            other = set(words(abstract))
            similarity = len(have & other) / len(have | other) if have and other else 0.0
            choices.append((-similarity, nulls_first(url), url))
        rows.append((r.id, r.title_key, r.year, r.tier, min(choices, key=lambda c: c[:2])[2], -min(choices, key=lambda c: c[:2])[0]))
    assert rows and bag(jobs.resolve_ambiguous_links(spark, folder).collect()) == bag(rows)


def test_links_by_text(spark, sample):
    folder, films, articles = sample
    texts = overview_words(films)
    years = defaultdict(set)
    for a in articles:
        _, year, tier = article_parts(a["title"])
        if tier == 1:
            years[year].add((a["url"], a["abstract"]))
    pages = {p: Counter(words(p[1])) for group in years.values() for p in group}
    holding = Counter(w for c in pages.values() for w in c)
    mean = sum(c.total() for c in pages.values()) / len(pages)
    want = []
    for r in jobs.unmatched_films(spark, folder).collect():
        scores = []
        for page in years[r.year] if r.year else ():
            c = pages[page]
            score = sum(math.log(1 + (len(pages) - holding[w] + 0.5) / (holding[w] + 0.5)) * 2.2 * c[w] / (c[w] + 0.3 + 0.9 * c.total() / mean) for w in texts[tuple(r)] if c[w])
            if score > 0:
                scores.append((-round(score, 6), nulls_first(page[0]), page[0]))
        want += [(*r, rank, url, -less) for rank, (less, _, url) in enumerate(sorted(scores, key=lambda s: s[:2])[:3], 1)]
    got = jobs.link_films_by_text(spark, folder).collect()
    near = lambda rows: {tuple(r)[:5]: r[5] for r in rows}
    assert want and len(got) == len(want) and near(got).keys() == near(want).keys()
    assert all(abs(near(got)[k] - s) < 2e-6 for k, s in near(want).items())


def test_links_by_text_in_blocks(spark, monkeypatch, capsys):
    films = spark.createDataFrame([(i, f"Lost {i}", "1999-01-01", f"the w{i % 4} w{i % 3} sea") for i in range(9)], "id int, title string, release_date string, overview string")
    pages = [(f"Wikipedia: Page {i} (1999 film)", f"u{i:02}" if i else None, f"the w{i % 5} " + "sea " * (i % 3)) for i in range(20)]
    articles = spark.createDataFrame([*pages, ("Wikipedia: Empty (1999 film)", "e", None)], "title string, url string, abstract string")
    whole = bag(suggestions.link_films_by_text(films, articles).collect())
    assert len(whole) == 27
    monkeypatch.setattr(suggestions, "TEXTS_PER_BLOCK", 4)
    links = suggestions.link_films_by_text(films, articles)
    assert bag(links.collect()) == whole
    # Pairs of a film and an article are never dealt out: there are nearly as many as films times articles.
    links.explain()
    assert not re.search(r"hashpartitioning\(id#\d+, title_key#\d+, year#\d+, url#", capsys.readouterr().out)
