import random
import re

from cinelink.plans import films as P
from cinelink.schemas import FILM_DDL, FILM_NAMES


def film_rows(rows):
    """Film records from (id, title, release_date, budget, revenue) tuples; other columns null."""
    out = []
    for fid, title, date, budget, revenue in rows:
        rec = dict.fromkeys(FILM_NAMES)
        rec.update(id=fid, title=title, release_date=date, budget=budget, revenue=revenue)
        out.append(tuple(rec[n] for n in FILM_NAMES))
    return out


def films_df(spark, rows):
    import datetime

    fixed = [(i, t, datetime.date.fromisoformat(d) if d else None, b, r) for i, t, d, b, r in rows]
    return spark.createDataFrame(film_rows(fixed), FILM_DDL)


def articles_df(spark, rows):
    return spark.createDataFrame(rows, "title string, url string, abstract string")


def linked(spark, films, articles):
    out = P.link_all_films(films_df(spark, films), articles_df(spark, articles)).collect()
    return {r.id: (r.tier, r.url) for r in out}


def test_priority_remakes_wrong_year_and_no_year(spark):
    films = [
        (1, "Alpha", "2001-05-01", 2e6, 10**8),   # articles in every tier: tier 1 wins
        (2, "Remake", "1980-01-01", 2e6, 10**8),  # remakes: each year gets its own article
        (3, "Remake", "2010-01-01", 2e6, 10**8),
        (4, "Offby", "1999-01-01", 2e6, 10**8),   # dated article one year off, plain fallback: tier 3
        (5, "Lonely", "1999-01-01", 2e6, 10**8),  # only a wrong-year article: unmatched
        (6, "Nodate", None, 2e6, 10**8),          # no year: a (film) article wins over a dated one
        (7, "Go !", "2000-01-01", 2e6, 10**8),    # trailing space in the film key never matches
        (8, None, "2000-01-01", 2e6, 10**8),      # null title never matches
    ]
    articles = [
        ("Wikipedia: Alpha (2001 film)", "u1y", "a"), ("Wikipedia: Alpha (film)", "u1f", "a"),
        ("Wikipedia: Alpha", "u1p", "a"),
        ("Wikipedia: Remake (1980 film)", "u2", "a"), ("Wikipedia: Remake (2010 film)", "u3", "a"),
        ("Wikipedia: Offby (2000 film)", "u4w", "a"), ("Wikipedia: Offby", "u4p", "a"),
        ("Wikipedia: Lonely (2000 film)", "u5w", "a"),
        ("Wikipedia: Nodate (1999 film)", "u6y", "a"), ("Wikipedia: Nodate (film)", "u6f", "a"),
        ("Wikipedia: Go !", "u7", "a"), (None, "u8", "a"),
    ]
    got = linked(spark, films, articles)
    assert got == {1: (1, "u1y"), 2: (1, "u2"), 3: (1, "u3"), 4: (3, "u4p"), 5: (None, None),
                   6: (2, "u6f"), 7: (None, None), 8: (None, None)}


def test_ties_take_least_url_then_abstract_nulls_first(spark):
    films = [(1, "Tie", "2000-01-01", 2e6, 10**8), (2, "Nulls", "2000-01-01", 2e6, 10**8)]
    articles = [("Wikipedia: Tie", "b", "x"), ("Wikipedia: Tie!", "a", "z"), ("Wikipedia: TIE", "a", "y"),
                ("Wikipedia: Nulls", "a", "q"), ("Wikipedia: Nulls.", None, "r")]
    out = P.link_all_films(films_df(spark, films), articles_df(spark, articles)).collect()
    got = {r.id: (r.tier, r.url, r.abstract) for r in out}
    assert got == {1: (3, "a", "y"), 2: (3, None, "r")}


def test_repeated_articles_change_nothing(spark):
    films = [(1, "Same", "2000-01-01", 2e6, 10**8)]
    one = [("Wikipedia: Same (2000 film)", "u", "a")]
    assert linked(spark, films, one) == linked(spark, films, one * 5)


def _py_film_key(t):
    if t is None:
        return None
    k = t.lower().strip(" ")
    k = "".join(c for c in k if c not in '!":;,.-')
    return k.replace("  ", " ")


def _py_article(t):
    if t is None:
        return None, False, None, 3
    flag = re.search(r"\(.*film\)", t, re.S) is not None
    m = re.search(r"\(([0-9]{4}) film\)", t)
    year = int(m.group(1)) if m else None
    k = re.sub(r"\(.*film\)", "", t.replace("Wikipedia: ", ""), flags=re.S)
    k = "".join(c for c in k if c not in '!":;,.-').replace("  ", " ").lower().strip(" ")
    tier = 1 if flag and year is not None else 2 if flag else 3
    return k, flag, year, tier


def _py_link(films, articles):
    arts = [(_py_article(t), u, a) for t, u, a in articles]
    out = {}
    for fid, title, date, _, _ in films:
        if fid is None:
            continue
        key, year = _py_film_key(title), (int(date[:4]) if date else None)
        cands = [(tier, u is not None, u or "", a is not None, a or "", u)
                 for (k, _, y, tier), u, a in arts
                 if key is not None and k == key and (tier != 1 or (year is not None and y == year))]
        best = min(cands) if cands else None
        out[(fid, key, year)] = (best[0], best[5]) if best else (None, None)
    return out


def test_matches_brute_force_on_random_catalog(spark):
    rnd = random.Random(7)
    words = ["Lantern Road", "Night", "Day", "Go !", "The End", "A-B", ""]
    quals = ["", " (film)", " (1999 film)", " (2000 film)", " (2000 American film)", " (book)", " (film series)"]
    films, articles = [], []
    for i in range(60):
        films.append((rnd.choice([i, i, i, None, 3]), rnd.choice(words + [None]),
                      rnd.choice(["1999-03-01", "2000-07-01", None]), 2e6, 10**8))
    for j in range(200):
        # The first word is hot: a third of all articles share it.
        w = words[0] if j % 3 == 0 else rnd.choice(words)
        articles.append((rnd.choice(["Wikipedia: ", "", " "]) + w + rnd.choice(quals),
                         rnd.choice([f"u{j % 17}", None]), rnd.choice(["x", None, "y"])))
    out = P.link_all_films(films_df(spark, films), articles_df(spark, articles)).collect()
    got = {(r.id, r.title_key, r.year): (r.tier, r.url) for r in out}
    assert got == _py_link(films, articles)


def test_linked_plan_never_pairs_within_a_key(spark):
    films = films_df(spark, [(1, "Hot", "2000-01-01", 2e6, 10**8)])
    arts = articles_df(spark, [("Wikipedia: Hot", f"u{i}", "a") for i in range(50)])
    plan = P.link_all_films(films, arts)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_off_by_one_year_articles(spark):
    from cinelink.plans.catalog import off_by_one_year_articles

    films = [(1, "Early", "2001-01-01", 2e6, 10**8), (2, "Exact", "2001-01-01", 2e6, 10**8),
             (3, "Both", "2001-01-01", 2e6, 10**8), (4, "Far", "2001-01-01", 2e6, 10**8),
             (5, "Nodate", None, 2e6, 10**8)]
    articles = [("Wikipedia: Early (2000 film)", "e", "a"), ("Wikipedia: Early", "p", "a"),
                ("Wikipedia: Exact (2001 film)", "x1", "a"), ("Wikipedia: Exact (2002 film)", "x2", "a"),
                ("Wikipedia: Both (2000 film)", "b0", "a"), ("Wikipedia: Both (2002 film)", "b2", "a"),
                ("Wikipedia: Both (2002 film)!", "b1", "a"), ("Wikipedia: Far (1990 film)", "f", "a"),
                ("Wikipedia: Nodate (2000 film)", "n", "a")]
    out = off_by_one_year_articles(films_df(spark, films), articles_df(spark, articles)).collect()
    assert sorted((r.id, r.year, r.article_year, r.url) for r in out) == [
        (1, 2001, 2000, "e"), (3, 2001, 2000, "b0"), (3, 2001, 2002, "b1")]
