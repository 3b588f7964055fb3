from decimal import Decimal

from pyspark.sql import functions as F

from cinelink.operators.relational import rank_global
from cinelink.plans import films as P
from cinelink.schemas import REPORT_COLUMNS

from test_linkage import articles_df, films_df


def test_top_films_selection_rules(spark):
    rejected = [
        (101, "Flop", "1994-05-02", 30_000_000.0, 12_000_000),
        (102, "Breaks even once rounded", "1994-05-02", 49_998_000.0, 50_000_000),
        (103, "Below the floor", "1994-05-02", 999_999.5, 90_000_000),
        (104, "Unknown budget", "1994-05-02", None, 90_000_000),
        (105, "Budget is no number", "1994-05-02", float("nan"), 90_000_000),
        (106, "No revenue", "1994-05-02", 2_000_000.0, 0),
        (None, "No id", "1994-05-02", 2_000_000.0, 90_000_000),
    ]
    eligible = [
        (44, "Copper  Harbour!", "1988-03-01", 1_000_000.0, 64_000_000),
        (12, "Night Ferry", None, 5_000_000.0, 25_000_000),
        (12, "Night Ferry, recut", "1990-01-01", 6_000_000.0, 25_000_000),
        (61, "Orchard", "2011-11-11", 21_000_000.0, 60_000_000),
        (70, "Fourth", "2011-11-11", 54_000_000.0, 60_000_000),
    ]
    assert P.top_films(films_df(spark, rejected)).count() == 0
    found = P.top_films(films_df(spark, rejected + eligible), n=3).collect()
    assert [(r.id, r.title, r.year) for r in found] == [(44, "copper harbour", 1988), (12, "night ferry", None), (61, "orchard", 2011)]
    assert [r.ratio_revenue_budget for r in found] == [Decimal("0.0156"), Decimal("0.2000"), Decimal("0.3500")]


def test_ties_across_the_limit_go_to_least_ids(spark):
    films = films_df(spark, [(i, f"T{i}", "2000-01-01", 2_000_000.0, 4_000_000) for i in (9, 3, 5, 1)])
    assert [r.id for r in P.top_films(films, n=2).collect()] == [1, 3]


def test_report_laws(spark):
    films = films_df(spark, [(i, f"Film {i}", "2000-01-01", 1_000_000.0 + i * 1000, 4_000_000 + (i % 5)) for i in range(40)]
                     + [(3, "Film 3 copy", "2000-01-01", 1_000_000.0, 9_000_000), (None, "x", None, 2e6, 10**8)])
    arts = articles_df(spark, [(f"Wikipedia: Film {i} (2000 film)", f"u{i}", "a") for i in range(0, 40, 3)])
    rep = P.film_report(films, arts, n=25)
    rows = rep.collect()
    assert rep.columns == REPORT_COLUMNS
    assert len(rows) == 25 and len({r.id for r in rows}) == 25
    by_rating = sorted(rows, key=lambda r: r.rating)
    assert [r.rating for r in by_rating] == list(range(1, 26))
    assert [(r.ratio, r.id) for r in by_rating] == sorted((r.ratio, r.id) for r in rows)
    assert all(r.profit for r in rows)
    three = [r for r in rows if r.id == 3][0]
    # The kept record (lowest ratio) supplies both the display title and the match key.
    assert three.title == "Film 3 copy" and three.url is None
    assert [r.url for r in rows if r.id == 6] == ["u6"]
    everyone = P.film_report_all(films, arts).collect()
    assert len(everyone) == 40
    first = sorted([r for r in everyone if r.rating <= 25], key=lambda r: r.rating)
    assert [tuple(r) for r in first] == [tuple(r) for r in by_rating]


def test_empty_inputs_keep_schema(spark):
    films = films_df(spark, [])
    arts = articles_df(spark, [])
    rep = P.film_report(films, arts)
    assert rep.columns == REPORT_COLUMNS and rep.count() == 0
    one = films_df(spark, [(1, "Solo", "2000-01-01", 2e6, 10**8)])
    assert [(r.id, r.url) for r in P.film_report(one, arts).collect()] == [(1, None)]


def test_rank_global_matches_a_single_window(spark):
    df = spark.range(0, 5000).select(
        F.col("id").cast("int").alias("id"), ((F.col("id") * 7919) % 101).alias("score"))
    ranked = {r.id: r.rating for r in rank_global(df.repartition(13), ["score", "id"]).collect()}
    expected = sorted(range(5000), key=lambda i: ((i * 7919) % 101, i))
    assert ranked == {i: pos + 1 for pos, i in enumerate(expected)}


def test_plan_pushes_budget_floor_and_scans_articles_once(spark, scratch):
    films = films_df(spark, [(i, f"F{i}", "2000-01-01", 2e6, 10**8) for i in range(10)])
    arts = articles_df(spark, [(f"Wikipedia: F{i}", f"u{i}", "a") for i in range(10)])
    films.write.parquet(scratch + "/films")
    arts.write.parquet(scratch + "/articles")
    rep = P.film_report(spark.read.parquet(scratch + "/films"), spark.read.parquet(scratch + "/articles"))
    plan = rep._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(budget,1000000.0)" in plan
    assert plan.count("articles") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_full_report_starts_with_the_top_films(spark):
    films = films_df(spark, [(i, f"Film {i % 9}", "2000-01-01", 1_000_000.0 + (i % 7) * 1000, 4_000_000) for i in range(40)])
    arts = articles_df(spark, [(f"Wikipedia: Film {i} (2000 film)", f"u{i}", "a") for i in range(0, 9, 2)])
    full = P.film_report_all(films, arts).where("rating <= 25")
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, P.film_report(films, arts, n=25).collect()))


def test_catalog_linkage_scans_the_articles_once(spark, scratch):
    films = films_df(spark, [(i, f"F{i % 4}", "2000-01-01", 2e6, 10**8) for i in range(20)])
    arts = articles_df(spark, [(f"Wikipedia: F{i % 4} ({2000 - i % 2} film)", f"u{i}", "a") for i in range(30)])
    films.write.parquet(scratch + "/films")
    arts.write.parquet(scratch + "/articles")
    linked = P.link_all_films(spark.read.parquet(scratch + "/films"), spark.read.parquet(scratch + "/articles"))
    linked.collect()
    plan = linked._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count(scratch + "/articles") == 1 and plan.count(scratch + "/films") <= 2
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_count_reports_on_empty_inputs_list_every_value(spark):
    from cinelink.plans import catalog as C

    films = films_df(spark, [])
    arts = articles_df(spark, [])
    assert sorted(tuple(r) for r in C.article_tier_counts(arts).collect()) == [(1, 0, 0), (2, 0, 0), (3, 0, 0)]
    funnel = {r.tier: r.films for r in C.match_funnel(films, arts).collect()}
    assert funnel == {1: 0, 2: 0, 3: 0, None: 0}
    stages = {r.stage: r.films for r in C.film_filter_funnel(films).collect()}
    assert stages == {"all": 0, "with_id": 0, "min_budget": 0, "nonzero": 0, "profitable": 0, "distinct_ids": 0, "top": 0}
    assert [tuple(r) for r in C.article_count(arts).collect()] == [(0,)]
    assert [tuple(r) for r in C.distinct_film_ids(films).collect()] == [(0,)]
