"""Film-side plans: scoring, selection, ranking and linking of the catalog.

Each function takes DataFrames (the staged ``films`` and ``articles`` tables)
and returns a lazy DataFrame; nothing here runs a Spark action except
``rank_global``'s checkpoint, used where a ranking is unbounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelink.functions.fields import at_least, cost_ratio, known_nonzero, list_names, profit_flag, release_year
from cinelink.functions.text import film_title_key
from cinelink.operators.linkage import article_title_keys, link_by_title, link_films
from cinelink.operators.relational import dedupe_by_key, rank_bounded, rank_global, top_k

DEFAULT_TOP_N = 1000
DEFAULT_BUDGET_FLOOR = 1_000_000.0


def film_scores(films: DataFrame) -> DataFrame:
    """Every film record with ``ratio`` (budget / revenue), ``profit`` and release ``year``."""
    ratio = cost_ratio("budget", "revenue")
    return films.select(
        "id", "budget", "revenue", ratio.alias("ratio"), profit_flag(ratio).alias("profit"),
        release_year("release_date").alias("year"),
    )


def with_scores(films: DataFrame) -> DataFrame:
    """All film columns plus ``ratio`` and ``profit``."""
    ratio = cost_ratio("budget", "revenue")
    return films.select("*", ratio.alias("ratio"), profit_flag(ratio).alias("profit"))


def film_title_keys(films: DataFrame) -> DataFrame:
    """``id``, raw ``title`` and its join key ``title_key``."""
    return films.select("id", "title", film_title_key("title").alias("title_key"))


def films_min_budget(films: DataFrame, floor: float = DEFAULT_BUDGET_FLOOR) -> DataFrame:
    """Film records whose budget reaches ``floor``; null and NaN budgets are dropped."""
    return films.where(at_least("budget", floor))


def films_nonzero_money(films: DataFrame) -> DataFrame:
    """Film records whose budget and revenue are both known and non-zero."""
    return films.where(known_nonzero("budget") & known_nonzero("revenue"))


def profitable_films(films: DataFrame) -> DataFrame:
    """Film records whose rounded ratio is below 1."""
    return with_scores(films).where(F.col("profit")).select(
        "id", "title", "budget", "revenue", "ratio", "profit"
    )


def company_names(films: DataFrame) -> DataFrame:
    """``id`` and the production company names of every film row, in list order."""
    return films.select("id", list_names("production_companies").alias("production_companies"))


def genre_names(films: DataFrame) -> DataFrame:
    """``id`` and the genre names of every film row, in list order."""
    return films.select("id", list_names("genres").alias("genres"))


# Tie-break order among records of one id: least ratio, then these columns, nulls first.
_PER_ID_ORDER = ["ratio", "budget", "revenue", "release_date", "title", "production_companies", "genres"]


def eligible_films(films: DataFrame, floor: float = DEFAULT_BUDGET_FLOOR, flops: bool = False, more: tuple[str, ...] = ()) -> DataFrame:
    """One record per id among eligible rows, all raw columns kept, plus ``ratio``.

    Eligible: id known, budget >= floor (not NaN), revenue known and non-zero,
    profit true. Among an id's eligible rows the one with the least
    (ratio, budget, revenue, release_date, title, companies text, genres text)
    is kept. The filters on raw columns reach the Parquet scan. With ``flops``, films that
    earned less than they cost stay too. ``more`` names further columns to keep, which also
    settle the ties that are left.
    """
    needed = films.select(
        "id", "title", "budget", "revenue", "release_date", "production_companies", "genres", *more
    ).where(F.col("id").isNotNull() & at_least("budget", floor) & known_nonzero("revenue"))
    ratio = cost_ratio("budget", "revenue")
    scored = needed.withColumn("ratio", ratio).where(F.col("ratio").isNotNull() if flops else profit_flag("ratio"))
    order = [*_PER_ID_ORDER, *more]
    return dedupe_by_key(scored, "id", order, keep=order)


def _shape_top(rows: DataFrame) -> DataFrame:
    """Output columns of a selected film: key as title, parsed lists, year, display title."""
    return rows.select(
        "id",
        film_title_key("title").alias("title"),
        "budget",
        "revenue",
        F.col("ratio").alias("ratio_revenue_budget"),
        profit_flag("ratio").alias("profit"),
        release_year("release_date").alias("year"),
        list_names("production_companies").alias("production_companies"),
        list_names("genres").alias("genres"),
        F.col("title").alias("display_title"),
    )


def top_films_full(films: DataFrame, n: int = DEFAULT_TOP_N, floor: float = DEFAULT_BUDGET_FLOOR) -> DataFrame:
    """``top_films`` plus ``display_title`` (the raw title of the kept record)."""
    return _shape_top(top_k(eligible_films(films, floor), n, ["ratio", "id"]))


def top_films(films: DataFrame, n: int = DEFAULT_TOP_N, floor: float = DEFAULT_BUDGET_FLOOR) -> DataFrame:
    """The ``n`` eligible films with the least (ratio, id).

    Columns: id, title (the title key), budget, revenue, ratio_revenue_budget,
    profit, year, production_companies and genres as name arrays. Lists are
    parsed after the limit, on at most ``n`` rows.
    """
    return top_films_full(films, n, floor).drop("display_title")


def all_eligible_shaped(films: DataFrame, floor: float = DEFAULT_BUDGET_FLOOR) -> DataFrame:
    """Every eligible film, shaped as a top film, with no limit."""
    return _shape_top(eligible_films(films, floor))


def link_top_films(
    films: DataFrame, articles: DataFrame, n: int = DEFAULT_TOP_N, floor: float = DEFAULT_BUDGET_FLOOR
) -> DataFrame:
    """Each top film with its winning article's tier, url and abstract."""
    top = top_films_full(films, n, floor)
    linked = link_films(top, article_title_keys(articles), ["id"], key="title", year="year", bounded=True)
    return linked.select(
        "id", "budget", "revenue", F.col("ratio_revenue_budget").alias("ratio"), "profit", "year",
        "tier", "url", "abstract", "production_companies", "genres",
    )


def lookup_original_titles(films: DataFrame, n: int = DEFAULT_TOP_N, floor: float = DEFAULT_BUDGET_FLOOR) -> DataFrame:
    """Raw titles of every films row whose id is a top film (a repeated id gives several rows)."""
    ids = top_k(eligible_films(films, floor), n, ["ratio", "id"]).select("id")
    return films.select("id", "title").join(ids, "id", "inner")


def _report_columns(linked: DataFrame) -> DataFrame:
    return linked.select(
        "id",
        F.col("display_title").alias("title"),
        "budget",
        "rating",
        "revenue",
        F.col("ratio_revenue_budget").alias("ratio"),
        "profit",
        "year",
        "url",
        "production_companies",
        "genres",
        "abstract",
    )


def film_report(
    films: DataFrame, articles: DataFrame, n: int = DEFAULT_TOP_N, floor: float = DEFAULT_BUDGET_FLOOR
) -> DataFrame:
    """The ranked report: top films, their articles and ``rating`` 1..n by (ratio, id).

    One lazy plan: a top-N over the films, a semi-join that filters the single article
    scan, a partial aggregation per title key, a left join and a window over at most ``n``
    rows. For a very large ``n``, filter ``film_report_all`` by ``rating`` instead.
    """
    top = top_films_full(films, n, floor)
    linked = link_films(top, article_title_keys(articles), ["id"], key="title", year="year", bounded=True)
    return _report_columns(rank_bounded(linked, ["ratio_revenue_budget", "id"]))


def film_report_all(films: DataFrame, articles: DataFrame, floor: float = DEFAULT_BUDGET_FLOOR) -> DataFrame:
    """The report over every eligible film, ranked without moving all rows into one task."""
    ranked = rank_global(all_eligible_shaped(films, floor), ["ratio_revenue_budget", "id"])
    return _report_columns(link_by_title(ranked, article_title_keys(articles), key="title"))


def rank_by_ratio(films: DataFrame, floor: float = DEFAULT_BUDGET_FLOOR) -> DataFrame:
    """Every eligible film's ``ratio`` and its ``rating`` 1..n by (ratio, id), with no limit."""
    rows = eligible_films(films, floor).select("id", "ratio")
    return rank_global(rows, ["ratio", "id"]).select("id", "ratio", "rating")


def dedupe_films_by_id(films: DataFrame) -> DataFrame:
    """One record per non-null id: least ratio (null ratios last), then budget, revenue, title."""
    ratio = cost_ratio("budget", "revenue")
    scored = films.where(F.col("id").isNotNull()).select("id", "title", "budget", "revenue", ratio.alias("ratio"))
    order = [F.col("ratio").isNull(), "ratio", "budget", "revenue", "title"]
    return dedupe_by_key(scored, "id", order, keep=["title", "budget", "revenue", "ratio"]).select(
        "id", "title", "budget", "revenue", "ratio"
    )


def film_keys_per_row(films: DataFrame) -> DataFrame:
    """(id, title_key, year) of every film row with a known id, repeats kept."""
    return films.where(F.col("id").isNotNull()).select(
        "id", film_title_key("title").alias("title_key"), release_year("release_date").alias("year")
    )


def film_triples(films: DataFrame) -> DataFrame:
    """Distinct (id, title_key, year) of film rows with a known id: the unit of catalog linking."""
    return film_keys_per_row(films).distinct()


def link_all_films(films: DataFrame, articles: DataFrame, with_counts: bool = False, with_abstract: bool = True) -> DataFrame:
    """Every (id, title_key, year) triple of the catalog with its winning tier, url and abstract.

    Without ``with_abstract`` that column is null, and the articles' widest column is never read.
    """
    keyed = article_title_keys(articles)
    if not with_abstract:
        keyed = keyed.withColumn("abstract", F.lit(None).cast("string"))
    return link_by_title(film_triples(films), keyed, with_counts=with_counts)


def film_report_by_decade(
    films: DataFrame, articles: DataFrame, k: int = 10, floor: float = DEFAULT_BUDGET_FLOOR
) -> DataFrame:
    """Per release decade, the ``k`` eligible films with the least (ratio, id), linked and ranked.

    Compares profitability across eras without one global ranking. ``row_number() <= k``
    keeps k rows per decade in each task before the shuffle; the selected films number at
    most k per decade (a four-digit year bounds the decades), so their keys are broadcast
    to filter the article scan. Films without a release year form their own group.
    """
    rows = _shape_top(eligible_films(films, floor)).withColumn(
        "decade", (F.floor(F.col("year") / 10) * 10).cast("int"))
    w = Window.partitionBy("decade").orderBy("ratio_revenue_budget", "id")
    best = rows.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    # Four-digit years give at most 1,000 decades, plus one group for an unknown year.
    linked = link_films(best, article_title_keys(articles), ["id"], key="title", year="year", bounded=True)
    return linked.select(
        "decade", "rank", "id", F.col("display_title").alias("title"), F.col("ratio_revenue_budget").alias("ratio"),
        "year", "tier", "url",
    )
