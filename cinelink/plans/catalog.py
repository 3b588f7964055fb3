"""Catalog profiling and audit plans over films and articles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelink.functions.fields import at_least, cost_ratio, known_nonzero, list_names, profit_flag, release_year
from cinelink.functions.text import film_title_key
from cinelink.operators.linkage import article_candidates, article_title_keys
from cinelink.operators.relational import count_distinct_values, count_rows, counts_by_value
from cinelink.plans.films import (
    DEFAULT_BUDGET_FLOOR,
    DEFAULT_TOP_N,
    eligible_films,
    film_triples,
    link_all_films,
    link_top_films,
)
from cinelink.schemas import FILM_LIST_COLUMNS, FILM_NAMES

TIERS = [1, 2, 3]
TIERS_AND_UNMATCHED = [1, 2, 3, None]

QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def article_count(articles: DataFrame) -> DataFrame:
    """One row: the number of article rows, repeats and nulls included."""
    return count_rows(articles, "articles")


def distinct_film_ids(films: DataFrame) -> DataFrame:
    """One row: distinct film ids, a null id counting as one value."""
    return count_distinct_values(films, "id", "ids")


def article_tier_counts(articles: DataFrame) -> DataFrame:
    """Rows and distinct non-null title keys per match tier; every tier appears."""
    keyed = article_title_keys(articles)
    # Distinct keys per tier first, with partial aggregation, then one global row.
    per_key = keyed.groupBy("tier", "title_key").agg(F.count(F.lit(1)).alias("n"))
    cells = []
    for t in TIERS:
        hit = F.col("tier") == t
        cells += [
            F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).cast("bigint").alias(f"a{t}"),
            F.count(F.when(hit, F.col("title_key"))).alias(f"k{t}"),
        ]
    wide = per_key.agg(*cells)
    return wide.selectExpr(
        "stack(3, 1, a1, k1, 2, a2, k2, 3, a3, k3) AS (tier, articles, distinct_keys)"
    )


def match_funnel(films: DataFrame, articles: DataFrame, n: int = DEFAULT_TOP_N, floor: float = DEFAULT_BUDGET_FLOOR) -> DataFrame:
    """Top films per winning tier (1, 2, 3) and unmatched (null tier)."""
    # The tier depends on titles only, so neither urls nor abstracts are read.
    titles = articles.select("title", *[F.lit(None).cast("string").alias(c) for c in ("url", "abstract")])
    return counts_by_value(link_top_films(films, titles, n, floor), "tier", TIERS_AND_UNMATCHED, "films", "int")


def film_filter_funnel(films: DataFrame, n: int = DEFAULT_TOP_N, floor: float = DEFAULT_BUDGET_FLOOR) -> DataFrame:
    """Rows left after each selection step of the report, in one pass over the films."""
    with_id = F.col("id").isNotNull()
    min_budget = with_id & at_least("budget", floor)
    nonzero = min_budget & known_nonzero("revenue")
    profitable = nonzero & F.coalesce(profit_flag(cost_ratio("budget", "revenue")), F.lit(False))
    wide = films.agg(
        F.count(F.lit(1)).alias("all"),
        F.count(F.when(with_id, F.lit(1))).alias("with_id"),
        F.count(F.when(min_budget, F.lit(1))).alias("min_budget"),
        F.count(F.when(nonzero, F.lit(1))).alias("nonzero"),
        F.count(F.when(profitable, F.lit(1))).alias("profitable"),
        F.count_distinct(F.when(profitable, F.col("id"))).alias("distinct_ids"),
    )
    return wide.selectExpr(
        "stack(7, 'all', `all`, 'with_id', with_id, 'min_budget', min_budget, 'nonzero', nonzero, "
        "'profitable', profitable, 'distinct_ids', distinct_ids, "
        f"'top', least(CAST({int(n)} AS BIGINT), distinct_ids)) AS (stage, films)"
    )


def _names_per_film(films: DataFrame, column: str, name: str) -> DataFrame:
    """Distinct (name, id) pairs of films with a known id."""
    return (
        films.where(F.col("id").isNotNull())
        .select("id", F.explode(list_names(column)).alias(name))
        .where(F.col(name).isNotNull())
    )


def films_per_genre(films: DataFrame) -> DataFrame:
    """Distinct known film ids listed under each genre name."""
    pairs = _names_per_film(films, "genres", "genre")
    return pairs.groupBy("genre").agg(F.count_distinct("id").alias("films"))


def films_per_company(films: DataFrame) -> DataFrame:
    """Distinct known film ids of each production company name, spaces significant."""
    pairs = _names_per_film(films, "production_companies", "company")
    return pairs.groupBy("company").agg(F.count_distinct("id").alias("films"))


def _top_per_name(films: DataFrame, column: str, name: str, k: int, floor: float) -> DataFrame:
    """The ``k`` eligible films with least (ratio, id) under each list name.

    ``row_number() <= k`` lets Spark keep only k rows per name in each task
    before the shuffle, so a name on a tenth of all films moves k rows per task.
    """
    kept = eligible_films(films, floor).select(
        "id", "ratio", F.explode(F.array_distinct(list_names(column))).alias(name)
    ).where(F.col(name).isNotNull())
    w = Window.partitionBy(name).orderBy("ratio", "id")
    ranked = kept.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(name, F.col("rank").cast("int").alias("rank"), "id", "ratio")


def top_films_per_genre(films: DataFrame, k: int = 10, floor: float = DEFAULT_BUDGET_FLOOR) -> DataFrame:
    """Per genre name, the ``k`` eligible films with the least (ratio, id), ranked 1..k."""
    return _top_per_name(films, "genres", "genre", k, floor)


def top_films_per_company(films: DataFrame, k: int = 10, floor: float = DEFAULT_BUDGET_FLOOR) -> DataFrame:
    """Per production company, the ``k`` eligible films with the least (ratio, id), ranked 1..k."""
    return _top_per_name(films, "production_companies", "company", k, floor)


def films_with_unparsable_lists(films: DataFrame) -> DataFrame:
    """One row per film row and list column whose text is present but does not parse."""
    cells = ", ".join(f"'{c}', {c}" for c in FILM_LIST_COLUMNS)
    long = films.selectExpr("id", f"stack({len(FILM_LIST_COLUMNS)}, {cells}) AS (column_name, raw)")
    return long.where(F.col("raw").isNotNull() & list_names("raw").isNull())


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row's JSON text: equal rows (null equal to null, NaN to NaN) share a digest.

    Grouping on the 32-byte digest instead of the full row keeps long text columns out of the
    shuffle; distinct rows colliding would take a SHA-256 collision.
    """
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def duplicate_film_ids(films: DataFrame) -> DataFrame:
    """Ids on several rows: ``copies`` (rows) and ``variants`` (distinct full rows)."""
    keyed = films.where(F.col("id").isNotNull()).select("id", row_digest(FILM_NAMES).alias("version"))
    versions = keyed.groupBy("id", "version").agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("id").agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants"))
    return per_id.where(F.col("copies") >= 2)


def shared_film_keys(films: DataFrame) -> DataFrame:
    """Film title keys used by at least two distinct ids, with their distinct ids and years."""
    keyed = films.select(
        film_title_key("title").alias("title_key"), "id", release_year("release_date").alias("year")
    ).where(F.col("title_key").isNotNull())
    per_key = keyed.groupBy("title_key").agg(
        F.count_distinct("id").alias("ids"), F.count_distinct("year").alias("years")
    )
    return per_key.where(F.col("ids") >= 2)


def duplicate_articles(articles: DataFrame) -> DataFrame:
    """Articles repeated verbatim (title, url, abstract; null equals null) and their copies.

    Digests are counted first, so only articles that have a repeated one are grouped by their texts.
    """
    digested = articles.select("title", "url", "abstract", row_digest(["title", "url", "abstract"]).alias("_d"))
    repeated = digested.groupBy("_d").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_d")
    return (
        digested.join(repeated, "_d", "left_semi").groupBy("title", "url", "abstract")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def article_key_collisions(articles: DataFrame) -> DataFrame:
    """Title keys held by several article rows, with distinct urls and rows per tier."""
    keyed = article_title_keys(articles).where(F.col("title_key").isNotNull())
    per_key = keyed.groupBy("title_key").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_distinct("url").alias("urls"),
        *[F.count(F.when(F.col("tier") == t, F.lit(1))).alias(f"tier{t}") for t in TIERS],
    )
    return per_key.where(F.col("articles") >= 2)


def match_title_tier(films: DataFrame, articles: DataFrame, tier: int) -> DataFrame:
    """Catalog triples (id, title_key, year) won in ``tier``, with that article's url and abstract."""
    linked = link_all_films(films, articles)
    return linked.where(F.col("tier") == tier).select("id", "title_key", "year", "url", "abstract")


def unmatched_films(films: DataFrame, articles: DataFrame) -> DataFrame:
    """Catalog (id, title_key, year) triples that no article matches in any tier."""
    linked = link_all_films(films, articles, with_abstract=False)
    return linked.where(F.col("tier").isNull()).select("id", "title_key", "year")


def match_coverage_by_year(films: DataFrame, articles: DataFrame) -> DataFrame:
    """Per release year (null is one group): catalog triples and how each was matched."""
    linked = link_all_films(films, articles, with_abstract=False)
    tier = F.col("tier")
    return linked.groupBy("year").agg(
        F.count(F.lit(1)).alias("films"),
        *[F.count(F.when(tier == t, F.lit(1))).alias(f"tier{t}") for t in TIERS],
        F.count(F.when(tier.isNull(), F.lit(1))).alias("unmatched"),
    )


def ambiguous_matches(films: DataFrame, articles: DataFrame) -> DataFrame:
    """Catalog triples whose winning tier offers at least two distinct urls (null counting as one)."""
    linked = link_all_films(films, articles, with_counts=True, with_abstract=False)
    return linked.where(F.col("candidates") >= 2).select("id", "title_key", "year", "tier", "candidates")


def approx_distinct_article_keys(articles: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null article title keys."""
    keyed = article_title_keys(articles)
    return keyed.agg(F.approx_count_distinct("title_key", rsd).alias("keys"))


def approx_ratio_quantiles(
    films: DataFrame, floor: float = DEFAULT_BUDGET_FLOOR, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of the eligible per-id ratios (Greenwald-Khanna sketch per task)."""
    ratios = eligible_films(films, floor).select("ratio")
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = ratios.agg(F.percentile_approx("ratio", qs, accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "ratio")).select(
        F.element_at(qs, F.col("i") + 1).alias("q"), F.col("ratio").cast("decimal(15,4)").alias("ratio")
    )


def approx_top_article_keys(articles: DataFrame, share: float = 0.001) -> DataFrame:
    """Article title keys with more than ``share`` of all rows, and their estimated row counts.

    One pass over all articles: each task keeps a sketch of its most frequent keys, whose size
    depends on ``share`` only, and the sketches are merged.
    """
    top, tracked = int(2 / share), int(20 / share)
    keyed = article_title_keys(articles).select("title_key")
    sketch = keyed.agg(
        F.expr(f"approx_top_k(title_key, {top}, {tracked}) FILTER (WHERE title_key IS NOT NULL)").alias("keys"),
        F.count(F.lit(1)).alias("n"),
    )
    return sketch.select("n", F.explode("keys").alias("k")).where(F.col("k.count") > share * F.col("n")).select(
        F.col("k.item").alias("title_key"), F.col("k.count").alias("articles")
    )


def off_by_one_year_articles(films: DataFrame, articles: DataFrame) -> DataFrame:
    """Catalog films not linked in tier 1 that have a film article dated one year off.

    Such an article never matches (tier 1 needs the exact year), so these rows point at
    release dates or article qualifiers worth checking. One row per (id, title_key, year)
    and neighbouring year with a tier-1 article: the article year and its least url.

    Each film probes the candidate table (one article scan, one article shuffle) with its
    own year and both neighbouring years in a single join.
    """
    triples = film_triples(films).where(F.col("title_key").isNotNull() & F.col("year").isNotNull())
    cands = article_candidates(article_title_keys(articles.select("title", "url", F.lit(None).cast("string").alias("abstract"))))
    y = F.col("year")
    slots = F.array(
        F.struct(y.alias("slot"), F.lit(False).alias("off")),
        F.struct((y - 1).alias("slot"), F.lit(True).alias("off")),
        F.struct((y + 1).alias("slot"), F.lit(True).alias("off")),
    )
    probes = triples.select("*", F.explode(slots).alias("_p"))
    keyed = cands.select(F.col("title_key").alias("_ck"), F.col("slot").alias("_cs"), "b1")
    hits = probes.join(
        keyed, (F.col("title_key") == F.col("_ck")) & (F.col("_p.slot") == F.col("_cs")), "inner"
    ).select("id", "title_key", "year", "_p", "b1")
    exact_t1 = F.max(F.when(~F.col("_p.off") & F.col("b1").isNotNull(), 1))
    per_film = hits.groupBy("id", "title_key", "year").agg(
        exact_t1.alias("_t1"),
        F.collect_list(F.when(F.col("_p.off") & F.col("b1").isNotNull(),
                              F.struct(F.col("_p.slot").alias("article_year"), F.col("b1.url").alias("url")))).alias("_off"),
    )
    # At most two neighbouring years per film, so the list holds at most two entries.
    return per_film.where(F.col("_t1").isNull()).select(
        "id", "title_key", "year", F.explode("_off").alias("_o")
    ).select("id", "title_key", "year", F.col("_o.article_year").cast("int").alias("article_year"), F.col("_o.url").alias("url"))
