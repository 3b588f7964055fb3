"""Three-tier prioritized title match between films and encyclopedia articles.

An article is a candidate for a film when their title keys are equal and not
null. Tier 1 articles (film qualifier with a year) also need the film's year;
tier 2 (film qualifier without a year) and tier 3 (no film qualifier) ignore
years. A film takes its lowest candidate tier and, within it, the article with
the least url, then least abstract, nulls lowest.

Because the three article classes are disjoint, the cascade reduces to one
aggregation and one join, with no pairs ever formed inside a title key:

1. Scan the articles once and derive key, year and tier.
2. Reduce them to the best article per (key, year slot): the tier-1 year, or one
   fallback slot holding the best tier-2 and tier-3 articles. Partial
   aggregation runs before the shuffle, so a title held by a third of all
   articles ships one row per map task.
3. Let each film probe that table with two keys, (key, year) and (key,
   fallback slot), in one equi-join on the table's own grouping columns: the
   join needs the candidates partitioned exactly as their aggregation left
   them, so article rows are scanned once and cross the network once. Only
   the film side, usually far smaller, is shuffled for the join and for
   folding each film's at most two hits into its winner.

When the films are a bounded set (a top-N), the articles are first semi-joined
against a broadcast of the films' distinct keys, so only matching articles
ever leave the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelink.functions.text import article_title_key, film_flag, match_tier, qualifier_year

LINK_COLUMNS = ["tier", "url", "abstract"]


def article_title_keys(articles: DataFrame, title: str = "title") -> DataFrame:
    """Add ``title_key``, ``film_flag``, ``year`` and ``tier`` derived from the raw title."""
    raw = F.col(title)
    flag = film_flag(raw)
    year = qualifier_year(raw)
    return articles.select(
        "*",
        article_title_key(raw).alias("title_key"),
        flag.alias("film_flag"),
        year.alias("year"),
        match_tier(flag, year).alias("tier"),
    )


# Year slot of tier-2 and tier-3 candidates; real years have four digits, so it never collides.
FALLBACK_SLOT = -1


def _best(cond: Column) -> Column:
    return F.min(F.when(cond, F.struct("url", "abstract")))


def _distinct_urls(cond: Column) -> Column:
    # Distinct urls, a null url counting as one more value.
    url = F.when(cond, F.col("url"))
    has_null = F.max(F.when(cond & F.col("url").isNull(), F.lit(1)).otherwise(F.lit(0)))
    return F.count_distinct(url) + has_null


def article_candidates(
    keyed_articles: DataFrame, film_keys: DataFrame | None = None, with_counts: bool = False
) -> DataFrame:
    """Best article per non-null title key and year slot, one row each.

    Columns: ``title_key``, ``slot`` (the qualifier year for tier-1 articles, ``FALLBACK_SLOT``
    for the rest), ``b1`` (best tier-1 article of that year), ``b2`` and ``b3`` (best tier-2 and
    tier-3 articles of the key, on the fallback slot), each a struct(url, abstract) or null.
    With ``with_counts``, also ``c1``, ``c2``, ``c3``: distinct urls per tier, null counting as one.

    One aggregation, partial before its shuffle: a title key held by a large share of all
    articles ships one row per year slot and map task. ``film_keys`` (a bounded frame with a
    ``title_key`` column) restricts the articles through a semi-join first.
    """
    a = keyed_articles.select("title_key", "year", "tier", "url", "abstract").where(
        F.col("title_key").isNotNull()
    )
    if film_keys is not None:
        a = a.join(film_keys.select("title_key").distinct(), "title_key", "left_semi")
    tier = F.col("tier")
    slot = F.when(tier == 1, F.col("year")).otherwise(F.lit(FALLBACK_SLOT))
    aggs = [_best(tier == 1).alias("b1"), _best(tier == 2).alias("b2"), _best(tier == 3).alias("b3")]
    if with_counts:
        aggs += [_distinct_urls(tier == t).alias(f"c{t}") for t in (1, 2, 3)]
    return a.withColumn("slot", slot).groupBy("title_key", "slot").agg(*aggs)


def _choice(b1: Column, b2: Column, b3: Column) -> Column:
    """struct(tier, url, abstract) of the best candidate among the three tiers, or null."""
    return F.coalesce(
        F.when(b1.isNotNull(), F.struct(F.lit(1).alias("tier"), b1.getField("url"), b1.getField("abstract"))),
        F.when(b2.isNotNull(), F.struct(F.lit(2).alias("tier"), b2.getField("url"), b2.getField("abstract"))),
        F.when(b3.isNotNull(), F.struct(F.lit(3).alias("tier"), b3.getField("url"), b3.getField("abstract"))),
    )


def link_films(
    films: DataFrame,
    keyed_articles: DataFrame,
    row_key: list[str],
    key: str = "title_key",
    year: str = "year",
    bounded: bool = False,
    with_counts: bool = False,
) -> DataFrame:
    """Add ``tier``, ``url`` and ``abstract`` of each film's winning article (nulls when none).

    ``films`` keeps its columns; ``row_key`` names the columns that identify a film:
    rows sharing a row key come out as one row (their other columns should agree).
    Set ``bounded`` when ``films`` is a small, size-limited set (such as a top-N): its
    keys then filter the article scan, broadcast if Spark finds them small. With ``with_counts``, also add
    ``candidates``: the number of distinct urls (null counting as one) in the winning tier.

    Each film probes the candidates with two keys, (key, year) and (key, fallback
    slot), in a single left equi-join on the candidates' grouping columns: the
    articles are scanned once and shuffled once, by their aggregation. The two
    probe rows of a film are then folded back into one row, keeping its columns.
    """
    film_keys = films.select(F.col(key).alias("title_key")) if bounded else None
    cands = article_candidates(keyed_articles, film_keys, with_counts)
    slots = F.array(F.col(year), F.lit(FALLBACK_SLOT))
    probes = films.withColumn("_slot", F.explode(slots))
    hits = probes.join(
        cands.withColumnRenamed("title_key", "_ck").withColumnRenamed("slot", "_cs"),
        (F.col(key) == F.col("_ck")) & (F.col("_slot") == F.col("_cs")),
        "left",
    )
    won = _choice(F.col("b1"), F.col("b2"), F.col("b3"))
    counted = [F.col("c1"), F.col("c2"), F.col("c3")] if with_counts else []
    hit = F.when(won.isNotNull(), F.struct(won.alias("w"), *counted))
    others = [c for c in films.columns if c not in row_key]
    folded = hits.groupBy(*row_key).agg(
        F.min(hit).alias("_best"), *[F.any_value(c).alias(c) for c in others]
    )
    extra = []
    if with_counts:
        t = F.col("_best.w.tier")
        extra = [
            F.when(t == 1, F.col("_best.c1")).when(t == 2, F.col("_best.c2")).when(t == 3, F.col("_best.c3"))
            .cast("bigint").alias("candidates")
        ]
    return folded.select(
        *[F.col(c) for c in films.columns],
        F.col("_best.w.tier").alias("tier"),
        F.col("_best.w.url").alias("url"),
        F.col("_best.w.abstract").alias("abstract"),
        *extra,
    )


def link_by_title(films: DataFrame, keyed_articles: DataFrame, key: str = "title_key", year: str = "year", with_counts: bool = False) -> DataFrame:
    """As ``link_films``, for any number of films: the winner is found once per distinct title key and year.

    However many films share a title, it meets the articles with one row per year. The winners are
    then joined back to the films; both sides are dealt out for that join alone, so Spark can split
    a title that very many films have.
    """
    found = link_films(films.select(F.col(key).alias("_k"), F.col(year).alias("_y")).distinct(), keyed_articles, ["_k", "_y"], key="_k", year="_y", with_counts=with_counts)
    return films.join(found, F.col(key).eqNullSafe(F.col("_k")) & F.col(year).eqNullSafe(F.col("_y")), "left").drop("_k", "_y")


def lookup_candidates(
    films: DataFrame, dated: DataFrame, fallback: DataFrame, key: str = "title_key", year: str = "year"
) -> DataFrame:
    """Pick each film's winner from stored candidates with two stateless lookups.

    For streams joined to static candidate tables: ``dated`` holds (title_key, slot, b1) and
    ``fallback`` holds (title_key, b2, b3), as split from ``article_candidates``. One left join
    on (key, year) finds a tier-1 article and one on key finds tiers 2 and 3; each film meets
    at most one row per join, and no state is kept between batches.
    """
    d = dated.select(F.col("title_key").alias("_k1"), F.col("slot").alias("_s1"), "b1")
    fb = fallback.select(F.col("title_key").alias("_k2"), "b2", "b3")
    j1 = films.join(d, (F.col(key) == F.col("_k1")) & (F.col(year) == F.col("_s1")), "left")
    j2 = j1.join(fb, F.col(key) == F.col("_k2"), "left")
    out = j2.withColumn("_choice", _choice(F.col("b1"), F.col("b2"), F.col("b3")))
    return out.select(
        *[F.col(c) for c in films.columns],
        F.col("_choice.tier").alias("tier"),
        F.col("_choice.url").alias("url"),
        F.col("_choice.abstract").alias("abstract"),
    )
