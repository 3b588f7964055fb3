"""Keep stored film links current: after a delivery, only the films it can affect are linked again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelink.operators.linkage import article_title_keys, link_by_title
from cinelink.plans.films import film_triples

LINK_COLUMNS = ["id", "title_key", "year", "tier", "url", "abstract"]


def _link(triples: DataFrame, articles: DataFrame) -> DataFrame:
    """Link these films, looking only at articles that have one of their titles."""
    keyed = article_title_keys(articles).join(triples.select("title_key").distinct(), "title_key", "left_semi")
    return link_by_title(triples, keyed).select(*LINK_COLUMNS)


def relink_after_films(links: DataFrame, delivered: DataFrame, articles: DataFrame) -> DataFrame:
    """The links after a film delivery whose rows replace all earlier ones of their ids."""
    triples = film_triples(delivered)
    kept = links.join(triples.select("id").distinct(), "id", "left_anti").select(*LINK_COLUMNS)
    return kept.unionByName(_link(triples, articles))


def relink_after_articles(links: DataFrame, delivered: DataFrame, articles: DataFrame) -> DataFrame:
    """The links after an article delivery whose rows replaced all earlier ones of their urls in ``articles``.

    Only two kinds of films can get another link: those whose article was replaced, and those that
    have the title of a delivered one. Losing an article that had not won changes nothing.
    """
    urls = delivered.select("url").distinct().withColumn("_replaced", F.lit(True))
    keys = article_title_keys(delivered.select("title")).select("title_key").distinct().withColumn("_rival", F.lit(True))
    marked = links.join(urls, "url", "left").join(keys, "title_key", "left")
    affected = F.col("_replaced").isNotNull() | F.col("_rival").isNotNull()
    return marked.where(~affected).select(*LINK_COLUMNS).unionByName(_link(marked.where(affected).select("id", "title_key", "year"), articles))


def mark_changed_links(before: DataFrame, after: DataFrame) -> DataFrame:
    """The later links with ``changed``: whether the earlier ones held no equal row."""
    old = before.select(*[F.col(c).alias(f"_{c}") for c in LINK_COLUMNS], F.lit(True).alias("_same"))
    same = F.lit(True)
    for c in LINK_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return after.join(old, same, "left").select(*LINK_COLUMNS, F.col("_same").isNull().alias("changed"))
