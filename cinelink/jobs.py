"""Runnable jobs: each takes a session and a folder of staged tables and returns a DataFrame.

The folder holds one Parquet dataset per table: ``films``, ``articles``
(staged), ``film_csv`` (raw CSV records, one per row, with ``record_no``) and
``article_xml`` (raw dump documents, one per row, with ``doc_no``), each as
``<name>.parquet``. Jobs that write files put them in fresh folders below the
session's output root (see ``cinelink.workspace``); the report database is
``cinelink.jdbc.url`` or an in-process Derby database.
"""

from __future__ import annotations

import os
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelink.operators import linkage
from cinelink.operators.relational import complete_counts
from cinelink.plans import catalog as C
from cinelink.plans import changes, estimates, identity, relinking, returns, statistics, suggestions
from cinelink.plans import films as P
from cinelink.schemas import REPORT_COLUMNS, REPORT_DDL
from cinelink.sources import csv as csvsrc
from cinelink.sources import jdbc, staging
from cinelink.sources import xml as xmlsrc
from cinelink.sources.parquet import read_parquet, write_parquet
from cinelink.streaming.linking import (
    candidate_tables,
    latest_counts,
    start_article_key_counts,
    start_film_linking,
    start_match_funnel,
)
from cinelink.streaming.publishing import start_report_updates
from cinelink.streaming.staging import run_to_end, start_article_xml_staging, start_film_csv_staging
from cinelink.workspace import fresh_dir, jdbc_url, stable_dir

REPORT_TABLE = "movies"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name))


def _films(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "films")


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "articles")


# Film scoring and selection ---------------------------------------------------------------

def film_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every film record with its budget/revenue ratio, profit flag and release year."""
    return P.film_scores(_films(spark, data_dir))


def film_title_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's normalized title key, the join key against article titles."""
    return P.film_title_keys(_films(spark, data_dir))


def films_min_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film records whose budget reaches 1,000,000 (unknown budgets dropped)."""
    return P.films_min_budget(_films(spark, data_dir))


def films_nonzero_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film records with known, non-zero budget and revenue."""
    return P.films_nonzero_money(_films(spark, data_dir))


def profitable_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film records whose rounded ratio is below 1, with no budget floor."""
    return P.profitable_films(_films(spark, data_dir))


def company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's production companies as an ordered array of names."""
    return P.company_names(_films(spark, data_dir))


def genre_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's genres as an ordered array of names."""
    return P.genre_names(_films(spark, data_dir))


def top_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 eligible films with the lowest budget/revenue ratio, one per id."""
    return P.top_films(_films(spark, data_dir))


def dedupe_films_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per film id: the one with the lowest ratio."""
    return P.dedupe_films_by_id(_films(spark, data_dir))


def rank_by_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every eligible film ranked by ratio, with no row limit (distributed ranking)."""
    return P.rank_by_ratio(_films(spark, data_dir))


def lookup_original_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw display titles of the top films, one row per matching film record."""
    return P.lookup_original_titles(_films(spark, data_dir))


def distinct_film_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct film ids, a null id counting as one value."""
    return C.distinct_film_ids(_films(spark, data_dir))


def film_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film records left after each selection step of the report, to audit drops."""
    return C.film_filter_funnel(_films(spark, data_dir))


def films_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct films listed under each genre name."""
    return C.films_per_genre(_films(spark, data_dir))


def films_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct films of each production company."""
    return C.films_per_company(_films(spark, data_dir))


def top_films_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre, the ten eligible films with the lowest ratio."""
    return C.top_films_per_genre(_films(spark, data_dir))


def top_films_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per production company, the ten eligible films with the lowest ratio."""
    return C.top_films_per_company(_films(spark, data_dir))


def company_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per production company, what its films cost and earned in total, flops included."""
    return returns.company_returns(_films(spark, data_dir))


def series_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The films of each series in release order, each ratio beside the one before it."""
    return returns.series_returns(_films(spark, data_dir))


def rival_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film against the films of its genres released within two weeks of it."""
    return returns.rival_releases(_films(spark, data_dir))


def studio_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every release of a production company, its earlier films, last success and current run of successes."""
    return returns.studio_track_record(_films(spark, data_dir))


def returns_by_genre_decade_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """What films cost and earned by genre, decade and original language, with all subtotals."""
    return returns.returns_by_genre_decade_language(_films(spark, data_dir))


def group_same_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film ids that belong to one film, by shared ids or by title and year."""
    return identity.group_same_films(_films(spark, data_dir))


def estimate_film_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated revenue of films that have a budget but no recorded revenue, with a held-out part to judge by."""
    return estimates.estimate_film_revenue(_films(spark, data_dir))


def films_with_unparsable_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film list columns whose text does not parse, for data-quality review."""
    return C.films_with_unparsable_lists(_films(spark, data_dir))


def duplicate_film_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film ids on several records, with copies and distinct versions."""
    return C.duplicate_film_ids(_films(spark, data_dir))


def shared_film_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film title keys used by several films (remakes) that only the year tells apart."""
    return C.shared_film_keys(_films(spark, data_dir))


def approx_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the eligible films' ratios."""
    return C.approx_ratio_quantiles(_films(spark, data_dir))


def read_films_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged film table as stored."""
    return _films(spark, data_dir)


# Articles -------------------------------------------------------------------------------

def article_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of articles in the staged dump."""
    return C.article_count(_articles(spark, data_dir))


def article_title_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's title key, film flag, qualifier year and match tier."""
    keyed = linkage.article_title_keys(_articles(spark, data_dir))
    return keyed.select("title", "url", "title_key", "film_flag", "year", "tier")


def article_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles and distinct title keys per match tier."""
    return C.article_tier_counts(_articles(spark, data_dir))


def duplicate_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles repeated verbatim in the staged dump."""
    return C.duplicate_articles(_articles(spark, data_dir))


def article_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title keys shared by several articles, with their tier mix (skew and ambiguity)."""
    return C.article_key_collisions(_articles(spark, data_dir))


def approx_distinct_article_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct article title keys."""
    return C.approx_distinct_article_keys(_articles(spark, data_dir))


def approx_top_article_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heaviest article title keys and their counts, to plan for skew."""
    return C.approx_top_article_keys(_articles(spark, data_dir))


# Linking ----------------------------------------------------------------------------------

def link_top_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each top film with its article from the three-tier title match."""
    return P.link_top_films(_films(spark, data_dir), _articles(spark, data_dir))


def film_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: the ranked report of the top films with their linked articles."""
    return P.film_report(_films(spark, data_dir), _articles(spark, data_dir))


def film_report_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release decade, the ten most profitable eligible films with their linked articles."""
    return P.film_report_by_decade(_films(spark, data_dir), _articles(spark, data_dir))


def film_report_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked, linked report over every eligible film."""
    return P.film_report_all(_films(spark, data_dir), _articles(spark, data_dir))


def link_all_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog film (id, key, year) linked by the three-tier title match."""
    return P.link_all_films(_films(spark, data_dir), _articles(spark, data_dir))


def match_title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog films matched in tier 1 (film article of the same year)."""
    return C.match_title_tier(_films(spark, data_dir), _articles(spark, data_dir), 1)


def match_title_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog films matched in tier 2 (film article without a year)."""
    return C.match_title_tier(_films(spark, data_dir), _articles(spark, data_dir), 2)


def match_title_untagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog films matched in tier 3 (any article with the same title key)."""
    return C.match_title_tier(_films(spark, data_dir), _articles(spark, data_dir), 3)


def unmatched_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog films that no article matches."""
    return C.unmatched_films(_films(spark, data_dir), _articles(spark, data_dir))


def match_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top films linked per tier, and unmatched."""
    return C.match_funnel(_films(spark, data_dir), _articles(spark, data_dir))


def match_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year, catalog films matched per tier and unmatched."""
    return C.match_coverage_by_year(_films(spark, data_dir), _articles(spark, data_dir))


def ambiguous_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog films whose winning tier offers several articles, so the pick is a tie-break."""
    return C.ambiguous_matches(_films(spark, data_dir), _articles(spark, data_dir))


def off_by_one_year_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films not linked in tier 1 that have a film article dated one year off."""
    return C.off_by_one_year_articles(_films(spark, data_dir), _articles(spark, data_dir))


def near_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For unmatched films, the film article whose title differs by one or two typing errors."""
    return suggestions.near_title_matches(_films(spark, data_dir), _articles(spark, data_dir))


def resolve_ambiguous_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """For films with several equally good articles, the one whose abstract is most like the overview."""
    return suggestions.resolve_ambiguous_links(_films(spark, data_dir), _articles(spark, data_dir))


def link_films_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """For unmatched films, the three film articles of the same year whose abstracts fit the overview best."""
    return suggestions.link_films_by_text(_films(spark, data_dir), _articles(spark, data_dir))


# Raw inputs: reading, validation and staging -------------------------------------------------

def _film_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "film_csv")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "article_xml")


def read_film_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw film CSV delivery parsed with the fixed 24-column schema."""
    return csvsrc.parse_film_records(_film_records(spark, data_dir))


def read_film_csv_untyped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw film CSV delivery with every column as text."""
    return csvsrc.parse_film_records_text(_film_records(spark, data_dir))


def read_article_xml_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw dump documents parsed with the fixed nested schema."""
    return xmlsrc.parse_xml_documents(_documents(spark, data_dir))


def read_article_xml_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw dump documents with columns inferred by Spark's XML reader."""
    return xmlsrc.infer_xml_documents(spark, _documents(spark, data_dir))


def article_links_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per navigation sublink of the raw dump documents."""
    parsed = xmlsrc.parse_xml_documents(_documents(spark, data_dir), keep=["doc_no"])
    return xmlsrc.sublinks(parsed, keep=["doc_no"])


def film_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw film records that are short or hold mistyped values, quarantined; the rest staged."""
    records = _film_records(spark, data_dir)
    return staging.quarantine_film_records(
        records, fresh_dir(spark, "film-csv-quarantine"), fresh_dir(spark, "films-clean"))


def article_xml_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw dump documents that are malformed or lack a title or url, quarantined."""
    return staging.quarantine_article_documents(_documents(spark, data_dir), fresh_dir(spark, "article-xml-quarantine"))


def stage_film_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw film CSV delivery staged as typed Parquet."""
    return staging.stage_film_records(_film_records(spark, data_dir), fresh_dir(spark, "films-staged"))


def stage_article_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw dump documents staged as Parquet with title, url and abstract."""
    return staging.stage_article_documents(_documents(spark, data_dir), fresh_dir(spark, "articles-staged"))


def merge_new_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged film table after a new CSV delivery: delivered ids replace their records."""
    staged = fresh_dir(spark, "films-staged")
    write_parquet(_films(spark, data_dir), staged)
    return staging.refresh_staged_films(spark, staged, csvsrc.parse_film_records(_film_records(spark, data_dir)))


def merge_new_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged article table after a new dump delivery: delivered pages replace their rows."""
    staged = fresh_dir(spark, "articles-staged")
    write_parquet(_articles(spark, data_dir), staged)
    return staging.refresh_staged_articles(spark, staged, _documents(spark, data_dir))


def deliver_films(spark: SparkSession, store: str, delivery: DataFrame) -> DataFrame:
    """Merge a typed film delivery into a store of ``films``, ``articles`` and ``links``; returns the links.

    Each table is replaced as a whole or not at all. A delivery that stopped between them is finished
    by repeating it: which films it affects follows from the delivery itself.
    """
    staging.refresh_staged_films(spark, f"{store}/films", delivery)
    articles = read_parquet(spark, f"{store}/articles")
    return staging.replace_staged(spark, f"{store}/links", lambda links: relinking.relink_after_films(links, delivery, articles))


def deliver_articles(spark: SparkSession, store: str, docs: DataFrame) -> DataFrame:
    """Merge raw dump documents into such a store, see ``deliver_films``; returns the links."""
    articles = staging.refresh_staged_articles(spark, f"{store}/articles", docs)
    delivered = staging.sound_articles(docs)
    return staging.replace_staged(spark, f"{store}/links", lambda links: relinking.relink_after_articles(links, delivered, articles))


def new_link_store(films: DataFrame, articles: DataFrame, store: str) -> DataFrame:
    """Start a store of both tables and the links between them; returns the links."""
    write_parquet(films, f"{store}/films")
    write_parquet(articles, f"{store}/articles")
    return staging.stage(P.link_all_films(films, articles), f"{store}/links")


def relink_changed_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored film links after a film and a dump delivery, each of which relinks only the films it affects."""
    store = fresh_dir(spark, "link-store")
    links = new_link_store(_films(spark, data_dir), _articles(spark, data_dir), store)
    # The first links are kept to compare with, since each delivery replaces the stored ones.
    before = staging.stage(links, fresh_dir(spark, "links-before"))
    deliver_films(spark, store, csvsrc.parse_film_records(_film_records(spark, data_dir)))
    return relinking.mark_changed_links(before, deliver_articles(spark, store, _documents(spark, data_dir)))


def dump_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles, distinct urls and titles, and median abstract length per delivery and in all, from stored profiles."""
    store = fresh_dir(spark, "dump-profiles")
    deliveries = {"articles": _articles(spark, data_dir), "article_xml": staging.sound_articles(_documents(spark, data_dir))}
    for name, articles in deliveries.items():
        write_parquet(statistics.profile_articles(articles, name), f"{store}/{name}")
    return statistics.merged_statistics(spark.read.parquet(*[f"{store}/{name}" for name in deliveries]))


def article_revision_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title key and tier, distinct page revisions and how many a new dump adds or lacks."""
    return changes.article_revision_counts(_articles(spark, data_dir), staging.article_rows(_documents(spark, data_dir)))


def _staging_plan(spark: SparkSession, data_dir: str) -> dict:
    films_raw, docs_raw = table_path(data_dir, "film_csv"), table_path(data_dir, "article_xml")
    films_target = stable_dir(spark, "films-staged", films_raw)
    articles_target = stable_dir(spark, "articles-staged", docs_raw)
    return {
        "films": (lambda: csvsrc.parse_film_records(read_parquet(spark, films_raw)), films_target),
        "articles": (lambda: staging.article_rows(read_parquet(spark, docs_raw)), articles_target),
    }


def stage_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart-safe staging of both raw inputs; complete staged copies are reused."""
    return staging.stage_once(spark, _staging_plan(spark, data_dir))


def write_films_parquet(spark: SparkSession, data_dir: str, files: int | None = 4) -> DataFrame:
    """The film table rewritten as a Parquet folder of four files, read back."""
    target = fresh_dir(spark, "films-copy")
    write_parquet(_films(spark, data_dir), target, files)
    return read_parquet(spark, target)


# Publishing -------------------------------------------------------------------------------

def write_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report exported as one CSV file with a header, read back."""
    report = film_report(spark, data_dir)
    target = fresh_dir(spark, "report-csv")
    csvsrc.write_csv(report, target, single_file=True)
    ddl = REPORT_DDL.replace("array<string>", "string")
    return csvsrc.read_written_csv(spark, target, ddl)


def publish(report: DataFrame, url: str, table: str = REPORT_TABLE, mode: str = "overwrite",
            properties: dict | None = None) -> None:
    """Write the report's columns to ``table``, replacing it by default."""
    jdbc.write_table(report.select(*REPORT_COLUMNS), url, table, mode, properties)


def read_report(spark: SparkSession, url: str, table: str = REPORT_TABLE, partitions: int = 4,
                lower: int = 0, upper: int = 1_000_000, properties: dict | None = None) -> DataFrame:
    """Read a published report back in ``partitions`` id ranges."""
    return jdbc.read_table(spark, url, table, schema=REPORT_DDL, column="id", lower_bound=lower,
                           upper_bound=upper, num_partitions=partitions, properties=properties)


def write_report_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report published to database table movies, read back."""
    url = jdbc_url(spark)
    publish(film_report(spark, data_dir), url)
    return read_report(spark, url)


def read_report_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table movies read back in parallel id ranges."""
    url = jdbc_url(spark)
    publish(film_report(spark, data_dir), url)
    return read_report(spark, url, partitions=8, lower=1000, upper=5000)


def publish_report_without_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report published with its lists as JSON text, for databases without array columns."""
    url = jdbc_url(spark)
    publish(film_report(spark, data_dir).withColumns({c: F.to_json(c) for c in ("production_companies", "genres")}), url)
    return jdbc.read_table(spark, url, REPORT_TABLE, schema=REPORT_DDL.replace("array<string>", "string"))


def find_published(published: DataFrame, title: str | None) -> DataFrame:
    """Rows of a published report whose title is exactly ``title``; none for a null title.

    The database narrows the rows by its own comparison, which may ignore case or trailing spaces;
    Spark then compares the bytes.
    """
    wanted = F.lit(title).cast("string")
    return published.where(F.col("title") == wanted).where(F.encode("title", "UTF-8") == F.encode(wanted, "UTF-8"))


def lookup_published_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published films that have the same title as the film ranked first."""
    published = write_report_jdbc(spark, data_dir)
    first = published.where("rating = 1").select("title").first()
    return find_published(published, first.title if first else None)


def refresh_report(spark: SparkSession, staged_films: str, staged_articles: str, film_delivery: DataFrame, docs: DataFrame, url: str) -> DataFrame:
    """Merge both deliveries into the staged tables, publish the report over them and read it back.

    A run that stopped half-way is repaired by running it again with the same deliveries.
    """
    films = staging.refresh_staged_films(spark, staged_films, film_delivery)
    articles = staging.refresh_staged_articles(spark, staged_articles, docs)
    publish(P.film_report(films, articles), url)
    return read_report(spark, url)


def refresh_film_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report republished after a film delivery and a dump delivery were merged into copies of the staged tables."""
    staged_films, staged_articles = fresh_dir(spark, "films-staged"), fresh_dir(spark, "articles-staged")
    write_parquet(_films(spark, data_dir), staged_films)
    write_parquet(_articles(spark, data_dir), staged_articles)
    delivery = csvsrc.parse_film_records(_film_records(spark, data_dir))
    return refresh_report(spark, staged_films, staged_articles, delivery, _documents(spark, data_dir), jdbc_url(spark))


def film_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What merging the new deliveries would change in the report; no staged or published table is touched."""
    films, articles = _films(spark, data_dir), _articles(spark, data_dir)
    merged = staging.merge_films(films, csvsrc.parse_film_records(_film_records(spark, data_dir)))
    after = P.film_report(merged, staging.merge_articles(articles, _documents(spark, data_dir)))
    return changes.report_changes(P.film_report(films, articles), after)


def publish_from_files(
    spark: SparkSession, films_csv: str, dump_xml: str, staged_dir: str, url: str | None = None,
    table: str = REPORT_TABLE, n: int = P.DEFAULT_TOP_N, floor: float = P.DEFAULT_BUDGET_FLOOR,
    properties: dict | None = None, multi_line: bool = True,
) -> DataFrame:
    """Stage a film CSV file and a dump XML file once below ``staged_dir``, build the ranked
    report, replace ``table`` in the database at ``url`` and return the table read back.

    Set ``multi_line`` to false for a CSV without quoted line breaks, which is then scanned only once."""
    films_target, articles_target = f"{staged_dir.rstrip('/')}/films", f"{staged_dir.rstrip('/')}/articles"
    plan = staging.file_staging_plan(spark, films_csv, dump_xml, films_target, articles_target, multi_line=multi_line)
    staging.stage_once(spark, plan).collect()
    report = P.film_report(read_parquet(spark, films_target), read_parquet(spark, articles_target), n, floor)
    target = url or jdbc_url(spark)
    publish(report, target, table, properties=properties)
    return read_report(spark, target, table, properties=properties)


def publish_film_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw inputs once, build the report, replace table ``movies`` and read it back."""
    plan = _staging_plan(spark, data_dir)
    staging.stage_once(spark, plan).collect()
    films = read_parquet(spark, plan["films"][1])
    articles = read_parquet(spark, plan["articles"][1])
    url = jdbc_url(spark)
    publish(P.film_report(films, articles), url)
    return read_report(spark, url)


# Streaming -------------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    return fresh_dir(spark, name + "-sink"), fresh_dir(spark, name + "-checkpoint")


def _delivered(data_dir: str, name: str) -> str:
    """A raw table as a stream's source, be it one file or a folder of files.

    The braces make the path a glob, since a stream takes only folders by their plain path.
    """
    return os.path.join(data_dir, f"{{{name}.parquet}}")


def stream_stage_film_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film CSV records staged continuously by a checkpointed stream."""
    sink, ckpt = _stream_dirs(spark, "stream-films")
    run_to_end(start_film_csv_staging(spark, _delivered(data_dir, "film_csv"), sink, ckpt))
    return read_parquet(spark, sink)


def stream_stage_article_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump documents staged continuously by a checkpointed stream."""
    sink, ckpt = _stream_dirs(spark, "stream-articles")
    run_to_end(start_article_xml_staging(spark, _delivered(data_dir, "article_xml"), sink, ckpt))
    return read_parquet(spark, sink)


def _candidates(spark: SparkSession, data_dir: str) -> AbstractContextManager[tuple[DataFrame, DataFrame]]:
    return candidate_tables(_articles(spark, data_dir), fresh_dir(spark, "article-candidates"))


def stream_link_new_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly delivered films linked to the staged articles as they stream in."""
    sink, ckpt = _stream_dirs(spark, "stream-links")
    with _candidates(spark, data_dir) as cands:
        run_to_end(start_film_linking(spark, _delivered(data_dir, "film_csv"), cands, sink, ckpt))
    return read_parquet(spark, sink)


def stream_match_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of newly delivered films per match tier."""
    sink, ckpt = _stream_dirs(spark, "stream-funnel")
    with _candidates(spark, data_dir) as cands:
        run_to_end(start_match_funnel(spark, _delivered(data_dir, "film_csv"), cands, sink, ckpt))
    counts = latest_counts(spark, sink, ["tier"], "films")
    return complete_counts(counts, "tier", C.TIERS_AND_UNMATCHED, "films", "int")


def stream_article_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of arriving dump documents per article title key."""
    sink, ckpt = _stream_dirs(spark, "stream-key-counts")
    run_to_end(start_article_key_counts(spark, _delivered(data_dir, "article_xml"), sink, ckpt))
    return latest_counts(spark, sink, ["title_key"], "articles")



def stream_publish_report(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Table movies after both deliveries streamed in and each batch brought the report up to date."""
    store, ckpt = _stream_dirs(spark, "stream-report")
    url = jdbc_url(spark)
    run_to_end(start_report_updates(
        _films(spark, data_dir), _articles(spark, data_dir), (_delivered(data_dir, "film_csv"), None), (_delivered(data_dir, "article_xml"), None),
        store, ckpt, lambda report: publish(report, url), max_files=max_files,
    ))
    return read_report(spark, url)
