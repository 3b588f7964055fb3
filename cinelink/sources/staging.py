"""Staging: raw film CSV and dump XML converted once into typed Parquet tables.

A staged folder counts as complete only when it carries the ``_SUCCESS``
marker, which the output committer writes after every file of the job is in
place. Staging again reuses a complete folder and rebuilds any other, so a job
that stopped half-way is repaired by simply running it again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelink.schemas import ARTICLE_COLUMNS, FILM_NAMES, FILM_TEXT_DDL
from cinelink.sources.csv import csv_field_count, parse_film_records, read_csv, record_fields, record_struct
from cinelink.sources.csv_records import read_csv_records
from cinelink.sources.parquet import read_parquet, write_parquet
from cinelink.sources.xml import parse_xml_documents, read_xml, xml_problems

MARKER = "_SUCCESS"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's Hadoop file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def _rename(spark: SparkSession, path: str, new_path: str) -> None:
    old, new = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (path, new_path))
    if not old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(old, new):
        raise OSError(f"could not rename {path} to {new_path}")


def is_complete(spark: SparkSession, target: str) -> bool:
    """A staged folder is complete when its commit marker exists."""
    return path_exists(spark, target.rstrip("/") + "/" + MARKER)


def stage(df: DataFrame, target: str, files: int | None = None) -> DataFrame:
    """Replace ``target`` with ``df`` as Parquet and return the folder read back."""
    write_parquet(df, target, files)
    return read_parquet(df.sparkSession, target)


def stage_film_records(records: DataFrame, target: str, column: str = "record", files: int | None = None) -> DataFrame:
    """Stage a table of raw film CSV records as typed Parquet with all 24 columns."""
    return stage(parse_film_records(records, column), target, files)


def read_film_csv_files(spark: SparkSession, path: str | list[str], header: bool = True, multi_line: bool = True) -> DataFrame:
    """Typed film rows of CSV files, each file read by many tasks.

    Set ``multi_line`` to false for files without quoted line breaks: they are then scanned once, not three
    times, and a quote left open in one line never affects another line.
    """
    if multi_line:
        return parse_film_records(read_csv_records(spark, path, header))
    return read_csv(spark, path, header=header, multi_line=False)


def stage_film_csv_files(spark: SparkSession, path: str | list[str], target: str, header: bool = True,
                         files: int | None = None, multi_line: bool = True) -> DataFrame:
    """Stage film CSV files as typed Parquet with all 24 columns, see ``read_film_csv_files``."""
    write_parquet(read_film_csv_files(spark, path, header, multi_line), target, files)
    return read_parquet(spark, target)


def stage_article_xml_files(spark: SparkSession, path: str | list[str], target: str, files: int | None = None) -> DataFrame:
    """Stage dump XML files, each read by many tasks, as Parquet with title, url and abstract."""
    return stage(read_xml(spark, path).select(*ARTICLE_COLUMNS), target, files)


def article_rows(docs: DataFrame, column: str = "doc", keep: list[str] | None = None) -> DataFrame:
    """Title, url and abstract of raw dump documents (malformed ones give nulls), after the columns ``keep``."""
    return parse_xml_documents(docs, column, keep=keep).select(*(keep or []), *ARTICLE_COLUMNS)


def stage_article_documents(docs: DataFrame, target: str, column: str = "doc", files: int | None = None) -> DataFrame:
    """Stage a table of raw dump documents as Parquet with title, url and abstract."""
    return stage(article_rows(docs, column), target, files)


def stage_once(
    spark: SparkSession,
    datasets: dict[str, tuple[Callable[[], DataFrame] | None, str]],
) -> DataFrame:
    """Stage each dataset unless its target is already complete.

    ``datasets`` maps a name to (build, target): ``build`` returns the rows to
    stage (it is only called when needed) or is None when the raw input is
    missing. A complete target is used as it is; any other target is rebuilt
    from scratch, replacing partial output. A dataset with neither raw input nor
    a complete target is an error. Returns one row per dataset with the staged
    row count.
    """
    counts = []
    for name, (build, target) in datasets.items():
        if not is_complete(spark, target):
            if build is None:
                raise FileNotFoundError(f"no raw input and no complete staged copy for {name} at {target}")
            write_parquet(build(), target)
        counts.append(read_parquet(spark, target).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def file_staging_plan(
    spark: SparkSession, films_csv: str, dump_xml: str, films_target: str, articles_target: str,
    header: bool = True, multi_line: bool = True,
) -> dict[str, tuple[Callable[[], DataFrame] | None, str]]:
    """``stage_once`` input for raw files: the film CSV and the dump XML, each to its target.

    A raw path that does not exist gives no builder, so staging fails only when its
    target is not complete either.
    """
    films_build = (lambda: read_film_csv_files(spark, films_csv, header, multi_line)) if path_exists(spark, films_csv) else None
    articles_build = (
        (lambda: read_xml(spark, dump_xml).select(*ARTICLE_COLUMNS)) if path_exists(spark, dump_xml) else None
    )
    return {"films": (films_build, films_target), "articles": (articles_build, articles_target)}


def film_record_problems(records: DataFrame, column: str = "record", keep: list[str] | None = None) -> DataFrame:
    """Add ``short`` and ``bad_columns`` to raw film CSV records.

    ``short``: fewer than 24 fields. ``bad_columns``: names, in column order, of
    fields that are present and non-empty as text but null once typed, i.e. that
    do not parse as their column type under the typed reader's rules.
    """
    keep = list(keep or [])
    parsed = records.select(*keep, column, record_struct(F.col(column), FILM_TEXT_DDL).alias("_t"), record_struct(F.col(column)).alias("_p"))
    both = parsed.select(*keep, column, "_t", F.struct(*record_fields("_p")).alias("_y"))
    bad = F.array_compact(F.array(*[
        F.when(F.col(f"_t.{n}").isNotNull() & F.col(f"_y.{n}").isNull(), F.lit(n)) for n in FILM_NAMES
    ]))
    return both.select(*keep, column, (csv_field_count(column) < len(FILM_NAMES)).alias("short"), bad.alias("bad_columns"))


def quarantine_film_records(
    records: DataFrame, quarantine: str, clean_target: str, column: str = "record", key: str = "record_no"
) -> DataFrame:
    """Split a CSV delivery: records with a problem go to ``quarantine``, the rest are staged.

    The checked records are written once to the quarantine folder (rejects) and
    the clean ones to ``clean_target`` as typed Parquet. Returns the rejects
    read back: ``key``, ``short`` and ``bad_columns``.
    """
    checked = film_record_problems(records, column, keep=[key])
    has_problem = F.col("short") | (F.size("bad_columns") > 0)
    write_parquet(checked.where(has_problem), quarantine)
    write_parquet(parse_film_records(checked.where(~has_problem), column), clean_target)
    return read_parquet(records.sparkSession, quarantine).select(key, "short", "bad_columns")


def quarantine_article_documents(docs: DataFrame, quarantine: str, column: str = "doc", key: str = "doc_no") -> DataFrame:
    """Write dump documents that are malformed or lack a title or url to ``quarantine``.

    Returns the rejects read back: ``key`` and ``problem``.
    """
    checked = xml_problems(docs, column, keep=[key])
    write_parquet(checked.where(F.col("problem").isNotNull()), quarantine)
    return read_parquet(docs.sparkSession, quarantine).select(key, "problem")


def _undo_half_swap(spark: SparkSession, staged: str) -> None:
    """Put the staged table back if a run moved it away and stopped before the merged one took its place."""
    if path_exists(spark, staged):
        return
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{staged}-merged-*")
    for found in pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern):
        # A finished swap leaves no merged folder, so only the one that stopped has both.
        before = f"{staged}-before-{found.getPath().getName().rpartition('-')[2]}"
        if path_exists(spark, before):
            _rename(spark, before, staged)
            return


def replace_staged(spark: SparkSession, staged: str, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Replace the staged table at ``staged`` by what ``change`` makes of it, and read it back.

    The new rows are written once, to ``<staged>-merged-<tag>``. Only when that folder is complete
    does it take the staged one's place, by renaming; a run that stops earlier leaves the staged
    table as it was. The version before stays in ``<staged>-before-<tag>``, for the caller to go back
    to or to remove. When a run stopped between the two renamings, the next one first puts that version
    back. A staged folder without its completion marker is refused.
    """
    staged = staged.rstrip("/")
    _undo_half_swap(spark, staged)
    if not is_complete(spark, staged):
        raise RuntimeError(f"staged table {staged} is incomplete; restore it before merging")
    tag = uuid.uuid4().hex[:12]
    write_parquet(change(read_parquet(spark, staged)), f"{staged}-merged-{tag}")
    _rename(spark, staged, f"{staged}-before-{tag}")
    _rename(spark, f"{staged}-merged-{tag}", staged)
    return read_parquet(spark, staged)


def refresh_staged_films(spark: SparkSession, staged: str, delivery: DataFrame) -> DataFrame:
    """Merge a typed film delivery into the staged film table, see ``merge_films`` and ``replace_staged``."""
    return replace_staged(spark, staged, lambda films: merge_films(films, delivery))


def refresh_staged_articles(spark: SparkSession, staged: str, docs: DataFrame) -> DataFrame:
    """Merge raw dump documents into the staged article table, see ``merge_articles`` and ``replace_staged``."""
    return replace_staged(spark, staged, lambda articles: merge_articles(articles, docs))


def merge_films(staged: DataFrame, delivery: DataFrame) -> DataFrame:
    """Staged films without the delivered ids, plus every delivered row."""
    delivered_ids = delivery.select("id").where(F.col("id").isNotNull()).distinct()
    kept = staged.join(delivered_ids, "id", "left_anti").select(*FILM_NAMES)
    return kept.unionByName(delivery.select(*FILM_NAMES))


def sound_articles(docs: DataFrame, column: str = "doc", keep: list[str] | None = None) -> DataFrame:
    """Title, url and abstract of the documents without a problem (see ``xml_problems``), after the columns ``keep``."""
    return article_rows(xml_problems(docs, column, keep).where(F.col("problem").isNull()), column, keep)


def merge_articles(staged: DataFrame, docs: DataFrame, column: str = "doc") -> DataFrame:
    """Staged articles without the delivered urls, plus a row per sound document."""
    return merge_article_rows(staged, sound_articles(docs, column))


def merge_article_rows(staged: DataFrame, delivery: DataFrame) -> DataFrame:
    """Staged articles without the delivered urls, plus every delivered row."""
    kept = staged.join(delivery.select("url").distinct(), "url", "left_anti").select(*ARTICLE_COLUMNS)
    return kept.unionByName(delivery.select(*ARTICLE_COLUMNS))
