"""XML sources: encyclopedia dump documents, one ``<doc>`` element per article.

Documents come either as XML files (read with Spark's XML source and row tag
``doc``) or as a table with one raw document per row (parsed with
``from_xml``). Both decode entities, trim surrounding white space, give ''
for an empty element and null for a missing one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cinelink.schemas import ARTICLE_XML_DDL

ROW_TAG = "doc"
CORRUPT = "_corrupt_record"

# A document is one element whose root tag is the row tag, optionally after an XML declaration and
# comments. The first closing tag must end it: the atomic group does not go on to a later one.
_ROOTED_DOC = r"(?s)^\s*(<\?xml[^>]*\?>\s*)?(<!--(?>.*?-->)\s*)*<doc(\s[^>]*)?(>(?>.*?</doc>)|/>)\s*$"


def parse_xml_documents(
    docs: DataFrame, column: str = "doc", ddl: str = ARTICLE_XML_DDL, keep: list[str] | None = None
) -> DataFrame:
    """Parse one XML document per row into the columns of ``ddl``.

    A document that is not well-formed, or whose root is not ``doc``, gives
    nulls in every column. Adds nothing else; see ``xml_problems`` for why.
    """
    keep = keep or []
    raw = F.col(column)
    parsed = F.from_xml(raw, ddl + f", {CORRUPT} string", {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})
    ok = F.col("_p." + CORRUPT).isNull() & raw.rlike(_ROOTED_DOC)
    names = DataType.fromDDL(ddl).fieldNames()
    return docs.select(*keep, parsed.alias("_p"), ok.alias("_ok")).select(
        *keep, *[F.when(F.col("_ok"), F.col(f"_p.{n}")).alias(n) for n in names]
    )


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def xml_problems(docs: DataFrame, column: str = "doc", keep: list[str] | None = None) -> DataFrame:
    """Add ``problem``: 'malformed', 'no_title', 'no_url' or null for a sound document."""
    keep = keep or []
    raw = F.col(column)
    parsed = F.from_xml(raw, "title string, url string, " + f"{CORRUPT} string",
                        {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})
    p = docs.select(*keep, raw.alias("_raw"), parsed.alias("_p"))
    malformed = F.col("_p." + CORRUPT).isNotNull() | ~F.col("_raw").rlike(_ROOTED_DOC)
    problem = (
        F.when(malformed, F.lit("malformed"))
        .when(_blank(F.col("_p.title")), F.lit("no_title"))
        .when(_blank(F.col("_p.url")), F.lit("no_url"))
    )
    return p.select(*keep, F.col("_raw").alias(column), problem.alias("problem"))


def read_dump_documents(spark: SparkSession, path: str | list[str], row_tag: str = ROW_TAG) -> DataFrame:
    """Raw ``<row_tag>`` documents of dump files as a ``doc`` string column, one row each.

    The files are read as text records ending at the closing tag, which Hadoop's
    record reader finds across split boundaries, so one large dump file is read by
    many tasks. A record is cut before every opening tag: a document truncated before
    its closing tag becomes its own (malformed) row instead of swallowing the next
    one. Needs UTF-8 files whose row tag is neither nested nor inside CDATA.
    """
    close = f"</{row_tag}>"
    paths = [path] if isinstance(path, str) else list(path)
    records = spark.read.option("lineSep", close).text(paths)
    parts = F.split(F.col("value"), r"(?=<" + row_tag + r"[\s>/])")
    frags = records.select(F.posexplode(parts).alias("_i", "_frag"), F.size(parts).alias("_n"))
    is_doc = F.ltrim(F.col("_frag")).startswith(f"<{row_tag}")
    last = F.col("_i") == F.col("_n") - 1
    doc = F.when(last, F.concat(F.col("_frag"), F.lit(close))).otherwise(F.col("_frag"))
    return frags.where(is_doc).select(doc.alias("doc"))


def read_xml(
    spark: SparkSession, path: str | list[str], schema: str = ARTICLE_XML_DDL, row_tag: str = ROW_TAG,
) -> DataFrame:
    """Read dump files, one row per ``row_tag`` document, with a fixed (possibly nested) schema.

    Documents that are not well-formed give a row of nulls, as ``parse_xml_documents`` does.
    """
    return parse_xml_documents(read_dump_documents(spark, path, row_tag), "doc", schema)


def read_xml_inferred(spark: SparkSession, path: str | list[str], row_tag: str = ROW_TAG) -> DataFrame:
    """Read dump files letting Spark's XML reader infer columns, nested structs, arrays and
    attributes (``_`` prefix), over the split documents of ``read_dump_documents``."""
    return infer_xml_documents(spark, read_dump_documents(spark, path, row_tag), "doc", row_tag)


def infer_xml_documents(
    spark: SparkSession, docs: DataFrame, column: str = "doc", row_tag: str = ROW_TAG, sampling_ratio: float = 1.0,
) -> DataFrame:
    """Infer columns from a table of raw documents with Spark's XML reader.

    The reader takes the documents as a distributed collection of strings, so
    inference and parsing both run in the executors; ``sampling_ratio`` below 1
    infers the schema from that share of the documents and still parses them all.
    """
    texts = docs.select(column).where(F.col(column).isNotNull())
    # Spark's own reader takes a dataset of strings, so no document passes through Python.
    strings = getattr(texts._jdf, "as")(spark.sparkContext._jvm.org.apache.spark.sql.Encoders.STRING())
    reader = spark.read.options(rowTag=row_tag, mode="PERMISSIVE", samplingRatio=sampling_ratio)
    return DataFrame(reader._jreader.xml(strings), spark)


def sublinks(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per navigation sublink of parsed documents: linktype, anchor and link."""
    keep = keep or []
    link = F.explode(F.col("links.sublink")).alias("_l")
    return parsed.select(*keep, "url", link).select(
        *keep, "url",
        F.col("_l._linktype").alias("linktype"),
        F.col("_l.anchor").alias("anchor"),
        F.col("_l.link").alias("link"),
    )
