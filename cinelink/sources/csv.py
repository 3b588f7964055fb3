"""CSV sources and sinks.

Film records arrive either as CSV files or as a table holding one raw CSV
record per row. Both are parsed by Spark's CSV parser with the same options:
comma separator, ``"`` as quote and escape, strict ISO dates, and a bad field
becoming null on its own while the rest of the record is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FloatType, StringType, StructField, StructType

from cinelink.schemas import FILM_COLUMNS, FILM_DDL, FILM_NAMES, FILM_TEXT_DDL

# Options shared by every film CSV read.
FILM_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}

# Unicode noncharacters, reserved for internal use and never valid in interchanged text:
# they stand in for line breaks while a one-record string is parsed.
_LF_STAND_IN = "\ufdd0"
_CR_STAND_IN = "\ufdd1"


def _hide_line_breaks(c: Column) -> Column:
    return F.translate(c, "\n\r", _LF_STAND_IN + _CR_STAND_IN)


def _restore_line_breaks(c: Column) -> Column:
    return F.translate(c, _LF_STAND_IN + _CR_STAND_IN, "\n\r")


_PLAIN_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def plain_float(c: Column) -> Column:
    """A decimal number or ``NaN`` as a float; null for other text and for numbers beyond the type's range."""
    value = F.when(c.rlike(_PLAIN_NUMBER), c.try_cast("float")).when(F.trim(c) == "NaN", F.lit(float("nan")).cast("float"))
    return F.when(F.abs(value) != float("inf"), value)


def _with_text_floats(ddl: str) -> tuple[StructType, list[str]]:
    """The schema with its float columns as text, and their names: ``plain_float`` converts them."""
    fields = DataType.fromDDL(ddl).fields
    floats = [f.name for f in fields if isinstance(f.dataType, FloatType)]
    return StructType([StructField(f.name, StringType() if f.name in floats else f.dataType) for f in fields]), floats


def parse_csv_records(records: DataFrame, column: str = "record", ddl: str = FILM_DDL, keep: list[str] | None = None) -> DataFrame:
    """Parse a column of single CSV records into typed columns, one row per record.

    Line breaks inside quoted fields belong to the field: they are hidden from
    the line-oriented parser and restored in the parsed text columns.
    """
    keep = keep or []
    parsed = records.select(*keep, record_struct(F.col(column), ddl).alias("_p"))
    return parsed.select(*keep, *record_fields("_p", ddl))


def record_struct(record: Column, ddl: str = FILM_DDL) -> Column:
    """One raw CSV record as a struct whose float fields are still text: ``record_fields`` finishes it.

    Select it once and take its fields in a further ``select``, so that the plan parses a record once.
    """
    return F.from_csv(_hide_line_breaks(record), _with_text_floats(ddl)[0].toDDL(), FILM_CSV_OPTIONS)


def record_fields(parsed: str, ddl: str = FILM_DDL) -> list[Column]:
    """The typed columns of a parsed record that column ``parsed`` holds."""
    def field(name: str, kind: DataType) -> Column:
        c = F.col(f"{parsed}.{name}")
        return plain_float(c) if isinstance(kind, FloatType) else _restore_line_breaks(c) if isinstance(kind, StringType) else c

    return [field(f.name, f.dataType).alias(f.name) for f in DataType.fromDDL(ddl).fields]


def parse_film_records(records: DataFrame, column: str = "record", keep: list[str] | None = None) -> DataFrame:
    """Typed film rows (the 24 film columns) from raw CSV records."""
    return parse_csv_records(records, column, FILM_DDL, keep)


def parse_film_records_text(records: DataFrame, column: str = "record", keep: list[str] | None = None) -> DataFrame:
    """Film rows with every column as unconverted text from raw CSV records."""
    return parse_csv_records(records, column, FILM_TEXT_DDL, keep)


def csv_field_count(c: Column | str) -> Column:
    """Number of fields in one CSV record: commas outside quoted sections, plus one."""
    col = F.col(c) if isinstance(c, str) else c
    # A doubled quote ends one match and starts the next, so no text makes the pattern recurse.
    unquoted = F.regexp_replace(col, r'"[^"]*"', "")
    return F.size(F.split(unquoted, ",", -1))


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: str | None = FILM_DDL,
    header: bool = True,
    sep: str = ",",
    quote: str = '"',
    escape: str = '"',
    encoding: str = "UTF-8",
    multi_line: bool = True,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Read CSV files with a fixed schema, or every column as text when ``schema`` is None.

    ``multi_line`` keeps quoted line breaks inside their record; Spark then reads
    each file in one task. ``csv_records.read_csv_records`` reads large files with many.
    """
    reader = spark.read.options(
        header=header, sep=sep, quote=quote, escape=escape, encoding=encoding,
        multiLine=multi_line, mode=mode, dateFormat="yyyy-MM-dd",
    )
    if schema is None:
        return reader.option("inferSchema", False).csv(path)
    read_schema, floats = _with_text_floats(schema)
    return reader.schema(read_schema).csv(path).withColumns({name: plain_float(F.col(name)) for name in floats})


def read_csv_text(spark: SparkSession, path: str | list[str], **kwargs) -> DataFrame:
    """Read CSV files with every column as text (no value is checked or converted)."""
    return read_csv(spark, path, schema=None, **kwargs)


# Reads back what write_csv writes: an unquoted empty field is null, a quoted one is
# the empty string. The null marker is a noncharacter that cannot occur in text.
_NULL_MARKER = "\ufdd2"


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    sep: str = ",",
    encoding: str = "UTF-8",
    single_file: bool = False,
) -> None:
    """Replace ``path`` with CSV that reads back to the same values.

    ``"`` is both quote and escape, spaces are kept, null is an empty field and
    the empty string is ``""``. Array columns are written as JSON text.
    ``single_file``, for small results, produces exactly one part file: the rows are shuffled to one
    partition, so everything before the write still runs in parallel.
    """
    out = df.select(
        *[F.to_json(F.col(f.name)).alias(f.name) if f.dataType.typeName() in ("array", "map", "struct") else F.col(f.name)
          for f in df.schema.fields]
    )
    if single_file:
        out = out.repartition(1)
    (
        out.write.mode("overwrite")
        .options(header=header, sep=sep, quote='"', escape='"', encoding=encoding,
                 ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )


def read_written_csv(spark: SparkSession, path: str, schema: str, header: bool = True, sep: str = ",") -> DataFrame:
    """Read a folder written by ``write_csv`` with the given schema, keeping null and '' apart."""
    return (
        spark.read.schema(schema)
        .options(header=header, sep=sep, quote='"', escape='"', multiLine=True, nullValue=_NULL_MARKER,
                 ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )


__all__ = [
    "FILM_COLUMNS", "FILM_NAMES", "csv_field_count", "parse_csv_records", "parse_film_records",
    "parse_film_records_text", "read_csv", "read_csv_text", "read_written_csv", "record_fields", "record_struct", "write_csv",
]
