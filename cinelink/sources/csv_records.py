"""Records of large CSV files whose quoted fields hold line breaks, each file read by many tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# What a piece of a record that crosses splits is: a later piece, the first one, or the first one of a header.
_LATER, _FIRST, _HEADER = 0, 1, 2


def _steady_session(spark: SparkSession) -> SparkSession:
    """A session with the same settings in which files are always cut into the same splits.

    Spark otherwise derives the splits of small inputs from the executors that are there at the time.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    if session.conf.get("spark.sql.files.minPartitionNum", None) is None:
        session.conf.set("spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism)
    return session


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Stretches of lines from one split: its name, the lines, and which of them hold an odd number of quotes."""
    for batch in batches:
        names = batch.column(0).dictionary_encode()
        codes = names.indices.to_numpy()
        for i, j in pairwise([0, *(np.flatnonzero(np.diff(codes)) + 1), len(codes)]):
            if i < j:
                yield names.dictionary[codes[i]].as_py(), batch.column(1)[i:j], batch.column(2)[i:j].to_numpy(zero_copy_only=False)


def _cut(open_splits: set[str], header: bool, crossing: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Join lines to records: those within one split, or, if ``crossing``, the pieces of all others."""
    def rows(split: str, records: pa.Array | list[str], piece: int | None = None) -> pa.RecordBatch:
        n = len(records)
        return pa.RecordBatch.from_arrays(
            [pa.array([split] * n, pa.string()), pa.array([piece] * n, pa.int32()), pa.array(records, pa.string())], ["split", "piece", "record"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, group in groupby(_runs(batches), key=lambda x: x[0]):
            is_open = begun_earlier = split in open_splits
            is_header = header and split.startswith("0:")
            rest: list[str] = []  # lines of the record that has not ended yet
            for _, lines, odd in group:
                after = (is_open + np.cumsum(odd)) % 2
                is_open = bool(after[-1])
                ends = np.flatnonzero(after == 0) + 1
                if len(ends):
                    first = "\n".join([*rest, *lines[: ends[0]].to_pylist()])
                    if begun_earlier and crossing:
                        yield rows(split, [first], _LATER)
                    elif not (begun_earlier or is_header or crossing):
                        yield rows(split, [first])
                    if not crossing:
                        yield rows(split, pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lines), "\n"))
                    begun_earlier, is_header, rest = False, False, []
                rest += lines[ends[-1] if len(ends) else 0 :].to_pylist()
            if rest and crossing:
                yield rows(split, ["\n".join(rest)], _LATER if begun_earlier else _HEADER if is_header else _FIRST)

    return run


def read_csv_records(spark: SparkSession, path: str | list[str], header: bool = True) -> DataFrame:
    """The records of UTF-8 CSV files as they stand, one row each in column ``record``, for ``parse_csv_records``.

    A line break between quotes belongs to its field and stays as it is, also where a split of the file
    begins inside that field. Records end with a line feed, or a carriage return and one. Blank records
    are left out, and so is the first one of each file if there is a ``header``. A quote that is never
    closed makes its record run on to the next quote, as in any reader of such files.

    A first scan counts the quotes of each split, which tells the splits that begin inside a field; only their
    names, at most one for every ``spark.sql.files.maxPartitionBytes``, pass through the driver. Each split then
    gives its own records without a shuffle. Only the pieces of records that cross splits, at most two for each
    split, are moved to be joined, by one more scan.
    """
    source = F.col("_metadata")
    lines = _steady_session(spark).read.option("lineSep", "\n").text(path).select(
        source["file_path"].alias("path"), source["file_block_start"].alias("start"), "value",
        ((F.length("value") - F.length(F.translate("value", '"', ""))) % 2).alias("odd"),
    )
    split = F.concat_ws(":", "start", "path")
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    quotes = lines.groupBy("path", "start").agg(F.sum("odd").alias("odd")).withColumn("before", F.sum("odd").over(before))
    open_splits = {r.split for r in quotes.where("before % 2 = 1").select(split.alias("split")).collect()}

    def cut(crossing: bool) -> DataFrame:
        return lines.select(split, "value", "odd").mapInArrow(_cut(open_splits, header, crossing), "split string, piece int, record string")

    place = [F.substring_index("split", ":", 1).cast("long").alias("start"), F.expr("substring(split, instr(split, ':') + 1)").alias("path")]
    in_order = Window.partitionBy("path").orderBy("start", "piece")
    joined = (
        cut(crossing=True).select(*place, "piece", "record")
        .withColumn("no", F.sum(F.when(F.col("piece") != _LATER, 1)).over(in_order))
        .groupBy("path", "no")
        .agg(F.array_sort(F.collect_list(F.struct("start", "piece", "record"))).alias("pieces"))
        .where(F.col("pieces")[0]["piece"] != _HEADER)
        .select(F.array_join("pieces.record", "\n").alias("record"))
    )
    records = cut(crossing=False).select("record").unionByName(joined)
    return records.select(F.regexp_replace("record", r"\r\z", "").alias("record")).where(F.trim("record") != "")
