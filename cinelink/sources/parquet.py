"""Parquet scans and sinks for staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_parquet(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Scan a Parquet dataset; filters and column selections reach the scan."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def write_parquet(df: DataFrame, path: str, files: int | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` to ``path``, replacing it by default.

    With ``files`` the rows are first redistributed into exactly that many
    partitions (one file each, a shuffle); without it each task writes its own
    file and nothing is shuffled.
    """
    out = df.repartition(files) if files else df
    out.write.mode(mode).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(path)
