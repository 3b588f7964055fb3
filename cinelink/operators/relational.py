"""Generic DataFrame operators: per-key deduplication, top-k and ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelink.workspace import checkpoint_dir


def dedupe_by_key(
    df: DataFrame, key: str | Sequence[str], order: Sequence[Column | str], keep: Sequence[str] | None = None
) -> DataFrame:
    """One row per key: the row with the least ``order`` tuple, nulls first in each part.

    Implemented as ``min(struct(order..., keep...))`` per key, which Spark
    aggregates partially before the shuffle, so a hot key ships one row per
    map task. Rows equal in every ordered and kept column are interchangeable.
    """
    keys = [key] if isinstance(key, str) else list(key)
    keep = [c for c in (keep if keep is not None else df.columns) if c not in keys]
    fields, names = [], []
    for i, c in enumerate(order):
        name = c if isinstance(c, str) else f"_o{i}"
        fields.append(F.col(c).alias(name) if isinstance(c, str) else c.alias(name))
        names.append(name)
    fields += [F.col(c) for c in keep if c not in names]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col("_best").getField(c).alias(c) for c in keep])


def top_k(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ascending ``order``; planned as one TakeOrderedAndProject."""
    return df.orderBy(*order).limit(n)


def rank_bounded(df: DataFrame, order: Sequence[str], name: str = "rating") -> DataFrame:
    """Number rows 1..n in ascending ``order`` with a single global window.

    The window runs in one task, so use it only on input of bounded size such as a top-k.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def rank_global(df: DataFrame, order: Sequence[str], name: str = "rating") -> DataFrame:
    """Number rows 1..n in ascending ``order`` without moving all rows into one task.

    The rows are range-partitioned and sorted on ``order``; each row records its
    partition and its position there. That layout is checkpointed to the shared
    checkpoint folder so every later read sees the same partitions. A rank is the
    row's position plus the row count of all earlier partitions, whose per-partition
    totals are a table with one row per partition. ``order`` must be a total
    order (unique) for ranks to be reproducible.
    """
    checkpoint_dir(df.sparkSession)
    laid_out = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = laid_out.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    ranked = laid_out.join(F.broadcast(offsets), "_part")
    rank = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int")
    return ranked.withColumn(name, rank).drop("_part", "_pos", "_first", "_offset")


def greatest_before(df: DataFrame, number: str, values: dict[str, Column], block: int = 100_000) -> DataFrame:
    """Add, under each name in ``values``, the greatest non-null value among all rows with a smaller ``number``.

    ``number`` counts the rows in some order, as ``rank_global`` gives it. Each block of so many
    numbers is one group, and the greatest value of earlier blocks is carried into it: all rows are
    seen as one sequence, but no task holds more than a few blocks.
    """
    blocks = df.withColumns({"_block": F.floor(F.col(number) / block), **{f"_v{i}": v for i, v in enumerate(values.values())}})
    names = [f"_v{i}" for i in range(len(values))]
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block, so the window over all of them is small.
    carried = blocks.groupBy("_block").agg(*[F.max(v).alias(v) for v in names]).select("_block", *[F.max(v).over(earlier).alias(f"{v}_carried") for v in names])
    within = Window.partitionBy("_block").orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    found = blocks.withColumns({v: F.max(v).over(within) for v in names}).join(carried, "_block")
    return found.select(*df.columns, *[F.greatest(v, f"{v}_carried").alias(name) for v, name in zip(names, values)])


def count_rows(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row with the row count (partial counts per task, one final sum)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_distinct_values(df: DataFrame, column: str, name: str = "values") -> DataFrame:
    """Distinct values of a column, a null counting as one value."""
    return df.select(column).distinct().agg(F.count(F.lit(1)).alias(name))


def _unpivot_values(wide: DataFrame, column: str, values: Sequence, count_name: str, value_type: str) -> DataFrame:
    """Turn one row of cells ``_v0.._vN`` into one row per listed value of ``column``."""
    def literal(v):
        return f"CAST(NULL AS {value_type})" if v is None else f"CAST({v!r} AS {value_type})"

    pairs = ", ".join(f"{literal(v)}, _v{i}" for i, v in enumerate(values))
    return wide.selectExpr(f"stack({len(values)}, {pairs}) AS ({column}, {count_name})")


def _matches(column: str, value) -> Column:
    c = F.col(column)
    return c.isNull() if value is None else (c == F.lit(value))


def counts_by_value(df: DataFrame, column: str, values: Sequence, count_name: str, value_type: str) -> DataFrame:
    """Row counts for each of the given values of ``column`` (None for null), zero when absent.

    One global aggregation of conditional counts, unpivoted, so every requested value
    appears exactly once without joining against a value list.
    """
    wide = df.agg(*[F.count(F.when(_matches(column, v), F.lit(1))).alias(f"_v{i}") for i, v in enumerate(values)])
    return _unpivot_values(wide, column, values, count_name, value_type)


def complete_counts(counts: DataFrame, column: str, values: Sequence, count_name: str, value_type: str) -> DataFrame:
    """Counts per value, with every listed value present (zero when missing).

    ``counts`` holds at most one row per value; one global aggregation and an
    unpivot give exactly one row per listed value.
    """
    wide = counts.agg(*[
        F.coalesce(F.sum(F.when(_matches(column, v), F.col(count_name))), F.lit(0)).cast("bigint").alias(f"_v{i}")
        for i, v in enumerate(values)
    ])
    return _unpivot_values(wide, column, values, count_name, value_type)
