"""Films that the catalog records under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelink.functions.fields import release_year
from cinelink.functions.text import film_title_key
from cinelink.operators.graph import connected_components


def group_same_films(films: DataFrame) -> DataFrame:
    """For each film id, the least id of the same film, and how many ids and rows that film has.

    Rows are of one film when they share an id, an imdb id, or both title key and release year, also
    through a chain of other rows. Empty texts count as unknown. Rows without an id can link others and
    count in ``records``, but have no row of their own.
    """
    title, year = film_title_key("title"), release_year("release_date")
    known = lambda kind, value: F.when(value != "", F.concat(F.lit(kind), value))
    keys = F.array(
        known("id ", F.col("id").cast("string")), known("imdb ", F.col("imdb_id")),
        F.when(title != "", F.concat(F.lit("title "), year.cast("string"), F.lit(" "), title)),
    )
    rows = films.select("id", F.array_compact(keys).alias("keys")).where(F.size("keys") > 0)
    # Equal rows count once here, so what meets below is a row per id and set of keys.
    rows = rows.groupBy("id", "keys").agg(F.count(F.lit(1)).alias("n")).withColumn("a", F.col("keys")[0])
    found = connected_components(rows.select("a", F.explode("keys").alias("b")))
    grouped = rows.join(found.withColumnRenamed("node", "a"), "a", "left").select("id", "n", F.coalesce("component", "a").alias("component"))
    ids = grouped.groupBy("component", "id").agg(F.sum("n").alias("n"))
    groups = ids.groupBy("component").agg(F.min("id").alias("film"), F.count("id").alias("ids"), F.sum("n").alias("records")).hint("rebalance")
    return ids.where(F.col("id").isNotNull()).join(groups, "component").select("id", "film", "ids", "records")
