"""Returns of studios, series, genres and rival releases, flops included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelink.functions.fields import list_names, object_id, profit_flag, release_year
from cinelink.operators.relational import greatest_before, rank_global
from cinelink.plans.films import DEFAULT_BUDGET_FLOOR, eligible_films


def company_returns(films: DataFrame, floor: float = DEFAULT_BUDGET_FLOOR) -> DataFrame:
    """Per production company: its films, the profitable ones, summed budget and revenue, and their ratio.

    A film counts in full for each company that its list names, once even if the name is repeated.
    """
    kept = eligible_films(films, floor, flops=True)
    named = kept.select("budget", "revenue", "ratio", F.explode(F.array_distinct(list_names("production_companies"))).alias("company"))
    budget, revenue = F.sum(F.col("budget").cast("double")), F.sum(F.col("revenue").cast("double"))
    return named.where(F.col("company").isNotNull()).groupBy("company").agg(
        F.count(F.lit(1)).alias("films"), F.count_if(profit_flag("ratio")).alias("profitable"),
        budget.alias("budget"), revenue.alias("revenue"), (budget / revenue).alias("ratio"),
    )


def series_returns(films: DataFrame, floor: float = DEFAULT_BUDGET_FLOOR) -> DataFrame:
    """The films of each series in release order, each with its ratio and that of the film before it.

    All films are numbered by (series, release date, id) over range partitions, so a series of any
    length is never one task's work; an installment is its number less that of the series' first film.
    """
    kept = eligible_films(films, floor, flops=True, more=("belongs_to_collection",)).select(
        object_id("belongs_to_collection").alias("series_id"), "release_date", "id", "ratio"
    )
    known = kept.where(F.col("series_id").isNotNull() & F.col("release_date").isNotNull())
    numbered = rank_global(known, ["series_id", "release_date", "id"], "_n")
    # Dealt out anew for the join, so that Spark can split a very long series.
    firsts = numbered.groupBy("series_id").agg(F.min("_n").alias("_first")).hint("rebalance")
    before = numbered.select("series_id", (F.col("_n") + 1).alias("_n"), F.col("ratio").alias("previous_ratio"))
    return numbered.join(before, ["series_id", "_n"], "left").join(firsts, "series_id").select(
        "series_id", (F.col("_n") - F.col("_first") + 1).cast("int").alias("installment"), "id", "ratio", "previous_ratio"
    )


def _names(column: str):
    return F.array_distinct(F.array_compact(list_names(column)))


def rival_releases(films: DataFrame, days: int = 14, floor: float = DEFAULT_BUDGET_FLOOR) -> DataFrame:
    """Each film with the films of its genres released at most ``days`` days before or after it.

    ``rivals`` is their number, ``rival_budget`` the sum of their budgets, and ``beaten`` how many of
    them have a greater (worse) ratio. Films without a release date are left out.

    Time is cut into spans of ``days`` days: a film looks for rivals of each genre in its own span and
    the two beside it. A pair counts under the first genre that both have, so it is never counted twice.
    """
    kept = eligible_films(films, floor, flops=True).where(F.col("release_date").isNotNull())
    kept = kept.select("id", "budget", "ratio", F.unix_date("release_date").alias("day"), _names("genres").alias("genres"))
    span = F.floor(F.col("day") / days)
    own = kept.select("*", span.alias("span"), F.explode("genres").alias("genre"))
    rival = own.select(F.explode(F.array(*[F.col("span") + d for d in (-1, 0, 1)])).alias("span"), "genre", F.struct("id", "budget", "ratio", "day", "genres").alias("rival"))
    near = (F.abs(F.col("day") - F.col("rival.day")) <= days) & (F.col("id") != F.col("rival.id"))
    first_shared = F.array_min(F.array_intersect("genres", "rival.genres"))
    met = own.join(rival, ["span", "genre"]).where(near & (F.col("genre") == first_shared)).groupBy("id").agg(
        F.count(F.lit(1)).alias("rivals"), F.sum(F.col("rival.budget").cast("double")).alias("rival_budget"), F.count_if(F.col("rival.ratio") > F.col("ratio")).alias("beaten")
    )
    return kept.select("id").join(met, "id", "left").na.fill(0, ["rivals", "rival_budget", "beaten"])


def studio_track_record(films: DataFrame, floor: float = DEFAULT_BUDGET_FLOOR) -> DataFrame:
    """For each film of a production company, the company's record before its release day.

    ``films`` counts its earlier films; ``last_success`` is the id of the last one that made a profit;
    ``streak`` is how many of the latest ones did so without a break. Films of one day, in order of
    their ids within it, are not part of each other's record; films without a release date are left out.

    The films of all companies are numbered as one sequence, by company, day and id. A company's record
    follows from the numbers of its first film, of the day's first film and of the last success and
    failure before that, so a company of any size is never one task's work.
    """
    kept = eligible_films(films, floor, flops=True).where(F.col("release_date").isNotNull())
    named = kept.select(F.explode(_names("production_companies")).alias("company"), "release_date", "id", profit_flag("ratio").alias("profit"))
    numbered = rank_global(named, ["company", "release_date", "id"], "_n")
    seen = greatest_before(numbered, "_n", {"_success": F.when(F.col("profit"), F.struct("_n", "id")), "_failure": F.when(~F.col("profit"), F.col("_n"))})
    # Dealt out anew for the joins, so that Spark can split a company with very many films.
    days = seen.groupBy("company", "release_date").agg(F.min(F.struct("_n", "_success", "_failure")).alias("_day")).hint("rebalance")
    firsts = numbered.groupBy("company").agg(F.min("_n").alias("_first")).hint("rebalance")
    day, first = F.col("_day._n"), F.col("_first")
    return numbered.join(days, ["company", "release_date"]).join(firsts, "company").select(
        "company", "id", "profit", (day - first).cast("long").alias("films"),
        F.when(F.col("_day._success._n") >= first, F.col("_day._success.id")).alias("last_success"),
        (day - F.greatest(F.col("_day._failure") + 1, first)).cast("long").alias("streak"),
    )


def returns_by_genre_decade_language(films: DataFrame, floor: float = DEFAULT_BUDGET_FLOOR) -> DataFrame:
    """What films cost and earned for each genre, release decade and original language, and all combinations.

    ``level`` names the columns that a row is for; the others are null in it, as is a value that a
    film lacks. A film counts in full under each of its genres, but once where the level has no genre.
    """
    kept = eligible_films(films, floor, flops=True, more=("original_language",)).select(
        (F.floor(release_year("release_date") / 10) * 10).cast("int").alias("decade"), F.col("original_language").alias("language"),
        F.col("budget").cast("double").alias("budget"), F.col("revenue").cast("double").alias("revenue"), _names("genres").alias("genres"),
    )
    sums = lambda films: [films.alias("films"), F.sum("budget").alias("budget"), F.sum("revenue").alias("revenue")]
    # Summed by all columns first, so that only these sums are repeated for each level.
    by_genre = kept.withColumn("genre", F.explode_outer("genres")).groupBy("genre", "decade", "language").agg(*sums(F.count(F.lit(1))))
    overall = kept.groupBy("decade", "language").agg(*sums(F.count(F.lit(1))))

    def levels(rows: DataFrame, fixed: list[str]) -> DataFrame:
        names = [*fixed, "decade", "language"]
        sets = [[*fixed, *more] for more in (["decade", "language"], ["decade"], ["language"], [])]
        level = F.concat_ws(",", *[F.when(F.grouping(n) == 0, F.lit(n)) for n in names])
        return rows.groupingSets([[F.col(n) for n in s] for s in sets], *names).agg(level.alias("level"), *sums(F.sum("films")))

    both = levels(by_genre, ["genre"]).unionByName(levels(overall, []), allowMissingColumns=True)
    # Without any film there is no total either.
    return both.where("films > 0").select("level", "genre", "decade", "language", "films", "budget", "revenue", (F.col("budget") / F.col("revenue")).alias("ratio"))
