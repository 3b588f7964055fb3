"""Revenue estimates for films whose revenue nobody recorded."""

from __future__ import annotations

from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelink.functions.fields import at_least, list_names, release_year
from cinelink.operators.relational import dedupe_by_key
from cinelink.plans.films import DEFAULT_BUDGET_FLOOR, eligible_films

MEASURES = ["budget", "popularity", "runtime", "vote_average", "vote_count", "release_date"]


def _film_features(films: DataFrame, floor: float) -> tuple[DataFrame, list[str]]:
    """What is known of each film with a sufficient budget, apart from its revenue, and the names of the numbers."""
    rows = films.where(F.col("id").isNotNull() & at_least("budget", floor)).select(
        "id", *MEASURES, F.size(list_names("genres")).alias("genres"), F.size(list_names("production_companies")).alias("companies")
    )
    # Of several rows, the one to learn from is chosen without a look at revenues, too.
    one = dedupe_by_key(rows, "id", [*MEASURES, "genres", "companies"])
    finite = lambda name: F.when(F.abs(F.col(name)) < float("inf"), F.col(name).cast("double"))
    scaled = {name: F.log1p(F.greatest(finite(name), F.lit(0.0))) for name in ("budget", "popularity", "vote_count")}
    plain = {"runtime": finite("runtime"), "vote_average": finite("vote_average"), "year": release_year("release_date").cast("double"),
             "genres": F.greatest("genres", F.lit(0)).cast("double"), "companies": F.greatest("companies", F.lit(0)).cast("double")}
    numbers = scaled | plain
    return one.select("id", *[c.alias(name) for name, c in numbers.items()]), list(numbers)


def estimate_film_revenue(films: DataFrame, floor: float = DEFAULT_BUDGET_FLOOR, held_out: int = 5) -> DataFrame:
    """Estimated revenue of films with a budget but no recorded revenue, and of a held-out part of the others.

    A linear model, robust to outliers, learns the logarithm of the revenue from budget, popularity, votes,
    runtime, year and the numbers of genres and companies, on all films of known revenue whose id
    ``held_out`` does not divide. Unknown measures take the median. ``actual`` is the recorded revenue of held-out
    films, to judge the estimates by, and null for the others. Without any film to learn from, a film
    is taken to earn its budget back.
    """
    known = eligible_films(films, floor, flops=True).select("id", F.col("revenue").alias("actual"))
    features, names = _film_features(films, floor)
    rows = features.join(known, "id", "left")
    asked = F.col("actual").isNull() | (F.col("id") % held_out == 0)
    learned = rows.where(~asked).withColumn("label", F.log(F.col("actual").cast("double")))
    # A column that no film to learn from has says nothing.
    counts = learned.agg(*[F.count(n).alias(n) for n in names]).first()
    names = [n for n in names if counts[n]]
    wanted = rows.where(asked)
    if not names:
        return wanted.select("id", "actual", F.expm1("budget").alias("estimate"))
    imputer = Imputer(inputCols=names, outputCols=[f"{n}_known" for n in names], strategy="median").fit(learned)
    assembler = VectorAssembler(inputCols=[f"{n}_known" for n in names], outputCol="features")
    prepared = lambda df: assembler.transform(imputer.transform(df))
    model = LinearRegression(loss="huber", regParam=0.01).fit(prepared(learned))
    # Whatever a film's measures are, its estimate stays a number that a revenue can be.
    within = F.greatest(F.lit(0.0), F.least(F.lit(43.0), F.col("prediction")))
    return model.transform(prepared(wanted)).select("id", "actual", F.exp(within).alias("estimate"))
