"""Run one job from the command line.

    python -m cinelink film_report /data/catalog --show 20
    python -m cinelink film_report /data/catalog --parquet /out/report

The data folder holds the tables as ``<name>.parquet``; see ``cinelink.jobs``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from cinelink import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and _takes_spark_and_folder(fn)
    )


def _takes_spark_and_folder(fn) -> bool:
    params = list(inspect.signature(fn).parameters.values())
    return [p.name for p in params[:2]] == ["spark", "data_dir"] and all(
        p.default is not inspect.Parameter.empty for p in params[2:])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cinelink", description="Run a cinelink job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding films.parquet, articles.parquet, film_csv.parquet, article_xml.parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--parquet", help="write the result to this Parquet folder, replacing it")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cinelink-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.parquet:
        result.write.mode("overwrite").parquet(args.parquet)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.parquet and not args.show:
        print(result.count())


if __name__ == "__main__":
    main()
