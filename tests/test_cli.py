import os

from cinelink import jobs
from cinelink.__main__ import job_names, main


def test_cli_lists_jobs_and_runs_one(spark, data_root, capsys, scratch):
    names = job_names()
    assert "film_report" in names and "publish_film_report" in names and "load" not in names
    main(["article_count", os.path.join(data_root, "sf0.001")])
    assert capsys.readouterr().out.strip() == "1"
    main(["top_films", os.path.join(data_root, "sf0.001"), "--parquet", scratch + "/top"])
    expected = jobs.top_films(spark, os.path.join(data_root, "sf0.001")).count()
    assert spark.read.parquet(scratch + "/top").count() == expected
