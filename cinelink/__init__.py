"""cinelink: a PySpark batch engine that cleans a film catalog, scores films by
budget over revenue, links them to encyclopedia abstracts by a prioritized
title match and publishes a ranked report.

Every operator is a plain function over DataFrames or Columns built from Spark
built-ins, so Catalyst plans, prunes and pushes down the whole job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs"]
