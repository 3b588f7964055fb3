"""What a new delivery changes: page revisions and the published report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelink.operators.linkage import article_title_keys
from cinelink.schemas import REPORT_COLUMNS


def article_revision_counts(staged: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per title key and tier: distinct urls in both article tables, those only delivered, and those only staged."""
    rows = staged.select("title", "url", F.lit(False).alias("new")).union(delivered.select("title", "url", F.lit(True)))
    urls = article_title_keys(rows.where(F.col("url").isNotNull())).groupBy("title_key", "tier", "url").agg(
        F.min("new").alias("added"), (~F.max("new")).alias("missing")
    )
    return urls.groupBy("title_key", "tier").agg(
        F.count(F.lit(1)).alias("revisions"), F.count_if("added").alias("added"), F.count_if("missing").alias("missing")
    )


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """A row per film of either report: its two ratings and the names of the columns that differ.

    ``changed_columns`` is null for a film that only one report has.
    """
    old, new = (df.select("id", F.struct(*REPORT_COLUMNS).alias(name)) for df, name in ((before, "old"), (after, "new")))
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in REPORT_COLUMNS]
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    return old.join(new, "id", "full").select(
        "id", F.when(F.col("new").isNotNull(), F.col("new.title")).otherwise(F.col("old.title")).alias("title"),
        F.col("old.rating").alias("old_rating"), F.col("new.rating").alias("new_rating"),
        F.when(both, F.array_compact(F.array(*differs))).alias("changed_columns"),
    )
