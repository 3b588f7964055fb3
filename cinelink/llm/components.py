"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelink.workspace import checkpoint_dir


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link every neighbour (or every smaller one and the node itself) to the node's least neighbour."""
    both = links.select("a", "b")
    if larger:
        both = both.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # The least neighbours are dealt out anew, so that Spark can split a node with very many links.
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")).hint("rebalance")
    moved = both.join(least, "a").select(F.col("b").alias("from"), "least", "a")
    if larger:
        moved = moved.where("from > a").select("from", "least")
    else:
        moved = moved.select("from", "least").union(least.select("a", "least"))
    return moved.where("from > least").select(F.col("from").alias("a"), F.col("least").alias("b"))


def _all_lead_to_ends(links: DataFrame) -> bool:
    """Whether each id has one link at most, to an id that has none."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("out")).union(links.select("b", F.lit(0)))
    counts = ends.groupBy("id").agg(F.sum("out").alias("out"), F.min("out").alias("least"))
    return counts.where("out > 1 or (out = 1 and least = 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """The least id that each linked id reaches: rows of ``id`` and ``component``, without the least ids themselves.

    ``links`` has columns ``a`` and ``b``, which may be equal, repeated or null. Links are replaced by
    links to smaller neighbours until all lead straight to the least id, which takes about the
    logarithm of the longest path; each round is written to the checkpoint folder.
    """
    checkpoint_dir(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while not _all_lead_to_ends(links):
        links = _stars(_stars(links, True), False).distinct().checkpoint()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
