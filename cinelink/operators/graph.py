"""Connected components of a table of links, for graphs of any shape and size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelink.workspace import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` for each node of ``links`` (columns ``a`` and ``b``, of one type).

    Nodes of one component share a value, which is one of them. Links may be repeated and may go either
    way; a node linked only to itself, or to null, is left out.

    In each round every node joins the one that comes first, in an order shuffled anew, among itself
    and its neighbours, and the links between the joined nodes go on to the next round. This leaves a
    fraction of the nodes whatever the graph looks like, so a chain of a million links ends in some
    twenty rounds. Each round is written to the checkpoint folder.
    """
    checkpoint_dir(links.sparkSession)
    left, joined = links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint(), []
    while not left.isEmpty():
        both = left.select("a", "b").union(left.select("b", "a"))
        order = lambda node: F.struct(F.xxhash64(F.lit(len(joined)), node).alias("place"), F.col(node).alias("node"))
        first = both.groupBy("a").agg(F.min(order("b")).alias("first")).select(F.col("a").alias("node"), F.least("first", order("a"))["node"].alias("next")).checkpoint()
        joined.append(first)
        # Dealt out anew for the joins, so that Spark can split a node with very many links.
        to = first.hint("rebalance")
        moved = left.join(to.withColumnsRenamed({"node": "a", "next": "to_a"}), "a").join(to.withColumnsRenamed({"node": "b", "next": "to_b"}), "b")
        left = moved.where("to_a != to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct().checkpoint()
    if not joined:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # From the last round back to the first, each node takes the component of the one that it joined.
    found = joined[-1].withColumnRenamed("next", "component")
    for first in reversed(joined[:-1]):
        ends = found.select(F.col("node").alias("next"), "component")
        found = first.join(ends, "next", "left").select("node", F.coalesce("component", "next").alias("component"))
    return found
