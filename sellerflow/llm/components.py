"""Connected components of links in a table, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerflow.session import stage_table


def _large_stars(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node that it knows."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_stars(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
    return moved.union(least.select("a", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) for all nodes of ``links(a, b)``.

    Each round links nodes more directly to their smallest neighbour, until every
    component is one star; the number of rounds grows with the logarithm of the
    nodes.  The smallest neighbour of a hub is found where its links lie; the join that
    passes it on to them relies on adaptive execution to split a hub's links."""
    links = stage_table(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
        links = stage_table(_small_stars(_large_stars(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
