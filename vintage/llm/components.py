"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``links`` has two long columns ``a`` and ``b``. Returns ``id`` and
    ``component``, the smallest id that links reach. Links may repeat, run both
    ways, or join a node to itself; links with a null end are ignored.

    Each round points the larger neighbours of a node, then the smaller ones,
    at the smallest of them (the star contractions of Kiveris et al., 2014);
    the rounds needed grow with the logarithm of the longest path. Each round
    is checkpointed, and only a count and a checksum reach the driver.
    """
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct().checkpoint())
    nodes = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    tree = links.where("a <> b")
    before = None
    while True:
        both = tree.union(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        tree = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = tree.groupBy("a").agg(F.min("b").alias("m"))
        tree = (tree.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                .union(least).distinct().checkpoint())
        now = tree.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (nodes.join(tree.withColumnRenamed("a", "id"), "id", "left")
            .select("id", F.coalesce("b", "id").alias("component")))
