"""Connected components of a link table, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import shared_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """For every linked node, the smallest node it reaches: columns ``node``, ``component``.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then every node links all its neighbours to
    its smallest one. Each step keeps the components, and the links shrink to
    stars around the smallest nodes in a number of steps that grows with the
    logarithm of the longest chain. A hub's neighbours are never gathered: the
    minimum is aggregated first and joined back to the link rows.
    """
    shared_dir(links.sparkSession)
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct().checkpoint()
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u > v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        after = small.where("u > v").distinct().checkpoint()
        if _fingerprint(after) == _fingerprint(edges):
            return after.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                after.select("v", "v").distinct()
            )
        edges = after


def _fingerprint(edges: DataFrame):
    hashed = F.xxhash64("u", "v").cast("decimal(38,0)")
    return edges.agg(F.count(F.lit(1)), F.sum(hashed)).first()
