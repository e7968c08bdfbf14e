"""Connected components of a link table, by alternating large-star and small-star steps.

Each step is a grouped minimum and a join, so no component has to fit in a
task. The links are written to the shared checkpoint folder after every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ohmflow.session import checkpoint_root


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    joined = links.join(lowest, "a")
    stars = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) if larger_only else (
        joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", F.col("low").alias("b"))))
    return stars.where("a <> b").distinct()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node with a link to another."""
    checkpoint_root(links.sparkSession)
    links = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()).checkpoint()
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = _stars(both, larger_only=True)
        links = _stars(stars.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), larger_only=False).checkpoint()
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
