"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebound.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """For every node of links (a, b: long) the smallest node it is connected with: node, component.

    Alternating star steps: every node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows. Each step keeps what is connected and makes the trees flatter, until every
    node hangs on the smallest one of its component.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("v"), F.col("u")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        handed = large.join(lowest, "u")
        small = handed.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(lowest.select("u", "m"))
        edges = stored(small.distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            roots = edges.select(F.col("v").alias("node")).distinct()
            return stored(edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots.select("node", F.col("node").alias("component"))))
        state = now
