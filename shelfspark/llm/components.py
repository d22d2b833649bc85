"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.stored import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the greater neighbours of every node (or the others and itself) to the least node among them all."""
    if large:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("near")).select("a", F.least("a", "near").alias("least"))
    joined = both.join(least, "a")
    if large:
        linked = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        own = least.select("a", F.col("least").alias("b"))
        linked = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own)
    return linked.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """For edges (a, b) of whole numbers: the least node that each node reaches, as (`node`, `component`).

    Alternates large-star and small-star steps until every node points straight at the least one of its component.
    Both need only joins and sums by node, so that no component is ever gathered. Nodes without edges are not listed.
    """
    found = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct()
    digest, before = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))), None
    while True:
        found = stored(_star(_star(found, large=True), large=False), "component-edges")
        now = found.agg(digest.alias("digest")).first()["digest"]
        if now == before:
            break
        before = now
    least = found.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return found.select(F.col("a").alias("node"), F.col("b").alias("component")).union(least)
