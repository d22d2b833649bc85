"""Groups of things that are linked with each other, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.session import cut_lineage


def linked_groups(links: DataFrame) -> DataFrame:
    """For links (a, b) between nodes named by hashes: the group of every node, as (``node``, ``group``).

    Each round merges every node into the least of its neighbours. As hashes are in random order, a fixed share of the
    nodes is gone after each round, so even long chains take few rounds. Null links count for nothing; a link (a, a) makes
    a group of its own.
    """
    links = cut_lineage(links.where("a is not null and b is not null").distinct())
    groups = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("group", F.col("node"))
    while True:
        links = links.where("a <> b")
        both = links.union(links.select("b", "a"))
        into = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("group"), F.least("a", "b").alias("into"))
        into = cut_lineage(into)
        if into.isEmpty():
            return groups
        groups = cut_lineage(groups.join(into, "group", "left").select("node", F.coalesce("into", "group").alias("group")))
        first = links.join(into.withColumnRenamed("group", "a"), "a").select(F.col("into").alias("_a"), "b")
        merged = first.join(into.withColumnRenamed("group", "b"), "b").select(F.col("_a").alias("a"), F.col("into").alias("b"))
        links = cut_lineage(merged.distinct())
