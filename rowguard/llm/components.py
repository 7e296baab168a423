"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): component is the least node reachable.

    In turns, each node hands its larger and then its smaller neighbours to the least of them, until only
    stars are left. Paths shorten by a constant factor each time, so rounds grow with the logarithm of the longest path. Each
    round is written to the shared folder, which also ends its lineage.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        smaller = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smaller, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        nearer = stored(small.union(smaller.select("a", F.col("least").alias("b"))).distinct(), "links")
        sums = [F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.count("*")]
        if edges.agg(*sums).first() == nearer.agg(*sums).first():
            roots = nearer.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return nearer.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        edges = nearer
