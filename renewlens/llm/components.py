"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewlens.llm.texts import shared_folder, stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: (``node``, ``component``).

    ``edges`` has integer columns ``a`` and ``b``. Alternates large-star and small-star
    steps, which hang neighbours onto ever smaller ones until each component is a star. A
    step groups by node with partial aggregation and joins its minimum back, so a node with
    very many edges is never held in one place.
    """
    folder = shared_folder(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, size, step = stored(edges, f"{folder}/0"), None, 0
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.union(least.where("least < a")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = small.union(least).where("a != b").distinct()
        step += 1
        edges = stored(small, f"{folder}/{step}")
        now = edges.agg(F.count("*"), F.sum("b"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == size:
            break
        size = now
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b")).distinct()
