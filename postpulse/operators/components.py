"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node of each node's component.

    ``edges`` has columns ``a`` and ``b`` (numbers or strings), in either direction.
    Returns (node, root) for every node that has an edge, the root included.  Each
    round links every node to the smallest node it knows of: first its larger
    neighbours, then its smaller ones (large-star and small-star), until all
    edges point at their root.  Nothing is collected; a round is two
    aggregations and two joins over the edges that are left, and its result
    is written to the shared checkpoint folder.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .filter("u <> v").distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.join(smallest, "u").filter("v > u and v <> m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        joined = large.join(lowest, "u")
        edges = materialize(
            joined.filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(lowest.select("u", F.col("m").alias("v"))).filter("u <> v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
