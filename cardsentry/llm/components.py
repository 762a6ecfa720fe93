"""Connected components of a distributed edge list.

Alternates two steps on edges that point from a node to a smaller one.  The
large-star step links every larger neighbour of a node to the node's smallest
neighbour; the small-star step does the same for the smaller neighbours.  The
graph ends as one star per component around its smallest node, after a number of
rounds that grows with the logarithm of the longest path.  Minima are combined
before each shuffle, so a node with very many edges is no bottleneck, and no
edges reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.tables import landed


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has an edge to another one.

    ``component`` is the smallest node reachable.  Edges may repeat, point either
    way or join a node to itself; those with a null end are ignored.
    """
    stars = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v"))).distinct()
    stars, before = landed(stars, "components"), None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = now
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = landed(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "components")
