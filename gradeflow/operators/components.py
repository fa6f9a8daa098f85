"""Connected components of a graph given as links, at any size and shape.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014): each step points nodes at the least
neighbour they know of, until every component is a star around its least node.
The number of steps grows with the logarithm of the graph, not with its longest
chain. Only links are kept between steps; a hub's links are aggregated before
the shuffle and joined to one row per node, so no task has to hold a hub whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = _least_neighbour(both).select("u", F.least("u", "m").alias("m"))
    return (both.filter("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = _least_neighbour(links)
    moved = links.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node with a link; the component is its least node.

    ``left`` and ``right`` name two columns of one orderable type. Links with a
    null end and links of a node to itself join nothing and are ignored. Each
    step is checkpointed into the session's shared folder.
    """
    a, b = F.col(left), F.col(right)
    links = links.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    links = links.distinct().checkpoint()
    state = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if seen == state or seen[0] == 0:
            break
        state = seen
        links = _small_star(_large_star(links)).checkpoint()
    roots = links.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
