"""Connected components of a large graph held as an edge DataFrame.

Alternating large-star / small-star rounds (Kiveris et al., "Connected Components in MapReduce and
Beyond", SoCC 2014): each round is two group-bys and joins on the node id, converging in a
logarithmic number of rounds without ever gathering a component in one task. Lineage is cut every
round with ``checkpoint()`` into the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def _both_ways(e: DataFrame) -> DataFrame:
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    both = _both_ways(e)
    m = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    out = both.join(m, "src").where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    return out.where(F.col("src") != F.col("dst")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    # orient every edge from the larger to the smaller node
    d = e.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    m = d.groupBy("src").agg(F.min("dst").alias("m"))
    j = d.join(m, "src")
    out = (j.select(F.col("dst").alias("src"), F.col("m").alias("dst"))
           .unionByName(j.select(F.col("src"), F.col("m").alias("dst"))))
    return out.where(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id") -> DataFrame:
    """(``node``, component) for every node, component = smallest node id of its component.
    ``edges`` has columns src, dst (undirected; self-loops and repeats are fine)."""
    ensure_checkpoint_dir(nodes.sparkSession)
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    e = e.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct().checkpoint()
    prev = None
    while True:
        e = _small_star(_large_star(e)).checkpoint()
        sig = e.agg(F.count(F.lit(1)).alias("n"), F.sum(F.hash("src", "dst").cast("long")).alias("h")).collect()[0]
        cur = (sig["n"], sig["h"])
        if cur == prev:
            break
        prev = cur
    # after convergence every edge points from a node to the smallest node of its component
    label = e.groupBy("src").agg(F.min("dst").alias("component"))
    out = nodes.select(F.col(node).alias("src")).distinct().join(label, "src", "left")
    return out.select(F.col("src").alias(node), F.coalesce(F.least("component", "src"), F.col("src")).alias("component"))
