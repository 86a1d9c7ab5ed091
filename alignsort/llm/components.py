"""Connected components by alternating large-star and small-star steps.

Each step is one join and one aggregation over the edge table (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014).  A large-star step links every
larger neighbour of a node to the smallest node around it; a small-star step does
the same for the smaller neighbours.  The smallest neighbour comes from a ``min``
aggregate, which Spark combines before its shuffle, so a node with millions of links
is never gathered into one task.  Every step's edges are written to the shared work
folder, which keeps plans short and lets a lost executor resume from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alignsort.operators.ordering import pin


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u > v")
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v")))


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    ).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(u, v)``; component is its smallest node.

    Direction, repeats, self-links and null ends do not matter: a self-link names a
    node without joining it to another, and links with a null end are left out.
    An empty input gives an empty result.
    """
    links = links.select(F.col("u").cast("bigint"), F.col("v").cast("bigint")).dropna()
    nodes = pin(links, "links")
    edges = nodes.filter("u <> v").distinct()
    before = None
    while True:
        edges = pin(_small_star(_large_star(edges)).filter("u <> v").distinct(), "stars")
        now = _state(edges)
        if now == before:
            break
        before = now
    ends = nodes.select(F.col("u").alias("node")).union(nodes.select("v")).distinct()
    return ends.join(edges.select(F.col("u").alias("node"), "v"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("component")
    )
