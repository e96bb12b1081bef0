"""Connected components of a large undirected graph, by alternating star steps.

Each step points the neighbours of a node at the smallest node among them,
first those above the node, then those up to it, until the edges form stars
around each component's smallest node. Nothing is collected per node: a step
is a minimum per node joined back to the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.tables import written


def _point_at_smallest(links: DataFrame) -> DataFrame:
    """Replace ``u`` of each link by the smallest node that ``u`` is linked with, itself included."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(smallest, "u")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row per node with an edge: ``node`` and ``root``, the smallest node that it can reach.

    Loops and repeated edges are harmless; edges with a null end are ignored.
    """
    pair = F.struct(F.greatest(a, b).alias("v"), F.least(a, b).alias("u"))
    edges = edges.filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    down = written(edges.select(pair.alias("p")).select("p.*").distinct(), "links")
    before = None
    while True:
        both = down.select("u", "v").union(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        up = _point_at_smallest(both).filter("v > u").select("v", F.col("m").alias("u")).distinct()
        flipped = up.select(F.col("v").alias("u"), F.col("u").alias("v"))
        stars = _point_at_smallest(flipped)
        down = stars.select(F.inline(F.array(F.struct(F.col("v"), F.col("m").alias("u")), F.struct(F.col("u").alias("v"), F.col("m").alias("u")))))
        down = written(down.filter("v != u").distinct(), "links")
        after = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    roots = down.select(F.col("v").alias("node"), F.col("u").alias("root"))
    return roots.union(down.select(F.col("u").alias("node"), F.col("u").alias("root")).distinct())
