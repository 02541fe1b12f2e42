"""Connected components of a graph given as a table of links.

The alternating star method: a *large star* step links every larger neighbour
of a node to the smallest node it knows, and a *small star* step does the same
for the smaller neighbours.  Both keep components intact, and the edges turn
into one star per component after a number of steps that grows with the
logarithm of the component's size, so long chains need few rounds and there is
no round limit.  Minimums are combined before the shuffle and stored before
they are joined back, so adaptive execution can split the edges of a node with
very many neighbours over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.sources.interim import stored


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(hi, lo))")).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    least = stored(both.groupBy("hi").agg(F.min("lo").alias("least")))
    # Here "hi" is the node itself and "lo" any neighbour.
    return (
        both.where("lo > hi")
        .join(least, "hi")
        .select(F.col("lo").alias("hi"), F.least("hi", "least").alias("lo"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = stored(edges.groupBy("hi").agg(F.min("lo").alias("least")))
    moved = (
        edges.join(least, "hi").where("lo > least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    )
    return moved.unionByName(least.select("hi", F.col("least").alias("lo"))).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node that has a link to another node.

    ``component`` is the smallest node reachable.  Links with a NULL end and
    links from a node to itself are ignored; repeats and directions do not
    matter.  Nodes without links are not returned.
    """
    edges = stored(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()
    )
    seen = _fingerprint(edges)
    while seen[0]:
        edges = stored(_small_star(stored(_large_star(edges))))
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    stars = edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
