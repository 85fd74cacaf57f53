"""Connected components of a large graph by alternating large-star and small-star.

Both steps keep the components and shorten paths.  A large-star links every
larger neighbour of a node to the smallest node next to it; a small-star does
so for the smaller neighbours and the node itself.  They alternate until the
links no longer change: then every node points at its component's smallest node.
The number of rounds grows with the logarithm of the number of nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.config import checkpointed


def _stars(near: DataFrame) -> DataFrame:
    """``near`` (node, other) with the smallest node in each node's circle.

    The minimum is aggregated before the shuffle, and the join back can be
    split by Spark where one node has very many neighbours.
    """
    least = near.groupBy("node").agg(F.min("other").alias("least"))
    return near.join(least.withColumn("least", F.least("node", "least")), "node")


def large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (_stars(both).where("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())


def small_star(links: DataFrame) -> DataFrame:
    stars = _stars(links)
    return (stars.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
            .where("node <> other").distinct())


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link.

    ``links`` has two columns of any one ordered type, in any direction;
    repeated links, links of a node to itself and links with a null are
    harmless.  ``component`` is the smallest node that can be reached.
    """
    a, b = links.columns
    current = checkpointed(links.where(F.col(a) != F.col(b))
                           .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                           .distinct())
    mark, before = _mark(current), None
    while mark != before and mark[0]:
        current = checkpointed(small_star(large_star(current)))
        before, mark = mark, _mark(current)
    roots = current.select(F.col("other").alias("node")).distinct()
    return (current.select("node", F.col("other").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))
