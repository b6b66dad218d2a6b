"""Connected components of a table of links, as a distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import store


def components(links: DataFrame) -> DataFrame:
    """(node, root): every linked node with the smallest node it can reach.

    `links` has two long columns, in any order and with any repeats.  Rounds
    of two steps hang every node below the smallest neighbour known so far:
    first the larger neighbours of each node, then the smaller ones.  The
    number of rounds grows with the logarithm of the longest chain; links that
    already point every node to its root need none.  Each round reads and
    writes tables on the shared store, and minima are taken before the shuffle,
    so a node with very many links is no burden to one task.  Nodes without a link to another node don't appear.
    """
    a, b = (F.col(c) for c in links.columns)
    tree = store(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                 .distinct(), "links")
    while not _settled(tree):
        least = store(tree.groupBy("node").agg(F.min("root").alias("least")), "least")
        up = least.withColumnRenamed("node", "root")
        larger = (tree.join(up, "root", "left")
                  .select("node", F.coalesce("least", "root").alias("root")).distinct())
        larger = store(larger, "larger")
        least = store(larger.groupBy("node").agg(F.min("root").alias("least")), "least")
        smaller = (larger.join(least, "node").where(F.col("root") != F.col("least"))
                   .select(F.col("root").alias("node"), F.col("least").alias("root")))
        tree = store(smaller.union(least).distinct(), "tree")
    return tree


def _settled(tree: DataFrame) -> bool:
    """Whether every node has one root, and no root hangs below another."""
    ends = tree.select("node", F.lit(1).alias("below"), F.lit(0).alias("above")).union(tree.select("root", F.lit(0), F.lit(1)))
    ends = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return ends.where("below > 0 and below + above > 1").isEmpty()
