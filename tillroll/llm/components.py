"""Connected components of a graph given as a table of links.

Alternates two star operations until nothing changes: every node first hands its larger
neighbours to its smallest neighbour, then every node hands its smaller neighbours (and
itself) to the smallest of them. Each link table is written out before the next step, so
lineage stays short and a lost executor costs one step. Minima are taken with partial
aggregation and the join back to the links is an ordinary shuffle join, so a node with
very many links does not have to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.staging import stage


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` run from the larger node ``a`` to the smaller node ``b``."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    :param links: columns ``a`` and ``b`` of one ordered type; direction, repeats and
        loops do not matter, links with a NULL end are ignored
    :returns: ``node`` and ``component`` for every node with a link to another node;
        ``component`` is the smallest node it can reach, itself included
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, before = stage(ordered.distinct()), None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = mark
        current = stage(_small_star(_large_star(current)))
