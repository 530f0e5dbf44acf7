"""Groups of records that links join directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.session import checkpoint_dir


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the least of the node and its neighbours."""
    both = links.select("node", "low").unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.least("node", F.min("low")).alias("least"))
    return (both.join(least, "node").where(F.col("low") > F.col("node"))
            .select(F.col("low").alias("node"), F.col("least").alias("low")).distinct())


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of those neighbours."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    moved = (links.join(least, "node").where(F.col("low") > F.col("least"))
             .select(F.col("low").alias("node"), F.col("least").alias("low")))
    return moved.unionByName(least.select("node", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, low) for every node that isn't the least of its component, ``low`` being that least.

    ``links`` has two long columns, ``node`` and ``low``.  Each round links nodes
    nearer to the least of their component, so that even long chains end after
    about the logarithm of their length.  Nodes without a link have no row; null
    ends and links of a node to itself are ignored.
    """
    checkpoint_dir(links.sparkSession)
    ends = F.col("node").isNotNull() & F.col("low").isNotNull() & (F.col("node") != F.col("low"))
    now = links.where(ends).select(F.greatest("node", "low").alias("node"),
                                   F.least("node", "low").alias("low")).distinct().checkpoint()
    state = None
    while True:
        seen = now.agg(F.count("*").alias("n"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)")).alias("sum")).first()
        if tuple(seen) == state or not seen["n"]:
            return now
        state = tuple(seen)
        now = _hang_smaller(_hang_larger(now)).checkpoint()
