"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.common import settled


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that its links reach) of every linked node.

    ``links``: two long columns, in any direction and order; nulls and loops are ignored. Nodes
    without a link are not returned. The links are rewritten as stars, alternately around the
    smallest neighbour seen from above and from below, until nothing changes; this takes a
    number of rounds that grows with the logarithm of the longest chain. Every step is an
    aggregate and a join, so that a node with very many links is spread over tasks.
    """
    a, b = links.columns
    edges = settled(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(F.col("high") > F.col("low")).distinct()
    )
    state = None
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        # Every larger neighbour moves to the smallest node around.
        edges = (
            both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        ).distinct()
        # The smaller neighbours of a node, and it itself, move to the smallest of them.
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
        moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = settled(moved.union(least.select("high", F.col("least").alias("low"))).distinct())
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if after == state:
            break
        state = after
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select(F.col("low"), F.col("low")).distinct()
    )
