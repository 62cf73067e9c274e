"""Connected components of a link table, without bringing links to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.batches import stored


def _towards_minimum(edges: DataFrame) -> DataFrame:
    """Link every node's neighbours (u, v) to the smallest node among u and its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    # There are as many rows as nodes: too many for the driver to send to every executor.
    return edges.join(least.hint("merge"), "u").withColumn("least", F.least("u", "least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (a, b; 64-bit integers) with their component's smallest node.

    Alternates two star operations until every node hangs on its component's
    minimum, which takes a number of rounds logarithmic in the component size.
    Each round is stored in the shared folder. Returns node and root; nodes
    without links to others are absent.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = stored(edges.distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _towards_minimum(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _towards_minimum(large)
        small = small.select("u", F.col("least").alias("v")).unionByName(
            small.where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        )
        edges = stored(small.distinct(), "links")
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = found
