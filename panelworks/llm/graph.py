"""Connected components of large graphs of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.llm.rows import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (a, b: long) with the smallest node that it reaches.

    Returns (node, component) for every node that has a link.  Each round
    hangs the neighbours of a node below its smallest neighbour (first the
    larger ones, then the smaller ones), until every node hangs directly
    below the smallest of its component; the number of rounds grows with the
    logarithm of the size.  A node with very many links is only ever
    aggregated and joined, never gathered.
    """
    edges = stored(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
        .distinct()
    )
    while True:
        both = edges.union(edges.select("low", "node")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        large = (
            both.where("other > node")
            .join(lowest, "node")
            .select(F.col("other").alias("node"), "low")
            .distinct()
        )
        lowest = large.groupBy("node").agg(F.min("low").alias("root"))
        small = (
            large.join(lowest, "node")
            .select(F.explode(F.array(
                F.struct("node", F.col("root").alias("low")),
                F.struct(F.col("low").alias("node"), F.col("root").alias("low")),
            )).alias("e"))
            .select("e.*")
            .where("node <> low")
            .distinct()
        )
        after = stored(small)
        # Done when no node has two parents and no parent has a parent.
        parents = after.groupBy("node").count()
        tangled = parents.where("count > 1").select("node").union(
            after.select(F.col("low").alias("node")).join(after.select("node"), "node", "left_semi")
        )
        edges = after
        if tangled.isEmpty():
            break
    return edges.select("node", F.col("low").alias("component")).union(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
