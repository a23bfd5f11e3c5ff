"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avimap.llm.storage import stored


def _lowest(pairs: DataFrame) -> DataFrame:
    """Point all neighbours of a node at the lowest of them; pairs are (node, near)."""
    low = pairs.groupBy("node").agg(F.min("near").alias("low"))
    low = low.withColumn("low", F.least("node", "low"))
    return pairs.join(low, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (two columns) with the lowest node they reach.

    Returns (node, component) for every node with a link to another one.
    Alternates the large-star and small-star steps, which need a number of
    passes that grows with the logarithm of the graph; each pass is a grouping
    with partial aggregation and a join, so no component meets in one task.
    Null ends, loops and repeated links are ignored.
    """
    edges = stored(
        links.toDF("a", "b")
        .where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    mark = None
    if edges.isEmpty():
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    while True:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).union(
            edges.select(F.col("b").alias("node"), F.col("a").alias("near"))
        )
        large = (
            _lowest(both)
            .where("near > node")
            .select(F.col("near").alias("node"), F.col("low").alias("near"))
            .distinct()
        )
        small = _lowest(large)
        edges = stored(
            small.select(F.col("near").alias("a"), F.col("low").alias("b"))
            .union(small.select(F.col("node").alias("a"), F.col("low").alias("b")))
            .where("a <> b")
            .distinct(),
            "links",
        )
        seen = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if seen == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = seen
