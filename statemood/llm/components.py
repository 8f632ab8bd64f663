"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statemood.llm.scratch import saved


def _to_smallest(links: DataFrame, upward: bool) -> DataFrame:
    """Link neighbours of each node to the smallest id among them and the node.

    ``upward`` moves the larger neighbours (seen from both ends of a link), else
    the smaller ones and the node itself.
    """
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if upward:
        ends = ends.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("near")))
    least = ends.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    if upward:
        moved = ends.where("near > node").join(least, "node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        moved = (ends.join(least, "node").select(F.col("near").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b"))))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; the component is its smallest node.

    Alternates two steps that link each node to the smallest one near it, until
    every component is a star.  Each step aggregates before it shuffles and no
    neighbourhood is ever gathered, so a node may have any number of links.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    state = None
    while True:
        links = saved(_to_smallest(_to_smallest(links, upward=True), upward=False), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
