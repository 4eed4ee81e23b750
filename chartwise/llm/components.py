"""Connected components of a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.llm.staging import staged


def _towards_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node around it.

    With ``larger`` only neighbours above the node move, else those below it
    and the node itself. Both keep the components as they are.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
        links.select(F.col("b").alias("node"), F.col("a").alias("other"))) if larger else links.select(
        F.col("b").alias("node"), F.col("a").alias("other"))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    moved = both.join(least, "node")
    if larger:
        out = moved.where("other > node").select(F.col("least").alias("a"), F.col("other").alias("b"))
    else:
        out = moved.select(F.col("least").alias("a"), F.explode(F.array("node", "other")).alias("b"))
    return out.where("a < b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every node in ``links`` (``a < b``).

    A component is named by its smallest node. Each round links nodes to the
    smallest node around them, which halves long chains, until every node
    hangs on its component's smallest one.
    """
    state = None
    while True:
        links = staged(_towards_smallest(_towards_smallest(links, larger=True), larger=False), "stars")
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return links.select(F.col("b").alias("id"), F.col("a").alias("component")).unionByName(
        links.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct())
