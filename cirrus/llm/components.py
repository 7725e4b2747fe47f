"""Connected components of a graph given as a table of links.

Each round alternates two steps. The large step links every neighbour of a node that is greater than
the node to the smallest node around it; the small step does so for the smaller neighbours. Stars form
after a number of rounds that grows with the logarithm of the longest path. Every step is written to
the shared checkpoint folder, which keeps plans short and survives lost executors. Joins merge sorted
sides, so no links are gathered in the driver to be sent to all workers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.sources import storage


def _large_step(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return both.join(least.hint("merge"), "node").filter("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_step(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least.hint("merge"), "high").filter("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root): every node of `links` with the smallest node that it can reach.

    `links` has two columns of one type. Direction, repetition and links of a node to itself don't
    matter; nodes without a link to another node are not returned.
    """
    spark = links.sparkSession
    root = storage.shared_work_dir(spark, "components")
    a, b = (F.col(c) for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter("high != low").distinct()
    before, turn = None, 0
    while True:
        edges = storage.stored(edges, f"{root}/{turn}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            break
        before, turn = state, turn + 1
        edges = _small_step(storage.stored(_large_step(edges), f"{root}/{turn}-large"))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        edges.select("low", "low").distinct()
    )
