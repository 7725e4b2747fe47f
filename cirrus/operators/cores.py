"""How deep inside a link graph each page lies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from cirrus.operators.graph import RoundFiles


def core_pages(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(page, neighbours, core) for every vertex.

    Neighbours are the different other pages that a link joins to the page, in either direction. `core` is the greatest
    k for which some set of pages holds the page and gives each member k neighbours in the set.

    Every page starts with its number of neighbours. In each round it takes the greatest k for which k neighbours
    stand at k or more, until nothing changes. A page's neighbours are counted by where they stand, so a hub is never
    gathered in one place. Rounds follow one another along chains of pages that fall away, so a very long chain takes
    as many rounds as half its length.
    """
    links = edges.filter("src != dst").select("src", "dst")
    both = links.union(links.select("dst", "src")).toDF("page", "neighbour").distinct().persist()
    store = RoundFiles(edges.sparkSession, "core-rounds")
    stand = store(0, both.groupBy("page").agg(F.count(F.lit(1)).alias("neighbours")).withColumn("core", F.col("neighbours")))
    at_least = Window.partitionBy("page").orderBy(F.desc("level"))
    total, turn = None, 0
    while True:
        levels = both.join(stand.select(F.col("page").alias("neighbour"), F.col("core").alias("level")), "neighbour")
        levels = levels.groupBy("page", "level").agg(F.count(F.lit(1)).alias("n")).withColumn("held", F.sum("n").over(at_least))
        core = levels.groupBy("page").agg(F.max(F.least("level", "held")).alias("core"))
        seen = Observation(f"cores-{turn}")
        new = stand.drop("core").join(core, "page").observe(seen, F.sum("core").alias("total"))
        turn += 1
        stand = store(turn, new)
        if seen.get["total"] == total:  # no page ever rises, so an equal sum means that nothing changed
            both.unpersist()
            break
        total = seen.get["total"]
    known = vertices.select("page").join(stand, "page", "left")
    return known.select("page", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), F.coalesce("core", F.lit(0)).alias("core"))
