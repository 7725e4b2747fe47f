"""Topics of a link graph: groups of pages that link among themselves far more than to the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.sources import storage


def _inner_share(pages: DataFrame, links: DataFrame, total: float) -> float:
    """The modularity of a grouping: the share of links inside groups, less what chance would put there."""
    own = pages.select("page", "topic")
    ends = links.join(own, "page").join(own.toDF("other", "other_topic"), "other")
    inside = ends.filter("topic = other_topic").agg(F.sum("weight")).first()[0] or 0
    sizes = pages.groupBy("topic").agg((F.sum("weight") / total).alias("share"))
    return inside / total - (sizes.agg(F.sum(F.col("share") * F.col("share"))).first()[0] or 0.0)


def _moved(pages: DataFrame, links: DataFrame, total: float, may_move: Column) -> DataFrame:
    """`pages` after those that `may_move` picks went to the neighbouring topic that gains most from them.

    A page gains a topic its links into it, less the links that chance would give it there. Ties leave a page where it is,
    or else go to the last topic by name.
    """
    topic_of = pages.select(F.col("page").alias("other"), "topic")
    near = links.filter("page != other").join(topic_of, "other").groupBy("page", "topic").agg(F.sum("weight").alias("shared"))
    stay = pages.select("page", "topic", F.lit(0).cast("long").alias("shared"))
    near = near.union(stay).groupBy("page", "topic").agg(F.sum("shared").alias("shared"))
    sizes = pages.groupBy("topic").agg(F.sum("weight").alias("size"))
    near = near.join(sizes, "topic").join(pages.select("page", F.col("topic").alias("own"), "weight"), "page")
    here = F.col("topic") == F.col("own")
    rest = F.col("size") - F.when(here, F.col("weight")).otherwise(0)
    gain = F.col("shared") - F.col("weight") * rest / F.lit(total)
    best = near.groupBy("page", "own", "weight").agg(F.max_by("topic", F.struct(gain, here, "topic")).alias("best"))
    return best.select("page", "weight", F.when(may_move, F.col("best")).otherwise(F.col("own")).alias("topic"))


def page_topics(vertices: DataFrame, edges: DataFrame, least_gain: float = 0.001) -> DataFrame:
    """(page, topic, topic_pages, neighbours, inside) for every vertex.

    A topic is named after its page with the most neighbours in it, the first by name of equal ones. `neighbours` counts the other
    pages that a link joins to the page, in either direction, and `inside` those of them in its topic. A page
    without neighbours is a topic of its own.

    Every page begins as a topic. In each turn a random half of the pages may move to a neighbour's topic, and then the
    other half; if all moved at once, neighbours could swap places for ever. When a turn raises the modularity by less
    than `least_gain`, each topic becomes one page, with the links of its pages summed, and whole topics move in the
    same way. That ends when it gains less than `least_gain` too. The best grouping is kept, so a bad turn does no harm.
    """
    spark = edges.sparkSession
    root = storage.shared_work_dir(spark, "page-topics")

    def store(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    pairs = edges.filter("src != dst").select("src", "dst")
    near = store(pairs.union(pairs.select("dst", "src")).toDF("page", "other").distinct(), "neighbours")
    links = near.withColumn("weight", F.lit(1).cast("long"))
    total = float(near.count())
    pages = store(links.groupBy("page").agg(F.sum("weight").alias("weight")).withColumn("topic", F.col("page")), "pages-0")
    found, level, turn = pages.select("page", "topic"), 0, 0
    score = _inner_share(pages, links, total) if total else 0.0
    while total:
        best, best_score, before = pages, score, score
        while True:
            for half in (0, 1):
                turn += 1
                coin = F.pmod(F.xxhash64(F.lit(turn - half), "page"), F.lit(2)) == half
                pages = store(_moved(pages, links, total, coin), f"pages-{turn}")
            now = _inner_share(pages, links, total)
            gained = now - best_score
            if gained > 0:
                best, best_score = pages, now
            if gained < least_gain:
                break
        if best_score <= before:
            break
        level += 1
        moves = best.select(F.col("page").alias("topic"), F.col("topic").alias("into"))
        found = store(found.join(moves, "topic").select("page", F.col("into").alias("topic")), f"topics-{level}")
        if best_score - before < least_gain:
            break
        ends = links.join(moves.toDF("page", "a"), "page").join(moves.toDF("other", "b"), "other")
        links = store(ends.groupBy(F.col("a").alias("page"), F.col("b").alias("other")).agg(F.sum("weight").alias("weight")), f"links-{level}")
        pages = best.groupBy(F.col("topic").alias("page")).agg(F.sum("weight").alias("weight")).withColumn("topic", F.col("page"))
        pages, score = store(pages, f"topics-as-pages-{level}"), best_score

    ends = near.join(found, "page").join(found.toDF("other", "other_topic"), "other")
    counted = ends.groupBy("page", "topic").agg(F.count(F.lit(1)).alias("neighbours"), F.count_if(F.col("topic") == F.col("other_topic")).alias("inside"))
    counted = store(counted, "counted")
    names = counted.groupBy("topic").agg(F.min(F.struct(-F.col("inside"), "page")).getField("page").alias("name"), F.count(F.lit(1)).alias("topic_pages"))
    named = vertices.select("page").join(counted.join(names, "topic"), "page", "left")
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    return named.select(
        "page", F.coalesce("name", "page").alias("topic"), F.coalesce("topic_pages", one).alias("topic_pages"),
        F.coalesce("neighbours", zero).alias("neighbours"), F.coalesce("inside", zero).alias("inside"),
    )
