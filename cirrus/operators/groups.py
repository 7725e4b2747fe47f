"""Groups of pages that can all reach each other, and the groups that trap rank."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.sources import storage


def _label(column: str, turn: int):
    """What orders the pages in one turn: a hash that differs between turns, then the name."""
    return F.struct(F.xxhash64(F.lit(turn), column).alias("hash"), F.col(column).alias("page"))


def _without_chains(links: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> tuple[DataFrame, list[DataFrame]]:
    """The links without pages whose group follows from their neighbours, and the bridges taken out in each step.

    A page without links in, or without links out, is alone and goes. A page with one of each is a bridge (page,
    before, after), and a link from before to after takes its place. Of neighbouring bridges only the first in a random
    order goes in a step. So a step takes a third of a chain, and the steps grow with the logarithm of its length.
    """
    bridges = []
    while True:
        step = len(bridges)
        into = links.groupBy(F.col("dst").alias("page")).agg(F.count(F.lit(1)).alias("n_in"), F.min("src").alias("before"))
        out = links.groupBy(F.col("src").alias("page")).agg(F.count(F.lit(1)).alias("n_out"), F.min("dst").alias("after"))
        ends = into.join(out, "page", "full").filter("n_in is null or n_out is null or (n_in = 1 and n_out = 1)")
        ends = store(ends.select("page", "before", "after"), f"ends-{step}")
        if ends.isEmpty():
            return links, bridges
        every = ends.filter("before is not null and after is not null")
        later = every.filter(_label("before", step) < _label("page", step)).select("page", F.col("before").alias("beside"))
        later = later.union(every.filter(_label("after", step) < _label("page", step)).select("page", "after"))
        later = later.join(every.select(F.col("page").alias("beside")), "beside", "left_semi")
        taken = store(every.join(later, "page", "left_anti").select("page", "before", "after"), f"bridges-{step}")
        gone = ends.filter("before is null or after is null").select("page").union(taken.select("page"))
        rest = links.join(gone.toDF("src"), "src", "left_anti").join(gone.toDF("dst"), "dst", "left_anti").select("src", "dst")
        links = store(rest.union(taken.filter("before != after").select("before", "after")).distinct(), f"shortened-{step}")
        bridges.append(taken)


def _with_bridges(groups: DataFrame, bridges: DataFrame) -> DataFrame:
    """`groups` with the bridges whose two neighbours are in one group, or are one page."""
    known = bridges.join(groups.toDF("before", "root"), "before", "left").join(groups.toDF("after", "after_root"), "after", "left")
    known = known.withColumns({"root": F.coalesce("root", "before"), "after_root": F.coalesce("after_root", "after")})
    inside = known.filter("root = after_root")
    return groups.union(inside.select("page", "root")).union(inside.select("before", "root")).distinct()


def mutual_groups(edges: DataFrame) -> DataFrame:
    """(page, root): every page in a group of two or more mutually reachable pages, with one page that names it.

    Each turn puts the pages in a new random order. Along the links every page learns the first page that
    reaches it (up), and against them the first that it reaches (down). When both are one page, that page
    and all with the same pair are a group. Pages of one group always agree in both, so links between
    pages that differ are dropped, and the next turn goes on with the rest. The number of turns grows with the
    logarithm of the number of groups. The steps of a turn grow with the longest of the shortest paths; in
    each step only pages that learned something pass it on. Chains of pages are shortened first, so they add no steps.
    """
    spark = edges.sparkSession
    root = storage.shared_work_dir(spark, "page-groups")

    def store(rows: DataFrame, name: str) -> DataFrame:
        return storage.stored(rows, f"{root}/{name}")

    links, bridges = _without_chains(store(edges.select("src", "dst").filter("src != dst").distinct(), "links"), store)
    groups = spark.createDataFrame([], "page string, root string")
    turn = 0
    while not links.isEmpty():
        ends = links.select(F.col("src").alias("page")).union(links.select("dst")).distinct()
        pages = ends.select("page", _label("page", turn).alias("up"), _label("page", turn).alias("down"), F.lit(True).alias("news"))
        pages, step = store(pages, f"pages-{turn}-0"), 0
        while not pages.filter("news").isEmpty():
            news = pages.filter("news")
            forth = news.join(links, news["page"] == links["src"]).select(F.col("dst").alias("page"), F.col("up").alias("new_up"))
            back = news.join(links, news["page"] == links["dst"]).select(F.col("src").alias("page"), F.col("down").alias("new_down"))
            heard = forth.unionByName(back, allowMissingColumns=True)
            heard = heard.groupBy("page").agg(F.min("new_up").alias("new_up"), F.min("new_down").alias("new_down"))
            better = F.coalesce(F.col("new_up") < F.col("up"), F.lit(False)) | F.coalesce(F.col("new_down") < F.col("down"), F.lit(False))
            step += 1
            pages = store(
                pages.join(heard, "page", "left").select(
                    "page", F.least("up", "new_up").alias("up"), F.least("down", "new_down").alias("down"), better.alias("news")
                ),
                f"pages-{turn}-{step}",
            )
        groups = groups.union(pages.filter("up = down").select("page", "up.page"))
        left = pages.filter("up != down").select("page", F.struct("up", "down").alias("reach"))
        links = links.join(left.toDF("src", "reach"), "src").join(left.toDF("dst", "dst_reach"), "dst")
        turn += 1
        links = store(links.filter("reach = dst_reach").select("src", "dst"), f"links-{turn}")
    for number, taken in reversed(list(enumerate(bridges))):
        groups = store(_with_bridges(groups, taken), f"groups-{number}")
    return groups


def rank_traps(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(page, group_name, group_pages, trap) for every vertex.

    A group is named after its first page in code-point order. It is a trap when links join its pages, a
    link of a page to itself included, and none leads out of it.
    """
    spark = edges.sparkSession
    stored = storage.shared_work_dir(spark, "page-roots")
    found = vertices.select("page").join(mutual_groups(edges), "page", "left")
    found.select("page", F.coalesce("root", "page").alias("root")).write.parquet(stored)
    roots = spark.read.parquet(stored)
    groups = roots.groupBy("root").agg(F.min("page").alias("group_name"), F.count(F.lit(1)).alias("group_pages"))
    links = edges.select("src", "dst").distinct().join(roots.toDF("src", "root"), "src").join(roots.toDF("dst", "to"), "dst")
    traps = links.groupBy("root").agg(F.every(F.col("root") == F.col("to")).alias("trap"))
    groups = groups.join(traps, "root", "left")
    return roots.join(groups, "root").select("page", "group_name", "group_pages", F.coalesce("trap", F.lit(False)).alias("trap"))
