"""Bring converged ranks up to date when links and pages are added, from the changed pages outwards.

A page's rank at the fixed point is the same constant for every page plus what its in-links pass on. So, up to
one common factor, ranks solve ``x(v) = 1 + (1 - alpha) * sum over edges (u, v) of x(u) / out(u)``. Unlike ranks,
x changes only where links change, and downstream of there. A state table keeps (page, x, r), with r the difference
between the two sides, still to be added. Pushing r from a page adds it to the page's x and passes it on along the page's links.

If no r is above a tolerance t, every x is within t of its true value, relative to it: the error solves the same
equation with r in place of 1, and x >= 1. A rank, x over the sum of all x, is then within about 2 * t.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cirrus.operators.graph import (
    ALPHA,
    RoundFiles,
    ShufflePartitions,
    dangling_pages,
    loop_partitions,
    pagerank_until_converged,
    weighted_edges,
)

TOLERANCE = 2e-7
#: Links that a change is passed on along before the state is stored and looked at again.
STEPS = 4


def _passed_on(amounts: DataFrame, weighted: DataFrame, alpha: float) -> DataFrame:
    """(page, r): what pages receive when those of (page, r) pass r on along their links."""
    sent = amounts.join(weighted, F.col("page") == F.col("src"))
    return sent.groupBy(F.col("dst").alias("page")).agg(F.sum(F.col("r") * F.col("w") * (1.0 - alpha)).alias("r"))


def _added(*tables: DataFrame) -> DataFrame:
    """(page, x, r), summed by page over tables with these columns."""
    every = tables[0]
    for table in tables[1:]:
        every = every.unionByName(table)
    return every.groupBy("page").agg(F.sum("x").alias("x"), F.sum("r").alias("r"))


def initial_state(vertices: DataFrame, edges: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """(page, x, r) of a graph, from ranks that are computed in full."""
    ranks = pagerank_until_converged(vertices, edges, alpha, tolerance=TOLERANCE / 20)
    held = ranks.join(dangling_pages(vertices, edges), "page", "left_semi").agg(F.sum("rank")).first()[0] or 0.0
    x = F.col("rank") * (ranks.count() / (alpha + (1.0 - alpha) * held))
    known = ranks.select("page", x.alias("x"), (1.0 - x).alias("r"))
    received = _passed_on(known.select("page", F.col("x").alias("r")), weighted_edges(edges), alpha)
    return _added(known, received.select("page", F.lit(0.0).alias("x"), "r"))


def with_added(state: DataFrame, edges: DataFrame, new_vertices: DataFrame, new_edges: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """The state after links and pages are added to the graph with `edges`, before anything is pushed.

    Only pages with new links pass on something else than before. A page that is new has x = 0 and all of its r to come.
    """
    changed = new_edges.select("src").distinct()
    before = edges.join(changed, "src", "left_semi").select("src", "dst")
    after = weighted_edges(before.unionByName(new_edges.select("src", "dst")))
    shift = after.unionByName(weighted_edges(before).withColumn("w", -F.col("w")))
    received = _passed_on(state.select("page", F.col("x").alias("r")), shift, alpha)
    fresh = new_vertices.select("page").distinct().join(state, "page", "left_anti")
    return _added(
        state,
        fresh.select("page", F.lit(0.0).alias("x"), F.lit(1.0).alias("r")),
        received.select("page", F.lit(0.0).alias("x"), "r"),
    )


def settle(state: DataFrame, edges: DataFrame, alpha: float = ALPHA, tolerance: float = TOLERANCE) -> DataFrame:
    """Push until no page has an r above `tolerance`. Only links of pages above it are followed.

    States go to the shared checkpoint folder. The number of turns grows with the logarithm of the largest r. The links
    are partitioned and sorted on their source once, and what pages pass on comes to them, so no turn moves a link.
    """
    partitions = loop_partitions(edges.count())
    weighted = weighted_edges(edges, partitions).sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)
    weighted.count()  # cached first, so that every turn's plan sees its partitioning
    with ShufflePartitions(state.sparkSession, partitions):
        state = _settled(state, weighted, alpha, tolerance)
    weighted.unpersist()
    return state


def _settled(state: DataFrame, weighted: DataFrame, alpha: float, tolerance: float) -> DataFrame:
    store, turn, flows = RoundFiles(state.sparkSession, "pushed-ranks"), 0, []
    while True:
        left = Observation(f"left-{turn}")
        state = store(turn, state.observe(left, F.count(F.when(F.abs("r") > tolerance, 1)).alias("pages")))
        for flow in flows:
            flow.unpersist()
        if not left.get["pages"]:
            return state
        flow = state.filter(F.abs("r") > tolerance).select("page", "r")
        moved, flows = [state, flow.select("page", F.col("r").alias("x"), (-F.col("r")).alias("r"))], []
        for step in range(STEPS):
            # kept, as both the next step and the new state read it
            flow = _passed_on(flow, weighted.hint("merge"), alpha).persist(StorageLevel.MEMORY_AND_DISK)
            flows.append(flow)
            settled = step < STEPS - 1  # it is passed on further in this turn
            moved.append(flow.select("page", F.col("r").alias("x"), F.lit(0.0).alias("r")) if settled else flow.select("page", F.lit(0.0).alias("x"), "r"))
        state, turn = _added(*moved), turn + 1


def ranks_of(state: DataFrame) -> DataFrame:
    """(page, rank), summing to 1."""
    total = state.agg(F.sum("x")).first()[0]
    return state.select("page", (F.col("x") / F.lit(total)).alias("rank"))
