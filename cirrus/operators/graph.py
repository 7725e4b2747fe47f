"""Link graphs as two tables, ``vertices(page)`` and ``edges(src, dst)`` (a multiset), and PageRank.

PageRank, with N vertices, out(u) edges leaving u and teleport probability alpha::

    r0(v)   = 1 / N
    mass    = sum of r(u) over pages with out(u) = 0   (0 when none)
    r'(v)   = alpha / N + (1 - alpha) * (mass / N + sum over edges (u, v) of r(u) / out(u))

Plan per round: the weighted edges ``(src, dst, w)`` are computed once, hash-partitioned on src and
persisted; the ranks are hash-partitioned on page with the same partition count, so joining them
to the edges moves no edge rows. Only the inflow, combined per task before the shuffle, crosses the
network. Each round's ranks are written as Parquet under the session's checkpoint folder and read
back, which cuts the lineage, keeps size estimates true and survives executor loss. The dangling mass is a single number, gathered while the round
is written and handed to the next round as a literal.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from cirrus.functions.numbers import share_sum

ALPHA = 0.15
ROUNDS = 10


def vertex_set(accepted: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct names among accepted pages and link targets, compared by exact characters."""
    return accepted.select("page").unionByName(edges.select(F.col("dst").alias("page"))).distinct()


def vertex_count(vertices: DataFrame) -> DataFrame:
    """One row: n, the number of vertices."""
    return vertices.agg(F.count(F.lit(1)).alias("n"))


def adjacency_lists(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(page, links): each vertex with the targets of its edges in ascending order, repeats kept.

    A page's list is bounded by its own out-links; vertices without edges get an empty list.
    """
    lists = edges.groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("links"))
    return vertices.join(lists, vertices["page"] == lists["src"], "left").select(
        vertices["page"], F.coalesce(F.col("links"), F.array().cast("array<string>")).alias("links")
    )


def dangling_pages(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices that are the src of no edge."""
    sources = edges.select(F.col("src").alias("page")).distinct()
    return vertices.join(sources, "page", "left_anti")


def weighted_edges(edges: DataFrame, partitions: int | None = None) -> DataFrame:
    """(src, dst, w): one row per distinct pair, w = number of such edges / out(src).

    Repeated edges collapse into a larger weight, so later rounds touch each pair once. The edges are
    shuffled once, on src: both the pairs and the out-degrees are counted where they then lie.
    """
    by_source = edges.repartition(partitions, "src") if partitions else edges.repartition("src")
    pairs = by_source.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links"))
    out_degree = F.sum("links").over(Window.partitionBy("src"))
    return pairs.select("src", "dst", (F.col("links") / out_degree).alias("w"))


def attach_ranks(adjacency: DataFrame, n: int | None = None, ranks: DataFrame | None = None) -> DataFrame:
    """(page, links, rank): the graph joined with a rank vector (page, rank), or with the uniform
    start rank 1/N when no vector is given."""
    if ranks is not None:
        return adjacency.join(ranks.select("page", "rank"), "page", "inner").select("page", "links", "rank")
    if not n:
        n = adjacency.count()
    return adjacency.select("page", "links", F.lit(1.0 / n).alias("rank"))


def update_ranks(nodes: DataFrame, inflow: DataFrame, mass: float, n: int, alpha: float = ALPHA) -> DataFrame:
    """Complete one round: alpha/N + (1 - alpha) * (mass/N + inflow) for every row of `nodes`.

    The left outer join keeps pages without in-links, which receive only the teleport and dangling
    shares. `nodes` carries page and any other columns to keep; `inflow` is (page, inflow).
    """
    joined = nodes.join(inflow.hint("merge"), "page", "left")
    rank = F.lit(alpha / n) + F.lit(1.0 - alpha) * (F.lit(mass / n) + F.coalesce(F.col("inflow"), F.lit(0.0)))
    return joined.select(*nodes.columns, rank.alias("rank"))


def rank_inflow(ranks: DataFrame, weighted: DataFrame) -> DataFrame:
    """(page, inflow): rank received through in-links, each sender's rank split by its out-degree."""
    joined = ranks.join(weighted, ranks["page"] == weighted["src"])
    return joined.groupBy(F.col("dst").alias("page")).agg(share_sum(F.col("rank") * F.col("w")).alias("inflow"))


def dangling_mass(ranks: DataFrame, dangling: DataFrame) -> DataFrame:
    """One row: mass, the total rank held by dangling pages (0.0 when none)."""
    held = ranks.join(dangling, "page", "left_semi")
    return held.agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("mass"))


def total_rank(ranks: DataFrame) -> DataFrame:
    """One row: total, the sum of all ranks (1 for a conserving update)."""
    return ranks.agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("total"))


# Edges per partition of the rank loop.
EDGES_PER_PARTITION = 100_000


def loop_partitions(rows: int, partitions: int | None = None) -> int:
    """Partition count for a loop over `rows` rows: `partitions` if given, otherwise one for each
    :data:`EDGES_PER_PARTITION` rows."""
    return int(partitions or max(1, -(-rows // EDGES_PER_PARTITION)))


class RankGraph:
    """The loop invariants of PageRank: vertices with a dangling flag and the weighted edges.

    Both are hash-partitioned on the page with the same partition count, sorted within partitions and
    persisted (memory, then disk), so the edges are never shuffled or sorted again. A round shuffles
    the per-task inflow sums, and moves the ranks to the edges' partitions unless they were stored
    bucketed on the page (see :func:`iterate`).
    """

    key = "page"

    def __init__(self, vertices: DataFrame, edges: DataFrame, partitions: int | None = None):
        self.partitions = loop_partitions(edges.count(), partitions)
        self.weighted = (
            weighted_edges(edges, self.partitions).sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)
        )
        # Materialize the edge cache first, so every later plan sees its final partitioning.
        self.weighted.count()
        sources = self.weighted.select("src").distinct()
        nodes = vertices.repartition(self.partitions, "page").join(sources.hint("merge"), F.col("page") == F.col("src"), "left")
        self.nodes = (
            nodes.select("page", F.col("src").isNull().alias("dangling"))
            .sortWithinPartitions("page")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        counts = self.nodes.agg(
            F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("dangling"), F.lit(1))).alias("d")
        ).first()
        self.n = int(counts["n"]) or 1  # an empty graph has no rows to share the rank among
        self.start_mass = counts["d"] / self.n

    def uniform(self) -> DataFrame:
        """(page, dangling, rank) at the uniform start."""
        return self.nodes.select("page", "dangling", F.lit(1.0 / self.n).alias("rank"))

    def step(self, ranks: DataFrame, mass: float, alpha: float = ALPHA) -> DataFrame:
        """One round, from (page, dangling, rank) to the same columns, given the dangling mass."""
        joined = ranks.select("page", "rank").join(self.weighted.hint("merge"), F.col("page") == F.col("src"))
        inflow = joined.groupBy(F.col("dst").alias("page")).agg(share_sum(F.col("rank") * F.col("w")).alias("inflow"))
        return update_ranks(self.nodes, inflow, mass, self.n, alpha)

    def release(self) -> None:
        self.nodes.unpersist()
        self.weighted.unpersist()


def held_mass(ranks: DataFrame) -> float:
    """The total rank of the dangling rows of (…, dangling, rank), by one aggregate."""
    row = ranks.agg(F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("m")).first()
    return float(row["m"]) if row["m"] is not None else 0.0


class RoundFiles:
    """Materializes each round under a fresh folder of ``spark.checkpoint.dir``.

    Reading a round back cuts the lineage and gives the planner the true size of the ranks. A
    checkpointed DataFrame instead inherits size estimates that multiply round after round, until
    planning fails. With `bucket_key`, a round is written as a table bucketed on that key into
    `buckets` buckets: its scan then reports the same hash partitioning as the loop's persisted
    inputs, so the next round joins it to them without a shuffle. Rounds older than the previous
    one are removed as the loop moves on; the folder holds nothing but what this run wrote.
    """

    def __init__(self, spark, purpose: str = "rank-rounds", keep: int = 2, bucket_key: str | None = None, buckets: int = 0):
        from cirrus.sources import storage

        self._storage = storage
        self.spark = spark
        self.root = storage.shared_work_dir(spark, purpose)
        self.tag = self.root.rstrip("/").rsplit("-", 1)[-1]
        self.keep = keep
        self.bucket_key = bucket_key if buckets else None
        self.buckets = buckets
        self.written: list[tuple[str, str | None]] = []

    def __call__(self, k: int, ranks: DataFrame) -> DataFrame:
        path = f"{self.root}/round={k}"
        name = None
        if self.bucket_key:
            name = f"rank_round_{self.tag}_{k}"
            (
                ranks.write.mode("overwrite")
                .bucketBy(self.buckets, self.bucket_key)
                .option("path", path)
                .saveAsTable(name)
            )
            stored = self.spark.table(name)
        else:
            ranks.write.mode("overwrite").parquet(path)
            stored = self.spark.read.schema(ranks.schema).parquet(path)
        self.written.append((path, name))
        while len(self.written) > self.keep:
            old_path, old_name = self.written.pop(0)
            if old_name:
                self.spark.sql(f"DROP TABLE IF EXISTS {old_name}")
            self._storage.delete_own(self.spark, old_path)
        return stored


class ShufflePartitions:
    """Holds ``spark.sql.shuffle.partitions`` at the loop's partition count while rounds run, so
    the inflow aggregation lands in the same partitions as the persisted inputs."""

    def __init__(self, spark, partitions: int | None):
        self.spark = spark
        self.partitions = partitions

    def __enter__(self):
        self.previous = self.spark.conf.get("spark.sql.shuffle.partitions")
        if self.partitions:
            self.spark.conf.set("spark.sql.shuffle.partitions", str(self.partitions))
        return self

    def __exit__(self, *exc):
        self.spark.conf.set("spark.sql.shuffle.partitions", self.previous)
        return False


def _bucket_count(spark, partitions: int | None) -> int:
    """Buckets for stored rounds, or 0 for plain files.

    Bucketed rounds register a table in the session catalog, so they are used only with the
    session's own in-memory catalog, never a shared metastore.
    """
    private_catalog = spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "in-memory"
    return int(partitions or 0) if private_catalog else 0


def iterate(
    model,
    ranks: DataFrame,
    mass: float,
    rounds: int,
    alpha: float = ALPHA,
    first_round: int = 1,
    store: Callable[[int, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Run rounds ``first_round..rounds`` of `model.step`, materializing each round.

    The dangling mass of the new ranks is gathered while the round is written
    (``DataFrame.observe``), so a round costs one Spark job. `store(k, ranks)` writes round k and
    returns it read back; the default is :class:`RoundFiles`, in the shared checkpoint folder, so a
    lost executor costs at most the current round. The shuffle partition count is held at the
    model's partition count while the rounds run. With the session's in-memory catalog, the rounds are
    also bucketed on the model's key, so the only shuffle left in a round is the per-task inflow sums.
    """
    spark = ranks.sparkSession
    partitions = getattr(model, "partitions", None)
    if store is None:
        store = RoundFiles(spark, bucket_key=getattr(model, "key", None), buckets=_bucket_count(spark, partitions))
    with ShufflePartitions(spark, partitions):
        for k in range(first_round, rounds + 1):
            observation = Observation(f"dangling-mass-{k}")
            new = model.step(ranks, mass, alpha).observe(
                observation, F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("mass")
            )
            ranks = store(k, new)
            got = observation.get.get("mass")
            mass = float(got) if got is not None else 0.0
    return ranks


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    alpha: float = ALPHA,
    rounds: int = ROUNDS,
    partitions: int | None = None,
) -> DataFrame:
    """(page, rank) for every vertex after exactly `rounds` rounds."""
    graph = RankGraph(vertices, edges, partitions)
    ranks = iterate(graph, graph.uniform(), graph.start_mass, rounds, alpha)
    graph.release()
    return ranks.select("page", "rank")


def pagerank_until_converged(
    vertices: DataFrame,
    edges: DataFrame,
    alpha: float = ALPHA,
    tolerance: float = 1e-10,
    max_rounds: int = 1000,
    partitions: int | None = None,
) -> DataFrame:
    """(page, rank, rounds): iterate until the largest relative change of a round is below `tolerance`.

    The update contracts by (1 - alpha) per round, so a change below `tolerance` bounds the distance
    to the fixed point by about tolerance * (1 - alpha) / alpha relative. The change is gathered
    with the round itself, by a co-partitioned join of the old and new ranks, which never pass through the driver. Raises RuntimeError when
    `max_rounds` rounds don't get there.
    """
    graph = RankGraph(vertices, edges, partitions)
    spark = vertices.sparkSession
    store = RoundFiles(spark, "converging-rounds", bucket_key="page", buckets=_bucket_count(spark, graph.partitions))
    mass = graph.start_mass
    rounds = 0
    with ShufflePartitions(spark, graph.partitions):
        ranks = store(0, graph.uniform())
        while rounds < max_rounds:
            observation = Observation(f"change-{rounds}")
            step = graph.step(ranks, mass, alpha)
            previous = ranks.select("page", F.col("rank").alias("previous"))
            change = F.abs(F.col("rank") - F.col("previous")) / F.col("rank")
            joined = step.join(previous.hint("merge"), "page").observe(
                observation,
                F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("mass"),
                F.max(change).alias("change"),
            )
            ranks = store(rounds + 1, joined.select("page", "dangling", "rank"))
            rounds += 1
            metrics = observation.get
            mass = float(metrics["mass"]) if metrics.get("mass") is not None else 0.0
            if metrics.get("change") is None or metrics["change"] < tolerance:
                break
        else:
            graph.release()
            raise RuntimeError(f"ranks still changed by more than {tolerance} after {max_rounds} rounds")
    graph.release()
    return ranks.select("page", "rank", F.lit(rounds).cast("int").alias("rounds"))


def round_profile(
    vertices: DataFrame,
    edges: DataFrame,
    alpha: float = ALPHA,
    rounds: int = ROUNDS,
    partitions: int | None = None,
) -> DataFrame:
    """(round, l1_change, dangling_mass, total): how the ranks move in each of `rounds` rounds.

    Every round is kept in the shared checkpoint folder, and each profile row comes from a join of
    one round with the previous one on the page.
    """
    graph = RankGraph(vertices, edges, partitions)
    store = RoundFiles(vertices.sparkSession, "profiled-rounds", keep=rounds + 1)
    ranks = store(0, graph.uniform())
    stored = [ranks]
    mass = graph.start_mass
    for k in range(1, rounds + 1):
        ranks = iterate(graph, ranks, mass, k, alpha, first_round=k, store=store)
        mass = held_mass(ranks)
        stored.append(ranks)
    profile = None
    for k in range(1, rounds + 1):
        before = stored[k - 1].select("page", F.col("rank").alias("before"))
        row = stored[k].join(before, "page").agg(
            F.lit(k).cast("int").alias("round"),
            F.sum(F.abs(F.col("rank") - F.col("before"))).alias("l1_change"),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("dangling_mass"),
            F.sum("rank").alias("total"),
        )
        profile = row if profile is None else profile.unionByName(row)
    graph.release()
    return profile
