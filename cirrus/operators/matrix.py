"""Dense ids, the sparse transition matrix and matrix-vector PageRank.

Tables: ``ids(page, id)``, ``matrix(i, j, w)`` with i the target id and j the source id, and
vectors ``(id, x)``. Packed layouts (``rows``, ``cols``) are export formats; every product works on
single cells, so that a hub's in-links are never gathered into one array for computing.

There are two ways to multiply. By row, the matrix is cut into square tiles, and each tile meets its piece
of the vector (:class:`TiledMatrix`). By column, the matrix lies on the column, next to the vector's entry.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.functions.numbers import share_sum
from cirrus.operators.graph import ALPHA, ROUNDS, iterate, loop_partitions, weighted_edges

# Bits monotonically_increasing_id reserves for the row position inside a partition.
_ROW_BITS = 33


def dense_ids(vertices: DataFrame, partitions: int | None = None) -> DataFrame:
    """(page, id): 0-based position of each page in ascending name order (UTF-8 byte order).

    The names are range-partitioned and sorted within partitions, then tagged with the partition
    index and the position inside it, and materialized so that the sampled range boundaries cannot
    change. The offset of each partition is a running sum over the small table of partition sizes
    (one row per partition), joined back as a broadcast. No step runs in a single task.
    """
    names = vertices.select("page")
    # Without an explicit count, adaptive execution may merge neighbouring range partitions of a
    # small input; merged partitions stay in key order, so positions remain exact.
    ranged = names.repartitionByRange(int(partitions), "page") if partitions else names.repartitionByRange("page")
    tagged = (
        ranged.sortWithinPartitions("page")
        .select("page", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("mid"))
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    offsets = sizes.select(
        "part",
        (F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))).alias("offset"),
    ).select("part", F.coalesce(F.col("offset"), F.lit(0)).alias("offset"))
    local = F.col("mid") - F.shiftleft(F.col("part").cast("bigint"), _ROW_BITS)
    return tagged.join(F.broadcast(offsets), "part").select("page", (F.col("offset") + local).alias("id"))


def hot_keys(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """(key, rows) for keys holding more than 1/(2 x partitions) of all rows.

    There are at most 2 x partitions such keys, so the result is small enough to broadcast
    whatever the input size. One partial aggregation finds them.
    """
    spark = df.sparkSession
    parts = int(partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("rows") > F.lit(df.count() / (2.0 * parts)))


def encode_edges(edges: DataFrame, ids: DataFrame, partitions: int | None = None) -> DataFrame:
    """(src_id, dst_id) for every edge, repeats kept.

    A hub page may be the target of a large share of all edges. Edges to such hot targets are
    encoded through a broadcast of their few ids, which are looked up once, and only the other edges
    take part in the shuffle join on dst, so no task receives a hub's whole in-link set. A source's
    edges are bounded by its page, so the join on src needs no such split. Both are merge joins, as edges
    pack well in files, and Spark would take them for small enough to copy to all workers.
    """
    src = ids.select(F.col("page").alias("src"), F.col("id").alias("src_id")).hint("merge")
    dst = ids.select(F.col("page").alias("dst"), F.col("id").alias("dst_id"))
    hot = F.broadcast(hot_keys(edges, "dst", partitions).select("dst"))
    hot_ids = F.broadcast(dst.join(hot, "dst").checkpoint(eager=True))
    hot_edges = edges.join(hot_ids, "dst").select("src", "dst_id")
    cold_edges = edges.join(hot_ids, "dst", "left_anti").join(dst.hint("merge"), "dst").select("src", "dst_id")
    return hot_edges.unionByName(cold_edges).join(src, "src").select("src_id", "dst_id")


def transition_matrix(encoded: DataFrame) -> DataFrame:
    """(i, j, w): w = number of edges j -> i divided by out(j); dangling pages have no column."""
    return weighted_edges(encoded.toDF("src", "dst")).toDF("j", "i", "w").select("i", "j", "w")


def matrix_rows(matrix: DataFrame) -> DataFrame:
    """(i, cells): each row's (j, w) pairs in ascending j, an export layout."""
    return matrix.groupBy("i").agg(F.sort_array(F.collect_list(F.struct("j", "w"))).alias("cells"))


def matrix_columns(matrix: DataFrame) -> DataFrame:
    """(j, cells): each column's (i, w) pairs in ascending i, an export layout."""
    return matrix.groupBy("j").agg(F.sort_array(F.collect_list(F.struct("i", "w"))).alias("cells"))


def unpack_rows(rows: DataFrame) -> DataFrame:
    return rows.select("i", F.inline("cells")).select("i", "j", "w")


def unpack_columns(cols: DataFrame) -> DataFrame:
    return cols.select("j", F.inline("cells")).select("i", "j", "w")


def dangling_ids(ids: DataFrame, matrix: DataFrame) -> DataFrame:
    """(id): ids with no matrix column."""
    return ids.select("id").join(matrix.select(F.col("j").alias("id")).distinct(), "id", "left_anti")


@dataclass
class TiledMatrix:
    """A matrix cut into `bands` x `bands` tiles of `width` rows and columns each.

    ``cells`` holds (tile, i, at, w), with `at` the column's place in its band, hash-partitioned on the tile.
    A product moves the vector, one array for each tile, and the sums of each tile's rows, but no cell. A
    row with very many cells lies in `bands` tiles, each with at most `width` of them.
    """

    cells: DataFrame
    bands: int
    width: int

    @classmethod
    def cut(cls, matrix: DataFrame, size: int, partitions: int) -> TiledMatrix:
        """Tiles of (i, j, w) with ids below `size`, about four to a partition, which evens out their sizes."""
        bands = math.ceil(2 * math.sqrt(partitions))
        width = max(1, -(-size // bands))
        tile = F.floor(F.col("i") / width) * bands + F.floor(F.col("j") / width)
        cells = matrix.select(tile.alias("tile"), "i", (F.col("j") % width).cast("int").alias("at"), "w")
        return cls(cells.repartition(partitions, "tile").sortWithinPartitions("tile", "i"), bands, width)

    def pieces(self, vector: DataFrame, default: float = 0.0) -> DataFrame:
        """(tile, xs): for each tile its band of (id, x) as an array, with `default` where an entry is missing.
        Entries missing at the end of a band stay out."""
        entry = F.struct((F.col("id") % self.width).cast("int").alias("at"), F.col("x").cast("double").alias("x"))
        bands = vector.groupBy(F.floor(F.col("id") / self.width).alias("band")).agg(F.sort_array(F.collect_list(entry)).alias("known"))

        def after_gap(e: Column, k: Column) -> Column:
            before = F.when(k == 0, -1).otherwise(F.get("known", k - 1)["at"])
            return F.concat(F.array_repeat(F.lit(float(default)), e["at"] - before - 1), F.array(e["x"]))

        tiles = F.sequence("band", F.lit(self.bands**2 - 1), F.lit(self.bands))
        return bands.select("band", F.flatten(F.transform("known", after_gap)).alias("xs")).select(F.explode(tiles).alias("tile"), "xs")

    def products(self, vector: DataFrame, default: float = 0.0) -> DataFrame:
        """(i, p): w * x(j) for every cell."""
        x = F.coalesce(F.get("xs", F.col("at")), F.lit(float(default)))
        pieces = self.pieces(vector, default).hint("merge")  # they go to the tiles, not through the driver to all workers
        return self.cells.join(pieces, "tile", "left").select("i", (F.col("w") * x).alias("p"))


def matvec_by_row(matrix: DataFrame, vector: DataFrame, default: float = 0.0, partitions: int | None = None) -> DataFrame:
    """(i, y) = sum over cells of w * x(j), one dot product per matrix row, from a tiled matrix.

    Missing vector entries count as `default`. To multiply one matrix several times, cut it once with
    :meth:`TiledMatrix.cut` and keep its cells.
    """
    found = matrix.agg(F.count(F.lit(1)), F.max(F.greatest("i", "j"))).first()
    tiles = TiledMatrix.cut(matrix, (found[1] or 0) + 1, loop_partitions(found[0], partitions))
    within = F.col("id") < tiles.width * tiles.bands  # entries beyond the last column meet no cell
    return tiles.products(vector.filter(within), default).groupBy("i").agg(F.sum("p").alias("y"))


def matvec_by_column(matrix: DataFrame, vector: DataFrame, default: float = 0.0) -> DataFrame:
    """(i, y), built as a sum of scaled columns: the vector joins the matrix on j by a shuffle
    join, and the partial products are combined per task before the shuffle on i."""
    x = vector.select(F.col("id").alias("j"), F.col("x"))
    product = matrix.join(x, "j", "left").select("i", F.col("w") * F.coalesce(F.col("x"), F.lit(default)))
    return product.toDF("i", "p").groupBy("i").agg(F.sum("p").alias("y"))


class MatrixRank:
    """PageRank over ids: the matrix, the ids with a dangling flag, and the product layout.

    ``layout="row"`` keeps the matrix in tiles and moves the rank vector to them, one piece for each tile;
    ``layout="column"`` keeps the matrix partitioned and sorted on j, co-partitioned with the rank
    vector, and shuffles only the per-task partial row sums.
    """

    def __init__(self, ids: DataFrame, matrix: DataFrame, layout: str = "row", partitions: int | None = None):
        if layout not in ("row", "column"):
            raise ValueError("layout must be 'row' or 'column'")
        self.partitions = loop_partitions(matrix.count(), partitions)
        dangling = dangling_ids(ids, matrix).select("id", F.lit(True).alias("dangling"))
        nodes = ids.select("id").join(dangling, "id", "left").select(
            "id", F.coalesce(F.col("dangling"), F.lit(False)).alias("dangling")
        )
        self.nodes = (
            nodes.repartition(self.partitions, "id").sortWithinPartitions("id").persist(StorageLevel.MEMORY_AND_DISK)
        )
        counts = self.nodes.agg(
            F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("dangling"), F.lit(1))).alias("d")
        ).first()
        self.n = int(counts["n"]) or 1  # an empty matrix has no rows to share the rank among
        self.start_mass = counts["d"] / self.n
        self.layout = layout
        self.key = "id"
        if layout == "row":
            self.tiles = TiledMatrix.cut(matrix, self.n, self.partitions)
            self.matrix = self.tiles.cells = self.tiles.cells.persist(StorageLevel.MEMORY_AND_DISK)
        else:
            by_column = matrix.select("i", "j", "w").repartition(self.partitions, "j").sortWithinPartitions("j")
            self.matrix = by_column.persist(StorageLevel.MEMORY_AND_DISK)
        # Materialize the matrix cache now, so every round's plan sees its final partitioning.
        self.matrix.count()

    def uniform(self) -> DataFrame:
        return self.nodes.select("id", "dangling", F.lit(1.0 / self.n).alias("rank"))

    def step(self, ranks: DataFrame, mass: float, alpha: float = ALPHA) -> DataFrame:
        if self.layout == "row":
            product = self.tiles.products(ranks.select("id", F.col("rank").alias("x")))
        else:
            x = ranks.select(F.col("id").alias("j"), F.col("rank").alias("x")).hint("merge")  # both sides lie on j
            product = self.matrix.join(x, "j").select("i", (F.col("w") * F.col("x")).alias("p"))
        y = product.groupBy("i").agg(share_sum(F.col("p")).alias("y"))
        joined = self.nodes.join(y.withColumnRenamed("i", "id").hint("merge"), "id", "left")
        rank = F.lit(alpha / self.n) + F.lit(1.0 - alpha) * (F.lit(mass / self.n) + F.coalesce(F.col("y"), F.lit(0.0)))
        return joined.select("id", "dangling", rank.alias("rank"))

    def release(self) -> None:
        self.nodes.unpersist()
        self.matrix.unpersist()


def pagerank_by_matrix(
    ids: DataFrame,
    matrix: DataFrame,
    layout: str = "row",
    alpha: float = ALPHA,
    rounds: int = ROUNDS,
    partitions: int | None = None,
) -> DataFrame:
    """(id, rank) for every id after exactly `rounds` rounds."""
    model = MatrixRank(ids, matrix, layout, partitions)
    ranks = iterate(model, model.uniform(), model.start_mass, rounds, alpha)
    model.release()
    return ranks.select("id", "rank")


def decode_ids(vector: DataFrame, ids: DataFrame) -> DataFrame:
    """(page, id, rank): names restored on id-keyed ranks."""
    return ids.join(vector.hint("merge"), "id").select("page", "id", "rank")
