"""Helpers over tables of vectors: which rows can be compared, and comparing two tables block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.sources import storage


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    inf = float("inf")
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < inf))


def same_width(rows: DataFrame, vector: str, multiple: int = 1) -> DataFrame:
    """`rows` with vectors of doubles, shorter ones filled up with zeros to the longest length found, or to the next
    multiple of `multiple`. Zeros change neither inner products nor distances."""
    longest = rows.agg(F.max(F.size(vector))).first()[0] or 0
    width = max(1, -(-longest // multiple)) * multiple
    zeros = F.array_repeat(F.lit(0.0), F.lit(width) - F.size(vector))
    return rows.withColumn(vector, F.concat(F.col(vector).cast("array<double>"), zeros))


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """`rows` written to the shared checkpoint folder and read back."""
    path = storage.shared_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of lists of equal length as a matrix with a row for each list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros((0, 0))
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def compare_blocks(
    queries: DataFrame,
    rows: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    part: str | None = None,
    query_block: int = 1024,
    row_block: int = 4096,
) -> DataFrame:
    """What `compare` returns for each block of `queries` against each block of `rows`.

    Both tables have a column `id` without repeats. They are dealt into blocks by its hash, and every pair of
    blocks is one group, so a group stays small however many rows there are. With `part`, the name of an
    integer column with few different values, only rows of equal `part` meet; a part with many rows has many blocks.
    """
    part_of = F.col(part) if part else F.lit(0)
    queries, rows = queries.withColumn("_part", part_of), rows.withColumn("_part", part_of)

    def blocks(table: DataFrame, size: int) -> dict[int, int]:
        return {r["_part"]: -(-r["count"] // size) for r in table.groupBy("_part").count().collect()}

    query_blocks, row_blocks = blocks(queries, query_block), blocks(rows, row_block)
    pairs = sum(n * row_blocks.get(p, 0) for p, n in query_blocks.items())

    def dealt(table: DataFrame, own: dict[int, int], other: dict[int, int], names: tuple[str, str]) -> DataFrame:
        def of_part(counts: dict[int, int]) -> Column:
            known = [F.lit(x) for p, n in counts.items() for x in (p, n)]
            return F.create_map(*known)[F.col("_part")] if known else F.lit(None).cast("int")

        met = table.withColumn("_met", of_part(other)).filter("_met is not null")
        met = met.withColumn(names[0], F.pmod(F.xxhash64("id"), of_part(own)).cast("int"))
        met = met.withColumn(names[1], F.explode(F.sequence(F.lit(0), F.col("_met") - 1))).drop("_met")
        return met.repartition(max(1, pairs), "_part", "_query_block", "_row_block")

    keys = ("_part", "_query_block", "_row_block")
    left = dealt(queries, query_blocks, row_blocks, ("_query_block", "_row_block")).groupBy(*keys)
    right = dealt(rows, row_blocks, query_blocks, ("_row_block", "_query_block")).groupBy(*keys)
    return left.cogroup(right).applyInArrow(compare, schema)
