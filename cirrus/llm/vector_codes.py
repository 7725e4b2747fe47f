"""Compress vectors: cut each into parts, and store for every part the number of the nearest codebook entry.

The nearest entry is found through a grid. The entries that can be nearest to anything inside a grid cell are
worked out once and remembered under the cell: an entry is left out when even its least distance to the cell
exceeds the greatest distance of another entry. Only the entries that are left are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.llm.vectors import is_finite, matrix, same_width

#: Whole components beyond this count as this, so that squared distances of up to 512 dimensions fit 64 bits.
LARGEST = 2**26

#: Cells that a task remembers for each part; beyond that it begins anew.
CELLS = 200_000


class Nearest:
    """Finds the nearest of `entries` (whole numbers, one row each) and remembers its grid cells."""

    def __init__(self, entries: np.ndarray, cell: int):
        self.entries, self.cell = entries, cell
        self.known: dict[bytes, np.ndarray] = {}

    def _possible(self, cells: np.ndarray) -> np.ndarray:
        """[cell, entry]: whether the entry can be nearest to a point of the cell."""
        half = (self.cell - 1) / 2
        away = np.abs((cells * self.cell + half)[:, None] - self.entries)
        # (away - half)**2 where the entry lies outside the cell's span, and (away + half)**2
        outside = np.maximum(away - half, 0)
        least = np.einsum("ced,ced->ce", outside, outside)
        away += half
        greatest = np.einsum("ced,ced->ce", away, away).min(axis=1)
        return least <= greatest[:, None] * (1 + 1e-9)  # rounding must not lose an entry

    def _entries_of(self, cells: np.ndarray) -> list[np.ndarray]:
        names = [c.tobytes() for c in cells]
        new = [i for i, name in enumerate(names) if name not in self.known]
        if len(self.known) + len(new) > CELLS:
            self.known.clear()
            new = list(range(len(names)))
        for at in range(0, len(new), 64):
            some = new[at : at + 64]
            for i, possible in zip(some, self._possible(cells[some])):
                self.known[names[i]] = np.flatnonzero(possible)
        return [self.known[name] for name in names]

    def __call__(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry and squared distance to it; ties go to the lower number."""
        chosen, error = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        for at in range(0, len(points), 2048):
            piece = points[at : at + 2048]
            tried = self._entries_of(piece // self.cell)
            counts = np.fromiter(map(len, tried), np.int64, len(tried))
            first, entry = np.cumsum(counts) - counts, np.concatenate(tried)
            away = np.repeat(piece, counts, axis=0) - self.entries[entry]
            away = np.einsum("pd,pd->p", away, away)
            best = np.minimum.reduceat(away, first)
            entry = np.where(away == np.repeat(best, counts), entry, len(self.entries))
            chosen[at : at + 2048], error[at : at + 2048] = np.minimum.reduceat(entry, first), best
        return chosen, error


def whole_vectors(rows: DataFrame, vector: str, scale: int = 1024, parts: int = 4) -> DataFrame:
    """The rows with a usable vector, each component x as floor(scale * x).

    Rows whose vector is null or holds null or non-finite components are dropped. Shorter vectors are filled up
    with zeros, to a length that `parts` divides.
    """

    def whole(x: Column) -> Column:
        return F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x * scale)))

    kept = same_width(rows.filter(is_finite(F.col(vector))), vector, parts)
    return kept.withColumn(vector, F.transform(vector, whole))


def _sums_by_entry(points: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(chosen, kind="stable")
    entry, first, count = np.unique(chosen[order], return_index=True, return_counts=True)
    return entry, count, np.add.reduceat(points[order], first, axis=0)


def _refined(vectors: DataFrame, books: np.ndarray, cell: int) -> np.ndarray:
    """The codebooks after one round: every entry becomes the mean of the parts that are nearest to it, rounded down.
    Each task adds up its own parts first, so the shuffle carries one row for each entry and task."""
    parts, _, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [Nearest(b, cell) for b in books]
        counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            if batch.num_rows:
                for part, points in enumerate(np.split(matrix(batch[0]), parts, axis=1)):
                    entry, count, total = _sums_by_entry(points, nearest[part](points)[0])
                    counts[part, entry] += count
                    sums[part, entry] += total
        part, entry = np.nonzero(counts)
        found = {"part": part, "entry": entry, "n": counts[part, entry], "sums": sums[part, entry].tolist()}
        yield pa.RecordBatch.from_pydict(found, pa.schema({"part": pa.int64(), "entry": pa.int64(), "n": pa.int64(), "sums": pa.list_(pa.int64())}))

    added = vectors.mapInArrow(add_up, "part long, entry long, n long, sums array<long>")
    totals = added.groupBy("part", "entry").agg(F.sum("n"), *(F.sum(F.col("sums")[i]) for i in range(width)))
    books = books.copy()
    for part, entry, n, *sums in totals.collect():  # at most a row for each codebook entry
        books[part, entry] = [x // n for x in sums]
    return books


def train(vectors: DataFrame, vector: str, row_id: str, parts: int = 4, entries: int = 256, rounds: int = 4, cell: int = 32) -> np.ndarray:
    """Codebooks [part, entry, position], from whole vectors (see :func:`whole_vectors`).

    They begin as the parts of the rows with the smallest ids (nulls last, then by vector) and go through `rounds`
    rounds over all rows. Entries that are nearest to nothing stay as they are. With fewer rows than `entries` there
    are as many entries as rows. `cell` is the width of a grid cell; it changes the work, not the result.
    """
    first = vectors.orderBy(F.col(row_id).asc_nulls_last(), vector).select(vector).limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 1), np.int64)
    books = np.stack(np.split(np.array([r[0] for r in first], np.int64), parts, axis=1))
    for _ in range(rounds):
        books = _refined(vectors.select(vector), books, cell)
    return books


def encode(vectors: DataFrame, vector: str, books: np.ndarray, cell: int = 32) -> DataFrame:
    """All rows of `vectors` with a column `_code`: struct(code binary, error long), a byte for each part and the
    squared distance between the vector and what its code stands for. Other columns stay; one named `_code` is replaced."""
    if books.shape[1] > 256:
        raise ValueError("a code has one byte for each part, so a codebook holds at most 256 entries")

    @F.arrow_udf("code binary, error long")
    def code(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        nearest = [Nearest(b, cell) for b in books]
        for column in columns:
            chosen, errors = zip(*(f(p) for f, p in zip(nearest, np.split(matrix(column), len(books), axis=1))))
            codes = [c.tobytes() for c in np.stack(chosen, axis=1).astype(np.uint8)]
            yield pa.StructArray.from_arrays([pa.array(codes, pa.binary()), pa.array(sum(errors))], ["code", "error"])

    return vectors.withColumn("_code", code(vector))


def decode(code: Column, books: np.ndarray) -> Column:
    """The whole vector that a code stands for."""

    @F.arrow_udf("array<long>")
    def vector(column: pa.Array) -> pa.Array:
        codes = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, len(books))
        return pa.array(np.concatenate([b[c] for b, c in zip(books, codes.T)], axis=1).tolist(), pa.list_(pa.int64()))

    return vector(code)
