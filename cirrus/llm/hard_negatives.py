"""Mine hard negatives: rows of another label that are close to an anchor, but not too close.

Vectors become whole numbers, and every inner product is exact. Scores are looked up, not multiplied. For
each eight dimensions of an anchor, a table holds the sums of all 256 subsets of its components. The other
rows are stored as bit planes: one byte tells which of eight components have a given bit set, and so names
the subset whose sum counts for that bit. A score is the sum of these entries, shifted by the bit's place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.llm.vectors import compare_blocks, is_finite, matrix, same_width, stored

#: Whole components beyond this count as this, so that inner products of up to 1,024 dimensions fit 64 bits.
LARGEST = 2**26


def bits_needed(largest: int) -> int:
    """Bits of a two's complement number between -largest - 1 and largest."""
    return int(largest).bit_length() + 1


def bit_planes(vectors: np.ndarray, bits: int) -> np.ndarray:
    """[row, bit, group of eight dimensions]: the bits of whole components, eight dimensions to a byte."""
    planes = vectors[:, None, :] >> np.arange(bits)[None, :, None] & 1
    return np.packbits(planes.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray, bits: int) -> np.ndarray:
    """[group of eight dimensions, subset, anchor]: the sum of the components in each subset."""
    n, width = anchors.shape
    bound = int(np.abs(anchors).max(initial=0)) * width << bits
    groups = anchors.astype(np.int32 if bound < 2**31 else np.int64).T.reshape(width // 8, 8, n)
    sums = np.zeros((width // 8, 256, n), groups.dtype)
    for d in range(8):
        np.add(sums[:, : 1 << d], groups[:, d, None], out=sums[:, 1 << d : 2 << d])
    return sums


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """[row, anchor]: inner products, from the highest bit down. That bit counts as negative."""
    total = np.zeros((len(planes), sums.shape[2]), sums.dtype)
    for at in range(0, len(planes), 256):  # a piece that stays in the processor's cache
        piece, bytes_of = total[at : at + 256], planes[at : at + 256]
        for bit in reversed(range(planes.shape[1])):
            piece <<= 1
            for group, table in enumerate(sums):
                piece += table[bytes_of[:, bit, group]]
            if bit == planes.shape[1] - 1:
                np.negative(piece, out=piece)
    return total


def _pack(rows: DataFrame, bits: int) -> DataFrame:
    """(id, label, planes) of (id, label, vector)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            planes = bit_planes(matrix(batch["vector"]), bits).reshape(batch.num_rows, -1)
            binary = pa.array([row.tobytes() for row in planes], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], binary], ["id", "label", "planes"])

    label = rows.schema["label"].dataType.simpleString()
    return rows.select("id", "label", "vector").mapInArrow(pack, f"id long, label {label}, planes binary")


def _opened(anchors: pa.Table, rows: pa.Table, bits: int) -> tuple[np.ndarray, ...]:
    """Subset sums of the anchors; ids and planes of the rows, by id; the labels of both as numbers."""
    rows = rows.sort_by("id")
    names = np.concatenate([t["label"].to_numpy() for t in (anchors, rows)])
    labels = np.unique(names, return_inverse=True)[1]
    planes = np.frombuffer(b"".join(rows["planes"].to_pylist()), np.uint8).reshape(len(rows), bits, -1)
    sums = subset_sums(matrix(anchors["vector"]), bits)
    return sums, rows["id"].to_numpy(), planes, labels[: len(anchors)], labels[len(anchors) :]


def _best(found: DataFrame, of: list[str], score: str, row_id: str, most: int) -> DataFrame:
    order = Window.partitionBy(*of).orderBy(F.desc(score), row_id)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def mine(
    rows: DataFrame,
    is_anchor: Column,
    vector: str = "embedding",
    row_id: str = "vec_id",
    label: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    band: tuple[int, int] = (30, 90),
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A component x counts as floor(scale * x). An anchor's positives are the `positives` rows of its label with
    the highest scores. For each, the `negatives` best rows of other labels are returned whose score lies within
    `band`, in percent of the positive's score. Ties go to the smaller id.

    Every anchor meets every row, in blocks; nothing is skipped. Rows without an id or a label, or whose vector
    is null or holds null or non-finite components, take no part. Of rows that share an id, the least (by label,
    then vector) counts. Shorter vectors are filled up with zeros. Anchors without positives, or positives
    without a row in the band, give no rows. An empty table gives an empty one. Other columns are not used.
    """
    kept = rows.select(
        F.col(row_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"), is_anchor.alias("anchor")
    ).filter(F.col("id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("vector")))
    kept = kept.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")

    def whole(x: Column) -> Column:
        return F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x * scale)))

    kept = stored(same_width(kept, "vector", 8).withColumn("vector", F.transform("vector", whole)), "hard-negatives")
    largest = kept.agg(F.max(F.array_max(F.transform("vector", lambda x: F.greatest(x, -x - 1))))).first()[0]
    bits = bits_needed(largest or 0)
    packed, anchors = _pack(kept, bits), kept.filter("anchor").select("id", "label", "vector")

    def close_of_label(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        sums, ids, planes, own, labels = _opened(anchors, rows, bits)
        found = []
        for x in np.intersect1d(own, labels):
            a, r = np.flatnonzero(own == x), np.flatnonzero(labels == x)
            score = scores(sums[:, :, a], planes[r]).T
            order = np.argsort(-score, axis=1, kind="stable")[:, : positives + 1]  # the anchor may be one of them
            found.append((np.repeat(a, order.shape[1]), r[order].ravel(), np.take_along_axis(score, order, 1).ravel()))
        a, r, score = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 3
        other = (at := anchors["id"].to_numpy()[a]) != ids[r]
        return pa.table({"anchor_id": at[other], "positive_id": ids[r][other], "positive_score": score[other].astype(np.int64)})

    close = compare_blocks(anchors, packed, close_of_label, "anchor_id long, positive_id long, positive_score long")
    chosen = _best(close, ["anchor_id"], "positive_score", "positive_id", positives)
    chosen = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    # stored, as the blocks are first counted and then compared
    judged = stored(anchors.join(chosen, "id"), "anchors")

    def in_band(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        sums, ids, planes, own, labels = _opened(anchors, rows, bits)
        score = np.ascontiguousarray(scores(sums, planes).T)
        score[own[:, None] == labels] = np.iinfo(score.dtype).min + 1  # below every band, as those begin at 0 or above
        order = np.argsort(-score.astype(np.int64), axis=1, kind="stable")
        lists = anchors["positives"].combine_chunks()
        a = np.repeat(np.arange(len(anchors)), np.diff(lists.offsets.to_numpy()))
        pairs = lists.flatten()
        positive, goal = (pairs.field(i).to_numpy() for i in range(2))
        high, low = goal * band[1] // 100, -(-goal * band[0] // 100)
        first = np.array([np.count_nonzero(score[i] > h) for i, h in zip(a, high)], int)
        at = first[:, None] + np.arange(negatives)
        r = order[a[:, None], np.minimum(at, len(ids) - 1)]
        reached = score[a[:, None], r].astype(np.int64)
        p, k = np.nonzero((at < len(ids)) & (reached >= low[:, None]) & (goal >= 0)[:, None])
        return pa.table({
            "anchor_id": anchors["id"].to_numpy()[a[p]], "positive_id": positive[p], "positive_score": goal[p],
            "negative_id": ids[r[p, k]], "negative_score": reached[p, k],
        })

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _best(compare_blocks(judged, packed, in_band, schema), ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
