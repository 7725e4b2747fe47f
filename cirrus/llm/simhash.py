"""Near-duplicates by SimHash: texts whose 64-bit fingerprints differ in a few bits.

A fingerprint is the bitwise majority of the hashes of the text's word shingles. To find all pairs
within `max_bits` without comparing every pair, fingerprints are cut into so few segments that one of
them differs in at most one bit. Two such segments are equal, or one becomes the other when its
additional set bit is deleted. So one side of an equality join holds the segments as they are and the
other also holds each variant with one set bit deleted; the join is then verified on all 64 bits.
Equal fingerprints are merged first, so thousands of copies of a text take part as one row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.llm.components import connected_components
from cirrus.sources import storage

BITS = 64
SEED = 42
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(raw: bytes | None, shingle_words: int) -> int:
    """SimHash of one UTF-8 text, A-Z lower-cased, as a signed 64-bit number.

    A text shorter than a shingle is one shingle; a text without words, or null, has fingerprint 0.
    """
    words = (raw or b"").translate(LOWER).split()
    if not words:
        return 0
    text, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    ends = ends.tolist()
    last = ends[shingle_words - 1 :] or ends[-1:]
    first = [0, *(e + 1 for e in ends[: len(last) - 1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(text[a:b], SEED) for a, b in zip(first, last)], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, into: str, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """`docs` with the fingerprint of the text in the long column `into`."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle_words) for x in texts], dtype="int64")

    return docs.withColumn(into, of(F.col(text).cast("binary")))


def _signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def _segment_variants(number: int, low: int, high: int) -> tuple[Column, Column]:
    """Bits `low` to `high` of `fp` as a join key, and the keys with one of its set bits deleted."""
    fp = F.col("fp")
    segment = fp.bitwiseAND(F.lit(_signed((1 << high) - (1 << low))))

    def key(value: Column) -> Column:
        return F.struct(F.lit(number).alias("segment"), value.alias("value"))

    bits = F.array(*(F.lit(_signed(1 << b)) for b in range(low, high)))
    set_bits = F.filter(bits, lambda bit: fp.bitwiseAND(bit) != 0)
    return key(segment), F.transform(set_bits, lambda bit: key(segment.bitwiseXOR(bit)))


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): pairs of different fingerprints within `max_bits` bits. `prints` has one column, `fp`, of distinct values.

    A pair is listed once for each segment that differs in at most one bit.
    """
    count = max_bits // 2 + 1
    cuts = [BITS * i // count for i in range(count + 1)]
    segments = [_segment_variants(i, low, high) for i, (low, high) in enumerate(zip(cuts, cuts[1:]))]
    plain = F.array(*(whole for whole, _ in segments))
    variants = F.concat(*(F.concat(F.array(whole), deleted) for whole, deleted in segments))
    left = prints.select(F.col("fp").alias("a"), F.explode(plain).alias("key")).select("a", "key.*")
    right = prints.select(F.col("fp").alias("b"), F.explode(variants).alias("key")).select("b", "key.*")
    near = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return left.join(right.hint("merge"), ["segment", "value"]).filter(near).select("a", "b")


def _firsts(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fp, first): every fingerprint with the smallest `first` of its group. `prints` has the same columns."""
    roots = connected_components(links(prints.select("fp"), max_bits))
    # merged joins: tables of fingerprints grow with the corpus and must not pass through the driver
    linked = prints.join(roots.withColumnRenamed("node", "fp").hint("merge"), "fp")
    least = linked.groupBy("root").agg(F.min("first").alias("least"))
    moved = linked.join(least.hint("merge"), "root").select("fp", "least", F.lit(True).alias("linked"))
    return prints.join(moved.hint("merge"), "fp", "left").select(
        "fp", F.when(F.col("linked"), F.col("least")).otherwise(F.col("first")).alias("first")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fp, component_id): each row's fingerprint and the smallest id of its group.

    A group holds all rows that can be reached from one another over fingerprints within `max_bits`
    bits. Rows without an id take part in groups but never name them; a group of such rows only has a
    null `component_id`. Repeated rows give repeated results.
    """
    spark = docs.sparkSession
    path = storage.shared_work_dir(spark, "fingerprints")
    with_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "fp", "text", shingle_words).drop(
        "text"
    ).write.parquet(path)
    rows = spark.read.parquet(path)
    named = _firsts(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), max_bits).withColumnRenamed("first", "component_id")
    # stored, so that the join below shuffles both sides anew and Spark can split a fingerprint with many rows
    named.write.parquet(f"{path}-named")
    return rows.join(spark.read.parquet(f"{path}-named").hint("merge"), "fp").select("doc_id", "fp", "component_id")


def keep_first(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """`docs` without near-duplicates: of each group exactly one row stays, one with the smallest id.

    Columns are unchanged. Rows are told apart by a key of their own, so ids may be null or repeated; a row
    without an id stays only if its whole group has none.
    """
    spark = docs.sparkSession
    path = storage.shared_work_dir(spark, "first-of-group")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"), F.col("text"))
    with_fingerprints(rows, "fp", "text", shingle_words).drop("text").write.parquet(path)
    stored = spark.read.parquet(path)
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), "row")
    firsts = _firsts(stored.groupBy("fp").agg(F.min(order).alias("first")), max_bits)
    return stored.join(firsts.select("first.row").hint("merge"), "row", "left_semi").select("doc.*")
