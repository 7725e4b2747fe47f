"""Remove long word sequences that occur more than once in a corpus.

Every window of `width` consecutive words has a Rabin-Karp hash, and a window whose hash occurs twice or
more is removed. Shuffling one row for every window of a corpus would take several times its size,
so most windows are ruled out first. Each window has an anchor: the word group of about half its width
with the smallest hash in it. Equal windows have equal anchors, and neighbouring windows mostly share
one, so there are few anchors. A window whose anchor occurs once in the corpus cannot repeat; all others
are counted.

Both counts are single aggregations that keep one position for each hash. A hash that occurs once
gives its own position back, and no hash ever gathers the positions of its copies in one place, however
many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.llm.words import covered, runs

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)


def rolling(values: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hashes, modulo 2**64, of all runs of `width` values.

    Runs of a power of two come from two runs of half the length, and `width` is put together from those.
    """
    out, done, part, size, power = None, 0, values, 1, BASE
    while True:
        if width & size:
            tail = part[done : done + len(values) - width + 1]
            out = tail.copy() if out is None else out[: len(tail)] * np.uint64(power) + tail
            done += size
        if 2 * size > width:
            return out
        part = part[:-size] * np.uint64(power) + part[size:]
        size, power = 2 * size, power * power % 2**64


def anchors(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each window: its hash and the place of its first word."""
    group = width // 2 + 1
    keys = rolling(hashes, group)
    keys = (keys ^ (keys >> np.uint64(32))) * MIX
    views = np.lib.stride_tricks.sliding_window_view(keys, width - group + 1)
    place = np.argmin(views, axis=1) + np.arange(len(views))
    return keys[place], place


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _positions(found: Iterator[tuple[int, np.ndarray, np.ndarray]], rows_in_batch: int = 200_000) -> Iterator[pa.RecordBatch]:
    """Batches of (hash, row, place) from one entry for each text."""

    def batch() -> pa.RecordBatch:
        row = np.repeat(np.array([r for r, _, _ in held], np.int64), [len(h) for _, h, _ in held])
        hashes, places = (np.concatenate([x[i] for x in held]) for i in (1, 2))
        return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(row), pa.array(places.astype(np.int32))], ["hash", "row", "place"])

    held, size = [], 0
    for entry in found:
        held.append(entry)
        size += len(entry[1])
        if size >= rows_in_batch:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


POSITIONS = "hash long, row long, place int"


def _single(positions: DataFrame, name: str) -> DataFrame:
    """(row, name): for each text, the places of the hashes that occur once in all of `positions`."""
    once = positions.groupBy("hash").agg(F.count("*").alias("n"), F.min("row").alias("row"), F.min("place").alias("place"))
    return once.filter("n = 1").groupBy("row").agg(F.collect_list("place").alias(name))


def remove_repeats(docs: DataFrame, width: int = 35, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, removed, kept): for each text, the word ranges removed and the words left.

    `removed` lists the maximal ranges, as word numbers with the end exclusive, that windows occurring
    twice or more cover, in the same text or another. `kept` is the other words joined by single
    spaces. A null text has no words. Repeated rows repeat all their windows, so nothing of them stays.
    """
    texts = docs.select(
        F.xxhash64(doc_id, text).alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text")
    )

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each():
            for row, raw in _rows(batches):
                words = (raw or b"").split()
                if len(words) >= width:
                    keys, place = anchors(word_hashes(words), width)
                    place, first = np.unique(place, return_index=True)
                    yield row, keys[first], place

        return _positions(each())

    def candidates(hashes: np.ndarray, lone: list[int] | None) -> np.ndarray:
        """The windows whose anchor is not one of the `lone` ones."""
        return np.flatnonzero(~np.isin(anchors(hashes, width)[1], lone or []))

    def find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each():
            for row, _, raw, lone in _rows(batches):
                words = (raw or b"").split()
                if len(words) >= width:
                    hashes = word_hashes(words)
                    place = candidates(hashes, lone)
                    yield row, rolling(hashes, width)[place], place

        return _positions(each())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for _, _, raw, lone, single in _rows([batch]):
                words = (raw or b"").split()
                counts.append(len(words))
                gone = np.zeros(len(words), bool)
                if len(words) >= width:
                    place = np.setdiff1d(candidates(word_hashes(words), lone), single or [], assume_unique=True)
                    gone = covered(place.astype(np.int64), width, len(words))
                ranges = runs(gone)
                removed.append([{"start": a, "end": b} for a, b in ranges])
                edges = [0, *(x for r in ranges for x in r), len(words)]
                kept.append(b" ".join(w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]).decode())
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "removed", "kept"],
            )

    lone = _single(texts.select("row", "text").mapInArrow(find_anchors, POSITIONS), "lone")
    known = texts.join(lone, "row", "left").select("row", "doc_id", "text", "lone")
    single = _single(known.mapInArrow(find_windows, POSITIONS), "single")
    id_type = docs.select(doc_id).schema[0].dataType.simpleString()
    return known.join(single, "row", "left").select("row", "doc_id", "text", "lone", "single").mapInArrow(
        cut, f"doc_id {id_type}, n_words long, removed array<struct<start: int, end: int>>, kept string"
    )
