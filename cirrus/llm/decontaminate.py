"""Find test questions and answers inside documents.

Every window of ten consecutive words of a benchmark item is one pattern (a shorter item is one
pattern as a whole). All patterns go into a single Aho-Corasick automaton, and each document is read
once. A benchmark too large for one automaton is cut into parts, and each document is read once for
each part. Words are compared lower-cased and without punctuation; hits are given as offsets into the
original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.llm.words import covered, runs
from cirrus.sources import storage

WINDOW = 10
#: Text in one automaton, which takes up to about a hundred times that size.
PART_BYTES = 10 * 2**20
#: A-Z to a-z; every other ASCII character but 0-9 and a-z to a space; all bytes from 0x80 stay.
FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class Passages(NamedTuple):
    """The automaton over all windows, and the number of each benchmark word, its letters. The words need far fewer
    states than their characters would. Each pattern carries its width and the items it is in."""

    automaton: ahocorasick.Automaton
    letters: dict[bytes, int]


def build(items: list[tuple[str | None, bytes | None]]) -> Passages:
    letters: dict[bytes, int] = {}
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for item, raw in items:
        name = "" if item is None else item
        word_ids = [letters.setdefault(w, len(letters) + 1) for w in (raw or b"").translate(FOLD).split()]
        width = min(WINDOW, len(word_ids))
        alone = (width, frozenset([name]))  # most windows are in one item, and all of these share this value
        for start in range(len(word_ids) - width + 1 if word_ids else 0):
            pattern = tuple(word_ids[start : start + width])
            _, names = automaton.get(pattern, (width, None))
            if names is None:
                automaton.add_word(pattern, alone)
            elif isinstance(names, set):
                names.add(name)
            elif name not in names:
                automaton.add_word(pattern, (width, {*names, name}))
    if letters:
        automaton.make_automaton()
    return Passages(automaton, letters)


def hit_words(words: list[bytes], passages: Passages) -> tuple[list[str], list[tuple[int, int]]]:
    """The items found in a text, given as folded words, and the runs of words that are hit."""
    if not words or not passages.letters:
        return [], []
    known = passages.letters.get
    hits = list(passages.automaton.iter(tuple([known(w, 0) for w in words])))
    if not hits:
        return [], []
    ends = np.array([end + 1 for end, _ in hits])
    hit = np.zeros(len(words), bool)
    widths = np.array([width for _, (width, _) in hits])
    for width in np.unique(widths):
        hit |= covered(np.unique(ends[widths == width] - width), int(width), len(words))
    return sorted(set().union(*(found for _, (_, found) in hits))), runs(hit)


def describe(raw: bytes | None, n_words: int, items: Iterable[str], hit: Iterable[tuple[int, int]]) -> tuple[int, int, list[str], list[dict]]:
    """Words, words hit, the items found, and the hit spans of one text. Runs of hit words may overlap."""
    mask = np.zeros(n_words, bool)
    for a, b in hit:
        mask[a:b] = True
    if not mask.any():
        return n_words, 0, [], []
    places = [m.span() for m in WORD.finditer(raw.decode())]
    spans = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in runs(mask)]
    return n_words, int(mask.sum()), sorted(set(items)), spans


RESULT = "n_words long, n_hit long, items array<string>, spans array<struct<start: int, end: int>>"
FIELDS = ["n_words", "n_hit", "items", "spans"]


def _pieces(raw: bytes | None, size: int) -> Iterator[bytes | None]:
    """An item's text in pieces of about `size` bytes that together have the same windows."""
    if raw is None or len(raw) <= size:
        yield raw
        return
    words = raw.translate(FOLD).split()
    start = 0
    while True:
        end, length = start, 0
        while end < len(words) and (length < size or end - start < WINDOW):
            length += len(words[end]) + 1
            end += 1
        yield b" ".join(words[start:end])
        if end == len(words):
            return
        start = end - WINDOW + 1


def parts(benchmark: DataFrame, part_bytes: int = PART_BYTES, item_id: str = "item_id", text: str = "text") -> Iterator[list[tuple[str | None, bytes | None]]]:
    """The benchmark's items in lists of at most about `part_bytes` of text, one list at a time; at least one list."""
    part: list[tuple[str | None, bytes | None]] = []
    size = 0
    for row in benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(text).cast("binary").alias("raw")).toLocalIterator():
        for piece in _pieces(None if row.raw is None else bytes(row.raw), part_bytes):
            if part and size + len(piece or b"") > part_bytes:
                yield part
                part, size = [], 0
            part.append((row.id, piece))
            size += len(piece or b"")
    yield part


def _find_in_one_part(docs: DataFrame, items: list[tuple[str | None, bytes | None]], text: str, into: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(build(items))

    @F.pandas_udf(RESULT)
    def scan(texts: pd.Series) -> pd.DataFrame:
        split = ((x, (x or b"").translate(FOLD).split()) for x in texts)
        return pd.DataFrame([describe(x, len(words), *hit_words(words, shared.value)) for x, words in split], columns=FIELDS)

    return docs.withColumn(into, scan.asNondeterministic()(F.col(text).cast("binary")))


def _store_hits(texts: DataFrame, items: list[tuple[str | None, bytes | None]], path: str) -> None:
    """Add (row, items, hit) of the texts in which one part of the benchmark occurs to the table at `path`."""
    shared = texts.sparkSession.sparkContext.broadcast(build(items))

    @F.pandas_udf("items array<string>, hit array<struct<start: int, end: int>>")
    def scan(raws: pd.Series) -> pd.DataFrame:
        found = (hit_words((x or b"").translate(FOLD).split(), shared.value) for x in raws)
        return pd.DataFrame([(names, [{"start": a, "end": b} for a, b in hit]) for names, hit in found], columns=["items", "hit"])

    found = texts.select("row", scan.asNondeterministic()("raw").alias("found")).select("row", "found.*")
    found.filter(F.size("hit") > 0).write.mode("append").parquet(path)
    shared.destroy()


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "_leaks", part_bytes: int = PART_BYTES) -> DataFrame:
    """`docs` with a struct column: words, words hit, ids of the items found (as strings) and hit spans.

    Null texts and items have no words and match nothing. Items without an id are listed as ''. With more
    than `part_bytes` of benchmark text, `docs` is stored, scanned with one part after the other, so that
    only one automaton is in memory, and joined with the hits of all parts.
    """
    rest = parts(benchmark, part_bytes)
    first, second = next(rest), next(rest, None)
    if second is None:
        return _find_in_one_part(docs, first, text, into)
    spark = docs.sparkSession
    path = storage.shared_work_dir(spark, "leaks")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(f"{path}/docs")
    stored = spark.read.parquet(f"{path}/docs").withColumn("raw", F.col("doc")[text].cast("binary"))
    for part in chain((first, second), rest):
        _store_hits(stored.select("row", "raw"), part, f"{path}/hits")
    hits = spark.read.parquet(f"{path}/hits").groupBy("row").agg(
        F.flatten(F.collect_list("items")).alias("items"), F.flatten(F.collect_list("hit")).alias("hit")
    )

    @F.pandas_udf(RESULT)
    def unite(raws: pd.Series, items: pd.Series, hit: pd.Series) -> pd.DataFrame:
        rows = (
            (x, len((x or b"").translate(FOLD).split()), () if names is None else names, () if spans is None else spans)
            for x, names, spans in zip(raws, items, hit)
        )
        return pd.DataFrame([describe(x, n, names, ((s["start"], s["end"]) for s in spans)) for x, n, names, spans in rows], columns=FIELDS)

    joined = stored.join(hits, "row", "left")
    return joined.select("doc", unite.asNondeterministic()("raw", "items", "hit").alias("found")).select("doc.*", F.col("found").alias(into))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark window occurs, with unchanged columns."""
    return find_leaks(docs, benchmark).filter("_leaks.n_hit = 0").drop("_leaks")
