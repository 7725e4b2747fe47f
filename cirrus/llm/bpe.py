"""Byte-level BPE encoding and decoding of whole corpora.

Texts are cut into pre-tokens, and a corpus repeats most of them many times. So each distinct
pre-token is encoded once for the whole corpus:

1. Texts are packed into chunks. A chunk holds its distinct pre-tokens and, for each text, the
   positions at which they stand.
2. The distinct pre-tokens of all chunks are shuffled in buckets by their hash, and equal ones are
   encoded once.
3. Their ids go back to the chunks, where each text is put together by position.

What is shuffled is packed, and far smaller than one row for every pre-token would be.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_TOKENS = 3_000_000
BUCKETS = 1024
#: A byte that UTF-8 never uses stands between packed words.
GAP = b"\xff"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks() -> dict[bytes, int]:
    """The multi-language ranks in the folder named by the environment variable TOKENIZER_DIR."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def _squeeze(numbers: Iterable[int]) -> bytes:
    """Compress whole numbers below 2**32, bytes of equal weight side by side."""
    return zstandard.compress(np.asarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 3)


def _restore(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


CHUNK = T.StructType(
    [
        T.StructField("chunk", T.LongType()),
        T.StructField("sizes", T.BinaryType()),  # pre-tokens of each text
        T.StructField("places", T.BinaryType()),  # for each pre-token, its number among the distinct ones
        T.StructField("words", T.ArrayType(T.BinaryType())),  # the distinct pre-tokens of each bucket
    ]
)


class _Chunk:
    """Texts being packed."""

    def __init__(self):
        self.number: defaultdict[str, int] = defaultdict()
        self.number.default_factory = self.number.__len__
        self.ids, self.texts, self.size = [], [], 0

    def add(self, doc_id, tokens: list[str]) -> None:
        self.ids.append(doc_id)
        self.texts.append(np.fromiter(map(self.number.__getitem__, tokens), np.uint32, len(tokens)))
        self.size += len(tokens)

    def row(self, schema: pa.Schema) -> pa.RecordBatch:
        words = [w.encode() for w in self.number]
        bucket = np.fromiter(map(xxhash.xxh32_intdigest, words), np.uint32, len(words)) % BUCKETS
        order = np.argsort(bucket, kind="stable")  # words are numbered by bucket
        rank = np.empty(len(words), np.uint32)
        rank[order] = np.arange(len(words))
        ends = np.searchsorted(bucket[order], np.arange(BUCKETS), "right").tolist()
        ordered = [words[i] for i in order]
        packed = [GAP.join(ordered[a:b]) for a, b in zip([0, *ends], ends)]
        places = _squeeze(rank[np.concatenate(self.texts)])
        # named by its content, so that a chunk made anew after a failure can't be taken for another
        name = xxhash.xxh64(places)
        for part in packed:
            name.update(part)
        values = [name.intdigest() - 2**63, _squeeze([len(t) for t in self.texts]), places, packed, self.ids]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, schema.types)], schema=schema)


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each bucket of each chunk."""
    for batch in batches:
        for chunk, words in zip(batch.column("chunk").to_pylist(), batch.column("words")):
            columns = [np.full(BUCKETS, chunk), np.arange(BUCKETS, dtype=np.int32)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), words.values], ["chunk", "bucket", "words"])


def encode(docs: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, token_ids): the ids of each whole text, without special tokens.

    A null or empty text has no ids. Rows are kept as they are, repeated ones and those without an id
    included.
    """
    id_type = docs.select(doc_id).schema[0].dataType
    packed = T.StructType([*CHUNK, T.StructField("ids", T.ArrayType(id_type))])
    arrow = to_arrow_schema(packed)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, chunk = regex.compile(PATTERN).findall, _Chunk()
        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                chunk.add(key, split(value.as_py() or ""))
                if chunk.size >= CHUNK_TOKENS:
                    row, chunk = chunk.row(arrow), _Chunk()
                    yield row
        if chunk.ids:
            yield chunk.row(arrow)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        current, known = None, {}
        for batch in batches:
            counts, tokens = [], []
            for bucket, words in zip(batch.column("bucket").to_pylist(), batch.column("words").to_pylist()):
                if bucket != current:  # rows come in bucket order, so a bucket's words are known only while it lasts
                    current, known = bucket, {}
                found = words.split(GAP) if words else []
                for word in found:
                    if word not in known:
                        known[word] = bpe.encode_ordinary(word.decode())
                each = [known[word] for word in found]
                counts.append(_squeeze([len(x) for x in each]))
                tokens.append(_squeeze([t for x in each for t in x]))
            columns = [batch.column("chunk"), batch.column("bucket"), pa.array(counts), pa.array(tokens)]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "bucket", "counts", "tokens"])

    def assemble(chunks: pa.Table, encoded: pa.Table) -> pa.Table:
        buckets = {r["bucket"]: r for r in encoded.to_pylist()}  # equal chunks send their words twice
        parts = [buckets[b] for b in range(BUCKETS)]
        count = np.concatenate([_restore(r["counts"]) for r in parts]).astype(np.int32)
        tokens = np.concatenate([_restore(r["tokens"]) for r in parts]).astype(np.int32)
        start = np.cumsum(count, dtype=np.int32) - count
        tables = []
        for row in chunks.select(["sizes", "places", "ids"]).to_pylist():
            places = _restore(row["places"])
            ends = np.cumsum(count[places], dtype=np.int32)
            ends = np.concatenate([np.zeros(1, np.int32), ends])
            source = np.repeat(start[places] - ends[:-1], count[places])
            source += np.arange(ends[-1], dtype=np.int32)
            cuts = ends[np.concatenate([[0], np.cumsum(_restore(row["sizes"]), dtype=np.int64)])]
            lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(tokens[source]))
            tables.append(pa.table([pa.array(row["ids"], arrow.field("ids").type.value_type), lists], ["doc_id", "token_ids"]))
        return pa.concat_tables(tables)

    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    chunks = texts.mapInArrow(pack, packed).repartition("chunk")
    words = chunks.mapInArrow(_spread, "chunk long, bucket int, words binary")
    encoded = words.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        encode_words, "chunk long, bucket int, counts binary, tokens binary"
    )
    result = T.StructType([T.StructField("doc_id", id_type), T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    return chunks.groupBy("chunk").cogroup(encoded.groupBy("chunk")).applyInArrow(assemble, result)


def decode(token_ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of token ids stands for, looked up in the table of token bytes."""
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token

    @F.pandas_udf("binary")
    def join(ids: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else b"".join(map(table.__getitem__, x.tolist())) for x in ids], dtype=object)

    return join(token_ids)
