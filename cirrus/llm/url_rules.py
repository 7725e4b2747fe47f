"""Allow and block lists for URLs, by host and path.

A rule such as ``example.com/en/`` fits its host and all subdomains when the path starts with the rule's. A
list can hold many millions of rules, so it is kept as files that executors map into memory: the sorted
64-bit digests of the rules, and the rules themselves. Every host ending and path beginning that could be a
rule is hashed and looked up by binary search, for a whole batch of URLs at once. A digest that is found is
confirmed on the stored string.
"""

from __future__ import annotations

import fcntl
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.sources import storage

ALLOW, BLOCK = "allow", "block"


def host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    name = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(name, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class RuleFiles:
    """A rule list stored for memory mapping; `write` makes it and ships it to the executors.

    Tasks pack the rules in digest order, each into a file of its own. The first worker of an executor that needs them
    joins the files into two local ones, which all workers there map: `<name>.keys` has a record for each rule,
    with its digest, the place of its string and whether it blocks, and `<name>.text` has the strings.
    """

    RECORD = np.dtype([("digest", "<u8"), ("start", "<u8"), ("size", "<u4"), ("block", "<u4")])

    def __init__(self, name: str, parts: list[str], path_sizes: list[int], host_labels: int):
        self.name, self.parts, self.path_sizes, self.host_labels = name, parts, path_sizes, host_labels

    @classmethod
    def write(cls, rules: DataFrame) -> RuleFiles:
        """Store (rule, action) rows in the shared checkpoint folder.

        Where a rule is listed with both actions, it blocks. Rows without a rule are left out.
        """
        spark = rules.sparkSession
        rules = rules.filter("rule is not null").groupBy("rule").agg(F.max(F.col("action") == BLOCK).alias("block"))
        # digests are compared as unsigned numbers, which order like their hexadecimal digits
        ordered = rules.select(F.col("rule").cast("binary"), "block", F.xxhash64("rule").alias("h")).orderBy(F.lpad(F.hex("h"), 16, "0"))
        folder = storage.shared_work_dir(spark, "url-rules")
        ordered.mapInArrow(cls._pack, "keys binary, text binary").write.parquet(folder)
        parts = sorted(n for n in storage.list_names(spark, folder) if n.startswith("part-"))
        for part in parts:
            spark.sparkContext.addFile(f"{folder}/{part}")
        name = F.substring_index("rule", "/", 1)
        sizes = rules.groupBy((F.length("rule") - F.length(name)).alias("path")).agg(F.max(F.size(F.split(name, r"\."))).alias("labels"))
        sizes = sizes.collect()
        return cls(folder.rsplit("/", 1)[-1], parts, sorted(r.path for r in sizes), max((r.labels for r in sizes), default=0))

    @classmethod
    def _pack(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The records and the strings of each batch; places count from the start of the batch."""
        for batch in batches:
            keys, rules = np.zeros(batch.num_rows, cls.RECORD), batch["rule"].to_pylist()
            keys["digest"] = batch["h"].to_numpy().view(np.uint64)
            keys["size"] = np.fromiter(map(len, rules), np.uint32, len(rules))
            keys["start"] = np.cumsum(keys["size"], dtype=np.uint64) - keys["size"]
            keys["block"] = batch["block"].to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pydict({"keys": [keys.tobytes()], "text": [b"".join(rules)]}, pa.schema({"keys": pa.binary(), "text": pa.binary()}))

    def _join(self, keys_path: str, text_path: str) -> None:
        start = 0
        with open(f"{keys_path}.new", "wb") as keys_file, open(text_path, "wb") as text_file:
            for part in self.parts:
                for batch in pq.ParquetFile(SparkFiles.get(part)).iter_batches(batch_size=1):
                    keys, text = (batch[c][0].as_py() for c in ("keys", "text"))
                    records = np.frombuffer(keys, self.RECORD).copy()
                    records["start"] += start
                    keys_file.write(records.tobytes())
                    text_file.write(text)
                    start += len(text)
        os.rename(f"{keys_path}.new", keys_path)  # only whole files have this name

    def open(self) -> tuple[np.ndarray, np.ndarray]:
        keys, text = (os.path.join(SparkFiles.getRootDirectory(), f"{self.name}.{end}") for end in ("keys", "text"))
        if not os.path.exists(keys):
            with open(f"{keys}.lock", "w") as lock:
                fcntl.flock(lock, fcntl.LOCK_EX)
                if not os.path.exists(keys):
                    self._join(keys, text)
        if not os.path.getsize(keys):  # an empty file cannot be mapped
            return np.zeros(0, self.RECORD), np.zeros(0, np.uint8)
        return np.memmap(keys, self.RECORD, "r"), np.memmap(text, np.uint8, "r")


def _candidates(name: str, place: str, path_sizes: list[int], host_labels: int) -> Iterator[str]:
    """Every rule that could fit, longest first; of equally long ones the longer host comes first.

    No rule's host has more than `host_labels` labels, so longer endings need no look."""
    labels = name.rsplit(".", host_labels)[-host_labels:] if host_labels else []
    hosts = [".".join(labels[i:]) for i in range(len(labels))] if name else []
    fits = [(len(h) + n, len(h), h + place[:n]) for h in hosts for n in path_sizes if n <= len(place)]
    return (rule for _, _, rule in sorted(fits, reverse=True))


def judge(pages: DataFrame, rules: RuleFiles, url: str = "url") -> DataFrame:
    """`pages` with a struct column `_url`: `host`, `path`, the `rule` that decides, and the `verdict`.

    The longest fitting rule decides. Without one, `rule` is null and the page is allowed; so is a null
    URL or one without ``://``.
    """

    @F.pandas_udf("rule string, verdict string")
    def decide(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        keys, text = rules.open()
        digests = keys["digest"]
        wanted = [list(_candidates(h, p, rules.path_sizes, rules.host_labels)) for h, p in zip(hosts, paths)]
        row = np.repeat(np.arange(len(wanted)), [len(w) for w in wanted])
        flat = [w.encode() for each in wanted for w in each]
        asked = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in flat), np.uint64, len(flat))
        first, last = np.searchsorted(digests, asked, "left"), np.searchsorted(digests, asked, "right")
        found: dict[int, tuple[str, str]] = {}
        for i in np.flatnonzero(first < last):
            for key in keys[first[i] : last[i]]:
                if row[i] not in found and text[key["start"] : key["start"] + key["size"]].tobytes() == flat[i]:
                    found[row[i]] = flat[i].decode(), BLOCK if key["block"] else ALLOW
        return pd.DataFrame([found.get(i, (None, ALLOW)) for i in range(len(wanted))], columns=["rule", "verdict"])

    parts = pages.withColumns({"_host": host(F.col(url)), "_path": path(F.col(url))})
    decided = parts.withColumn("_rule", decide("_host", "_path"))
    verdict = F.struct(F.col("_host").alias("host"), F.col("_path").alias("path"), "_rule.rule", "_rule.verdict")
    return decided.withColumn("_url", verdict).drop("_host", "_path", "_rule")
