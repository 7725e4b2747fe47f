"""Recognise known licence texts by a digest of their canonical form.

Two copies of a licence differ in case, line breaks, punctuation, copyright statements and spelling. All that is
normalised away before a text is hashed, so an equality join with the digests of known licences finds every
copy. Texts are matched as a whole; `passages` cuts out the parts of a document that may be a licence.
"""

from __future__ import annotations

import json
import pkgutil
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence texts use interchangeably, and the form they are compared in.
EQUIVALENT = {
    "licence": "license", "licenced": "licensed", "sub-license": "sublicense", "sub license": "sublicense",
    "copyright holder": "copyright owner", "copyright holders": "copyright owner", "copyright owners": "copyright owner",
    "non-commercial": "noncommercial", "per cent": "percent", "https": "http", "merchantibility": "merchantability",
    "organisation": "organization", "favour": "favor", "behaviour": "behavior", "whilst": "while", "v": "version",
}

#: SPDX identifier and text of known licences and licence notices, from the table beside this module.
KNOWN = tuple((r["license"], r["text"]) for r in map(json.loads, pkgutil.get_data(__package__, "licenses.jsonl").decode().split("\n")[:-1]))
MIT = next(text for name, text in KNOWN if name == "MIT")

_YEAR = r"(?:[0-9]{4}|[\[<{]?(?:yyyy|year)\b)"
_MARK = (
    rf"(?:(?i:copyright)\s*(?:©|(?i:\(c\)))|©|(?i:\(c\)|\bcopyright)[ \t]*{_YEAR}"
    r"|\b(?i:copyright(?: by)?)[ \t]+(?:\p{Lu}\S*[ \t]+){1,6}[0-9]{4})"
)
#: What follows a copyright statement where neither a full stop nor a line break ends it.
_OPENING = (
    r"(?i:permission (?:is hereby|to use)|redistribution and use|(?:re)?licensed under|released under|distributed under|all rights reserved"
    r"|everyone is permitted|this (?:program|software|work|file|library|source|project) )"
)
#: Mark, years and holder, up to the end of the sentence or line. The full stop of an initial or of "Inc." ends no sentence.
STATEMENT = rf"{_MARK}[^\n]*?(?:(?=\n|\z|\b{_OPENING})|(?<=[\p{{L}}\p{{N}})>]{{2}})(?<!\b(?:Inc|Ltd|Corp|Co|Jr|Dr|St))\.(?=\s|\z))"


def canonical(text: Column) -> Column:
    """The form in which texts are compared: words in lower case, without copyright statements or punctuation."""
    lower = F.lower(text)
    marked = lower.contains("copyright") | lower.contains("©") | lower.contains("(c)")  # most texts need no search
    lines = F.when(marked, F.regexp_replace(text, STATEMENT, " ")).otherwise(text)
    lines = F.when(lower.contains("all rights"), F.regexp_replace(lines, r"(?i)\ball rights reserved\b", " ")).otherwise(lines)
    out = F.concat(F.lit(" "), F.regexp_replace(F.lower(lines), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for old, new in sorted(EQUIVALENT.items(), key=lambda x: -len(x[0])):
        out = F.replace(out, F.lit(f" {old.replace('-', ' ')} "), F.lit(f" {new} "))
    return F.trim(out)


#: Known texts, of some hundred bytes each, up to which their digests are broadcast.
SMALL = 50_000


def digest(text: Column) -> Column:
    """Digest of the canonical form; null for a text without words."""
    return F.sha2(F.nullif(canonical(text), F.lit("")), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license, text) of `KNOWN`, each text also without line breaks."""
    flat = [(name, " ".join(text.split())) for name, text in KNOWN]
    return spark.createDataFrame([*KNOWN, *flat], "license string, text string")


def recognise(texts: DataFrame, known: DataFrame, text: str = "text", into: str = "_license") -> DataFrame:
    """`texts` with the licence that each whole text is, or null.

    Null texts and texts without words are no licence. If a text is known under several names, the first in
    alphabetical order is given. Up to `SMALL` known texts are sent to all tasks, and `texts` stay where they are.
    """
    names = known.select(F.col("license"), digest(F.col("text")).alias("_digest")).filter("_digest is not null")
    names = names.groupBy("_digest").agg(F.min("license").alias(into))
    if names.count() <= SMALL:
        names = F.broadcast(names)
    return texts.withColumn("_digest", digest(F.col(text))).join(names, "_digest", "left").drop("_digest")


def _alike(blocks: list[str], shapes: dict[str, set[int]]) -> list[str]:
    """The runs of neighbouring blocks that begin with the first word of a known text and have as many words."""
    blocks = [b for b in blocks if b]
    starts = [0, *accumulate(b.count(" ") + 1 for b in blocks)]
    block_at = {start: i for i, start in enumerate(starts)}
    ends = ((i, block_at.get(starts[i] + n)) for i, b in enumerate(blocks) for n in shapes.get(b.split(" ", 1)[0], ()))
    return [" ".join(blocks[i:j]) for i, j in ends if j is not None]


def passages(text: Column, known: DataFrame) -> Column:
    """The canonical forms of those blocks, and runs of neighbouring blocks, that are as long as a known text.

    Blocks end at lines without letters and digits. Null for a null text.
    """
    shapes: dict[str, set[int]] = {}
    for (form,) in known.select(canonical(F.col("text"))).distinct().collect():
        if form:
            shapes.setdefault(form.split(" ", 1)[0], set()).add(form.count(" ") + 1)

    @F.pandas_udf("array<string>")
    def cut(texts: pd.Series) -> pd.Series:
        return pd.Series([None if blocks is None else _alike(blocks, shapes) for blocks in texts], dtype=object)

    return cut(F.transform(F.split(text, r"\n[^\p{L}\p{N}\n]*(?=\n)"), canonical))
