"""Quality filter by weak supervision.

Each text is measured once. Rules turn the measures into votes for or against it, or abstain. How far
each rule can be trusted is estimated from all texts (see `votes`), and a text stays when its
posterior probability of being good is high enough. Two hard limits come before the votes: texts of a
few words and texts that mostly repeat themselves always go.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cirrus.llm import votes
from cirrus.llm.words import repeated_words
from cirrus.sources import storage

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper_words", "n_stutters", "n_exclamations", "n_noisy_words",
)
SYMBOLS = b"#*$%&|<>"
#: A word that is a lone ASCII punctuation mark, or that ends in two of them.
NOISY_WORD = re.compile(rb"(?:(?<!\S)|[!-/:-@\[-`{-~])[!-/:-@\[-`{-~](?!\S)")
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def measure(raw: bytes | None) -> tuple[int, ...]:
    """The counts named in `MEASURES` of one UTF-8 text; a null text counts as empty."""
    raw = raw or b""
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    upper = sum(map(str.isupper, (text := b" ".join(words).decode()).split(" "))) if words else 0
    return (
        len(words),
        len(text) - len(words) + 1 if words else 0,
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words, WINDOW),
        len(lines),
        upper,
        sum(map(bytes.__eq__, words[1:], words)),
        raw.count(b"!"),
        len(NOISY_WORD.findall(raw)),
    )


@F.pandas_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def _measures(text: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(list(map(measure, text)), columns=list(MEASURES))


def with_measures(docs: DataFrame, into: str, text: str = "text") -> DataFrame:
    """`docs` with a struct column `into` that holds the measures of the text."""
    return docs.withColumn(into, _measures.asNondeterministic()(F.col(text).cast("binary")))


def base_failed(m: Column) -> Column:
    """Too few words, or too many of them inside repeated five-word windows."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def rules(m: Column) -> dict[str, Column]:
    """The votes: each rule has a level that speaks for a text and one that speaks against it."""

    def share(part: str, of: str, good: float, bad: float) -> Column:
        ratio = m[part] / F.greatest(m[of], F.lit(1))
        return F.when(ratio >= bad, -1).when(ratio <= good, 1).otherwise(0)

    length = m["word_chars"] / F.greatest(m["n_words"], F.lit(1))
    return {
        "few_symbols": share("n_symbols", "n_words", 0.02, 0.1),
        "few_capitals": share("n_upper_words", "n_words", 0.1, 0.4),
        "few_exclamations": share("n_exclamations", "n_words", 0.05, 0.3),
        "plain_words": share("n_noisy_words", "n_words", 0.05, 0.25),
        "few_stutters": share("n_stutters", "n_words", 0.05, 0.15),
        "new_lines": share("n_dup_lines", "n_lines", 0.1, 0.5),
        "new_phrases": share("n_repeat_words", "n_words", 0.05, 0.15),
        "word_length": F.when((length < 2.5) | (length > 15), -1).when(length.between(3.5, 10), 1).otherwise(0),
    }


def _votes(measured: DataFrame, into: str, prefix: str) -> tuple[DataFrame, list[str]]:
    columns = {prefix + k: v for k, v in rules(F.col(into)).items()}
    return measured.withColumns(columns), list(columns)


def fit_rules(measured: DataFrame, measures: str = "_measures") -> votes.VoteModel:
    """Estimate how far each rule can be trusted, over all measured texts that pass the hard limits."""
    voted, names = _votes(measured.filter(~base_failed(F.col(measures))), measures, "_vote_")
    return votes.fit(voted, names)


def judge(measured: DataFrame, model: votes.VoteModel, measures: str = "_measures", threshold: float = 0.5) -> DataFrame:
    """`measured` with a struct column `_quality` in place of the measures: these, `base_failed`, `probability`
    and `kept`.

    A null text is judged like an empty one, which has too few words. Repeated rows are judged alike.
    """
    voted, names = _votes(measured, measures, "_vote_")
    failed = base_failed(F.col(measures))
    p = model.probability()
    out = F.struct(
        *(F.col(f"{measures}.{m}") for m in MEASURES),
        failed.alias("base_failed"),
        p.alias("probability"),
        (~failed & (p >= threshold)).alias("kept"),
    )
    return voted.withColumn("_quality", out).drop(measures, *names)


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of `docs` whose text passes, with unchanged columns, whatever their names.

    Texts within the hard limits are stored with their measures, first to fit the rules and then to judge them.
    """
    rows = with_measures(docs.select(F.struct("*").alias("row"), F.col(text).alias("text")), "_measures").drop("text")
    path = storage.shared_work_dir(docs.sparkSession, "measured-texts")
    rows = storage.stored(rows.filter(~base_failed(F.col("_measures"))), path)
    return judge(rows, fit_rules(rows)).filter("_quality.kept").select("row.*")
