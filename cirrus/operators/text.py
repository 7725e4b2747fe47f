"""Text corpora: tokens split on single spaces, and token counts.

Tokens keep case, punctuation and Unicode form; only U+0020 separates. Empty pieces at the start of
a line and between two spaces are tokens, trailing ones are not, an empty line is one empty token
and a line of spaces only has none.

Counting is a ``groupBy("word").count()``: each scan task combines its own tokens first, so even the
most frequent word shuffles one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.functions.text import split_keep_inner


def tokenize(lines: DataFrame, line_col: str = "line", keep: Sequence[str] | None = None) -> DataFrame:
    """One row per token: the carried columns (default all but `line_col`), pos (0-based) and word."""
    carried = list(keep) if keep is not None else [c for c in lines.columns if c != line_col]
    return lines.select(*carried, F.posexplode(split_keep_inner(F.col(line_col))).alias("pos", "word"))


def word_count(tokens: DataFrame) -> DataFrame:
    """(word, n): occurrences of each distinct token, compared by exact characters."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_words(tokens: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """One row: distinct_words, a HyperLogLog++ estimate of the number of distinct tokens with
    relative standard deviation `relative_sd`, and tokens, the exact token count.

    One pass with fixed-size sketches per task: no shuffle of the vocabulary.
    """
    return tokens.agg(
        F.approx_count_distinct("word", rsd=relative_sd).cast("bigint").alias("distinct_words"),
        F.count(F.lit(1)).alias("tokens"),
    )


def word_pairs(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(word, next_word, n): how often each word is followed by another in the same line.

    Empty tokens are skipped, so two words with several spaces between them are neighbours.
    """
    words = lines.select(F.filter(split_keep_inner(F.col(line_col)), lambda w: w != F.lit("")).alias("words"))
    pairs = words.select(F.explode(F.arrays_zip("words", F.expr("slice(words, 2, size(words))"))).alias("p"))
    pairs = pairs.select(F.col("p")["words"].alias("word"), F.col("p")["1"].alias("next_word"))
    return pairs.filter(F.col("next_word").isNotNull()).groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("n"))


def pair_lift(pairs: DataFrame) -> DataFrame:
    """Add lift to (word, next_word, n): how many times more often the pair occurs than by chance.

    lift = n * T / (a * b), with T all pair occurrences, a those with this word first and b those with this
    word second. `pairs` is read four times, so it should be a stored table.
    """
    total = pairs.agg(F.sum("n")).first()[0] or 0
    first = pairs.groupBy("word").agg(F.sum("n").cast("double").alias("a"))
    second = pairs.groupBy("next_word").agg(F.sum("n").cast("double").alias("b"))
    lift = F.col("n") * F.lit(float(total)) / (F.col("a") * F.col("b"))
    return pairs.join(first, "word").join(second, "next_word").select("word", "next_word", "n", lift.alias("lift"))


def word_count_report(counts: DataFrame) -> DataFrame:
    """``word<TAB>n`` lines, keeping the word as a sort column."""
    return counts.select(F.col("word"), F.concat(F.col("word"), F.lit("\t"), F.col("n").cast("string")).alias("line"))
