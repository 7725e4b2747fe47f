"""A full-text index of pages: which pages use a term, how often, and how telling it is for them."""

from __future__ import annotations

import unicodedata
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.functions.xhtml import content_text
from cirrus.operators.pages import on_each_page, spread_for_parsing


class _Blanks(dict):
    """For str.translate: every character but letters, marks and digits becomes a space."""

    def __missing__(self, code: int) -> int:
        self[code] = code if unicodedata.category(chr(code))[0] in "LMN" else 32
        return self[code]


def terms(text: str, blanks: dict[int, int]) -> list[str]:
    """The terms of a text: runs of letters, marks and digits, in Unicode form NFC and lower case."""
    return unicodedata.normalize("NFC", text).lower().translate(blanks).split()


def count_terms(pages: DataFrame) -> DataFrame:
    """(page, terms) of the well-formed pages in (page, html): a map from each term to its occurrences."""

    blanks = _Blanks()

    def count(html: str | None) -> dict[str, int] | None:
        text = content_text(html)
        return None if text is None else dict(Counter(terms(text, blanks)))

    counted = on_each_page(count, "map<string, bigint>").alias("terms")
    return spread_for_parsing(pages.select("page", "html")).select("page", counted).filter("terms is not null")


def term_uses(counted: DataFrame) -> DataFrame:
    """(term, page, n) from :func:`count_terms`, adding up the records of a page."""
    uses = counted.select("page", F.explode("terms").alias("term", "n"))
    return uses.groupBy("term", "page").agg(F.sum("n").alias("n"))


def weigh_terms(uses: DataFrame, total_pages: int) -> DataFrame:
    """Add pages, the number of pages using the term, and weight = n * ln(total_pages / pages).

    `uses` is read twice, so it should be a stored table.
    """
    pages = uses.groupBy("term").agg(F.count(F.lit(1)).alias("pages"))
    weight = F.col("n") * F.log(F.lit(float(total_pages)) / F.col("pages"))
    return uses.join(pages, "term").select("term", "page", "n", "pages", weight.alias("weight"))
