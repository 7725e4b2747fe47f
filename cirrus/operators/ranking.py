"""Top-k selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cirrus.functions.numbers import double_text

TOP_K = 100


def top_k(ranks: DataFrame, k: int = TOP_K, name_col: str = "page", rank_col: str = "rank") -> DataFrame:
    """(position, name, rank): the k highest ranks, ties settled by name descending.

    Spark plans ``orderBy().limit()`` as a per-task top-k followed by a merge of k rows per task, so
    no task sorts the whole input; the position is then numbered over those k rows only.
    """
    by_rank = F.col(rank_col).desc(), F.col(name_col).desc()
    best = ranks.select(name_col, rank_col).orderBy(*by_rank).limit(k)
    order = Window.orderBy(*by_rank)
    return best.select(
        F.row_number().over(order).cast("int").alias("position"), F.col(name_col), F.col(rank_col)
    )


# Text layouts of a ranked list: "rank,page", "(rank,page)" and "rank page".
RANKING_LAYOUTS = ("comma", "tuple", "space")


def ranking_lines(top: DataFrame, layout: str = "tuple", name_col: str = "page", rank_col: str = "rank") -> DataFrame:
    """(position, line) for a ranked list; the rank is written as its shortest round-trip text."""
    rank = double_text(F.col(rank_col))
    name = F.col(name_col)
    if layout == "comma":
        line = F.concat(rank, F.lit(","), name)
    elif layout == "tuple":
        line = F.concat(F.lit("("), rank, F.lit(","), name, F.lit(")"))
    elif layout == "space":
        line = F.concat(rank, F.lit(" "), name)
    else:
        raise ValueError(f"layout must be one of {RANKING_LAYOUTS}")
    return top.select("position", line.alias("line"))
