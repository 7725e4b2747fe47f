"""Text sinks: one DataFrame column of lines written as text part files.

Writes use Spark's save modes: by default the job fails when the output folder exists, and
``overwrite=True`` replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lines(
    lines: DataFrame,
    path: str,
    overwrite: bool = False,
    line_col: str = "line",
    parts: int | None = None,
    sort_col: str | None = None,
    single_file: bool = False,
) -> None:
    """Write `line_col` as text.

    `parts` hash-partitions the rows on `sort_col` (or the line) into that many part files;
    `sort_col` orders the lines inside each part file; `single_file` writes one ordered file, for
    small results such as a top-k list.
    """
    frame = lines
    order = sort_col or line_col
    if single_file:
        frame = frame.repartition(1).sortWithinPartitions(order)
    elif parts is not None:
        frame = frame.repartition(parts, F.col(order)).sortWithinPartitions(order)
    elif sort_col is not None:
        frame = frame.sortWithinPartitions(order)
    frame.select(F.col(line_col).alias("value")).write.mode("overwrite" if overwrite else "errorifexists").text(path)


def read_report(spark: SparkSession, path: str, line_col: str = "line") -> DataFrame:
    """The lines of every part file under `path`."""
    return spark.read.text(path).select(F.col("value").alias(line_col))
