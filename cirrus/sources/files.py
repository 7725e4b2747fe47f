"""Readers for raw text files: by-year CSV files, text corpora and compressed page dumps.

All of them use Spark's text source, which splits large files across tasks (bzip2 is splittable)
and decompresses by file extension. The file each line came from is taken from the scan's hidden
``_metadata`` column, so it costs no extra pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cirrus.sources import storage


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    file_col: str = "source_file",
    line_col: str = "line",
    glob: str | None = None,
) -> DataFrame:
    """One row per line of every file under `paths` (files or folders, searched recursively).

    `glob`, such as ``"*.bz2"``, keeps only matching file names.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.text(_as_list(paths))
    return raw.select(
        F.col("_metadata.file_path").alias(file_col),
        F.col("value").alias(line_col),
    )


def read_numbered_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    file_col: str = "source_file",
    line_col: str = "line",
    glob: str | None = None,
) -> DataFrame:
    """As :func:`read_lines`, with line_no, the 1-based position of each line in its file.

    Large files are read in several splits, which don't know how many lines come before them. So the lines of all
    splits are counted first, and their running sum over each file is added to the position within the split.
    That reads the files twice, but moves no line between tasks: Spark sends the small table of splits to them.
    Files must not change in between.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    # ids rise by one from line to line of a split, from wherever its task begins it
    lines = reader.text(_as_list(paths)).select(
        F.col("_metadata.file_path").alias(file_col),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias(line_col),
    )
    earlier = Window.partitionBy(file_col).orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy(file_col, "_split").agg(F.min("_id").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = F.coalesce(F.sum("lines").over(earlier), F.lit(0))
    path = storage.shared_work_dir(spark, "line-counts")
    splits.select(file_col, "_split", (before + 1 - F.col("first")).alias("_shift")).write.parquet(path)
    numbered = lines.join(spark.read.parquet(path), [file_col, "_split"])
    return numbered.select(file_col, (F.col("_id") + F.col("_shift")).alias("line_no"), line_col)


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """(path) of every file under `paths`; the files are not read."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(_as_list(paths)).select("path")


def read_weather_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """(source_file, line) from headerless by-year CSV files; several paths form one input."""
    return read_lines(spark, paths, "source_file", "line")


def read_weather_deliveries(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """(source_file, line_no, loaded_at, line) from by-year CSV files, for jobs in which later lines win.

    loaded_at is the time the file was last changed. line_no is no number here but a pair that orders the
    lines of a file: where the split starts that holds the line, and the line's place in it.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(_as_list(paths))
    return raw.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.struct(
            F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place")
        ).alias("line_no"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
        F.col("value").alias("line"),
    )


def read_text_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """(source_file, line) from plain text files."""
    return read_lines(spark, paths, "source_file", "line")


def read_page_dump_files(
    spark: SparkSession, paths: str | Sequence[str], glob: str = "*.bz2", numbered: bool = False
) -> DataFrame:
    """(dump_file, record) from compressed page dump chunks, one record per line; with `numbered`, also line_no."""
    read = read_numbered_lines if numbered else read_lines
    return read(spark, paths, "dump_file", "record", glob=glob)
