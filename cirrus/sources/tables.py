"""Named raw tables kept as Parquet files in one folder.

Each table is ``<folder>/<name>.parquet``. Readers return lazy DataFrames, so filters and column
selections of later operators reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WEATHER_LINES = "weather_lines"
SUMMARY_SNAPSHOT = "summary_snapshot"
CORPUS_LINES = "corpus_lines"
PAGE_DUMP = "page_dump"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def weather_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(source_file, line_no, loaded_at, line): one row per line of a by-year CSV file."""
    return read_table(spark, folder, WEATHER_LINES)


def summary_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Stored per-station sums and counts from an earlier load."""
    return read_table(spark, folder, SUMMARY_SNAPSHOT)


def corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(source_file, line_no, line): one row per line of a text file."""
    return read_table(spark, folder, CORPUS_LINES)


def page_dump(spark: SparkSession, folder: str) -> DataFrame:
    """(dump_file, line_no, record): one row per line of a decompressed page dump chunk."""
    return read_table(spark, folder, PAGE_DUMP)
