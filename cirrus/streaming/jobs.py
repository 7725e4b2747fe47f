"""Streaming word counts and station aggregates over folders where files keep arriving.

Each job reads new files with Spark's file stream source (oldest modification time first, at most
`files_per_batch` files per micro-batch), aggregates them with a stateful streaming aggregation kept
in the checkpoint, and adds the changed keys to a result table
(:mod:`cirrus.streaming.tables`). No watermark is set: a late reading updates its own year however
late it arrives, and the state holds one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.operators import text as T
from cirrus.operators import weather as W
from cirrus.streaming.tables import read_current, run_available

FILES_PER_BATCH = 1000


def _stream_lines(spark: SparkSession, input_glob: str, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.format("text")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(input_glob)
        .select(F.col("value").alias("line"))
    )


def word_count_stream(
    spark: SparkSession, input_glob: str, table_path: str, checkpoint_path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame | None:
    """Bring the (word, n) table up to date with every text file available now."""
    tokens = T.tokenize(_stream_lines(spark, input_glob, files_per_batch), keep=[])
    run_available(T.word_count(tokens), ["word"], table_path, checkpoint_path)
    return read_current(spark, table_path)


def _stream_readings(spark: SparkSession, input_glob: str, files_per_batch: int) -> DataFrame:
    return W.parse_readings(_stream_lines(spark, input_glob, files_per_batch), keep=[])


def station_summaries_stream(
    spark: SparkSession, input_glob: str, table_path: str, checkpoint_path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame | None:
    """Bring the per-station TMIN/TMAX sums and counts up to date with every file available now."""
    summaries = W.summarize(_stream_readings(spark, input_glob, files_per_batch))
    run_available(summaries, ["station_id"], table_path, checkpoint_path)
    return read_current(spark, table_path)


def station_min_max_means_stream(
    spark: SparkSession, input_glob: str, table_path: str, checkpoint_path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame | None:
    """Bring the per-station mean TMIN and TMAX up to date with every file available now."""
    means = W.station_min_max_means(_stream_readings(spark, input_glob, files_per_batch))
    run_available(means, ["station_id"], table_path, checkpoint_path)
    return read_current(spark, table_path)


def station_year_means_stream(
    spark: SparkSession, input_glob: str, table_path: str, checkpoint_path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame | None:
    """Bring the per-station, per-year means up to date; late readings update their own year."""
    means = W.station_year_means(_stream_readings(spark, input_glob, files_per_batch))
    run_available(means, ["station_id", "year"], table_path, checkpoint_path)
    return read_current(spark, table_path)
