"""Whole weather jobs: raw files or lines in, stored tables or text reports out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.functions.numbers import double_text, double_text_or
from cirrus.operators import climate
from cirrus.operators import weather as W
from cirrus.sources import files, reports, storage

NULL_MARKER = "None"


def station_tmax_report(means: DataFrame, separator: str = " : ", mean_col: str = "mean_tmax") -> DataFrame:
    """``station : mean`` lines (or ``station:mean`` with ``separator=":"``) from (station_id, mean)."""
    return means.select(F.concat(F.col("station_id"), F.lit(separator), double_text(F.col(mean_col))).alias("line"))


def station_min_max_report(means: DataFrame, null_marker: str = NULL_MARKER) -> DataFrame:
    """``station<TAB>,min,max`` lines from (station_id, mean_tmin, mean_tmax)."""
    return means.select(
        F.concat(
            F.col("station_id"),
            F.lit("\t,"),
            double_text_or(F.col("mean_tmin"), null_marker),
            F.lit(","),
            double_text_or(F.col("mean_tmax"), null_marker),
        ).alias("line")
    )


def station_year_series_report(year_means: DataFrame, null_marker: str = NULL_MARKER) -> DataFrame:
    """``station, [ (year, min,max,)(...)]`` lines from (station_id, year, mean_tmin, mean_tmax).

    Each year's entry is formatted before grouping, so the per-station step only orders and joins
    short strings.
    """
    missing = F.lit(f"{null_marker} ,")
    entry = F.concat(
        F.lit("("),
        F.col("year").cast("string"),
        F.lit(", "),
        F.coalesce(F.concat(double_text(F.col("mean_tmin")), F.lit(",")), missing),
        F.coalesce(F.concat(double_text(F.col("mean_tmax")), F.lit(",)")), F.lit(f"{null_marker} ,)")),
    )
    per_station = year_means.select("station_id", F.struct(F.col("year").cast("int").alias("year"), entry.alias("text")).alias("e")).groupBy(
        "station_id"
    ).agg(F.sort_array(F.collect_list("e")).alias("entries"))
    return per_station.select(
        F.concat(
            F.col("station_id"),
            F.lit(", [ "),
            F.array_join(F.transform("entries", lambda e: e["text"]), ""),
            F.lit("]"),
        ).alias("line")
    )


def _file_readings(spark: SparkSession, input_paths: str | Sequence[str]) -> DataFrame:
    return W.parse_readings(files.read_weather_files(spark, input_paths), keep=["source_file"])


def station_tmax_report_job(
    spark: SparkSession, input_paths: str | Sequence[str], output_path: str, overwrite: bool = False
) -> DataFrame:
    """Read all by-year files as one input, compute mean TMAX per station, write ``id : mean`` lines."""
    report = station_tmax_report(W.station_mean(_file_readings(spark, input_paths), "TMAX"))
    reports.write_lines(report, output_path, overwrite=overwrite)
    return reports.read_report(spark, output_path)


def station_min_max_report_job(
    spark: SparkSession, input_paths: str | Sequence[str], output_path: str, overwrite: bool = False
) -> DataFrame:
    """Read all by-year files, compute mean TMIN and TMAX per station, write ``id<TAB>,min,max`` lines."""
    report = station_min_max_report(W.station_min_max_means(_file_readings(spark, input_paths)))
    reports.write_lines(report, output_path, overwrite=overwrite)
    return reports.read_report(spark, output_path)


def station_year_series_report_job(
    spark: SparkSession, input_paths: str | Sequence[str], output_path: str, overwrite: bool = False
) -> DataFrame:
    """Read all by-year files, write each station's yearly mean series as one line."""
    report = station_year_series_report(W.station_year_means(_file_readings(spark, input_paths)))
    reports.write_lines(report, output_path, overwrite=overwrite)
    return reports.read_report(spark, output_path)


def station_means_for_file_year_job(spark: SparkSession, by_year_root: str, file_year: int) -> DataFrame:
    """Mean TMIN and TMAX per station over one year's delivered files, reading only that year's folder.

    `by_year_root` holds one folder per delivery year (``<root>/<YYYY>/...``); the other years'
    files are never listed or opened.
    """
    year_folder = f"{by_year_root.rstrip('/')}/{int(file_year):04d}"
    return W.station_min_max_means(_file_readings(spark, year_folder))


def write_readings_by_year_job(spark: SparkSession, readings: DataFrame, table_path: str) -> DataFrame:
    """Store readings partitioned by year, replacing the table; return (year, readings) per partition.

    Rows are range-partitioned on the year and the line identity before writing, so a year is spread
    over several tasks and each task writes few files.
    """
    order = [c for c in ("year", "source_file", "line_no", "station_id") if c in readings.columns]
    (
        readings.repartitionByRange(*order)
        .sortWithinPartitions("year")
        .write.mode("overwrite")
        .partitionBy("year")
        .parquet(table_path)
    )
    stored = spark.read.parquet(table_path)
    return stored.groupBy(F.col("year").cast("int").alias("year")).agg(F.count(F.lit(1)).alias("readings"))


def store_station_days(lines: DataFrame, output_path: str, overwrite: bool = False) -> DataFrame:
    """Store the clean daily table of weather lines and, apart from it, the readings left out.

    ``<output>/days`` holds one row per station and day, partitioned by year; ``<output>/left_out`` holds the
    flagged, missing and superseded readings with their reason. Returns the stored days.
    """
    spark, root = lines.sparkSession, output_path.rstrip("/")
    mode = "overwrite" if overwrite else "errorifexists"
    stored = storage.shared_work_dir(spark, "latest-readings")
    readings = W.day_readings(lines)
    W.latest_readings(readings).write.parquet(stored)
    latest = spark.read.parquet(stored)
    days = W.station_days(latest).withColumn("year", F.year("obs_date"))
    days = days.repartitionByRange("year", "station_id", "obs_date")
    days.write.mode(mode).partitionBy("year").parquet(f"{root}/days")
    W.readings_left_out(readings, latest).write.mode(mode).parquet(f"{root}/left_out")
    storage.delete_own(spark, stored)
    return spark.read.parquet(f"{root}/days").drop("year")


def station_days_job(
    spark: SparkSession, input_paths: str | Sequence[str], output_path: str, overwrite: bool = False
) -> DataFrame:
    """Read all by-year files as one input and store the clean daily table (see :func:`store_station_days`)."""
    return store_station_days(files.read_weather_deliveries(spark, input_paths), output_path, overwrite)


def store_month_anomalies(lines: DataFrame, output_path: str, overwrite: bool = False) -> DataFrame:
    """Store how far each month at each station was from normal, from the clean days of weather lines."""
    days = W.station_days(W.latest_readings(W.day_readings(lines)))
    W.month_anomalies(days).write.mode("overwrite" if overwrite else "errorifexists").parquet(output_path)
    return lines.sparkSession.read.parquet(output_path)


def station_month_anomalies_job(
    spark: SparkSession, input_paths: str | Sequence[str], output_path: str, overwrite: bool = False
) -> DataFrame:
    """Read all by-year files as one input and store each month's distance from normal."""
    return store_month_anomalies(files.read_weather_deliveries(spark, input_paths), output_path, overwrite)


def _clean_days(lines: DataFrame) -> DataFrame:
    return W.station_days(W.latest_readings(W.day_readings(lines)))


def store_station_breaks(lines: DataFrame, output_path: str, overwrite: bool = False) -> DataFrame:
    """Store where each station's monthly series of TMIN and TMAX most likely shifts, from weather lines."""
    breaks = climate.series_breaks(W.month_anomalies(_clean_days(lines)))
    breaks.write.mode("overwrite" if overwrite else "errorifexists").parquet(output_path)
    return lines.sparkSession.read.parquet(output_path)


def station_breaks_job(
    spark: SparkSession, input_paths: str | Sequence[str], output_path: str, overwrite: bool = False
) -> DataFrame:
    """Read all by-year files as one input and store the break of each station's series."""
    return store_station_breaks(files.read_weather_deliveries(spark, input_paths), output_path, overwrite)


def store_heat_waves(lines: DataFrame, output_path: str, overwrite: bool = False) -> DataFrame:
    """Store every heat wave at every station, from weather lines."""
    climate.heat_waves(_clean_days(lines)).write.mode("overwrite" if overwrite else "errorifexists").parquet(output_path)
    return lines.sparkSession.read.parquet(output_path)


def station_heat_waves_job(
    spark: SparkSession, input_paths: str | Sequence[str], output_path: str, overwrite: bool = False
) -> DataFrame:
    """Read all by-year files as one input and store their heat waves."""
    return store_heat_waves(files.read_weather_deliveries(spark, input_paths), output_path, overwrite)


def station_quantiles_job(
    spark: SparkSession, input_paths: str | Sequence[str], store_path: str, overwrite: bool = False
) -> DataFrame:
    """Add the by-year files that are new to a store of quantile sketches, and return its quantiles.

    Files are told apart by path; only new ones are read. Each run writes a version ``<store>/v=<n>`` with
    ``sketches``, ``files`` (all that were merged) and ``quantiles``, and then moves ``<store>/_current`` to it. So a
    run that stops midway changes nothing, and a repeated one counts no file twice. With `overwrite`, the
    new version holds the given files only.
    """
    root = store_path.rstrip("/")
    version = int(storage.read_marker(spark, f"{root}/_current")) if storage.exists(spark, f"{root}/_current") else 0
    earlier, target = f"{root}/v={version}", f"{root}/v={version + 1}"
    found = files.list_files(spark, input_paths)
    merged = spark.read.parquet(f"{earlier}/files") if version and not overwrite else found.limit(0)
    new = [r.path for r in found.join(merged, "path", "left_anti").collect()]  # Spark lists a scan's files here anyway
    if not new and version and not overwrite:
        return spark.read.parquet(f"{earlier}/quantiles")
    read = W.parse_readings(files.read_weather_files(spark, new), keep=[]) if new else None
    sketches = [climate.value_sketches(read)] if new else []
    if version and not overwrite:
        sketches.append(spark.read.parquet(f"{earlier}/sketches"))
    if not sketches:
        raise FileNotFoundError(f"no files under {input_paths}")
    climate.merge_sketches(*sketches).write.mode("overwrite").parquet(f"{target}/sketches")
    names = spark.createDataFrame([(name,) for name in new], "path string")
    merged.unionByName(names).write.mode("overwrite").parquet(f"{target}/files")
    quantiles = climate.sketched_quantiles(spark.read.parquet(f"{target}/sketches"))
    quantiles.write.mode("overwrite").parquet(f"{target}/quantiles")
    storage.write_marker(spark, f"{root}/_current", str(version + 1))
    return spark.read.parquet(f"{target}/quantiles")


def load_audit(weather_lines: DataFrame) -> DataFrame:
    """Per delivered file: loaded_at, lines, readings, rejects, late readings and repeated lines."""
    line = F.col("line")
    readable = W.line_is_readable(line)
    year = W.line_year(line)
    late = readable & year.isNotNull() & (year != W.file_year(F.col("source_file")))
    return weather_lines.groupBy("source_file").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(readable, F.lit(1))).alias("readings"),
        F.count(F.when(~readable, F.lit(1))).alias("rejects"),
        F.count(F.when(late, F.lit(1))).alias("late_readings"),
        (F.count(F.lit(1)) - F.countDistinct(line)).alias("repeated_lines"),
    )


def upsert_snapshot_job(
    spark: SparkSession,
    lines: DataFrame,
    store_path: str,
    initial_snapshot: DataFrame | None = None,
) -> DataFrame:
    """Merge the summaries of not-yet-merged source files into a stored per-station snapshot.

    Store layout: ``<store>/v=<n>/snapshot`` and ``<store>/v=<n>/ledger`` (merged source files),
    and ``<store>/_current`` naming the last complete version. A version is written in full before
    ``_current`` moves to it, so a stopped job leaves the previous version in force, and a re-run
    skips every file already in the ledger.
    """
    current_marker = f"{store_path.rstrip('/')}/_current"
    if storage.exists(spark, current_marker):
        version = int(storage.read_marker(spark, current_marker).strip())
        base = f"{store_path.rstrip('/')}/v={version}"
        snapshot = spark.read.parquet(f"{base}/snapshot")
        ledger = spark.read.parquet(f"{base}/ledger")
    else:
        version = 0
        if initial_snapshot is None:
            raise ValueError("the store is empty; pass the initial snapshot")
        snapshot = initial_snapshot.select(*W.SUMMARY_COLUMNS)
        ledger = spark.createDataFrame([], "source_file string")
    target = f"{store_path.rstrip('/')}/v={version + 1}"
    # The files to merge are listed once and stored, so a file that arrives meanwhile waits for the next run.
    new_files = lines.select("source_file").distinct().join(ledger, "source_file", "left_anti")
    new_files.write.mode("overwrite").parquet(f"{target}/new_files")
    new_files = spark.read.parquet(f"{target}/new_files")
    new_lines = lines.join(new_files, "source_file", "left_semi")
    merged = W.merge_summaries(snapshot, W.summarize(W.parse_readings(new_lines)))
    merged.write.mode("overwrite").parquet(f"{target}/snapshot")
    ledger.unionByName(new_files).write.mode("overwrite").parquet(f"{target}/ledger")
    storage.write_marker(spark, current_marker, str(version + 1))
    return spark.read.parquet(f"{target}/snapshot")
