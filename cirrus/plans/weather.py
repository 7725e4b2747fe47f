"""Weather queries over the ``weather_lines`` and ``summary_snapshot`` tables.

The DuckDB statements below state independently what several of these queries return; they run over
views named after the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.operators import weather as W
from cirrus.sources import storage, tables

# DuckDB: raw lines parsed as the readers here parse them (trim U+0000-U+0020, decimal field 3).
PARSED_LINES_SQL = r"""
WITH split_lines AS (
  SELECT source_file, line_no, loaded_at, line, string_split(line, ',') AS f FROM weather_lines
), trimmed AS (
  SELECT source_file, line_no, loaded_at, line, len(f) AS n_fields,
         regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f0,
         regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
         regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3
  FROM split_lines
), judged AS (
  SELECT *, n_fields >= 4 AND coalesce(regexp_full_match(f3, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AS readable
  FROM trimmed
), readings AS (
  SELECT source_file, line_no, f0 AS station_id,
         CASE WHEN regexp_full_match(f1, '[0-9]{8}') THEN CAST(try_strptime(f1, '%Y%m%d') AS DATE) END AS obs_date,
         CASE WHEN regexp_full_match(left(f1, 4), '[0-9]{4}') THEN CAST(left(f1, 4) AS INTEGER) END AS year,
         upper(f2) AS element, CAST(f3 AS DOUBLE) AS value
  FROM judged WHERE readable
), temps AS (
  SELECT * FROM readings WHERE element IN ('TMIN', 'TMAX')
)
"""

# DuckDB: typed readings.
PARSE_READINGS_SQL = PARSED_LINES_SQL + "SELECT * FROM readings"

# DuckDB: rejected lines with their reason.
READING_REJECTS_SQL = PARSED_LINES_SQL + """
SELECT source_file, line_no, line,
       CASE WHEN n_fields < 4 THEN 'too_few_fields' ELSE 'bad_value' END AS reason
FROM judged WHERE NOT readable
"""

# DuckDB: temperature readings only.
FILTER_ELEMENTS_SQL = PARSED_LINES_SQL + "SELECT * FROM temps"

# DuckDB: mean TMAX per station.
STATION_MEAN_SQL = PARSED_LINES_SQL + """
SELECT station_id, avg(value) AS mean_tmax FROM temps WHERE element = 'TMAX' GROUP BY station_id
"""

# DuckDB: mean TMIN and TMAX per station.
STATION_MIN_MAX_MEANS_SQL = PARSED_LINES_SQL + """
SELECT station_id,
       avg(CASE WHEN element = 'TMIN' THEN value END) AS mean_tmin,
       avg(CASE WHEN element = 'TMAX' THEN value END) AS mean_tmax
FROM temps GROUP BY station_id
"""

# DuckDB: per-station sums and counts.
STATION_SUMMARIES_SQL = PARSED_LINES_SQL + """
SELECT station_id,
       sum(CASE WHEN element = 'TMIN' THEN value END) AS tmin_sum,
       count(CASE WHEN element = 'TMIN' THEN value END) AS tmin_count,
       sum(CASE WHEN element = 'TMAX' THEN value END) AS tmax_sum,
       count(CASE WHEN element = 'TMAX' THEN value END) AS tmax_count
FROM temps GROUP BY station_id
"""

# DuckDB: means per station and year of the reading's own date.
STATION_YEAR_MEANS_SQL = PARSED_LINES_SQL + """
SELECT station_id, year,
       avg(CASE WHEN element = 'TMIN' THEN value END) AS mean_tmin,
       avg(CASE WHEN element = 'TMAX' THEN value END) AS mean_tmax
FROM temps WHERE year IS NOT NULL GROUP BY station_id, year
"""

# DuckDB: each station's yearly means as one list in ascending year order.
STATION_YEAR_SERIES_SQL = (
    "WITH year_means AS (" + STATION_YEAR_MEANS_SQL + ")\n"
    "SELECT station_id, list(struct_pack(year := year, mean_tmin := mean_tmin, mean_tmax := mean_tmax) ORDER BY year) AS years\n"
    "FROM year_means GROUP BY station_id"
)

# DuckDB: means over the lines delivered in the 1991 files.
STATION_MEANS_FOR_FILE_YEAR_SQL = PARSED_LINES_SQL + """
SELECT station_id,
       avg(CASE WHEN element = 'TMIN' THEN value END) AS mean_tmin,
       avg(CASE WHEN element = 'TMAX' THEN value END) AS mean_tmax
FROM temps WHERE starts_with(source_file, 'by_year/1991/') GROUP BY station_id
"""

# DuckDB: snapshot rows plus new summaries, added per station.
UPSERT_SUMMARY_SNAPSHOT_SQL = PARSED_LINES_SQL + """
, new_summaries AS (
  SELECT station_id,
         sum(CASE WHEN element = 'TMIN' THEN value END) AS tmin_sum,
         count(CASE WHEN element = 'TMIN' THEN value END) AS tmin_count,
         sum(CASE WHEN element = 'TMAX' THEN value END) AS tmax_sum,
         count(CASE WHEN element = 'TMAX' THEN value END) AS tmax_count
  FROM temps GROUP BY station_id
), stacked AS (
  SELECT station_id, tmin_sum, tmin_count, tmax_sum, tmax_count FROM summary_snapshot
  UNION ALL SELECT station_id, tmin_sum, tmin_count, tmax_sum, tmax_count FROM new_summaries
), added AS (
  SELECT station_id, sum(tmin_sum) AS s1, CAST(sum(tmin_count) AS BIGINT) AS tmin_count,
         sum(tmax_sum) AS s2, CAST(sum(tmax_count) AS BIGINT) AS tmax_count
  FROM stacked GROUP BY station_id
)
SELECT station_id, CASE WHEN tmin_count > 0 THEN coalesce(s1, 0.0) END AS tmin_sum, tmin_count,
       CASE WHEN tmax_count > 0 THEN coalesce(s2, 0.0) END AS tmax_sum, tmax_count
FROM added
"""

# DuckDB: means over the snapshot and all new lines.
STATION_MEANS_WITH_HISTORY_SQL = (
    "WITH merged AS (" + UPSERT_SUMMARY_SNAPSHOT_SQL + ")\n"
    "SELECT station_id, tmin_sum / nullif(tmin_count, 0) AS mean_tmin, tmax_sum / nullif(tmax_count, 0) AS mean_tmax\n"
    "FROM merged WHERE tmin_count > 0 OR tmax_count > 0"
)

# DuckDB: readings per year partition.
WRITE_READINGS_BY_YEAR_SQL = PARSED_LINES_SQL + """
SELECT year, count(*) AS readings FROM readings GROUP BY year
"""

# DuckDB: per-file load audit.
WEATHER_LOAD_AUDIT_SQL = PARSED_LINES_SQL + """
, per_file AS (
  SELECT source_file, min(loaded_at) AS loaded_at, count(*) AS lines,
         count(*) FILTER (WHERE readable) AS readings,
         count(*) FILTER (WHERE NOT readable) AS rejects,
         count(DISTINCT line) AS distinct_lines
  FROM judged GROUP BY source_file
), late AS (
  SELECT source_file, count(*) AS late_readings FROM readings
  WHERE year IS NOT NULL AND year <> CAST(regexp_extract(source_file, 'by_year/([0-9]{4})/', 1) AS INTEGER)
  GROUP BY source_file
)
SELECT p.source_file, p.loaded_at, p.lines, p.readings, p.rejects,
       coalesce(l.late_readings, 0) AS late_readings, p.lines - p.distinct_lines AS repeated_lines
FROM per_file p LEFT JOIN late l USING (source_file)
"""


def _readings(spark: SparkSession, tables_dir: str, on_error: str = "drop") -> DataFrame:
    lines = tables.weather_lines(spark, tables_dir).select("source_file", "line_no", "line")
    return W.parse_readings(lines, on_error=on_error)


def parse_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of every readable weather line; unreadable lines are dropped."""
    return _readings(spark, tables_dir)


def parse_readings_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings, failing the job on the first unreadable line (named by file and line number)."""
    return _readings(spark, tables_dir, on_error="fail")


def reading_rejects(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Write the unreadable weather lines with their reason to a quarantine table and return it."""
    lines = tables.weather_lines(spark, tables_dir).select("source_file", "line_no", "line")
    path = quarantine_path or storage.shared_work_dir(spark, "reading-rejects")
    W.reading_rejects(lines).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def filter_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of TMIN and TMAX only, whatever case or spacing the element had."""
    return W.filter_elements(_readings(spark, tables_dir))


def station_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean TMAX per station over all files."""
    return W.station_mean(_readings(spark, tables_dir), "TMAX")


def station_min_max_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean TMIN and TMAX per station in one pass."""
    return W.station_min_max_means(_readings(spark, tables_dir))


def station_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mergeable per-station TMIN and TMAX sums and counts."""
    return W.summarize(_readings(spark, tables_dir))


def station_year_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean TMIN and TMAX per station and year of the reading's own date."""
    return W.station_year_means(_readings(spark, tables_dir))


def station_year_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's yearly means as one ordered array."""
    return W.station_year_series(W.station_year_means(_readings(spark, tables_dir)))


def station_means_for_file_year(spark: SparkSession, tables_dir: str, file_year: int = 1991) -> DataFrame:
    """Mean TMIN and TMAX per station over the lines delivered in one year's files only.

    The file filter is a prefix test on ``source_file``, which Spark pushes into the Parquet scan.
    """
    lines = (
        tables.weather_lines(spark, tables_dir)
        .filter(F.col("source_file").startswith(f"by_year/{int(file_year):04d}/"))
        .select("source_file", "line_no", "line")
    )
    return W.station_min_max_means(W.parse_readings(lines))


def _snapshot_rows(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(*W.SUMMARY_COLUMNS)


def upsert_summary_snapshot(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Merge the summaries of all weather lines into the stored snapshot; return the stored result.

    The store starts from the ``summary_snapshot`` table. See
    :func:`cirrus.plans.weather_jobs.upsert_snapshot_job` for the ledger that keeps re-runs from
    counting a file twice.
    """
    from cirrus.plans.weather_jobs import upsert_snapshot_job

    path = store_path or storage.shared_work_dir(spark, "summary-store")
    lines = tables.weather_lines(spark, tables_dir).select("source_file", "line_no", "line")
    initial = _snapshot_rows(tables.summary_snapshot(spark, tables_dir))
    return upsert_snapshot_job(spark, lines, path, initial_snapshot=initial)


def station_means_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means over the stored snapshot plus all new lines, computed from merged sums and counts."""
    lines = tables.weather_lines(spark, tables_dir).select("source_file", "line_no", "line")
    merged = W.merge_summaries(
        _snapshot_rows(tables.summary_snapshot(spark, tables_dir)), W.summarize(W.parse_readings(lines))
    )
    return W.means_from_summaries(merged)


def write_readings_by_year(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Store the readings partitioned by year (NULL years in their own partition); count per partition."""
    from cirrus.plans.weather_jobs import write_readings_by_year_job

    path = table_path or storage.shared_work_dir(spark, "readings-by-year")
    return write_readings_by_year_job(spark, _readings(spark, tables_dir), path)


def weather_load_audit(spark: SparkSession, tables_dir: str, audit_path: str | None = None) -> DataFrame:
    """Per delivered file: lines, readings, rejects, late readings and repeated lines, stored as a table."""
    from cirrus.plans.weather_jobs import load_audit

    path = audit_path or storage.shared_work_dir(spark, "weather-audit")
    audit = load_audit(tables.weather_lines(spark, tables_dir))
    audit.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# DuckDB: readings behind each yearly mean.
STATION_YEAR_COUNTS_SQL = PARSED_LINES_SQL + """
SELECT station_id, year,
       count(CASE WHEN element = 'TMIN' THEN value END) AS tmin_count,
       count(CASE WHEN element = 'TMAX' THEN value END) AS tmax_count,
       avg(CASE WHEN element = 'TMIN' THEN value END) AS mean_tmin,
       avg(CASE WHEN element = 'TMAX' THEN value END) AS mean_tmax
FROM temps WHERE year IS NOT NULL GROUP BY station_id, year
"""


def station_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and year: how many TMIN and TMAX readings each yearly mean rests on, with the means."""
    readings = W.filter_elements(_readings(spark, tables_dir)).filter(F.col("year").isNotNull())
    summary = W.summarize(readings, keys=("station_id", "year"))
    return summary.select(
        "station_id",
        "year",
        "tmin_count",
        "tmax_count",
        F.try_divide(F.col("tmin_sum"), F.col("tmin_count")).alias("mean_tmin"),
        F.try_divide(F.col("tmax_sum"), F.col("tmax_count")).alias("mean_tmax"),
    )


# DuckDB: one row per station and day, from the last reading that is neither flagged nor missing.
STATION_DAYS_SQL = PARSED_LINES_SQL + r"""
, fit AS (
  SELECT r.*, j.loaded_at FROM readings r JOIN judged j USING (source_file, line_no)
  WHERE r.element IN ('TMIN', 'TMAX', 'PRCP') AND r.obs_date IS NOT NULL AND r.value <> -9999
    AND regexp_full_match(coalesce(string_split(j.line, ',')[6], ''), '[\x00-\x20]*')
), latest AS (
  SELECT * FROM fit
  QUALIFY row_number() OVER (PARTITION BY station_id, obs_date, element
                             ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1
)
SELECT station_id, obs_date,
       max(CASE WHEN element = 'TMIN' THEN value END) AS tmin,
       max(CASE WHEN element = 'TMAX' THEN value END) AS tmax,
       max(CASE WHEN element = 'PRCP' THEN value END) AS prcp
FROM latest GROUP BY station_id, obs_date
"""

# DuckDB: monthly means against the mean of all days in the same calendar month.
STATION_MONTH_ANOMALIES_SQL = "WITH days AS (" + STATION_DAYS_SQL + """), normals AS (
  SELECT station_id, month(obs_date) AS month, avg(tmin) AS normal_tmin, avg(tmax) AS normal_tmax FROM days GROUP BY ALL
), months AS (
  SELECT station_id, year(obs_date) AS year, month(obs_date) AS month, avg(tmin) AS mean_tmin, avg(tmax) AS mean_tmax
  FROM days GROUP BY ALL
)
SELECT station_id, year, month,
       mean_tmin, CASE WHEN mean_tmin IS NOT NULL THEN normal_tmin END AS normal_tmin, mean_tmin - normal_tmin AS anomaly_tmin,
       mean_tmax, CASE WHEN mean_tmax IS NOT NULL THEN normal_tmax END AS normal_tmax, mean_tmax - normal_tmax AS anomaly_tmax
FROM months JOIN normals USING (station_id, month)
WHERE mean_tmin IS NOT NULL OR mean_tmax IS NOT NULL
"""


def station_days(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Clean daily TMIN, TMAX and PRCP per station, stored by year, with the readings left out beside it."""
    from cirrus.plans.weather_jobs import store_station_days

    path = output_path or storage.shared_work_dir(spark, "station-days")
    return store_station_days(tables.weather_lines(spark, tables_dir), path)


def station_month_anomalies(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """How far each month's mean TMIN and TMAX at a station lies from its long-term mean, as a stored table."""
    from cirrus.plans.weather_jobs import store_month_anomalies

    path = output_path or storage.shared_work_dir(spark, "month-anomalies")
    return store_month_anomalies(tables.weather_lines(spark, tables_dir), path)


# DuckDB: the split that sets a standardized monthly series best apart.
STATION_BREAKS_SQL = "WITH anomalies AS (" + STATION_MONTH_ANOMALIES_SQL + """), v AS (
  SELECT station_id, 'TMIN' AS element, year, month, anomaly_tmin AS value FROM anomalies WHERE anomaly_tmin IS NOT NULL
  UNION ALL
  SELECT station_id, 'TMAX', year, month, anomaly_tmax FROM anomalies WHERE anomaly_tmax IS NOT NULL
), s AS (
  SELECT station_id, element, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd
  FROM v GROUP BY ALL HAVING max(value) - min(value) > 1e-6
), z AS (
  SELECT v.*, n, (value - mean) / sd AS z, row_number() OVER (PARTITION BY station_id, element ORDER BY year, month) AS p
  FROM v JOIN s USING (station_id, element)
), t AS (
  SELECT y.station_id, y.element, y.n, y.year, y.month, y.p - 1 AS k,
         avg(x.value) FILTER (WHERE x.p >= y.p) - avg(x.value) FILTER (WHERE x.p < y.p) AS shift,
         (y.p - 1) * avg(x.z) FILTER (WHERE x.p < y.p) ** 2 + (y.n - y.p + 1) * avg(x.z) FILTER (WHERE x.p >= y.p) ** 2 AS strength
  FROM z y JOIN z x USING (station_id, element) WHERE y.p > 1
  GROUP BY y.station_id, y.element, y.n, y.year, y.month, y.p
)
SELECT station_id, element, n AS months, year::INT AS break_year, month::INT AS break_month, shift, strength
FROM (SELECT *, max(strength) OVER (PARTITION BY station_id, element) AS best FROM t)
WHERE strength >= best * (1 - 1e-9)
QUALIFY row_number() OVER (PARTITION BY station_id, element ORDER BY k) = 1
"""

# DuckDB: runs of three or more dates above the station's nine-tenths value.
STATION_HEAT_WAVES_SQL = "WITH days AS (" + STATION_DAYS_SQL + """), limits AS (
  SELECT station_id, min(tmax) AS threshold FROM (
    SELECT station_id, tmax, count(*) OVER (PARTITION BY station_id ORDER BY tmax) AS held, count(*) OVER (PARTITION BY station_id) AS n
    FROM days WHERE tmax IS NOT NULL
  ) WHERE 10 * held >= 9 * n GROUP BY station_id
), hot AS (
  SELECT station_id, obs_date, tmax, threshold,
         obs_date - (row_number() OVER (PARTITION BY station_id ORDER BY obs_date))::INT AS run
  FROM days JOIN limits USING (station_id) WHERE tmax > threshold
)
SELECT station_id, min(obs_date) AS first_day, count(*) AS days, max(tmax) AS peak, threshold
FROM hot GROUP BY station_id, run, threshold HAVING count(*) >= 3
"""


def station_breaks(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Where each station's monthly series of TMIN and TMAX most likely shifts, as a stored table."""
    from cirrus.plans.weather_jobs import store_station_breaks

    path = output_path or storage.shared_work_dir(spark, "station-breaks")
    return store_station_breaks(tables.weather_lines(spark, tables_dir), path)


def station_heat_waves(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Every heat wave at every station, as a stored table."""
    from cirrus.plans.weather_jobs import store_heat_waves

    path = output_path or storage.shared_work_dir(spark, "heat-waves")
    return store_heat_waves(tables.weather_lines(spark, tables_dir), path)
