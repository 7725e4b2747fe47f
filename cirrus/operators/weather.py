"""Station readings: parsing raw CSV lines and per-station temperature aggregates.

A raw line is ``station,yyyyMMdd,element,value,mflag,qflag,sflag,obstime`` with no quoting. Values are
kept as stored (tenths of a degree for TMIN and TMAX), with no unit change and no quality filter.

Every aggregate here is a plain ``groupBy().agg()`` of sums and counts, so Spark runs it as a partial
aggregation in each scan task followed by one shuffle of about one row per key per task: a station
holding a large share of all lines costs no more shuffle than any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.functions.text import is_decimal, trim_control

TEMPERATURE_ELEMENTS = ("TMIN", "TMAX")

DAY_ELEMENTS = ("TMIN", "TMAX", "PRCP")

# Stored in place of a value that was not measured.
MISSING_VALUE = -9999.0

READING_COLUMNS = ("station_id", "obs_date", "year", "element", "value")

SUMMARY_COLUMNS = ("station_id", "tmin_sum", "tmin_count", "tmax_sum", "tmax_count")


def _carried(lines: DataFrame, line_col: str, keep: Sequence[str] | None) -> list[str]:
    if keep is not None:
        return list(keep)
    return [c for c in lines.columns if c != line_col]


def _field(line: Column, k: int) -> Column:
    """Field k (0-based) of a comma-separated line, untrimmed; the last field when there are fewer.

    ``substring_index`` works on the UTF-8 bytes directly, with no regex and no copy of the line.
    """
    return F.substring_index(F.substring_index(line, ",", k + 1), ",", -1)


def _has_fields(line: Column, n: int) -> Column:
    """True when the line has at least `n` comma-separated fields (n - 1 commas)."""
    return F.length(F.substring_index(line, ",", n - 1)) < F.length(line)


def _readable(line: Column) -> Column:
    return _has_fields(line, 4) & is_decimal(trim_control(_field(line, 3)))


def _reject_reason(line: Column) -> Column:
    return (
        F.when(~_has_fields(line, 4), F.lit("too_few_fields"))
        .when(~is_decimal(trim_control(_field(line, 3))), F.lit("bad_value"))
    )


def line_is_readable(line: Column) -> Column:
    """True when a raw line has at least four fields and a decimal field 3."""
    return _readable(line)


def line_year(line: Column) -> Column:
    """The year of a raw line's date field: its first four characters when they are digits."""
    year_text = F.substring(trim_control(_field(line, 1)), 1, 4)
    return F.when(year_text.rlike("^[0-9]{4}$"), year_text.cast("int"))


def parse_readings(
    lines: DataFrame,
    line_col: str = "line",
    keep: Sequence[str] | None = None,
    on_error: str = "drop",
    where_cols: Sequence[str] = ("source_file", "line_no"),
) -> DataFrame:
    """Typed readings from raw lines.

    A line is readable when it has at least four comma-separated fields and its trimmed field 3 is a
    decimal number. Output: the carried columns (`keep`, default all but `line_col`), then
    station_id (trimmed field 0), obs_date (field 1 as yyyyMMdd, NULL unless eight digits forming a
    valid date), year (first four characters of field 1, NULL unless four digits), element (trimmed,
    upper case) and value (double).

    ``on_error="drop"`` drops unreadable lines; ``on_error="fail"`` makes the job fail on the first
    one, naming it by the `where_cols` that exist in the input.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    carried = _carried(lines, line_col, keep)
    line = F.col(line_col)
    date_text = trim_control(_field(line, 1))
    year_text = F.substring(date_text, 1, 4)
    readable = _readable(line)
    if on_error == "drop":
        kept = lines.filter(readable)
    else:
        named = [c for c in where_cols if c in lines.columns]
        where = F.concat_ws(":", *[F.col(c).cast("string") for c in named]) if named else F.col(line_col)
        message = F.concat(F.lit("unreadable weather line at "), where, F.lit(": "), F.col(line_col))
        kept = lines.filter(F.when(readable, F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
    return kept.select(
        *carried,
        trim_control(_field(line, 0)).alias("station_id"),
        F.when(date_text.rlike("^[0-9]{8}$"), F.try_to_date(date_text, "yyyyMMdd")).alias("obs_date"),
        F.when(year_text.rlike("^[0-9]{4}$"), year_text.cast("int")).alias("year"),
        F.upper(trim_control(_field(line, 2))).alias("element"),
        trim_control(_field(line, 3)).try_cast("double").alias("value"),
    )


def reading_rejects(lines: DataFrame, line_col: str = "line", keep: Sequence[str] | None = None) -> DataFrame:
    """The lines :func:`parse_readings` drops, with the carried columns, the line and a reason.

    reason is ``too_few_fields`` (fewer than four fields, empty lines included) or ``bad_value``
    (field 3 is not a decimal number). Readings and rejects together cover every line once.
    """
    carried = _carried(lines, line_col, keep)
    line = F.col(line_col)
    return lines.filter(~_readable(line)).select(*carried, line, _reject_reason(line).alias("reason"))


def filter_elements(readings: DataFrame, elements: Iterable[str] = TEMPERATURE_ELEMENTS) -> DataFrame:
    """Readings whose element, already trimmed and upper-cased, is one of `elements`."""
    wanted = [e.strip().upper() for e in elements]
    return readings.filter(F.col("element").isin(wanted))


def station_mean(readings: DataFrame, element: str = "TMAX") -> DataFrame:
    """(station_id, mean_<element>): mean of one element per station; stations without it are absent."""
    name = element.strip().upper()
    return (
        filter_elements(readings, [name])
        .groupBy("station_id")
        .agg(F.avg("value").alias(f"mean_{name.lower()}"))
    )


def _element_value(name: str) -> Column:
    return F.when(F.col("element") == F.lit(name), F.col("value"))


def station_min_max_means(readings: DataFrame, keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """(keys..., mean_tmin, mean_tmax) in one pass; a missing element gives NULL."""
    return (
        filter_elements(readings)
        .groupBy(*keys)
        .agg(
            F.avg(_element_value("TMIN")).alias("mean_tmin"),
            F.avg(_element_value("TMAX")).alias("mean_tmax"),
        )
    )


def summarize(readings: DataFrame, keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """Mergeable sums and counts of TMIN and TMAX per key; a sum is NULL when its count is 0."""
    return (
        filter_elements(readings)
        .groupBy(*keys)
        .agg(
            F.sum(_element_value("TMIN")).alias("tmin_sum"),
            F.count(_element_value("TMIN")).alias("tmin_count"),
            F.sum(_element_value("TMAX")).alias("tmax_sum"),
            F.count(_element_value("TMAX")).alias("tmax_count"),
        )
    )


def merge_summaries(*summaries: DataFrame, keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """Add summaries per key. Rows of one key in the same input are added too.

    Counts add; sums add their non-NULL parts and are NULL exactly when the added count is 0.
    """
    if not summaries:
        raise ValueError("merge_summaries needs at least one summary")
    cols = [*keys, "tmin_sum", "tmin_count", "tmax_sum", "tmax_count"]
    stacked = summaries[0].select(*cols)
    for other in summaries[1:]:
        stacked = stacked.unionByName(other.select(*cols))
    totals = stacked.groupBy(*keys).agg(
        F.sum("tmin_sum").alias("tmin_sum"),
        F.sum("tmin_count").cast("bigint").alias("tmin_count"),
        F.sum("tmax_sum").alias("tmax_sum"),
        F.sum("tmax_count").cast("bigint").alias("tmax_count"),
    )
    return totals.select(
        *keys,
        F.when(F.col("tmin_count") > 0, F.coalesce(F.col("tmin_sum"), F.lit(0.0))).alias("tmin_sum"),
        F.col("tmin_count"),
        F.when(F.col("tmax_count") > 0, F.coalesce(F.col("tmax_sum"), F.lit(0.0))).alias("tmax_sum"),
        F.col("tmax_count"),
    )


def means_from_summaries(summary: DataFrame, keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """(keys..., mean_tmin, mean_tmax) by division; keys whose counts are both 0 are absent."""
    return summary.filter((F.col("tmin_count") > 0) | (F.col("tmax_count") > 0)).select(
        *keys,
        F.try_divide(F.col("tmin_sum"), F.col("tmin_count")).alias("mean_tmin"),
        F.try_divide(F.col("tmax_sum"), F.col("tmax_count")).alias("mean_tmax"),
    )


def station_year_means(readings: DataFrame) -> DataFrame:
    """(station_id, year, mean_tmin, mean_tmax) for readings with a known year."""
    return station_min_max_means(readings.filter(F.col("year").isNotNull()), keys=("station_id", "year"))


def station_year_series(year_means: DataFrame) -> DataFrame:
    """(station_id, years): each station's yearly means as an array in ascending year order.

    The array holds one entry per year present, so its size is bounded by the number of years, not
    by the number of readings.
    """
    entry = F.struct(
        F.col("year").cast("int").alias("year"),
        F.col("mean_tmin").alias("mean_tmin"),
        F.col("mean_tmax").alias("mean_tmax"),
    )
    return year_means.groupBy("station_id").agg(F.sort_array(F.collect_list(entry)).alias("years"))


def day_readings(lines: DataFrame) -> DataFrame:
    """Readings of TMIN, TMAX and PRCP with a date, and what tells whether they count.

    unfit is ``flagged`` when the line has a quality flag (field 5), ``missing`` when the value stands for
    none, otherwise NULL. seen orders the readings of one day: by loaded_at, source_file and line_no.
    """
    line = F.col("line")
    flagged = _has_fields(line, 6) & (trim_control(_field(line, 5)) != F.lit(""))
    seen = F.struct("loaded_at", "source_file", "line_no")
    readings = parse_readings(lines.select("line", seen.alias("seen"), flagged.alias("flagged")))
    unfit = F.when(F.col("flagged"), F.lit("flagged")).when(F.col("value") == F.lit(MISSING_VALUE), F.lit("missing"))
    return filter_elements(readings, DAY_ELEMENTS).filter(F.col("obs_date").isNotNull()).select(
        "station_id", "obs_date", "element", "value", "seen", unfit.alias("unfit")
    )


def latest_readings(readings: DataFrame) -> DataFrame:
    """(station_id, obs_date, tmin, tmax, prcp): of each element the last fit reading, as (seen, value)."""
    reading = F.struct("seen", "value")
    return readings.filter(F.col("unfit").isNull()).groupBy("station_id", "obs_date").agg(
        *[F.max(F.when(F.col("element") == F.lit(e), reading)).alias(e.lower()) for e in DAY_ELEMENTS]
    )


def station_days(latest: DataFrame) -> DataFrame:
    """(station_id, obs_date, tmin, tmax, prcp) with the values of :func:`latest_readings`."""
    return latest.select("station_id", "obs_date", *[F.col(e.lower())["value"].alias(e.lower()) for e in DAY_ELEMENTS])


def readings_left_out(readings: DataFrame, latest: DataFrame) -> DataFrame:
    """The readings that :func:`station_days` leaves out, each with where it came from and the reason:
    ``flagged``, ``missing`` or ``superseded`` by a later one."""
    used = F.coalesce(*[F.when(F.col("element") == F.lit(e), F.col(e.lower())["seen"]) for e in DAY_ELEMENTS])
    reason = F.coalesce("unfit", F.when(F.col("seen") < used, F.lit("superseded")))
    judged = readings.join(latest, ["station_id", "obs_date"], "left").withColumn("reason", reason)
    return judged.filter(F.col("reason").isNotNull()).select(
        "seen.source_file", "seen.line_no", "seen.loaded_at", "station_id", "obs_date", "element", "value", "reason"
    )


def month_anomalies(days: DataFrame) -> DataFrame:
    """How far each month's mean TMIN and TMAX at a station lies from the station's normal for that month.

    The normal is the mean of all days in the same calendar month of any year. Days are summed per month first,
    so a normal adds up one row per year.
    """
    month = [F.year("obs_date").alias("year"), F.month("obs_date").alias("month")]
    sums = days.groupBy("station_id", *month).agg(
        *[f(e).alias(f"{e}_{name}") for e in ("tmin", "tmax") for name, f in (("sum", F.sum), ("count", F.count))]
    )
    years = Window.partitionBy("station_id", "month")
    columns = []
    for e in ("tmin", "tmax"):
        total, count = F.col(f"{e}_sum"), F.col(f"{e}_count")
        mean = F.try_divide(total, count)
        normal = F.when(count > 0, F.try_divide(F.sum(total).over(years), F.sum(count).over(years)))
        columns += [mean.alias(f"mean_{e}"), normal.alias(f"normal_{e}"), (mean - normal).alias(f"anomaly_{e}")]
    return sums.filter("tmin_count + tmax_count > 0").select("station_id", "year", "month", *columns)


def file_year(source_file: Column) -> Column:
    """The four digits after ``by_year/`` in a by-year file path, as an int (NULL if absent)."""
    digits = F.regexp_extract(source_file, r"by_year/([0-9]{4})/", 1)
    return F.when(digits != F.lit(""), digits.cast("int"))
