"""What long series of station readings show: their spread, breaks in them, and heat waves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cirrus.operators.weather import filter_elements

#: Size of a quantile sketch. At this size the share of readings below a quantile is off by about 0.003, at most 0.01.
SKETCH_SIZE = 1000


def value_sketches(readings: DataFrame) -> DataFrame:
    """(station_id, element, readings, sketch): the spread of TMIN and TMAX at each station, in a form that can be merged.

    Each task sketches its own readings first, so a station with very many of them moves a few kilobytes per task.
    """
    return filter_elements(readings).groupBy("station_id", "element").agg(
        F.count(F.lit(1)).alias("readings"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch")
    )


def merge_sketches(*tables: DataFrame) -> DataFrame:
    """One row per station and element over several tables of sketches, in whatever order they come."""
    every = tables[0]
    for table in tables[1:]:
        every = every.unionByName(table)
    return every.groupBy("station_id", "element").agg(
        F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
    )


def sketched_quantiles(sketches: DataFrame) -> DataFrame:
    """(station_id, element, readings, p10, p50, p90) from sketches."""
    shares = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    return sketches.select(
        "station_id", "element", "readings", *(F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(n) for n, p in shares.items())
    )


def series_breaks(anomalies: DataFrame) -> DataFrame:
    """(station_id, element, months, break_year, break_month, shift, strength) from monthly anomalies.

    Each split of a standardized series into an earlier and a later part is rated by
    ``k * a**2 + (n - k) * b**2``, with k and n - k months in the parts and a and b their means. The best split is the
    break; of splits that are equal but for rounding, the earliest. Series that don't vary have none.
    """
    columns = [F.struct(F.lit(e).alias("element"), F.col(f"anomaly_{e.lower()}").alias("value")) for e in ("TMIN", "TMAX")]
    values = anomalies.select("station_id", "year", "month", F.inline(F.array(*columns))).filter("value is not null")
    series = Window.partitionBy("station_id", "element")
    earlier = series.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, -1)
    known = values.select(
        "*", F.count("value").over(series).alias("months"), F.avg("value").over(series).alias("mean"), F.stddev("value").over(series).alias("sd"),
        (F.max("value").over(series) - F.min("value").over(series)).alias("range"), F.sum("value").over(series).alias("all"),
        F.count("value").over(earlier).alias("k"), F.sum("value").over(earlier).alias("before"),
    ).filter("k > 0 and range > 1e-6")  # each row is the first month after a split
    a, b, rest = F.col("before") / F.col("k"), (F.col("all") - F.col("before")) / (F.col("months") - F.col("k")), F.col("months") - F.col("k")
    rating = (F.col("k") * (a - F.col("mean")) ** 2 + rest * (b - F.col("mean")) ** 2) / F.col("sd") ** 2
    rated = known.select("station_id", "element", "months", "year", "month", (b - a).alias("shift"), rating.alias("strength"))
    best = rated.withColumn("best", F.max("strength").over(series)).filter(F.col("strength") >= F.col("best") * (1 - 1e-9))
    first = best.groupBy("station_id", "element", "months").agg(F.min(F.struct("year", "month", "shift", "strength")).alias("at"))
    return first.select(
        "station_id", "element", "months", F.col("at.year").alias("break_year"), F.col("at.month").alias("break_month"), "at.shift", "at.strength"
    )


def heat_waves(days: DataFrame, least_days: int = 3) -> DataFrame:
    """(station_id, first_day, days, peak, threshold): runs of at least `least_days` hot dates in a row.

    A day is hot above the station's threshold, the smallest of its values that nine tenths of its days don't exceed.
    """
    known = days.filter("tmax is not null").select("station_id", "obs_date", "tmax")
    up_to = Window.partitionBy("station_id").orderBy("tmax")
    counts = known.groupBy("station_id", "tmax").agg(F.count(F.lit(1)).alias("n"))
    shares = counts.select("station_id", "tmax", F.sum("n").over(up_to).alias("held"), F.sum("n").over(Window.partitionBy("station_id")).alias("all"))
    thresholds = shares.filter("10 * held >= 9 * all").groupBy("station_id").agg(F.min("tmax").alias("threshold"))
    hot = known.join(thresholds, "station_id").filter("tmax > threshold")
    # dates in a row and their numbers rise together
    place = F.row_number().over(Window.partitionBy("station_id").orderBy("obs_date"))
    runs = hot.withColumn("run", F.date_sub("obs_date", place))
    return runs.groupBy("station_id", "run", "threshold").agg(
        F.min("obs_date").alias("first_day"), F.count(F.lit(1)).alias("days"), F.max("tmax").alias("peak")
    ).filter(F.col("days") >= least_days).select("station_id", "first_day", "days", "peak", "threshold")
