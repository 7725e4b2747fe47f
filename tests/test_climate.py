"""Spread, breaks and heat waves of station series. Readings that are not read from the tables are made up for the test."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from cirrus.operators import climate
from cirrus.plans import weather, weather_jobs
from cirrus.sources import storage
from tests.conftest import data_dir, rows


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_breaks_and_heat_waves_match_sql(spark, duck, sf):
    found = weather.station_breaks(spark, data_dir(sf))
    assert found.columns == ["station_id", "element", "months", "break_year", "break_month", "shift", "strength"]
    assert rows(found, 6) == rows(duck(sf, weather.STATION_BREAKS_SQL), 6) != []
    assert rows(weather.station_heat_waves(spark, data_dir(sf))) == rows(duck(sf, weather.STATION_HEAT_WAVES_SQL)) != []


def test_a_planted_shift_is_found_and_a_steady_series_has_none(spark):
    pick = random.Random(8)
    months = [(y, m) for y in range(2000, 2010) for m in range(1, 13)]
    made = [("moved", y, m, pick.gauss(0, 5) + 30 * ((y, m) >= (2004, 6)), None) for y, m in months]
    made += [("steady", y, m, 2.5, None) for y, m in months] + [("once", 2000, 1, 1.0, 3.0), ("twice", 2000, 1, 1.0, None), ("twice", 2001, 1, 2.0, None)]
    table = spark.createDataFrame(made, "station_id string, year int, month int, anomaly_tmin double, anomaly_tmax double")
    found = {r.station_id: r for r in climate.series_breaks(table).collect()}
    assert found.keys() == {"moved", "twice"}
    assert (found["moved"].break_year, found["moved"].break_month) == (2004, 6) and 27 < found["moved"].shift < 33
    assert found["twice"].shift == 1.0


def test_heat_waves_go_on_over_the_turn_of_the_year(spark):
    first = dt.date(1999, 12, 1)
    hot = {30, 31, 32, 40, 41, 50, 52, 53, 54}
    made = [("S", first + dt.timedelta(d), float(100 + d) if d in hot else 10.0) for d in range(100) if d != 51]
    days = spark.createDataFrame(made, "station_id string, obs_date date, tmax double")
    assert rows(climate.heat_waves(days)) == [("S", dt.date(1999, 12, 31), 3, 132.0, 10.0), ("S", dt.date(2000, 1, 22), 3, 154.0, 10.0)]


def test_quantiles_stay_within_their_bound_however_files_arrive(spark, scratch):
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/weather_lines.parquet")
    wanted = {}
    for r in weather.filter_elements(spark, data_dir("sf0.01")).collect():
        wanted.setdefault((r.station_id, r.element), []).append(r.value)
    names = sorted(r.source_file for r in lines.select("source_file").distinct().collect())
    for turn, cuts in enumerate(([len(names)], [1, len(names)], [2, 5, 7, len(names)])):
        root, store, at = f"{scratch}/in{turn}", f"{scratch}/store{turn}", 0
        for cut in cuts:
            for name in names[at:cut]:
                os.makedirs(f"{root}/{os.path.dirname(name)}", exist_ok=True)
                with open(f"{root}/{name}", "w", encoding="utf-8") as out:
                    out.writelines(f"{r.line}\n" for r in lines.filter(F.col("source_file") == name).orderBy("line_no").collect())
            found, at = weather_jobs.station_quantiles_job(spark, [root], store).collect(), cut
        again = weather_jobs.station_quantiles_job(spark, [root], store)
        assert sorted(again.collect()) == sorted(found)
        assert storage.read_marker(spark, f"{store}/_current") == str(len(cuts))
        assert {(r.station_id, r.element): r.readings for r in found} == {k: len(v) for k, v in wanted.items()}
        for r in found:
            values = wanted[r.station_id, r.element]
            for p, q in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
                assert sum(v < q for v in values) <= (p + 0.01) * len(values)
                assert sum(v <= q for v in values) >= (p - 0.01) * len(values)
