from pyspark.sql import functions as F

from cirrus.operators import weather as W
from cirrus.plans import weather, weather_jobs
from tests.conftest import data_dir, rows

# Made-up readings for the test, with dirty rows.
SAMPLE_LINES = [
    "ST000000001,18800101,TMAX,100,,,E,",
    "ST000000001,18800101,TMIN,-20,,,E,",
    "ST000000001,18800102,tmax,110,,,E,",
    "ST000000001,18800102,PRCP,5,,,E,",
    "ST000000001,18820101,TMIN,10,,,E,",
    "ST000000001,18810101,TMAX,150,,,E,",
    "ST000000002 ,18800101, TMAX ,200,,,E,",
    "ST000000002,18800102,TMAX,oops,,,E,",
    "ST000000003,18800101,TMIN,-50,,,E,",
    "ST000000004,18800101,PRCP,0,,,E,",
    "ST000000005,18800101",
]


def sample_lines(spark, lines=SAMPLE_LINES):
    data = [("by_year/1880/1880-00000.csv", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(data, "source_file string, line_no bigint, line string")


def test_min_max_means_sample(spark):
    readings = W.parse_readings(sample_lines(spark))
    got = rows(W.station_min_max_means(readings))
    assert got == [("ST000000001", -5.0, 120.0), ("ST000000002", None, 200.0), ("ST000000003", -50.0, None)]
    assert rows(W.station_mean(readings)) == [("ST000000001", 120.0), ("ST000000002", 200.0)]


def test_parse_rules(spark):
    # Made-up dirty lines for the test.
    lines = [
        "\tA1 ,19910230,tMaX,  12.5 ,x",
        "A2,19X1,TMIN,1e2",
        "A3,91,TMIN,-3",
        "A4,1991ab,TMIN,+4.",
        "A5,19910101,TMIN,NA",
        "A6,19910101,TMIN,1 2",
        "",
        "A7,19910101,TMIN",
        "A8,19910101,TMIN,",
        "STATION,DATE,ELEMENT,VALUE",
    ]
    df = sample_lines(spark, lines)
    got = rows(W.parse_readings(df).select("station_id", "obs_date", "year", "element", "value"))
    assert got == [
        ("A1", None, 1991, "TMAX", 12.5),
        ("A2", None, None, "TMIN", 100.0),
        ("A3", None, None, "TMIN", -3.0),
        ("A4", None, 1991, "TMIN", 4.0),
    ]
    reasons = dict((r.line_no, r.reason) for r in W.reading_rejects(df).collect())
    assert reasons == {5: "bad_value", 6: "bad_value", 7: "too_few_fields", 8: "too_few_fields", 9: "bad_value", 10: "bad_value"}


def test_strict_parse_names_the_line(spark):
    import pytest

    df = W.parse_readings(sample_lines(spark), on_error="fail")
    with pytest.raises(Exception) as err:
        df.collect()
    message = str(err.value)
    assert "by_year/1880/1880-00000.csv:8:" in message or "by_year/1880/1880-00000.csv:11:" in message
    clean = W.parse_readings(sample_lines(spark, SAMPLE_LINES[:7]), on_error="fail")
    assert clean.count() == 7


def test_year_series_and_report(spark):
    year_means = W.station_year_means(W.parse_readings(sample_lines(spark)))
    report = sorted(r.line for r in weather_jobs.station_year_series_report(year_means).collect())
    assert report == [
        "ST000000001, [ (1880, -20.0,105.0,)(1881, None ,150.0,)(1882, 10.0,None ,)]",
        "ST000000002, [ (1880, None ,200.0,)]",
        "ST000000003, [ (1880, -50.0,None ,)]",
    ]
    series = {r.station_id: [tuple(e) for e in r.years] for r in W.station_year_series(year_means).collect()}
    assert series["ST000000001"] == [(1880, -20.0, 105.0), (1881, None, 150.0), (1882, 10.0, None)]


def test_min_max_report_line(spark):
    means = W.station_min_max_means(W.parse_readings(sample_lines(spark)))
    lines = sorted(r.line for r in weather_jobs.station_min_max_report(means).collect())
    assert "ST000000002\t,None,200.0" in lines
    tmax = sorted(r.line for r in weather_jobs.station_tmax_report(W.station_mean(W.parse_readings(sample_lines(spark)))).collect())
    assert tmax == ["ST000000001 : 120.0", "ST000000002 : 200.0"]


def test_summaries_merge_for_any_split(spark):
    readings = W.parse_readings(sample_lines(spark))
    whole = W.summarize(readings)
    parts = [W.summarize(readings.filter(F.col("line_no") % 3 == k)) for k in range(3)]
    merged = W.merge_summaries(*parts)
    assert rows(merged) == rows(whole)
    assert rows(W.means_from_summaries(merged)) == rows(W.station_min_max_means(readings))


def test_queries_match_duckdb(spark, duck):
    sf = "sf0.01"
    for name in [
        "parse_readings",
        "reading_rejects",
        "station_mean",
        "station_min_max_means",
        "station_summaries",
        "station_year_means",
        "station_year_series",
        "station_means_for_file_year",
        "upsert_summary_snapshot",
        "station_means_with_history",
        "write_readings_by_year",
        "weather_load_audit",
    ]:
        got = rows(getattr(weather, name)(spark, data_dir(sf)))
        expected = rows(duck(sf, getattr(weather, name.upper() + "_SQL")))
        assert got == expected, name


def test_odd_tables(spark, duck):
    for name in ["parse_readings", "station_min_max_means", "upsert_summary_snapshot", "weather_load_audit"]:
        got = rows(getattr(weather, name)(spark, data_dir("odd")))
        expected = rows(duck("odd", getattr(weather, name.upper() + "_SQL")))
        assert got == expected, name


def test_upsert_is_idempotent(spark, scratch):
    store = f"{scratch}/store"
    first = rows(weather.upsert_summary_snapshot(spark, data_dir("sf0.001"), store_path=store))
    again = rows(weather.upsert_summary_snapshot(spark, data_dir("sf0.001"), store_path=store))
    assert first == again


def test_readings_by_year_round_trip(spark, scratch):
    path = f"{scratch}/by_year"
    counts = {r.year: r.readings for r in weather.write_readings_by_year(spark, data_dir("sf0.001"), path).collect()}
    parsed = weather.parse_readings(spark, data_dir("sf0.001"))
    assert sum(counts.values()) == parsed.count()
    stored = spark.read.parquet(path)
    assert rows(stored.select(*parsed.columns)) == rows(parsed)
    assert stored.filter("year = 1990").count() == parsed.filter("year = 1990").count()


def test_added_year_counts_match_duckdb(spark, duck):
    got = rows(weather.station_year_counts(spark, data_dir("sf0.01")))
    assert got == rows(duck("sf0.01", weather.STATION_YEAR_COUNTS_SQL))


def test_means_do_not_depend_on_partitioning(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/weather_lines.parquet").select("source_file", "line_no", "line")
    base = rows(W.station_min_max_means(W.parse_readings(lines)), 12)
    for parts in (1, 5):
        assert rows(W.station_min_max_means(W.parse_readings(lines.repartition(parts))), 12) == base


def test_line_separators_after_a_number_make_it_unreadable(spark):
    from cirrus.operators import weather as W

    lines = spark.createDataFrame([(f"S,19900101,TMAX,12{end}",) for end in ("", "\u2028", "\u2029", "\u0085")], "line string")
    assert [r.value for r in W.parse_readings(lines).collect()] == [12.0]
    assert W.reading_rejects(lines).count() == 3


def test_days_and_anomalies_match_duckdb(spark, duck):
    folder = data_dir("sf0.01")
    assert rows(weather.station_days(spark, folder)) == rows(duck("sf0.01", weather.STATION_DAYS_SQL))
    got = rows(weather.station_month_anomalies(spark, folder), 6)
    expected = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in duck("sf0.01", weather.STATION_MONTH_ANOMALIES_SQL)]
    assert len(got) == len(expected)
    for a, b in zip(got, sorted(expected, key=repr)):
        assert a[:3] == b[:3] and all(x == y or abs(x - y) < 1e-5 for x, y in zip(a[3:], b[3:]))


def test_days_of_files_and_what_they_leave_out(spark, scratch):
    import os

    # Made-up deliveries for the test: a correction, a flagged and a missing value, and a later delivery.
    deliveries = {
        "a.csv": ["S,19910101,TMAX,1,,,E,", "S,19910101,tmax,2,,,E,", "S,19910101,TMAX,9,, X,E,", "S,19910101,PRCP,-9999", "S,19910102,SNOW,5"],
        "b.csv": ["S,19910102,TMIN,4", "S,19910102,TMIN,3"],
        "c.csv": ["S,19910102,TMIN,7"],
    }
    os.makedirs(f"{scratch}/in")
    for age, (name, lines) in enumerate(deliveries.items()):
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")
        os.utime(f"{scratch}/in/{name}", (10**9 - 100 * (age == 2), 10**9 - 100 * (age == 2)))
    days = weather_jobs.station_days_job(spark, f"{scratch}/in", f"{scratch}/out")
    assert [(str(r.obs_date), r.tmin, r.tmax, r.prcp) for r in days.orderBy("obs_date").collect()] == [
        ("1991-01-01", None, 2.0, None), ("1991-01-02", 3.0, None, None),
    ]
    left_out = spark.read.parquet(f"{scratch}/out/left_out").collect()
    assert sorted((r.reason, r.element, r.value) for r in left_out) == [
        ("flagged", "TMAX", 9.0), ("missing", "PRCP", -9999.0),
        ("superseded", "TMAX", 1.0), ("superseded", "TMIN", 4.0), ("superseded", "TMIN", 7.0),
    ]
    assert os.path.isdir(f"{scratch}/out/days/year=1991")
