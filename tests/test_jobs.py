import os

import pytest

from cirrus.operators import graph as G
from cirrus.plans import graph_jobs, links, weather, weather_jobs
from cirrus.sources import graph_store
from cirrus.streaming import jobs as streams
from cirrus.streaming import tables as stream_tables
from tests.conftest import data_dir, rows


def write_text(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


# Made-up by-year files for the test; the 1992 file holds a late 1991 reading.
YEAR_FILES = {
    "by_year/1991/1991-00000.csv": ["S1,19910101,TMAX,100,,,E,", "S1,19910102,TMIN,-10,,,E,", "S2,19910101,tmax,50,,,E,"],
    "by_year/1992/1992-00000.csv": ["S1,19911231,TMAX,200,,,E,", "S1,19920101,TMIN,10,,,E,", "bad line"],
}


def stage_years(root):
    for name, lines in YEAR_FILES.items():
        write_text(f"{root}/{name}", lines)


def test_report_jobs(spark, scratch):
    stage_years(f"{scratch}/in")
    source = [f"{scratch}/in/by_year"]
    tmax = sorted(r.line for r in weather_jobs.station_tmax_report_job(spark, source, f"{scratch}/tmax").collect())
    assert tmax == ["S1 : 150.0", "S2 : 50.0"]
    min_max = sorted(r.line for r in weather_jobs.station_min_max_report_job(spark, source, f"{scratch}/mm").collect())
    assert min_max == ["S1\t,0.0,150.0", "S2\t,None,50.0"]
    series = sorted(r.line for r in weather_jobs.station_year_series_report_job(spark, source, f"{scratch}/ys").collect())
    assert series == ["S1, [ (1991, -10.0,150.0,)(1992, 10.0,None ,)]", "S2, [ (1991, None ,50.0,)]"]
    with pytest.raises(Exception):
        weather_jobs.station_tmax_report_job(spark, source, f"{scratch}/tmax")
    again = weather_jobs.station_tmax_report_job(spark, source, f"{scratch}/tmax", overwrite=True)
    assert again.count() == 2
    one_year = rows(weather_jobs.station_means_for_file_year_job(spark, f"{scratch}/in/by_year", 1991))
    assert one_year == [("S1", -10.0, 100.0), ("S2", None, 50.0)]


def test_streams_equal_batch(spark, scratch):
    arrivals = f"{scratch}/arrivals"
    table, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"
    items = list(YEAR_FILES.items())
    write_text(f"{arrivals}/a/part-0.csv", items[0][1])
    first = rows(streams.station_summaries_stream(spark, f"{arrivals}/*", table, checkpoint))
    assert first == [("S1", -10.0, 1, 100.0, 1), ("S2", None, 0, 50.0, 1)]
    write_text(f"{arrivals}/b/part-0.csv", items[1][1])
    final = rows(streams.station_summaries_stream(spark, f"{arrivals}/*", table, checkpoint))
    assert final == [("S1", 0.0, 2, 300.0, 2), ("S2", None, 0, 50.0, 1)]
    again = rows(streams.station_summaries_stream(spark, f"{arrivals}/*", table, checkpoint))
    assert again == final
    years = rows(streams.station_year_means_stream(spark, f"{arrivals}/*", f"{scratch}/yt", f"{scratch}/yc"))
    assert years == [("S1", 1991, -10.0, 150.0), ("S1", 1992, 10.0, None), ("S2", 1991, None, 50.0)]


def test_word_count_stream_resumes(spark, scratch):
    arrivals = f"{scratch}/arrivals"
    table, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"
    write_text(f"{arrivals}/a/part-0.txt", ["the cat", " the"])
    streams.word_count_stream(spark, f"{arrivals}/*", table, checkpoint)
    write_text(f"{arrivals}/b/part-0.txt", ["cat the", ""])
    got = rows(streams.word_count_stream(spark, f"{arrivals}/*", table, checkpoint))
    assert got == [("", 2), ("cat", 2), ("the", 3)]


def test_stream_table_over_many_batches(spark, scratch, monkeypatch):
    arrivals, table = f"{scratch}/arrivals", f"{scratch}/table"
    for i, line in enumerate(["a b", "b c", "c a"]):
        write_text(f"{arrivals}/{i}/part-0.txt", [line])
    merge = stream_tables._merge

    def stop(*given):
        raise KeyboardInterrupt

    # Stopped before its batches are merged, the table already shows them.
    monkeypatch.setattr(stream_tables, "_merge", stop)
    with pytest.raises(KeyboardInterrupt):
        streams.word_count_stream(spark, f"{arrivals}/*", table, f"{scratch}/first", files_per_batch=1)
    assert rows(stream_tables.read_current(spark, table)) == [("a", 2), ("b", 2), ("c", 2)]
    monkeypatch.setattr(stream_tables, "_merge", merge)
    write_text(f"{arrivals}/3/part-0.txt", ["a d"])
    expected = [("a", 3), ("b", 2), ("c", 2), ("d", 1)]
    assert rows(streams.word_count_stream(spark, f"{arrivals}/*", table, f"{scratch}/first")) == expected
    # A new checkpoint reads all files again, and its batch numbers start again.
    write_text(f"{arrivals}/4/part-0.txt", ["d"])
    assert rows(streams.word_count_stream(spark, f"{arrivals}/*", table, f"{scratch}/second")) == expected[:3] + [("d", 2)]


def test_graph_store_round_trip(spark, scratch):
    folder = data_dir("sf0.001")
    g = links.link_graph(spark, folder)
    counts = {r.name: r.rows for r in links.save_graph_tables(spark, folder, f"{scratch}/graph").collect()}
    assert counts["vertices"] == g.vertices.count() and counts["edges"] == g.edges.count()
    assert set(counts) == set(graph_store.GRAPH_TABLES)
    loaded = graph_store.load(spark, f"{scratch}/graph")
    assert rows(loaded["edges"]) == rows(g.edges)
    assert loaded["ids"].schema.simpleString() == "struct<page:string,id:bigint>"
    with pytest.raises(FileExistsError):
        graph_store.save(spark, {"vertices": g.vertices}, f"{scratch}/graph")


def test_link_graph_job_and_restart(spark, scratch):
    folder = data_dir("sf0.001")
    dump = spark.read.parquet(f"{folder}/page_dump.parquet").orderBy("line_no")
    dump.select("record").repartition(1).write.option("compression", "bzip2").text(f"{scratch}/dump/chunk-0")
    adjacency = graph_jobs.link_graph_job(spark, f"{scratch}/dump", f"{scratch}/graph")
    g = links.link_graph(spark, folder)
    expected = rows(G.adjacency_lists(g.vertices, g.edges))
    assert rows(adjacency) == expected
    assert graph_jobs.pagerank_restartable_job(spark, f"{scratch}/graph", f"{scratch}/ranks", stop_after=3) is None
    resumed = {r.page: r.rank for r in graph_jobs.pagerank_restartable_job(spark, f"{scratch}/graph", f"{scratch}/ranks").collect()}
    straight = {r.page: r.rank for r in links.pagerank(spark, folder).collect()}
    assert resumed.keys() == straight.keys()
    assert max(abs(resumed[p] - straight[p]) for p in resumed) < 1e-15
    top = graph_jobs.top_pages_job(spark, f"{scratch}/dump", f"{scratch}/top").collect()
    files = [p for p in os.listdir(f"{scratch}/top") if p.startswith("part-")]
    assert len(files) == 1
    lines = open(f"{scratch}/top/{files[0]}", encoding="utf-8").read().splitlines()
    assert len(lines) == len(top) and lines[0].startswith("(") and lines[0].endswith(f",{top[0].page})")
    by_row = graph_jobs.top_pages_by_row_job(spark, f"{scratch}/dump", f"{scratch}/top-row").collect()
    assert [r.page for r in by_row] == [r.page for r in top]
    with pytest.raises(FileExistsError):
        graph_jobs.top_pages_job(spark, f"{scratch}/dump", f"{scratch}/top")


def test_snapshot_ledger_skips_merged_files(spark, scratch):
    folder = data_dir("sf0.001")
    store = f"{scratch}/store"
    lines = spark.read.parquet(f"{folder}/weather_lines.parquet")
    initial = spark.read.parquet(f"{folder}/summary_snapshot.parquet")
    first_half = lines.filter("source_file < 'by_year/1990'")
    weather_jobs.upsert_snapshot_job(spark, first_half, store, initial_snapshot=initial)
    weather_jobs.upsert_snapshot_job(spark, first_half, store)
    merged = weather_jobs.upsert_snapshot_job(spark, lines, store)
    assert rows(merged) == rows(weather.upsert_summary_snapshot(spark, folder, f"{scratch}/other"))


def test_ranking_layouts_and_attached_ranks(spark):
    from cirrus.operators import ranking as R

    top = spark.createDataFrame([(1, "B", 0.25), (2, "A", 5e-4)], "position int, page string, rank double")
    lines = {layout: [r.line for r in R.ranking_lines(top, layout).orderBy("position").collect()] for layout in R.RANKING_LAYOUTS}
    assert lines == {"comma": ["0.25,B", "5.0E-4,A"], "tuple": ["(0.25,B)", "(5.0E-4,A)"], "space": ["0.25 B", "5.0E-4 A"]}
    adjacency = spark.createDataFrame([("A", ["B"]), ("B", [])], "page string, links array<string>")
    ranks = spark.createDataFrame([("A", 0.4), ("B", 0.6)], "page string, rank double")
    assert sorted((r.page, r.rank) for r in G.attach_ranks(adjacency, ranks=ranks).collect()) == [("A", 0.4), ("B", 0.6)]
    assert sorted((r.page, r.rank) for r in G.attach_ranks(adjacency).collect()) == [("A", 0.5), ("B", 0.5)]
    means = spark.createDataFrame([("S1", 12.5)], "station_id string, mean_tmax double")
    assert weather_jobs.station_tmax_report(means, separator=":").first().line == "S1:12.5"


def test_restart_recomputes_a_round_cut_short(spark, scratch):
    folder = data_dir("sf0.001")
    dump = spark.read.parquet(f"{folder}/page_dump.parquet").orderBy("line_no")
    dump.select("record").repartition(1).write.option("compression", "bzip2").text(f"{scratch}/dump/chunk-0")
    graph_jobs.link_graph_job(spark, f"{scratch}/dump", f"{scratch}/graph")
    out = f"{scratch}/ranks"
    assert graph_jobs.pagerank_restartable_job(spark, f"{scratch}/graph", out, stop_after=2) is None
    # A made-up half-written round: a data file but no completion marker.
    os.makedirs(f"{out}/rounds/round=3")
    with open(f"{out}/rounds/round=3/part-00000.parquet", "wb") as fh:
        fh.write(b"not parquet")
    resumed = {r.page: r.rank for r in graph_jobs.pagerank_restartable_job(spark, f"{scratch}/graph", out).collect()}
    straight = {r.page: r.rank for r in links.pagerank(spark, folder).collect()}
    assert max(abs(resumed[p] - straight[p]) for p in straight) < 1e-15
    done = sorted(int(name.split("=")[1]) for name in os.listdir(f"{out}/rounds"))
    assert done == list(range(1, 11))
    assert os.path.exists(f"{out}/rounds/round=3/_SUCCESS")
