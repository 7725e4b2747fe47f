from pyspark.sql import functions as F

from cirrus.operators import graph as G
from cirrus.operators import pages as P
from cirrus.plans import links
from tests import brute
from tests.conftest import data_dir, rows

# Made-up page dump records for the test: decoys, malformed pages and bad names.
SAMPLE_DUMP = [
    'A:<html><a href="../x/Z.html"/><div id="bodyContent"><a href="../x/B.html">t: 1</a><div><a href="../x/B.html"/></div><a href="../x/%43.html"/></div><a href="../x/Z.html"/></html>',
    'B:<html><DIV id="BODYCONTENT"><A href="./B.html"/><a href="../x/D.html"/><a name="n"/></DIV></html>',
    'C:<html><div id="bodyContent"><a href="../x/A.html"/><a href="http://h/Z.html"/><a href="../x/User~Z.html"/><a href="../x/Z.html#s"/><!-- <a href="../x/Z.html"/> --></div></html>',
    'C:<html><div id="bodyContent"><a href="../x/E.html"/></div></html>',
    'D:<html><div id="bodyContent"/></html>',
    'F:<!DOCTYPE html SYSTEM "none.dtd"><html><div id="bodyContent">&nbsp;<a href="../x/A.html"/></div></html>',
    'G:<html><p>no content div</p></html>',
    'H:<html><div id="bodyContent"><a href="../x/Z.html"/><b></div></html>',
    'Talk~A:<html><div id="bodyContent"><a href="../x/Z.html"/></div></html>',
    'Why?:<html><div id="bodyContent"><a href="../x/Z.html"/></div></html>',
    "a line without the separator",
]

EXPECTED_ROUNDS = {
    "A": (0.255612244898, 0.173813168124, 0.170515063853),
    "B": (0.215136054422, 0.299217079689, 0.282752869748),
    "C": (0.113945578231, 0.135360787172, 0.114269303635),
    "D": (0.134183673469, 0.154370140914, 0.186097418149),
    "E": (0.134183673469, 0.111364188533, 0.114482188945),
    "F": (0.073469387755, 0.062937317784, 0.065941577835),
    "G": (0.073469387755, 0.062937317784, 0.065941577835),
}


def sample_graph(spark):
    dump = spark.createDataFrame(
        [("chunk-0", i + 1, r) for i, r in enumerate(SAMPLE_DUMP)], "dump_file string, line_no bigint, record string"
    )
    return links.LinkGraph.from_dump(dump)


def test_sample_graph(spark):
    g = sample_graph(spark)
    assert sorted(r.page for r in g.vertices.collect()) == list("ABCDEFG")
    adjacency = {r.page: list(r.links) for r in G.adjacency_lists(g.vertices, g.edges).collect()}
    assert adjacency == {"A": ["B", "B", "C"], "B": ["B", "D"], "C": ["A", "E"], "D": [], "E": [], "F": ["A"], "G": []}
    reasons = {r.line_no: r.reason for r in P.page_rejects(g.classified).collect()}
    assert reasons == {8: "malformed", 9: "bad_name", 10: "bad_name", 11: "no_separator"}
    assert sorted(r.page for r in G.dangling_pages(g.vertices, g.edges).collect()) == ["D", "E", "G"]


def test_sample_ranks(spark):
    g = sample_graph(spark)
    for k, rounds in enumerate((1, 2, 10)):
        ranks = {r.page: r.rank for r in G.pagerank(g.vertices, g.edges, rounds=rounds).collect()}
        for page, expected in EXPECTED_ROUNDS.items():
            assert abs(ranks[page] - expected[k]) < 1e-12, (page, rounds)
    top = [r.page for r in links.R.top_k(G.pagerank(g.vertices, g.edges), 6).collect()]
    assert top == ["B", "D", "A", "E", "C", "G"]


def test_cycle_without_dangling(spark):
    vertices = spark.createDataFrame([("X",), ("Y",)], "page string")
    edges = spark.createDataFrame([("X", "Y"), ("Y", "X")], "src string, dst string")
    assert sorted(r.rank for r in G.pagerank(vertices, edges).collect()) == [0.5, 0.5]


def test_link_resolution_cases(spark):
    hrefs = ["../x/Caf%C3%A9.html", "../x/a+b.html", "../x/100%.html", "../x/Why%3F.html", "../u~v/B.html", "../x/.html", "x/A.html"]
    df = spark.createDataFrame([("d", 1, "S", hrefs)], "dump_file string, line_no bigint, page string, hrefs array<string>")
    assert [r.dst for r in P.resolve_links(df).orderBy("pos").collect()] == ["Café", "a b", "100%", "Why?", "B"]
    assert [r.dst for r in P.resolve_links(df, strict_targets=True).orderBy("pos").collect()] == ["Café", "a b", "100%", "B"]


def test_dump_matches_brute_force(spark):
    folder = data_dir("sf0.01")
    records = [r.record for r in spark.read.parquet(f"{folder}/page_dump.parquet").collect()]
    accepted, edges, vertices = brute.graph(records)
    g = links.link_graph(spark, folder)
    assert sorted(r.page for r in g.vertices.collect()) == sorted(vertices)
    assert sorted((r.src, r.dst) for r in g.edges.collect()) == sorted(edges)
    expected = brute.pagerank(vertices, edges)
    got = {r.page: r.rank for r in links.pagerank(spark, folder).collect()}
    assert set(got) == set(expected)
    assert max(abs(got[p] - expected[p]) for p in got) < 1e-12
    top = links.top_k(spark, folder).collect()
    assert len(top) == 100 and [r.position for r in top] == list(range(1, 101))
    ordered = sorted(expected.items(), key=lambda kv: (-round(kv[1], 13), tuple(-b for b in kv[0].encode("utf-8"))))
    assert [r.page for r in top[:20]] == [p for p, _ in ordered[:20]]


def test_rejects_and_accepted_cover_every_line(spark):
    folder = data_dir("odd")
    dump = spark.read.parquet(f"{folder}/page_dump.parquet")
    rejects = links.page_rejects(spark, folder)
    accepted = links.drop_malformed_pages(spark, folder)
    assert rejects.count() + accepted.count() == dump.count()
    assert rejects.filter(F.col("reason") == "no_separator").filter(F.col("page").isNotNull()).count() == 0


def test_profile_counts(spark):
    folder = data_dir("sf0.01")
    records = [r.record for r in spark.read.parquet(f"{folder}/page_dump.parquet").collect()]
    accepted, edges, vertices = brute.graph(records)
    stats = links.graph_statistics(spark, folder).first()
    srcs = {s for s, _ in edges}
    dsts = {d for _, d in edges}
    assert stats.vertices == len(vertices)
    assert stats.edges == len(edges)
    assert stats.dangling == len(vertices - srcs)
    assert stats.link_only == len(vertices - set(accepted))
    assert stats.no_in_links == len(vertices - dsts)
    assert stats.isolated == len(vertices - srcs - dsts)
    assert stats.repeated_edges == len(edges) - len(set(edges))
    assert stats.self_links == sum(1 for s, d in edges if s == d)
    est = links.approx_vertex_count(spark, folder).first()
    assert abs(est.pages_estimate - len(vertices)) <= 0.05 * len(vertices) and est.edges == len(edges)


def test_round_profile(spark):
    g = sample_graph(spark)
    profile = sorted(G.round_profile(g.vertices, g.edges, rounds=3).collect(), key=lambda r: r["round"])
    assert [r["round"] for r in profile] == [1, 2, 3]
    assert all(abs(r.total - 1.0) < 1e-12 for r in profile)
    start = 1.0 / 7
    expected_first = sum(abs(v[0] - start) for v in EXPECTED_ROUNDS.values())
    assert abs(profile[0].l1_change - expected_first) < 1e-9
    assert abs(profile[0].dangling_mass - (EXPECTED_ROUNDS["D"][0] + EXPECTED_ROUNDS["E"][0] + EXPECTED_ROUNDS["G"][0])) < 1e-9


def test_link_outcomes(spark):
    hrefs = ["../x/A.html", "http://h/Z.html", "/abs/B.html", "x/A.html", "../x/Z.html#s", "../x/pic.png", "../x/.html", "../x/User~Z.html", "../u~v/B.html"]
    df = spark.createDataFrame([("d", 1, "S", hrefs)], "dump_file string, line_no bigint, page string, hrefs array<string>")
    got = [r.outcome for r in P.link_outcomes(df).orderBy("pos").collect()]
    assert got == ["resolved", "absolute", "absolute", "not_relative", "fragment", "not_html", "empty_name", "tilde", "resolved"]
    resolved = P.resolve_links(df).count()
    assert resolved == got.count("resolved")


def test_link_misses_add_up(spark):
    folder = data_dir("sf0.01")
    counts = {r.outcome: r.hrefs for r in links.link_misses(spark, folder).collect()}
    assert counts["resolved"] == links.resolve_links(spark, folder).count()
    total = links.drop_malformed_pages(spark, folder).select(F.size("hrefs").alias("n")).agg(F.sum("n")).first()[0]
    assert sum(counts.values()) == total


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.001")
    g = links.link_graph(spark, folder)
    base = {r.page: r.rank for r in G.pagerank(g.vertices, g.edges, partitions=1).collect()}
    for parts in (3, 7):
        other = {r.page: r.rank for r in G.pagerank(g.vertices.repartition(parts), g.edges.repartition(parts), partitions=parts).collect()}
        assert other.keys() == base.keys()
        assert max(abs(other[p] - base[p]) for p in base) < 1e-15


def test_odd_dump_matches_brute_force(spark):
    folder = data_dir("odd")
    records = [r.record for r in spark.read.parquet(f"{folder}/page_dump.parquet").collect()]
    accepted, edges, vertices = brute.graph(records)
    g = links.link_graph(spark, folder)
    assert sorted(r.page for r in g.vertices.collect()) == sorted(vertices)
    assert sorted((r.src, r.dst) for r in g.edges.collect()) == sorted(edges)
    adjacency = {r.page: list(r.links) for r in G.adjacency_lists(g.vertices, g.edges).collect()}
    for page in vertices:
        expected = sorted((d for s, d in edges if s == page), key=lambda t: t.encode("utf-8"))
        assert adjacency[page] == expected


def test_converged_ranks_reach_the_fixed_point(spark):
    folder = data_dir("sf0.001")
    records = [r.record for r in spark.read.parquet(f"{folder}/page_dump.parquet").collect()]
    _, edges, vertices = brute.graph(records)
    fixed = brute.pagerank(vertices, edges, rounds=300)
    got = links.pagerank_until_converged(spark, folder).collect()
    assert {r.page for r in got} == set(vertices)
    assert all(abs(r.rank - fixed[r.page]) <= 1e-6 * fixed[r.page] for r in got)
    assert len({r.rounds for r in got}) == 1 and got[0].rounds > 10


def test_converged_ranks_with_bucketed_rounds(spark):
    folder = data_dir("sf0.001")
    g = links.link_graph(spark, folder)
    plain = {r.page: r.rank for r in G.pagerank_until_converged(g.vertices, g.edges, partitions=2).collect()}
    bucketed = {r.page: r.rank for r in G.pagerank_until_converged(g.vertices, g.edges, partitions=8).collect()}
    assert plain.keys() == bucketed.keys()
    assert max(abs(plain[p] - bucketed[p]) / plain[p] for p in plain) < 1e-9
    ten = {r.page: r.rank for r in G.pagerank(g.vertices, g.edges, partitions=8).collect()}
    straight = {r.page: r.rank for r in G.pagerank(g.vertices, g.edges, partitions=2).collect()}
    assert max(abs(ten[p] - straight[p]) for p in ten) < 1e-15
