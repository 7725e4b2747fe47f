"""Graph operators on a hand-worked graph: a -> b, a -> c, b -> c; c and d have no out-links."""

import pytest

from cirrus.operators import graph as G
from cirrus.operators import pages, ranking
from cirrus.plans import graph_jobs

EDGES = [("a", "b"), ("a", "c"), ("b", "c")]


@pytest.fixture()
def graph(spark):
    vertices = spark.createDataFrame([(p,) for p in "abcd"], "page string")
    return vertices, spark.createDataFrame(EDGES, "src string, dst string")


def test_first_round_parts(spark, graph):
    vertices, edges = graph
    ranks = vertices.selectExpr("page", "0.25D as rank")
    assert G.vertex_count(vertices).first()[0] == 4
    inflow = G.rank_inflow(ranks, G.weighted_edges(edges)).collect()
    assert {r.page: r.inflow for r in inflow} == {"b": 0.125, "c": 0.375}
    assert G.dangling_mass(ranks, G.dangling_pages(vertices, edges)).first().mass == 0.5
    assert G.total_rank(ranks).first().total == 1.0


def test_equal_pages_get_equal_ranks_under_any_partitioning(spark):
    hubs = [(f"s{i}", dst) for i in range(300) for dst in ("x", "y", f"s{i * 7 % 300}")]
    edges = spark.createDataFrame(hubs, "src string, dst string")
    vertices = edges.selectExpr("src as page").union(edges.selectExpr("dst")).distinct()
    for partitions in (1, 3):
        ranks = {r.page: r.rank for r in G.pagerank(vertices, edges.repartition(5), rounds=3, partitions=partitions).collect()}
        assert ranks["x"] == ranks["y"]


def test_top_k_keeps_ranks_apart_that_differ_little(spark):
    ranks = spark.createDataFrame([("b", 0.1234567890121), ("a", 0.1234567890123)], "page string, rank double")
    assert [r.page for r in ranking.top_k(ranks, 2).collect()] == ["a", "b"]


def test_empty_graph_has_no_ranks(spark, graph):
    vertices, edges = graph
    assert G.pagerank(vertices.limit(0), edges.limit(0)).count() == 0


def test_unreached_convergence_is_an_error(graph):
    with pytest.raises(RuntimeError):
        G.pagerank_until_converged(*graph, max_rounds=1)


def test_stored_rounds_belong_to_one_graph(spark, graph, scratch):
    vertices, edges = graph
    for name, links in (("one", edges), ("two", edges.limit(2))):
        vertices.write.parquet(f"{scratch}/{name}/vertices")
        links.write.parquet(f"{scratch}/{name}/edges")
    graph_jobs.pagerank_restartable_job(spark, f"{scratch}/one", f"{scratch}/out", stop_after=2)
    with pytest.raises(ValueError):
        graph_jobs.pagerank_restartable_job(spark, f"{scratch}/two", f"{scratch}/out")
    assert graph_jobs.pagerank_restartable_job(spark, f"{scratch}/one", f"{scratch}/out").count() == 4


def test_resolved_outcomes_are_the_resolved_links(spark):
    hrefs = ["../x/C%23.html", "../a#b/C.html", "../x/C.html#top", "/x/C.html", "../x/D.html"]
    accepted = spark.createDataFrame([("p", hrefs)], "page string, hrefs array<string>")
    outcomes = [r.outcome for r in pages.link_outcomes(accepted).orderBy("pos").collect()]
    assert outcomes == ["resolved", "resolved", "fragment", "absolute", "resolved"]
    assert pages.resolve_links(accepted).count() == outcomes.count("resolved")
