from cirrus.operators import ranking as R
from cirrus.plans import links, weather
from tests.conftest import data_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_station_means_combine_before_the_shuffle(spark):
    plan = plan_text(weather.station_min_max_means(spark, data_dir("sf0.001")))
    assert "partial_avg" in plan
    assert plan.count("Exchange") == 1


def test_top_k_is_a_per_task_top_k(spark):
    ranks = spark.createDataFrame([(f"p{i}", float(i % 7)) for i in range(50)], "page string, rank double")
    plan = plan_text(R.top_k(ranks, 10))
    assert "TakeOrderedAndProject" in plan


def outside_caches(plan: str) -> list[str]:
    """Plan lines that are not part of a cached relation's own plan."""
    kept, cache_indent = [], None
    for line in plan.splitlines():
        indent = len(line) - len(line.lstrip(" :+-"))
        if cache_indent is not None and indent > cache_indent:
            continue
        cache_indent = None
        kept.append(line)
        if "InMemoryRelation" in line:
            cache_indent = indent
    return kept


def test_a_round_shuffles_only_the_inflow(spark):
    from cirrus.operators import graph as G

    g = links.link_graph(spark, data_dir("sf0.001"))
    model = G.RankGraph(g.vertices, g.edges, partitions=4)
    store = G.RoundFiles(spark, bucket_key="page", buckets=model.partitions)
    ranks = store(1, model.uniform())
    with G.ShufflePartitions(spark, model.partitions):
        plan = model.step(ranks, model.start_mass)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in outside_caches(plan) if "Exchange" in line]
    assert len(exchanges) == 1 and "hashpartitioning(dst" in exchanges[0]
    model.release()


def test_terms_are_counted_a_few_pages_at_a_time(spark):
    from cirrus.operators.search import count_terms

    pages = spark.createDataFrame([("a", '<div id="bodyContent">one two one</div>'), ("b", "<div>")], "page string, html string")
    counted = count_terms(pages)
    plan = plan_text(counted)
    assert plan.count("BatchEvalPython") == 1 and "MapInArrow" not in plan
    assert [(r.page, r.terms) for r in counted.collect()] == [("a", {"one": 2, "two": 1})]


def test_rank_vectors_do_not_pass_through_the_driver(spark):
    from cirrus.operators.matrix import TiledMatrix

    matrix = spark.createDataFrame([(0, 1, 1.0), (1, 0, 1.0)], "i long, j long, w double")
    vector = spark.range(2).selectExpr("id", "0.5D as x")
    assert "Broadcast" not in plan_text(TiledMatrix.cut(matrix, 2, 2).products(vector))


def test_converging_ranks_do_not_pass_through_the_driver(spark, monkeypatch):
    from cirrus.operators import graph as G

    plans, store = [], G.RoundFiles.__call__
    monkeypatch.setattr(G.RoundFiles, "__call__", lambda self, k, ranks: plans.append(plan_text(ranks)) or store(self, k, ranks))
    vertices = spark.createDataFrame([("a",), ("b",)], "page string")
    edges = spark.createDataFrame([("a", "b"), ("b", "a")], "src string, dst string")
    G.pagerank_until_converged(vertices, edges)
    assert len(plans) > 1 and not any("BroadcastExchange" in "".join(outside_caches(plan)) for plan in plans)


def test_edges_and_ids_meet_without_the_driver(spark):
    from cirrus.operators import matrix as M

    ids = spark.createDataFrame([("a", 0), ("b", 1)], "page string, id long")
    edges = spark.createDataFrame([("a", "b"), ("b", "a")], "src string, dst string")
    plan = plan_text(M.encode_edges(edges, ids))
    assert plan.count("SortMergeJoin") == 2  # on dst and on src; only the few hubs are copied to all workers


def test_names_and_ranks_meet_without_the_driver(spark):
    from cirrus.operators import matrix as M

    ids = spark.createDataFrame([("a", 0), ("b", 1)], "page string, id long")
    vector = spark.range(2).selectExpr("id", "0.5D as rank")
    assert "Broadcast" not in plan_text(M.decode_ids(vector, ids))


def test_links_are_followed_once_for_each_step_of_an_update(spark, monkeypatch):
    from cirrus.operators import graph as G
    from cirrus.operators import rank_updates as U

    plans, store = [], G.RoundFiles.__call__
    monkeypatch.setattr(G.RoundFiles, "__call__", lambda self, k, state: plans.append(plan_text(state)) or store(self, k, state))
    state = spark.createDataFrame([("a", 0.0, 1.0), ("b", 0.0, 1.0)], "page string, x double, r double")
    U.settle(state, spark.createDataFrame([("a", "b"), ("b", "a")], "src string, dst string"), tolerance=0.1)
    assert len(plans) > 1 and not any("Join" in "".join(outside_caches(plan)) for plan in plans)
