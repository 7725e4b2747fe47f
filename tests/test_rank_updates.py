import random

from pyspark.sql import functions as F

from cirrus.operators import graph as G
from cirrus.operators import rank_updates as U

PAGES, EDGES = "page string", "src string, dst string"


def fixed_point(pages, edges, alpha=G.ALPHA):
    out = {}
    for src, dst in edges:
        out.setdefault(src, []).append(dst)
    ranks = dict.fromkeys(pages, 1 / len(pages))
    for _ in range(300):
        base = (alpha + (1 - alpha) * sum(r for p, r in ranks.items() if p not in out)) / len(pages)
        new = dict.fromkeys(pages, base)
        for src, links in out.items():
            for dst in links:
                new[dst] += (1 - alpha) * ranks[src] / len(links)
        ranks = new
    return ranks


def test_added_links_lead_to_the_fixed_point_of_the_whole_graph(spark):
    pick = random.Random(3)
    names = [f"p{i}" for i in range(60)]
    edges = [(pick.choice(names[:40]), pick.choice(names[:10] + names)) for _ in range(200)] + [("p1", "p1")]
    added = [(pick.choice(names[30:]), pick.choice(names + ["new"])) for _ in range(25)] + edges[:3]
    old_pages = {p for e in edges for p in e}
    old = spark.createDataFrame(edges, EDGES)
    state = U.initial_state(spark.createDataFrame([(p,) for p in old_pages], PAGES), old)
    before = {r.page: r.rank for r in U.ranks_of(state).collect()}
    wanted = fixed_point(old_pages, edges)
    assert before.keys() == wanted.keys() and all(abs(before[p] / wanted[p] - 1) < 1e-6 for p in wanted)

    new_pages = {p for e in added for p in e} | {"alone"}
    new = spark.createDataFrame(added, EDGES)
    changed = U.with_added(state, old, spark.createDataFrame([(p,) for p in new_pages], PAGES), new)
    now = {r.page: r.rank for r in U.ranks_of(U.settle(changed, old.union(new))).collect()}
    wanted = fixed_point(old_pages | new_pages, edges + added)
    assert now.keys() == wanted.keys() and all(abs(now[p] / wanted[p] - 1) < 1e-6 for p in wanted)
    assert abs(sum(now.values()) - 1) < 1e-9


def test_only_pages_downstream_of_a_change_are_touched(spark):
    ring = [(f"a{i}", f"a{(i + 1) % 30}") for i in range(30)] + [("b0", "b1"), ("b1", "b2")]
    edges = spark.createDataFrame(ring, EDGES)
    pages = edges.select(F.col("src").alias("page")).union(edges.select("dst")).distinct()
    state = U.settle(U.initial_state(pages, edges), edges)
    new = spark.createDataFrame([("b0", "b2")], EDGES)
    after = U.settle(U.with_added(state, edges, new.select(F.col("src").alias("page")), new), edges.union(new))
    same = after.join(state, ["page", "x", "r"], "left_semi")
    assert sorted(r.page for r in after.join(same, "page", "left_anti").collect()) == ["b1", "b2"]
