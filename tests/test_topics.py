import random

from cirrus.operators.topics import page_topics
from cirrus.plans import links
from tests.conftest import data_dir


def modularity(edges, topic):
    near = {(a, b) for a, b in edges if a != b} | {(b, a) for a, b in edges if a != b}
    size = {}
    for a, _ in near:
        size[topic[a]] = size.get(topic[a], 0) + 1
    return sum(topic[a] == topic[b] for a, b in near) / len(near) - sum((n / len(near)) ** 2 for n in size.values())


def test_planted_topics_are_found(spark):
    pick = random.Random(2)
    edges = [(f"t{t}-{i}", f"t{t}-{pick.randrange(20)}") for t in range(6) for i in range(20) for _ in range(6)]
    edges += [(f"t{pick.randrange(6)}-{pick.randrange(20)}", f"t{pick.randrange(6)}-{pick.randrange(20)}") for _ in range(40)]
    pages = sorted({p for e in edges for p in e} | {"alone", "self"})
    table = spark.createDataFrame([*edges, *edges[:9], ("self", "self")], "src string, dst string")
    found = {r.page: r for r in page_topics(spark.createDataFrame([(p,) for p in pages], "page string"), table).collect()}
    assert sorted(found) == pages
    for name in ("alone", "self"):
        assert tuple(found[name]) == (name, name, 1, 0, 0)
    planted = {p: p.split("-")[0] for p in pages}
    groups = {(planted[p], r.topic) for p, r in found.items()}
    assert len(groups) == 8
    for p, r in found.items():
        near = {b for a, b in edges if a == p} | {a for a, b in edges if b == p}
        near.discard(p)
        own = {q for q in found if found[q].topic == r.topic}
        assert (r.topic_pages, r.neighbours, r.inside) == (len(own), len(near), len(near & own))
        assert r.topic in own


def test_topics_of_the_dump_beat_single_pages_and_one_group(spark):
    graph = links.link_graph(spark, data_dir("sf0.001"))
    found = page_topics(graph.vertices, graph.edges).collect()
    edges = [(r.src, r.dst) for r in graph.edges.collect()]
    assert len(found) == graph.vertices.count()
    score = modularity(edges, {r.page: r.topic for r in found})
    assert score > max(0.0, modularity(edges, {r.page: r.page for r in found})) + 0.05


def test_no_links_give_no_groups(spark):
    none = spark.createDataFrame([], "src string, dst string")
    pages = spark.createDataFrame([("a",), ("b",)], "page string")
    assert sorted(map(tuple, page_topics(pages, none).collect())) == [("a", "a", 1, 0, 0), ("b", "b", 1, 0, 0)]
    assert page_topics(pages.limit(0), none).count() == 0
