import random

from cirrus.operators.cores import core_pages


def peel(pages, edges):
    near = {p: set() for p in pages}
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    neighbours, left, core, k = {p: len(n) for p, n in near.items()}, dict(near), {}, 0
    while left:
        low = [p for p, n in left.items() if len(n & left.keys()) <= k]
        core |= dict.fromkeys(low, k)
        left = {p: n for p, n in left.items() if p not in low}
        k += not low
    return sorted((p, neighbours[p], core[p]) for p in pages)


def test_cores_match_peeling(spark):
    pick = random.Random(9)
    for links in (40, 150, 400):
        pages = [f"p{i}" for i in range(50)] + ["alone", "self"]
        edges = [(pick.choice(pages[:50]), pick.choice(pages[:50] if i % 3 else ["p0", "p1"])) for i in range(links)] + [("self", "self")]
        found = core_pages(spark.createDataFrame([(p,) for p in pages], "page string"), spark.createDataFrame(edges, "src string, dst string"))
        assert sorted(map(tuple, found.collect())) == peel(pages, edges)
    none = spark.createDataFrame([], "src string, dst string")
    assert core_pages(spark.createDataFrame([("a",)], "page string"), none).collect() == [("a", 0, 0)]
