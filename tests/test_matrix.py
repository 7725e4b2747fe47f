from pyspark.sql import functions as F

from cirrus.operators import graph as G
from cirrus.operators import matrix as M
from cirrus.plans import links
from tests.conftest import data_dir


def test_dense_ids_are_name_positions(spark):
    names = ["b", "a", "A b", "A_b", "Café", "z", "ä", "0", " x"]
    vertices = spark.createDataFrame([(n,) for n in names], "page string")
    for parts in (1, 3, 7):
        got = {r.page: r.id for r in M.dense_ids(vertices, partitions=parts).collect()}
        ordered = sorted(names, key=lambda s: s.encode("utf-8"))
        assert got == {n: i for i, n in enumerate(ordered)}


def test_matrix_laws_and_agreement(spark):
    folder = data_dir("sf0.01")
    g = links.link_graph(spark, folder)
    ig = links.IdGraph.from_graph(g)
    n = ig.ids.count()
    assert sorted(r.id for r in ig.ids.collect()) == list(range(n))
    sums = ig.matrix.groupBy("j").agg(F.sum("w").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-12 for r in sums)
    assert ig.matrix.filter((F.col("w") <= 0) | (F.col("w") > 1)).count() == 0
    unpacked = M.unpack_columns(M.matrix_columns(ig.matrix))
    assert sorted(map(tuple, unpacked.collect())) == sorted(map(tuple, ig.matrix.select("i", "j", "w").collect()))
    unpacked_rows = M.unpack_rows(M.matrix_rows(ig.matrix))
    assert sorted(map(tuple, unpacked_rows.collect())) == sorted(map(tuple, ig.matrix.select("i", "j", "w").collect()))
    x = ig.ids.select("id", F.lit(1.0 / n).alias("x"))
    by_row = {r.i: r.y for r in M.matvec_by_row(ig.matrix, x).collect()}
    by_col = {r.i: r.y for r in M.matvec_by_column(ig.matrix, x).collect()}
    assert by_row.keys() == by_col.keys()
    assert max(abs(by_row[i] - by_col[i]) for i in by_row) < 1e-15
    non_dangling = ig.matrix.select("j").distinct().count()
    assert abs(sum(by_row.values()) - non_dangling / n) < 1e-12
    by_name = {r.page: r.rank for r in links.pagerank(spark, folder).collect()}
    ids = {r.id: r.page for r in ig.ids.collect()}
    for layout in ("row", "column"):
        ranks = {ids[r.id]: r.rank for r in M.pagerank_by_matrix(ig.ids, ig.matrix, layout=layout).collect()}
        assert ranks.keys() == by_name.keys()
        assert max(abs(ranks[p] - by_name[p]) for p in ranks) < 1e-12


def test_encode_edges_keeps_repeats(spark):
    folder = data_dir("sf0.01")
    g = links.link_graph(spark, folder)
    assert links.encode_edges(spark, folder).count() == g.edges.count()


def test_encode_edges_with_a_hub_equals_plain_join(spark):
    pages = [f"p{i}" for i in range(40)]
    edges = [(f"p{i % 40}", "p0") for i in range(300)] + [(f"p{i}", f"p{(i * 7) % 40}") for i in range(40)]
    edges_df = spark.createDataFrame(edges, "src string, dst string")
    ids = M.dense_ids(spark.createDataFrame([(p,) for p in pages], "page string"))
    hot = [r.dst for r in M.hot_keys(edges_df, "dst", partitions=4).collect()]
    assert hot == ["p0"]
    got = sorted(map(tuple, M.encode_edges(edges_df, ids, partitions=4).collect()))
    id_of = {r.page: r.id for r in ids.collect()}
    assert got == sorted((id_of[s], id_of[d]) for s, d in edges)


def test_dense_ids_with_adaptive_partitions(spark):
    import random

    rng = random.Random(5)
    names = sorted({"".join(rng.choice("aAbZé_ 0") for _ in range(rng.randint(1, 6))) for _ in range(3000)})
    shuffled = names[:]
    rng.shuffle(shuffled)
    vertices = spark.createDataFrame([(n,) for n in shuffled], "page string").repartition(5)
    ordered = sorted(names, key=lambda s: s.encode("utf-8"))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "50")
        got = {r.page: r.id for r in M.dense_ids(vertices).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert got == {n: i for i, n in enumerate(ordered)}


def moved_cells(plan):
    """Whether cached cells pass an exchange on their way to the first join."""
    above, moved = {}, []  # by indentation
    for line in plan.splitlines():
        name = line.lstrip(" :+-*()0123456789")
        level = len(line) - len(line.lstrip(" :+-"))
        if any(node.startswith("InMemoryTableScan") and k < level for k, node in above.items()):
            continue  # how the cache was filled
        above = {k: node for k, node in above.items() if k < level} | {level: name}
        if name.startswith("InMemoryTableScan") and "w#" in name:
            join = max(k for k, node in above.items() if "Join" in node)
            moved.append(any("Exchange" in node for k, node in above.items() if k > join))
    assert moved, plan
    return any(moved)


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rounds_move_no_matrix_cell(spark):
    names = spark.range(60).select(F.col("id"))
    cells = spark.range(240).select((F.col("id") % 60).alias("i"), (F.col("id") * 7 % 50).alias("j"), F.lit(0.25).alias("w"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for layout in ("row", "column"):
            model = M.MatrixRank(names, cells, layout, partitions=5)
            with G.ShufflePartitions(spark, 5):
                assert not moved_cells(physical(model.step(model.uniform(), model.start_mass)))
            model.release()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_products_by_row_and_column_are_different_plans_with_equal_results(spark):
    import random

    pick = random.Random(6)
    cells = {(pick.randrange(90), pick.randrange(70)): pick.random() for _ in range(700)} | {(3, j): 0.5 for j in range(70)}
    vector = {j: pick.random() for j in range(0, 120, 3)}
    wanted = {}
    for (i, j), w in cells.items():
        wanted[i] = wanted.get(i, 0.0) + w * vector.get(j, 2.0)
    matrix = spark.createDataFrame([(i, j, w) for (i, j), w in cells.items()], "i long, j long, w double")
    x = spark.createDataFrame(list(vector.items()), "id long, x double")
    for parts in (1, 3, 20):
        by_row = {r.i: r.y for r in M.matvec_by_row(matrix, x, 2.0, parts).collect()}
        assert by_row.keys() == wanted.keys() and all(abs(by_row[i] - wanted[i]) < 1e-12 for i in wanted)
    by_column = {r.i: r.y for r in M.matvec_by_column(matrix, x, 2.0).collect()}
    assert all(abs(by_column[i] - wanted[i]) < 1e-12 for i in wanted)
    assert "tile" in physical(M.matvec_by_row(matrix, x)) and "tile" not in physical(M.matvec_by_column(matrix, x))
    assert M.matvec_by_row(matrix.limit(0), x).count() == 0
