"""Operators on vectors against brute force, on small random tables with nulls, ties and repeated rows."""

import numpy as np
import pytest

from cirrus.llm import hard_negatives, neighbours, vector_codes, vectors
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector int, part int, planes string, _code int"


def table(spark, n, width, seed=0, copies=0):
    made = np.random.default_rng(seed).normal(size=(n, width)).astype(np.float32) / 4
    made[n - copies :] = made[n - 1]
    odd = [(None, None), (n + 1, None), (n + 2, []), (n + 3, [None] * width), (n + 4, [float("nan")] * width), (n + 5, [float("inf")] + [0.0] * (width - 1))]
    rows = [(i, v.tolist(), i % 3 if i % 11 else None) for i, v in enumerate(made)] + [(i, v, 0) for i, v in odd]
    rows.append(rows[5])
    frame = spark.createDataFrame([(*r, "clash", 1, 2, "clash", 3) for r in rows], SCHEMA).repartition(5)
    return frame, {i: (np.array((v + [0.0] * width)[:width], np.float64), label) for i, v, label in rows if i is not None and v is not None and i < n + 3}


@pytest.mark.parametrize("width, copies", [(12, 0), (16, 60)])
def test_hard_negatives_match_all_pairs(spark, width, copies):
    frame, known = table(spark, 150, width, copies=copies)
    whole = {i: (np.floor(256 * v).astype(int), label) for i, (v, label) in known.items() if label is not None}
    wanted = []
    for a in (i for i in whole if i % 10 == 0):
        ranked = sorted(((-int(whole[a][0] @ v), i, label) for i, (v, label) in whole.items() if i != a))
        for score, positive, _ in [r for r in ranked if r[2] == whole[a][1]][:5]:
            fit = [(-s, i) for s, i, label in ranked if label != whole[a][1] and 30 * -score <= 100 * -s <= 90 * -score]
            wanted += [(a, positive, rank, i, -score, s) for rank, (s, i) in enumerate(fit[:10], 1)]
    found = hard_negatives.mine(frame, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(wanted) and wanted
    assert hard_negatives.mine(frame.limit(0), F.lit(True)).count() == 0


def test_looked_up_scores_are_inner_products():
    made = np.random.default_rng(1).integers(-(2**26), 2**26, (40, 24))
    for scale in (1, 2**18):
        rows = made // scale
        bits = hard_negatives.bits_needed(int(np.maximum(rows, -rows - 1).max()))
        found = hard_negatives.scores(hard_negatives.subset_sums(rows[:7], bits), hard_negatives.bit_planes(rows, bits))
        assert (found == rows @ rows[:7].T).all()


def brute_codes(rows, entries, rounds=4):
    """rows: (id, whole vector), by id."""
    points = np.array([v for _, v in rows])
    books = [p[:entries].copy() for p in np.split(points, 4, axis=1)]

    def nearest(part, book):
        away = ((part[:, None] - book) ** 2).sum(axis=2)
        return away.argmin(axis=1), away.min(axis=1)

    for _ in range(rounds):
        for part, book in zip(np.split(points, 4, axis=1), books):
            chosen = nearest(part, book)[0]
            for e in set(chosen.tolist()):
                book[e] = part[chosen == e].sum(axis=0) // (chosen == e).sum()
    codes, errors = zip(*(nearest(p, b) for p, b in zip(np.split(points, 4, axis=1), books)))
    return np.array(books), np.stack(codes, axis=1), sum(errors)


@pytest.mark.parametrize("cell", [32, 400])
def test_codes_match_plain_search_of_all_entries(spark, cell):
    frame, known = table(spark, 120, 10, copies=20)
    whole = vector_codes.whole_vectors(frame, "embedding")
    rows = sorted((i, np.floor(1024 * np.append(v, [0, 0])).astype(int).tolist()) for i, (v, _) in known.items())
    rows = sorted(rows + [rows[5]])
    books, codes, errors = brute_codes(rows, 16)
    trained = vector_codes.train(whole, "embedding", "vec_id", entries=16, cell=cell)
    assert (trained == books).all()
    coded = vector_codes.encode(whole, "embedding", trained, cell)
    assert coded.columns == frame.columns
    found = coded.select("vec_id", "_code.*", "embedding", vector_codes.decode(F.col("_code.code"), trained).alias("decoded")).collect()
    assert sorted((r.vec_id, list(r.code), r.error) for r in found) == [(i, c.tolist(), e) for (i, _), c, e in zip(rows, codes, errors)]
    assert all(((np.array(r.embedding) - r.decoded) ** 2).sum() == r.error for r in found)
    empty = whole.limit(0)
    assert vector_codes.encode(empty, "embedding", vector_codes.train(empty, "embedding", "vec_id")).count() == 0


def nearest_by_hand(known, k, queries):
    used = {i: v for i, (v, _) in known.items() if v.any()}
    for q in (i for i in used if i % queries == 0):
        score = {i: float(np.cumsum(used[q] * v)[-1]) for i, v in used.items() if i != q}
        yield q, [(i, score[i]) for i in sorted(score, key=lambda i: (-score[i], i))[:k]]


def test_search_of_few_rows_and_of_copies_is_exact(spark):
    frame, known = table(spark, 90, 12, copies=70)
    found = neighbours.search(frame, F.col("vec_id") % 5 == 0, k=100)
    wanted = [(q, rank, i, s) for q, near in nearest_by_hand(known, 100, 5) for rank, (i, s) in enumerate(near, 1)]
    assert sorted(map(tuple, found.collect())) == wanted
    assert neighbours.search(frame.limit(0), F.lit(True)).count() == 0


def test_search_finds_the_expected_share_of_neighbours(spark):
    frame, known = table(spark, 3000, 12, copies=900)
    found = {(r.query_id, r.vec_id): r.score for r in neighbours.search(frame, F.col("vec_id") % 20 == 0, sample=1500).collect()}
    wanted = {(q, i): s for q, near in nearest_by_hand(known, 20, 20) for i, s in near}
    assert len(found) == len(wanted)
    assert len(found.keys() & wanted.keys()) >= 0.9 * len(wanted)
    assert all(found[pair] == wanted[pair] for pair in found.keys() & wanted.keys())


def test_partitions_are_balanced_and_cut_fewer_links_than_chance():
    centres = np.random.default_rng(2).normal(size=(8, 6))
    made = np.repeat(centres, 100, axis=0) + np.random.default_rng(3).normal(size=(800, 6)) / 5
    made /= np.linalg.norm(made, axis=1, keepdims=True)
    links = neighbours.near_links(made, 8)
    part = neighbours.balanced_partitions(made, links, 3)
    assert np.bincount(part, minlength=8).max() <= 105
    assert (part[links] != part[:, None]).mean() < 0.3


def test_blocks_cover_every_pair_once(spark):
    import pyarrow as pa

    rows = spark.range(50).withColumn("part", (F.col("id") % 3).cast("int"))

    def pairs(a, b):
        both = [(x, y) for x in a["id"].to_pylist() for y in b["id"].to_pylist()]
        return pa.table({"a": pa.array([x for x, _ in both], pa.int64()), "b": pa.array([y for _, y in both], pa.int64())})

    found = vectors.compare_blocks(rows.filter("id < 20"), rows, pairs, "a long, b long", "part", query_block=3, row_block=4)
    assert sorted(map(tuple, found.collect())) == [(a, b) for a in range(20) for b in range(50) if a % 3 == b % 3]
