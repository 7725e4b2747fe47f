"""Approximate nearest neighbours by learned partitions.

A bounded sample of rows is linked into a graph of near neighbours, and the graph is cut into partitions of nearly
equal size that cut few links. A linear softmax classifier learns from it in which partitions the neighbours of a
vector lie. Every row is stored under its most probable partition. A query goes to its most probable ones, as many
as it takes to expect the wanted recall, and is compared exactly with all rows there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.llm.vectors import compare_blocks, is_finite, matrix, same_width, stored


class Router(NamedTuple):
    """Weights of the classifier, and how much probability the partitions of a query must hold together."""

    weights: np.ndarray
    bias: np.ndarray
    reach: float

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        return _softmax(_directions(vectors) @ self.weights + self.bias)


def _directions(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # squares of very large components would overflow
    scaled = vectors / largest
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def near_links(vectors: np.ndarray, k: int) -> np.ndarray:
    """[row, k]: the k other rows with the largest inner products."""
    found = []
    for at in range(0, len(vectors), 64):
        score = vectors[at : at + 64] @ vectors.T
        score[np.arange(len(score)), np.arange(at, at + len(score))] = -np.inf
        found.append(np.argpartition(-score, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def _halved(vectors: np.ndarray, depth: int) -> np.ndarray:
    """2**depth partitions of equal size: each step halves all of them across the direction of most variance."""
    part = np.zeros(len(vectors), np.int64)
    for _ in range(depth):
        upper = []
        for p in range(part.max() + 1):
            own = np.flatnonzero(part == p)
            centred = vectors[own] - vectors[own].mean(axis=0)
            direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            upper.append(own[np.argsort(centred @ direction, kind="stable")[len(own) // 2 :]])
        part *= 2
        part[np.concatenate(upper)] += 1
    return part


def balanced_partitions(vectors: np.ndarray, links: np.ndarray, depth: int, rounds: int = 30, slack: float = 1.05) -> np.ndarray:
    """A partition number below 2**depth for each row, such that few links join two partitions.

    Starts from halves of equal size. In each round, rows move to the partition that holds most of their neighbours,
    those that gain most first, as long as it stays below `slack` times the mean size.
    """
    n, parts = len(vectors), 2**depth
    part, room = _halved(vectors, depth), int(np.ceil(n / parts * slack))
    one, other = np.repeat(np.arange(n), links.shape[1]), links.ravel()
    for _ in range(rounds):
        held = np.bincount(one * parts + part[other], minlength=n * parts) + np.bincount(other * parts + part[one], minlength=n * parts)
        held = held.reshape(n, parts)
        gain = held - held[np.arange(n), part][:, None]
        goal, most, size, moved = gain.argmax(axis=1), gain.max(axis=1), np.bincount(part, minlength=parts), 0
        for row in np.argsort(-most, kind="stable")[: np.count_nonzero(most)]:
            if size[goal[row]] < room:
                size[part[row]] -= 1
                size[goal[row]] += 1
                part[row] = goal[row]
                moved += 1
        if moved < n / 200:
            break
    return part


def _learn(vectors: np.ndarray, wanted: np.ndarray, steps: int = 300, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias of a softmax whose probabilities come close to `wanted`, by gradient steps of even size."""
    inputs = np.hstack([vectors, np.ones((len(vectors), 1))])
    weights = np.zeros((inputs.shape[1], wanted.shape[1]))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        slope = inputs.T @ (_softmax(inputs @ weights) - wanted) / len(inputs)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-12)
    return weights[:-1], weights[-1]


def fit_router(sample: np.ndarray, depth: int = 4, k: int = 16, recall: float = 0.97) -> Router:
    """Partition the neighbour graph of `sample` and learn where neighbours lie.

    There are 2**depth partitions, or fewer, so that each has at least 4 * k sampled rows. An eighth of the rows is not
    learnt from: on these, `reach` is set such that the partitions chosen for a row hold `recall` of its neighbours.
    """
    sample = np.unique(_directions(sample), axis=0) if len(sample) else sample  # copies would fill partitions
    sample = sample[np.random.default_rng(0).permutation(len(sample))]
    depth = min(depth, int(np.log2(max(1, len(sample) // (4 * k)))))
    if depth == 0:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1), 1.0)
    links = near_links(sample, k)
    part = balanced_partitions(sample, links, depth)
    n, parts = len(sample), 2**depth
    near = np.bincount((np.arange(n)[:, None] * parts + part[links]).ravel(), minlength=n * parts).reshape(n, parts) / k
    wanted = 0.8 * near + 0.2 * np.eye(parts)[part]
    learnt = n - n // 8
    router = Router(*_learn(sample[:learnt], wanted[:learnt]), 1.0)
    probable = router.probabilities(sample)
    home, order = probable.argmax(axis=1), np.argsort(-probable[learnt:], axis=1, kind="stable")
    place = np.argsort(order, axis=1)  # of each partition in the order of a query
    before = np.cumsum(np.take_along_axis(probable[learnt:], order, 1), axis=1) - np.take_along_axis(probable[learnt:], order, 1)
    # a neighbour is found when the probability of all partitions before its own stays below the reach
    needed = np.take_along_axis(before, np.take_along_axis(place, home[links[learnt:]], 1), 1)
    return router._replace(reach=min(1.0, float(np.quantile(needed, recall)) + 1e-9))


def _routed(rows: DataFrame, router: Router, reach: float, sizes: np.ndarray | None = None, least: int = 0) -> DataFrame:
    """(id, vector, part): a row for each partition that a vector is sent to, the most probable one in any case.
    With `sizes`, the number of rows in each partition, those chosen hold at least `least` rows together, if all do."""
    sizes = np.zeros(len(router.bias), np.int64) if sizes is None else sizes

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            probable = router.probabilities(matrix(batch["vector"]))
            order = np.argsort(-probable, axis=1, kind="stable")
            held = np.take_along_axis(probable, order, 1)
            rows_before = np.cumsum(sizes[order], axis=1) - sizes[order]
            sent = (np.cumsum(held, axis=1) - held < reach) | (rows_before < least)
            sent[:, 0] = True
            row, place = np.nonzero(sent)
            taken = batch.select(["id", "vector"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(order[row, place].astype(np.int32))], ["id", "vector", "part"])

    return rows.select("id", "vector").mapInArrow(route, "id long, vector array<double>, part int")


def _nearest(k: int):
    """The k best rows of a block for each query of a block, by exact score, then id."""

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        ids, row_ids = queries["id"].to_numpy(), rows["id"].to_numpy()
        vectors, others = matrix(queries["vector"]), matrix(rows["vector"])
        found = []
        for at in range(0, len(ids), 256):
            own = vectors[at : at + 256]
            rough = own @ others.T
            rough[ids[at : at + 256, None] == row_ids] = -np.inf
            least = np.partition(rough, -min(k, len(row_ids)), axis=1)[:, [-min(k, len(row_ids))]]
            # a product of matrices may round equal rows differently, so whatever comes close is scored anew
            doubt = 1e-12 * np.linalg.norm(own, axis=1, keepdims=True) * np.linalg.norm(others, axis=1).max()
            query, row = np.nonzero((rough >= least - doubt) & (rough > -np.inf))
            score = np.zeros(len(query))
            for d in range(own.shape[1]):
                score += own[query, d] * others[row, d]
            order = np.lexsort((row_ids[row], -score, query))
            query = query[order]
            first = np.searchsorted(query, query)
            order = order[np.arange(len(query)) - first < k]
            found.append((ids[at + np.sort(query[np.arange(len(query)) - first < k])], row_ids[row[order]], score[order]))
        query, row, score = (np.concatenate(x) for x in zip(*found))
        return pa.table({"query_id": query, "vec_id": row, "score": score})

    return compare


def search(
    rows: DataFrame,
    is_query: Column,
    vector: str = "embedding",
    row_id: str = "vec_id",
    k: int = 20,
    recall: float = 0.97,
    depth: int = 4,
    sample: int = 8192,
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that `is_query` marks, the k nearest other rows found.

    Nearness is the largest inner product, computed in double precision on the given vectors; ties go to the smaller id.
    The partitions are learnt from about `sample` rows, chosen by a hash of the id; all rows are indexed. `recall` is the
    share of true neighbours to expect. Vectors without structure make queries visit most partitions to get there.

    Rows without an id, or whose vector is null, zero, or holds null or non-finite components, take no part. Of rows
    that share an id, the one with the least vector counts. Shorter vectors are filled up with zeros. With k or fewer
    other rows, all are returned. An empty table gives an empty one. Other columns are not used.
    """
    kept = rows.select(F.col(row_id).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("query"))
    kept = kept.filter(F.col("id").isNotNull() & is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    kept = kept.groupBy("id").agg(F.min(F.struct("vector", "query")).alias("row")).select("id", "row.*")
    kept = stored(same_width(kept, "vector"), "neighbours")
    share = sample / max(1, kept.count())
    chosen = kept.filter(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(2**30)) < F.lit(int(min(1.0, share) * 2**30)))
    router = fit_router(matrix(chosen.select("vector").limit(2 * sample).toArrow()["vector"]), depth, recall=recall)
    index = stored(_routed(kept, router, 0.0), "index")
    sizes = np.zeros(len(router.bias), np.int64)
    for part, n in index.groupBy("part").count().collect():
        sizes[part] = n
    queries = stored(_routed(kept.filter("query"), router, router.reach, sizes, k + 1), "queries")
    found = compare_blocks(queries, index, _nearest(k), "query_id long, vec_id long, score double", part="part")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
