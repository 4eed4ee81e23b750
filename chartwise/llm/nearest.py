"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree halves the vectors again and again along random directions. A query
walks all trees through one priority queue: the branch whose borders lie
closest to the query is opened next, whichever tree it is in. The leaves that
it reaches hold its candidates, and these are ranked by exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartwise.llm.staging import staged

BLOCK = 16  # neighbouring leaves that are searched together
GROUP = 2 << 20  # numbers in the vectors, and in the queries, that one task compares at a time
CELLS = 4 << 20  # similarities held at once


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a double matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Trees(NamedTuple):
    """Complete trees: ``direction[tree, node]`` and ``border[tree, node]``, level by level."""

    direction: np.ndarray
    border: np.ndarray

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row in each tree."""
        trees, inner = self.border.shape
        at = np.zeros((len(rows), trees), np.int64)
        for tree in range(trees):
            node = at[:, tree]
            while inner and len(rows) and node[0] < inner:
                side = np.einsum("ij,ij->i", rows, self.direction[tree, node]) > self.border[tree, node]
                node = 2 * node + 1 + side
            at[:, tree] = node - inner
        return at

    def search(self, row: np.ndarray, visits: int) -> list[tuple[int, int]]:
        """The ``visits`` leaves (tree, leaf) to look into, nearest first.

        A branch is as far as the farthest border crossed on the way to it.
        """
        trees, inner = self.border.shape
        margin = (self.direction @ row - self.border) if inner else self.border
        queue, found = [(0.0, tree, 0) for tree in range(trees)], []
        while queue and len(found) < visits:
            far, tree, node = heapq.heappop(queue)
            while node < inner:
                beyond = margin[tree, node]
                heapq.heappush(queue, (max(far, abs(beyond)), tree, 2 * node + 1 + (beyond <= 0)))
                node = 2 * node + 1 + (beyond > 0)
            found.append((tree, int(node - inner)))
        return found


def grow(sample: np.ndarray, total: int, trees: int, leaf: int, seed: int = 5) -> Trees:
    """Trees over a sample, deep enough that a leaf holds about ``leaf`` of ``total`` vectors."""
    random = np.random.default_rng(seed)
    depth = max(0, int(np.ceil(np.log2(max(1, min(total / leaf, len(sample) / 4))))))
    inner, size = 2**depth - 1, sample.shape[1]
    direction, border = random.normal(size=(trees, inner, size)), np.zeros((trees, inner))
    direction /= np.linalg.norm(direction, axis=2, keepdims=True)
    for tree in range(trees):
        node = np.zeros(len(sample), np.int64)
        for level in range(depth):
            along = np.einsum("ij,ij->i", sample, direction[tree, node])
            order = np.lexsort((along, node))
            first = 2**level - 1
            at = np.searchsorted(node[order], np.arange(first, 2 * first + 2))
            for i in range(2**level):
                part = along[order[at[i]:at[i + 1]]]
                border[tree, first + i] = part[(len(part) - 1) // 2] if len(part) else 0.0
            node = 2 * node + 1 + (along > border[tree, node])
    return Trees(direction, border)


def usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """Rows with a direction, as ``vec_id, vector`` (doubles) and ``key``, equal for equal vectors."""
    values = F.transform(F.col(embedding), lambda x: x.cast("double") + F.lit(0.0))  # -0.0 becomes 0.0
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(
        "vector", lambda x: x != 0)
    return (vectors.select(F.col(vec_id).cast("long").alias("vec_id"), values.alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.coalesce(fine, F.lit(False)))
            .withColumn("key", F.concat_ws(":", F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))))


def smallest_ids(rows: DataFrame, most: int) -> DataFrame:
    """Of equal vectors only the ``most`` smallest ids: further ones can't be among the nearest.

    The ids of one vector are first thinned in 64 parts, so a vector that fills
    a third of the table isn't sorted by one task.
    """
    part = Window.partitionBy("key", F.pmod(F.xxhash64("vec_id"), F.lit(64))).orderBy("vec_id")
    whole = Window.partitionBy("key").orderBy("vec_id")
    return (rows.distinct().withColumn("nth", F.row_number().over(part)).where(F.col("nth") <= most)
            .withColumn("nth", F.row_number().over(whole)).where(F.col("nth") <= most))


def cosine(a: str, b: str):
    def total(x, y):
        return F.aggregate(F.zip_with(x, y, lambda i, j: i * j), F.lit(0.0), lambda s, i: s + i)

    return total(F.col(a), F.col(b)) / (F.sqrt(total(F.col(a), F.col(a))) * F.sqrt(total(F.col(b), F.col(b))))


def best_of_block(own: pa.Table, asking: pa.Table, k: int) -> pa.Table:
    """The best ``k + 1`` candidates, and equal ones, of each query in one block of leaves.

    Queries take turns, so that no more than about ``CELLS`` similarities are held.
    """
    names = ["query", "key"]
    if not len(own) or not len(asking):
        return pa.table({n: pa.array([], pa.string()) for n in names})
    looked = np.zeros((len(asking), BLOCK), bool)
    lists = asking.column("leaves").combine_chunks()
    looked[np.repeat(np.arange(len(asking)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy() % BLOCK] = True
    leaf, candidates = own.column("leaf").to_numpy() % BLOCK, unit(matrix(own.column("vector").combine_chunks())).T
    rows, best = unit(matrix(asking.column("vector").combine_chunks())), min(k + 1, len(own))
    queries, keys, turn = [], [], max(CELLS // len(own), 1)
    for first in range(0, len(rows), turn):
        near = rows[first:first + turn] @ candidates
        near[~looked[first:first + turn, leaf]] = -np.inf
        last = np.partition(near, -best, axis=1)[:, -best]
        query, found = np.nonzero((near >= last[:, None] - 1e-12) & (near > -np.inf))
        queries.append(first + query)
        keys.append(found)
    return pa.table([asking.column("query").take(pa.array(np.concatenate(queries))),
                     own.column("key").take(pa.array(np.concatenate(keys)))], names)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, trees: int = 12, leaf: int = 128,
            share: float = 0.06, sample: int = 20_000, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors of each query by cosine, as far as the forest finds them.

    Args:
        vectors: all candidates; ``queries`` has the same columns and a subset of the rows.
        share: the share of all leaves that a query looks into. The default finds
            over 0.9 of the true neighbours even of random vectors without any
            clusters; real embeddings do with much less.
        sample: the trees' borders are fitted on that many vectors, chosen by a
            hash; every vector is indexed.

    Returns ``query_id, rank, vec_id, score``, nearest first, ties to the
    smaller id. A vector is not its own neighbour, but its copies are.
    Vectors that are NULL, zero, or hold NULL, NaN or infinity take no part;
    repeated rows count once; all vectors must have one length. Other columns
    are ignored.
    """
    kept = staged(smallest_ids(usable(vectors, vec_id, embedding), k + 1), "vectors")
    distinct = kept.where("nth = 1").select("key", "vector")
    asked = staged(usable(queries, vec_id, embedding).select("vec_id", "key").distinct(), "queries")
    chosen = distinct.orderBy(F.xxhash64("key"), "key").limit(sample).select("vector").toArrow()
    if not len(chosen):
        return kept.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    sampled, total = unit(matrix(chosen.column("vector").combine_chunks())), distinct.count()
    forest = grow(sampled, total, trees, leaf)
    leaves = forest.border.shape[1] + 1
    visits = int(np.ceil(share * trees * leaves)) + trees
    # The vectors of a block and the queries are dealt over so many parts that none outgrows a task.
    most = max(GROUP // sampled.shape[1], 1)
    parts = -(-total * min(BLOCK, leaves) // (leaves * most))
    turns = max(-(-asked.select("key").distinct().count() // most), 1)
    shared = vectors.sparkSession.sparkContext.broadcast(forest)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = shared.value.leaves(unit(matrix(batch.column("vector"))))
            for tree in range(trees):
                for turn in range(turns):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(tree * leaves + at[:, tree] // BLOCK), batch.column("part"),
                         pa.array(np.full(len(batch), turn)), pa.array(at[:, tree]), batch.column("key"),
                         batch.column("vector")], ["block", "part", "turn", "leaf", "key", "vector"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, query in enumerate(unit(matrix(batch.column("vector")))):
                blocks: dict[int, list[int]] = {}
                for tree, found in shared.value.search(query, visits):
                    blocks.setdefault(tree * leaves + found // BLOCK, []).append(found)
                one = pa.array([row] * len(blocks))
                for part in range(parts):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(list(blocks)), pa.array(np.full(len(blocks), part)), batch.column("turn").take(one),
                         pa.array(list(blocks.values()), pa.list_(pa.int64())), batch.column("key").take(one),
                         batch.column("vector").take(one)], ["block", "part", "turn", "leaves", "query", "vector"])

    def rank(own: pa.Table, asking: pa.Table) -> pa.Table:
        return best_of_block(own, asking, k)

    place = ["block", "part", "turn"]
    indexed = distinct.withColumn("part", F.pmod(F.xxhash64("key", F.lit("part")), F.lit(parts))).mapInArrow(
        index, "block long, part long, turn long, leaf long, key string, vector array<double>")
    asking = distinct.join(asked.select("key").distinct(), "key", "left_semi").repartition(
        vectors.sparkSession.sparkContext.defaultParallelism).withColumn(
        "turn", F.pmod(F.xxhash64("key", F.lit("turn")), F.lit(turns))).mapInArrow(
        search, "block long, part long, turn long, leaves array<long>, query string, vector array<double>")
    pairs = (indexed.groupBy(*place).cogroup(asking.groupBy(*place))
             .applyInArrow(rank, "query string, key string").distinct())
    scored = (pairs.join(distinct.select(F.col("key").alias("query"), F.col("vector").alias("a")), "query")
              .join(distinct.select("key", F.col("vector").alias("b")), "key")
              .select("query", "key", cosine("a", "b").alias("score")))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = (scored.join(kept.select("key", "vec_id"), "key").withColumn("nth", F.row_number().over(best))
             .where(F.col("nth") <= k + 1).select("query", "vec_id", "score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.select(F.col("vec_id").alias("query_id"), F.col("key").alias("query")).join(found, "query")
            .where("query_id != vec_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
