"""Nearest neighbours by inner product through an inverted multi-index.

Vectors are cut into halves, and each half is quantised with a codebook of its
own, so that 64 x 64 pairs of centroids divide the space finely. A query visits
the pairs in the order of their summed distance, taken from a heap, until they
hold a given share of all vectors; those are then ranked by their exact inner
product. A further component makes all vectors equally long, so that the
nearest by distance are those with the largest inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored

CENTROIDS = 64
# Vectors scored at once, and vectors and queries that meet in one task. Each
# task returns only the best of all its vectors.
BLOCK = 2048
TASK_VECTORS = 16 * BLOCK
TASK_QUERIES = 512


@dataclass
class MultiIndex:
    """Two codebooks, the longest vector's length, and the number of vectors in each pair of centroids."""

    halves: tuple[np.ndarray, np.ndarray]
    longest: float
    counts: np.ndarray | None = None

    def parts(self, vectors: np.ndarray, query: bool) -> tuple[np.ndarray, np.ndarray]:
        """Both halves of the vectors; the second has the added component, which is zero for queries."""
        middle = vectors.shape[1] // 2
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return vectors[:, :middle], np.column_stack([vectors[:, middle:], rest])

    def distances(self, vectors: np.ndarray, query: bool) -> list[np.ndarray]:
        """Squared distances of both halves to their centroids."""
        return [
            np.maximum((x**2).sum(axis=1)[:, None] - 2 * x @ c.T + (c**2).sum(axis=1), 0)
            for x, c in zip(self.parts(vectors, query), self.halves, strict=True)
        ]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = self.distances(vectors, query=False)
        return first.argmin(axis=1) * len(self.halves[1]) + second.argmin(axis=1)

    def reach(self, first: np.ndarray, second: np.ndarray, wanted: float) -> float:
        """The summed distance up to which centroid pairs hold ``wanted`` vectors, by visiting them in order."""
        order = np.argsort(first), np.argsort(second)
        a, b = first[order[0]].tolist(), second[order[1]].tolist()
        counts = self.counts[np.ix_(*order)].tolist()
        heap, found, last = [(a[0] + b[0], 0, 0)], 0, 0.0
        while heap and found < wanted:
            last, i, j = heapq.heappop(heap)
            found += counts[i][j]
            if j + 1 < len(b):
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
        return last


def codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centroids of ``points`` by k-means, begun at evenly chosen different points."""
    different = np.unique(points, axis=0)
    centroids = different[np.linspace(0, len(different) - 1, min(size, len(different))).astype(int)].copy()
    for _ in range(rounds):
        nearest = ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)
        number = np.bincount(nearest, minlength=len(centroids))
        order = np.argsort(nearest, kind="stable")
        used = np.flatnonzero(number)
        starts = (np.cumsum(number) - number)[used]
        centroids[used] = np.add.reduceat(points[order], starts, axis=0) / number[used][:, None]
    return centroids


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(len(column), -1)


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can take part in a search.

    Left out are null ids and vectors, vectors of zeros or with null or
    non-finite components, and those of another length than most have.
    """
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def fit_index(vectors: DataFrame, sample: int = 20_000) -> MultiIndex:
    """Codebooks from at most about ``sample`` vectors, chosen by hash; the longest length is that of all."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    total = vectors.agg(F.count("*").alias("n"), F.max(length).alias("longest")).first()
    share = min(1.0, sample / max(total["n"], 1))
    chosen = vectors.where(F.xxhash64("id", F.lit(5)) / F.lit(2.0**64) + 0.5 <= share).orderBy("id").select("vector").toArrow()
    points = _matrix(chosen["vector"].combine_chunks())
    index = MultiIndex((np.zeros((0, 0)), np.zeros((0, 0))), total["longest"])
    index.halves = tuple(codebook(x, CENTROIDS) for x in index.parts(points, query=False))
    return index


def best_of_block(index: MultiIndex, entries: dict, queries: dict, top: int) -> tuple[np.ndarray, ...]:
    """Query id, vector id and score of the ``top`` best visited entries of one block for each query.

    Entries come ordered by centroid pair; a pair is scored only for the queries that reach it.
    """
    vectors, cells, asked = entries["vectors"], entries["cells"], queries["vectors"]
    first, second = index.distances(asked, query=True)
    scores = np.full((len(asked), len(vectors)), -np.inf)
    starts = np.flatnonzero(np.diff(cells, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], len(cells)], strict=True):
        i, j = divmod(int(cells[start]), len(index.halves[1]))
        visiting = np.flatnonzero(first[:, i] + second[:, j] <= queries["reach"])
        scores[visiting, start:stop] = asked[visiting] @ vectors[start:stop].T
    # An entry stands for equal vectors, with their smallest ids.
    owner = np.repeat(np.arange(len(vectors)), [len(x) for x in entries["ids"]])
    ids = np.concatenate(entries["ids"])
    out = []
    least = np.partition(scores, -top, axis=1)[:, -top] if scores.shape[1] > top else np.full(len(scores), -np.inf)
    for q, (row, limit) in enumerate(zip(scores, least, strict=True)):
        good = np.flatnonzero((row >= limit)[owner] & (row > -np.inf)[owner] & (ids != queries["ids"][q]))
        order = np.lexsort((ids[good], -row[owner[good]]))[:top]
        out.append((np.full(len(order), queries["ids"][q]), ids[good][order], row[owner[good][order]]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def best_of_all(parts: list[tuple[np.ndarray, ...]], top: int) -> tuple[np.ndarray, ...]:
    """The ``top`` best results of each query among those of several blocks."""
    query, ids, score = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < top], ids[place < top], score[place < top]


def nearest(
    rows: DataFrame, id_column: str, vector_column: str, every: int = 20, top: int = 20, share: float = 0.6
) -> DataFrame:
    """The ``top`` vectors with the largest inner product for each query: every row whose id ``every`` divides.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (exact, in
    double precision); ties go to the smaller id, and a query's own id is no
    candidate. ``share`` of all vectors are ranked for each query, so recall
    does not depend on the table's size; fewer than ``top`` are returned only
    if there are no more. See ``usable_vectors`` for what takes no part.
    Repeated rows count once.
    """
    vectors = stored(usable_vectors(rows, id_column, vector_column), "vectors")
    schema = "query_id long, rank int, vec_id long, score double"
    if vectors.isEmpty():
        return rows.sparkSession.createDataFrame([], schema)
    index = fit_index(vectors)
    spark, wanted = rows.sparkSession, top + 1

    def with_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = index.cells(_matrix(batch.column("vector"))) if batch.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.astype(np.int32))], [*batch.schema.names, "cell"])

    # Of equal vectors only the smallest ids can be among the results. They are
    # first picked in 64 parts, so that a very common vector is no single group.
    least = lambda ids: F.slice(F.array_sort(F.array_distinct(ids)), 1, wanted)
    part = F.pmod(F.xxhash64("id"), F.lit(64))
    few = vectors.groupBy("vector", part.alias("part")).agg(least(F.collect_set("id")).alias("ids"))
    few = few.groupBy("vector").agg(least(F.flatten(F.collect_list("ids"))).alias("ids"))
    entries = stored(few.mapInArrow(with_cells, "vector array<double>, ids array<long>, cell int"), "entries")
    counts = np.zeros(len(index.halves[0]) * len(index.halves[1]), dtype=np.int64)
    for row in entries.groupBy("cell").agg(F.count("*").alias("n")).collect():
        counts[row["cell"]] = row["n"]
    index.counts = counts.reshape(len(index.halves[0]), -1)
    goal = max(share * counts.sum(), min(int(counts.sum()), 50 * top))
    n_blocks = -(-int(counts.sum()) // TASK_VECTORS)
    queries = vectors.where(F.col("id") % every == 0).distinct()
    n_chunks = max(1, -(-queries.count() // TASK_QUERIES))
    shared = spark.sparkContext.broadcast(index)

    # Blocks by hash: a very full centroid pair is spread over all of them.
    placed = entries.withColumn("block", F.pmod(F.xxhash64("vector"), F.lit(n_blocks)).cast("int"))
    asked = queries.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(n_chunks)).cast("int"))

    def with_reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = shared.value.distances(_matrix(batch.column("vector")), query=True)
            reach = [shared.value.reach(a, b, goal) for a, b in zip(first, second, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(reach, pa.float64())], [*batch.schema.names, "reach"])

    reached = stored(asked.mapInArrow(with_reach, "id long, vector array<double>, chunk int, reach double"), "queries")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not left.num_rows or not right.num_rows:
            return pa.Table.from_arrays([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
        asked = {
            "vectors": _matrix(right["vector"].combine_chunks()),
            "ids": right["id"].to_numpy(),
            "reach": right["reach"].to_numpy(),
        }
        left, parts = left.sort_by("cell"), []
        for start in range(0, left.num_rows, BLOCK):
            block = left.slice(start, BLOCK)
            entries = {
                "vectors": _matrix(block["vector"].combine_chunks()),
                "cells": block["cell"].to_numpy(),
                "ids": [np.array(x) for x in block["ids"].to_pylist()],
            }
            parts.append(best_of_block(shared.value, entries, asked, wanted))
        found = best_of_all(parts, wanted)
        return pa.Table.from_arrays([pa.array(x) for x in found], names)

    # The stated queries meet all entries, a block of each at a time.
    left = placed.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1)))).groupBy("block", "chunk")
    right = reached.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).groupBy("block", "chunk")
    found = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id", "embedding")
