"""Nearest neighbours through an inverted multi-index.

Both halves of each vector are quantised on their own, so ``n`` centroids a half give
``n * n`` cells; ``n`` grows with the data. A query visits cells in order of summed distance, taken
from a heap, until they hold the wanted share of all vectors; these are ranked by their true distance.
That share is measured: clustered vectors need few cells, and those without structure most of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldflow.llm.common import materialize

CENTROIDS = (16, 128)
"""Least and most centroids a half; between them, a cell holds about ``BLOCK_VECTORS`` vectors."""
PROBES = 500
"""Most vectors whose neighbours tell which share of all vectors to visit."""
FIT_ROWS = 20_000
"""Most vectors that the centroids are fitted to; they are picked by a hash of their id."""
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 1024
"""About how many vectors and queries one task compares at a time."""


def usable(vector: Column) -> Column:
    """Whether a vector has components, none of them null or non-finite, and not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_centroids(points: np.ndarray, count: int, turns: int = 15) -> np.ndarray:
    """Centroids of ``points`` by k-means from evenly spaced starting rows."""
    centroids = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(turns):
        nearest = _squared(points, centroids).argmin(axis=1)
        for k in np.unique(nearest):
            centroids[k] = points[nearest == k].mean(axis=0)
    return centroids


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T, 0)


def visit_cells(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, wanted: float) -> list[int]:
    """Cells by rising ``left[i] + right[j]``, until they hold ``wanted`` vectors.

    ``left`` and ``right`` are a query's distances to the centroids of either half.
    """
    i_order, j_order = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    heap, seen, cells, held = [(left[i_order[0]] + right[j_order[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(i_order[i] * len(right) + j_order[j])
        if sizes[cell]:
            cells.append(cell)
            held += sizes[cell]
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(left) and b < len(right) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(heap, (left[i_order[a]] + right[j_order[b]], a, b))
    return cells


def share_to_visit(points: np.ndarray, half: int, left: np.ndarray, right: np.ndarray, neighbours: int, recall: float) -> float:
    """The share of all vectors that queries have to see to find ``recall`` of their neighbours.

    It is measured among ``points``. A sample's neighbours lie further apart than those among
    all vectors, so these need no larger share.
    """
    if len(points) <= neighbours + 1:
        return 1.0
    to_left, to_right = _squared(points[:, :half], left), _squared(points[:, half:], right)
    cell = to_left.argmin(axis=1) * len(right) + to_right.argmin(axis=1)
    sizes = np.bincount(cell, minlength=len(left) * len(right))
    needed = []
    for k in np.linspace(0, len(points) - 1, min(PROBES, len(points))).astype(int):
        distance = _squared(points[k:k + 1], points)[0]
        distance[k] = np.inf
        order = np.argsort((to_left[k][:, None] + to_right[k]).ravel(), kind="stable")
        seen = np.empty(len(order))
        seen[order] = np.cumsum(sizes[order])
        needed.append(seen[cell[np.argpartition(distance, neighbours)[:neighbours]]])
    return float(np.quantile(needed, recall, method="higher")) / len(points)


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)


def _ranked(blocks: DataFrame, dimensions: int, neighbours: int) -> DataFrame:
    """The nearest of each block's vectors for each query of that block's row."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, vectors in zip(batch.column(0), batch.column(1)):
                query_ids, ids = (x.values.field("vec_id").to_numpy() for x in (queries, vectors))
                wanted, there = (_matrix(x.values.field("vector"), dimensions) for x in (queries, vectors))
                rough = _squared(wanted, there)
                found = []
                for k, query in enumerate(query_ids):
                    # Everything near the last place, so that rounding and ties cannot change the result.
                    last = np.partition(rough[k], neighbours)[neighbours] if len(ids) > neighbours else np.inf
                    near = np.flatnonzero((rough[k] <= last + 1e-9 * (1 + last)) & (ids != query))
                    score = np.sqrt(((there[near] - wanted[k]) ** 2).sum(axis=1))
                    best = np.lexsort((ids[near], score))[:neighbours]
                    found.append((np.full(len(best), query), ids[near][best], score[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["query_id", "vec_id", "score"])

    return blocks.select("queries", "vectors").mapInArrow(rank, "query_id long, vec_id long, score double")


def search(vectors: DataFrame, is_query: Column, neighbours: int = 10, recall: float = 0.97,
           share: float | None = None) -> DataFrame:
    """The ``neighbours`` nearest rows of ``vectors`` (``vec_id``, ``embedding``) for each query row.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance
    in double precision; ties go to the smaller id. A query is no neighbour of itself. It sees the cells that
    hold ``share`` of all vectors, and at least ten times as many as it wants; 1 makes the search exact. Without
    a ``share``, it is the one that finds ``recall`` of the neighbours within the sample that the centroids are fitted to.
    Null ids and vectors that are null, zero or have null or non-finite components take no
    part, nor do those whose length is not the usual one. Rows that repeat an id are each ranked. No usable
    rows give no result. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.where(is_query.isNotNull() & F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), is_query.alias("is_query"))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dimensions, total = usual["n"], usual["count"]
    rows = rows.where(F.size("vector") == dimensions)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).select("vector").toArrow()
    points = _matrix(sample["vector"].combine_chunks(), dimensions)
    half = (dimensions + 1) // 2
    count = int(np.clip(np.sqrt(total / BLOCK_VECTORS), *CENTROIDS))
    left, right = fit_centroids(points[:, :half], count), fit_centroids(points[:, half:], count)
    if share is None:
        share = share_to_visit(points, half, left, right, neighbours, recall)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), dimensions)
            cell = _squared(x[:, :half], left).argmin(axis=1) * len(right) + _squared(x[:, half:], right).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int64))], ["vec_id", "vector", "is_query", "cell"])

    kind = rows.schema["vector"].dataType.simpleString()
    index = materialize(rows.mapInArrow(assign, f"vec_id long, vector {kind}, is_query boolean, cell long"), "vector-index")
    sizes = np.zeros(len(left) * len(right), np.int64)
    for row in index.groupBy("cell").count().collect():  # one row per cell
        sizes[row["cell"]] = row["count"]

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), dimensions)
            to_left, to_right = _squared(x[:, :half], left), _squared(x[:, half:], right)
            cells = [visit_cells(a, b, sizes, max(share * total, 10 * neighbours + 1)) for a, b in zip(to_left, to_right)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int64()))], ["vec_id", "vector", "cells"])

    asked = index.where("is_query").select("vec_id", "vector")
    query_parts = max(1, -(-asked.count() // BLOCK_QUERIES))
    parts = F.element_at(F.lit([max(1, -(-int(n) // BLOCK_VECTORS)) for n in sizes]), (F.col("cell") + 1).cast("int"))
    member = F.struct("vec_id", "vector")
    queries = (asked.mapInArrow(visit, f"vec_id long, vector {kind}, cells array<long>")
               .select("vec_id", "vector", F.explode("cells").alias("cell"))
               .groupBy("cell", F.pmod(F.xxhash64("vec_id"), F.lit(query_parts)).alias("query_part")).agg(F.collect_list(member).alias("queries")))
    lists = index.groupBy("cell", F.pmod(F.xxhash64("vec_id"), parts).alias("part")).agg(F.collect_list(member).alias("vectors"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (_ranked(queries.join(lists, "cell"), dimensions, neighbours)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
