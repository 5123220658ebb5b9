"""Rank all documents for every query text, by the no-random-access algorithm (NRA).

Documents stay where they are. Every task turns its documents into lists, one per query
term, sorted by what the term adds to a document's score. For each query it reads the lists
of its terms side by side from the top. What has been read gives a document's least score;
adding each unread list's next entry gives its greatest. Reading goes on until the best
documents, their order and their scores are certain. A task returns its best documents
only, and the best of all tasks are the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldflow.llm.common import materialize

BLOCK_QUERIES = 10_000
"""Queries that one pass over the documents serves."""
SHARD_ENTRIES, SHARD_DOCUMENTS, SHARD_FLAGS = 1_000_000, 20_000, 50_000_000
"""Bounds on what is ranked at a time: list entries, documents, and documents times terms of the longest query."""

_LETTERS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """Maximal runs of ASCII letters, digits and characters beyond ASCII; A to Z lower-cased."""
    return text.encode().translate(_LETTERS).split() if text else []


def term_weight(documents: int, holding: int) -> int:
    """What a term is worth that ``holding`` of ``documents`` contain."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], size: int, top: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The documents that reach ``floor`` and may be among the ``top`` best, with their scores.

    Each list holds document numbers below ``size`` and what they gain, greatest first.
    Documents that tie with the last of the best are returned, too.
    """
    least = np.zeros(size, np.int64)
    unread = np.ones((len(lists), size), bool)
    at, end = 0, 64
    while True:
        for k, (docs, gains) in enumerate(lists):
            least[docs[at:end]] += gains[at:end]
            unread[k, docs[at:end]] = False
        ahead = np.array([gains[end] if end < len(gains) else 0 for _, gains in lists], np.int64)
        bar = max(floor, int(np.partition(least, -top)[-top]) if size > top else 0)
        rivals = np.flatnonzero(least + ahead.sum() >= bar)
        greatest = least[rivals] + ahead @ unread[:, rivals]
        rivals, greatest = rivals[greatest >= bar], greatest[greatest >= bar]
        if (greatest == least[rivals]).all():
            return rivals, greatest
        at, end = end, 2 * end


def _counted(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document: its number of terms, and which query terms it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, held, times = [], [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                found = [(numbers[word], n) for word, n in Counter(words).items() if word in numbers]
                lengths.append(len(words))
                held.append(np.array([number for number, _ in found], np.int32))
                times.append(np.array([n for _, n in found], np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(held, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))],
                ["doc_id", "length", "held", "times"])

    return docs.mapInArrow(count, "doc_id long, length long, held array<int>, times array<int>")


def _pieces(batch: pa.RecordBatch, most: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a piece has ``most`` documents and about ``SHARD_ENTRIES`` entries at most."""
    ends, start = np.cumsum(batch.column("held").value_lengths().to_numpy()), 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        end = max(start + 1, min(start + most, int(np.searchsorted(ends, before + SHARD_ENTRIES, "right"))))
        yield batch.slice(start, end - start)
        start = end


def _ranked(counted: DataFrame, queries: list[tuple[int | None, list[int]]], weights: np.ndarray, documents: int, length: int,
            top: int) -> DataFrame:
    """Each task's ``top`` best documents of every query."""
    most = max(1, min(SHARD_DOCUMENTS, SHARD_FLAGS // max(1, *[len(held) for _, held in queries])))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]  # (-score, doc_id), best first
        for batch in (piece for whole in batches for piece in _pieces(whole, most)):
            ids = batch.column("doc_id").to_numpy()
            held, times = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("held", "times"))
            owner = np.repeat(np.arange(len(ids)), batch.column("held").value_lengths().to_numpy())
            damping = 10 + 90 * batch.column("length").to_numpy() * documents // length
            gains = weights[held] * (1_000_000_000 * times // (1000 * times + 8 * damping[owner]))
            order = np.lexsort((-gains, held))
            held, owner, gains = held[order], owner[order], gains[order]
            starts = np.searchsorted(held, np.arange(len(weights) + 1))
            for k, (_, wanted) in enumerate(queries):
                lists = [(owner[starts[t]:starts[t + 1]], gains[starts[t]:starts[t + 1]])
                         for t in wanted if weights[t] and starts[t] < starts[t + 1]]
                if lists:
                    floor = -best[k][-1][0] if len(best[k]) == top else 1
                    found, scores = best_documents(lists, len(ids), top, floor)
                    best[k] = sorted(best[k] + list(zip((-scores).tolist(), ids[found].tolist())))[:top]
        rows = [(queries[k][0], doc, -score) for k, found in enumerate(best) for score, doc in found]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in (zip(*rows) if rows else ([], [], []))],
                                         ["item_id", "doc_id", "score"])

    return counted.mapInArrow(rank, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents of ``docs`` (``doc_id``, ``text``) for each of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, best first, equal scores by
    ``doc_id``. Only documents that share a term of some weight with the item count, so an item
    may have fewer rows, or none. Null and empty texts have no terms. Rows that repeat an
    ``item_id`` are one item with the terms of all. Documents without a ``doc_id`` count in the
    statistics but are not returned; those that repeat one are ranked each by its own text.
    Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.collect_set("text").alias("texts"))
    results = [_search_block(texts, block, top) for block in batched(asked.toLocalIterator(), BLOCK_QUERIES)]
    if not results:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found


def _search_block(texts: DataFrame, block: tuple, top: int) -> DataFrame:
    numbers: dict[bytes, int] = {}
    queries = [(row["item_id"], sorted({numbers.setdefault(term, len(numbers)) for text in row["texts"] for term in terms(text)}))
               for row in block]
    counted = materialize(_counted(texts, numbers), "counted-terms")
    documents, length = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    for term, holding in counted.select(F.explode("held").alias("term")).groupBy("term").count().collect():  # the queries' terms only
        weights[term] = term_weight(documents, holding)
    ranked = _ranked(counted.where("doc_id IS NOT NULL"), queries, weights, documents, max(1, length), top)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return ranked.withColumn("rank", place).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
