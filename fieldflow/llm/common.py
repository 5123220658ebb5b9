"""Helpers the operators share: work tables and word hashing."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from fieldflow.session import work_path

CACHE_BYTES = 128 << 20
"""About how much a Python worker remembers in one cache before that starts afresh. Workers live as long as the session."""


class Cache(dict):
    """Results by key, in bounded memory; subclasses compute them as they are first asked for."""

    used = 0

    def keep(self, key: str | bytes, value: bytes) -> bytes:
        """Remember and return ``value``."""
        self.used += 200 + len(key) + len(value)  # two objects and a place in the table
        if self.used > CACHE_BYTES:
            self.clear()
            self.used = 0
        self[key] = value
        return value


@lru_cache(maxsize=2)
def worker_cache(kind: type[Cache], definition: str | bytes) -> Cache:
    """The cache of a kind that all tasks of this Python worker share."""
    return kind(definition)


def free_worker_memory() -> None:
    """Give back what earlier work left in this Python worker: its caches and Arrow's spare memory.

    For tasks that use no cache, as one worker runs the tasks of all jobs of a session.
    """
    worker_cache.cache_clear()
    pa.default_memory_pool().release_unused()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Cuts the lineage with files that survive lost executors, and keeps Parquet's
    column pruning for the reads that follow.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), "<u8")


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` neighbouring values, in order."""
    count = max(0, len(values) - width + 1)
    found = np.full(count, width, np.uint64)
    for k in range(width):
        found = (found ^ values[k:count + k]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
    return found


def text_slices(batch: pa.RecordBatch, column: int, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with ``most_bytes`` of text at most, or a single row with more."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield batch.slice(start, end - start)
        start = end


@contextmanager
def small_batches(spark: SparkSession, rows: int = 64) -> Iterator[None]:
    """Hand Python workers few rows at a time, for rows that hold a megabyte or so each."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    while name.lower() in [c.lower() for c in df.columns]:
        name += "_"
    return name
