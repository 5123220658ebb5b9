"""Group documents with equal texts: frequent texts apart from the rest.

A text that makes up much of the corpus would send all its rows to one task of a shuffle.
So the most frequent digests are found first: every task summarises its rows with the
Misra-Gries algorithm in a fixed number of counters, and the summaries are added up. The
groups of these digests are counted exactly and broadcast, which settles their rows where
they are. Only the remaining digests are shuffled, and none of those is frequent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldflow.llm.common import materialize

COUNTERS = 2000
"""Counters of a summary, and the most groups that are broadcast. A digest held by more than
two in ``COUNTERS`` rows is always among them."""


class FrequentItems:
    """Misra-Gries summary: an item's count is too low by ``rows / (counters + 1)`` at most."""

    def __init__(self, counters: int = COUNTERS):
        self.counters = counters
        self.counts: Counter = Counter()

    def add(self, items: list) -> None:
        """Count ``items``, then take the same amount off every count until few enough are left."""
        self.counts.update(items)
        if len(self.counts) > self.counters:
            surplus = sorted(self.counts.values(), reverse=True)[self.counters]
            self.counts = Counter({item: n - surplus for item, n in self.counts.items() if n > surplus})


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` values of ``digest``, among them all that over ``2 / counters`` of the rows hold."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = FrequentItems(counters)
        for batch in batches:
            summary.add(batch.column(0).to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(summary.counts.keys(), pa.binary()), pa.array(summary.counts.values(), pa.int64())],
                                         ["digest", "least"])

    summaries = digests.select("digest").mapInArrow(summarise, "digest binary, least long")
    # The counts of all summaries add up to the number of rows at most, so few can pass.
    return (summaries.groupBy("digest").agg(F.sum("least").alias("least"))
            .where(F.col("least") * (counters + 1) > digests.count()).select("digest"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) whose texts differ in white space only.

    Returns one row per document: ``doc_id``, ``keep_id`` (the least ``doc_id`` of its group),
    ``group_size``, ``kept`` and ``text_sha256`` (of the text with each run of white space made one
    space). Exactly one row of each group is kept: of rows that repeat the least ``doc_id``,
    one of them; a row without ``doc_id`` only where the group has no other. A null text counts
    as empty, and empty texts are a group like any other. Other columns are ignored.
    """
    plain = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    digests = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.sha2(plain, 256)).alias("digest"),
                                      F.monotonically_increasing_id().alias("row")), "digests")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    frequent = materialize(digests.join(F.broadcast(frequent_digests(digests)), "digest", "left_semi")
                           .groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size")), "frequent")
    settled = digests.join(F.broadcast(frequent), "digest")
    group = Window.partitionBy("digest")
    rest = (digests.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
            .select("*", first.over(group).alias("first"), F.count(F.lit(1)).over(group).alias("group_size")))
    return settled.select(rest.columns).union(rest).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
