"""Score texts by cross-entropy difference between a target and a background model.

Both are bigram models over the same public token vocabulary, interpolated with their
unigrams. No text counts towards the models that score it: its own tokens are taken out
first, so texts that a model was trained on compare with those that it never saw.

Pairs of tokens are counted exactly, in tables that grow with the corpus. Documents are
dealt into blocks of bounded size, and each block asks for the counts of its distinct
pairs. So even the most common pair has one row a block, and no task holds a whole model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldflow.llm.common import materialize
from fieldflow.llm.word_tokens import WordTokenizer

VOCABULARY = 1 << 16
"""Upper bound of token ids."""
START = VOCABULARY - 1
"""Stands before the first token of a text."""
BIGRAM_WEIGHT = 0.7
BLOCK_TOKENS = 1 << 20
"""About how many tokens one block holds."""
MODELS = ("target", "background")


def encode_documents(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """``doc_id`` and ``ids``, little-endian unsigned 16-bit tokens, of every text; null has none."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                found = [np.frombuffer(ids, "<u4") for ids in tokenizer.encode(part.column(1).to_pylist())]
                if any(len(ids) and ids.max() >= START for ids in found):
                    raise ValueError(f"the vocabulary has token ids of {START} or more")
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([ids.astype("<u2").tobytes() for ids in found], pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids binary")


def _blocks(encoded: DataFrame, size: int) -> DataFrame:
    """``encoded`` with the block of each row, of about ``size`` tokens; the rows of a block follow each other."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, before = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            ends = before + np.cumsum([len(ids) // 2 for ids in batch.column("ids").to_pylist()], dtype=np.int64)
            starts = np.concatenate([[before], ends[:-1]])[:len(ends)]
            before = int(ends[-1]) if len(ends) else before
            yield pa.RecordBatch.from_arrays([pa.array(first + starts // size, pa.int64()), *batch.columns],
                                             ["block", *batch.schema.names])

    return encoded.mapInArrow(deal, "block long, doc_id long, ids binary, target boolean, background boolean")


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The size of each text, and all their tokens with the token before each."""
    sizes = np.array([len(ids) // 2 for ids in texts], np.int64)
    tokens = np.frombuffer(b"".join(texts), "<u2").astype(np.int64)
    before = np.roll(tokens, 1)
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = START
    return sizes, tokens, before


def _members(rows: pa.RecordBatch | pa.Table, model: str, sizes: np.ndarray) -> np.ndarray:
    """For each token, 1 if the model counts its text, else 0."""
    return np.repeat(np.array(rows.column(model).to_pylist(), np.int64), sizes)


def _count_tokens(blocks: DataFrame) -> np.ndarray:
    """Per model, how often each token occurs, and how often it is the first of a pair."""
    shape = (len(MODELS), 2, VOCABULARY)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            sizes, *places = _tokens(batch.column("ids").to_pylist())
            for m, model in enumerate(MODELS):
                inside = _members(batch, model, sizes) == 1
                for k, tokens in enumerate(places):
                    counts[m, k] += np.bincount(tokens[inside], minlength=VOCABULARY)
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts.ravel()[slots])], ["slot", "times"])

    # The vocabulary bounds the rows that reach the driver, whatever the size of the corpus.
    table = (blocks.select("ids", *MODELS).mapInArrow(count, "slot long, times long")
             .groupBy("slot").agg(F.sum("times").alias("times")).toArrow())
    counts = np.zeros(np.prod(shape), np.int64)
    counts[table["slot"].to_numpy()] = table["times"].to_numpy()
    return counts.reshape(shape)


def _count_pairs(blocks: DataFrame) -> DataFrame:
    """For every block and distinct pair in it, how often each whole model has that pair."""

    def tally(block: int, rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(rows)
        sizes, tokens, before = _tokens(rows.column("ids").to_pylist())
        pairs, place = np.unique(before * VOCABULARY + tokens, return_inverse=True)
        times = [np.bincount(place, _members(rows, model, sizes), len(pairs)).astype(np.int64) for model in MODELS]
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), block)), *map(pa.array, (pairs, *times))],
                                          ["block", "pair", *MODELS])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = None, []
        for batch in batches:
            numbers = batch.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(numbers[1:] != numbers[:-1]) + 1), len(numbers)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if held and numbers[start] != block:
                    yield tally(block, held)
                    held = []
                block = int(numbers[start])
                held.append(batch.slice(start, end - start))
        if held:
            yield tally(block, held)

    found = blocks.select("block", "ids", *MODELS).mapInArrow(count, "block long, pair long, target long, background long")
    return found.select("block", "pair", *[F.sum(model).over(Window.partitionBy("pair")).alias(model) for model in MODELS])


def score_documents(encoded: DataFrame, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Per-token losses of every text under both models, and their difference.

    ``encoded`` has ``doc_id`` and ``ids`` (see ``encode_documents``), and ``target`` and
    ``background``: whether that model counts the text. Each text is scored by the counts
    of all others. ``difference`` is the background's loss less the target's: higher means
    more like the target. Texts without tokens, null or empty, have null losses. Rows with
    null or repeated ids stay as they are; other columns are ignored.
    """
    flags = [F.coalesce(model, F.lit(False)).alias(model) for model in MODELS]
    blocks = materialize(_blocks(encoded.select("doc_id", "ids", *flags), block_tokens), "encoded")
    counts = blocks.sparkSession.sparkContext.broadcast(_count_tokens(blocks))

    def score(docs: pa.Table, pairs: pa.Table) -> pa.Table:
        sizes, tokens, before = _tokens(docs.column("ids").to_pylist())
        doc, pair = np.repeat(np.arange(len(sizes)), sizes), before * VOCABULARY + tokens

        def own(values: np.ndarray) -> np.ndarray:
            """How often each value occurs in its own text."""
            _, place, times = np.unique((doc << 32) + values, return_inverse=True, return_counts=True)
            return times[place]

        own_pairs, own_firsts, own_tokens = own(pair), own(before), own(tokens)
        known = pairs.column("pair").to_numpy()
        order = np.argsort(known)
        at = order[np.searchsorted(known, pair, sorter=order)]
        losses = []
        for (singles, firsts), model in zip(counts.value, MODELS):
            inside = _members(docs, model, sizes)
            single = (singles[tokens] - inside * own_tokens + 1) / (singles.sum() - inside * sizes[doc] + VOCABULARY)
            double = (pairs.column(model).to_numpy()[at] - inside * own_pairs) / np.maximum(firsts[before] - inside * own_firsts, 1)
            loss = -np.bincount(doc, np.log(BIGRAM_WEIGHT * double + (1 - BIGRAM_WEIGHT) * single), len(sizes))
            losses.append(pa.array(loss / np.maximum(sizes, 1), pa.float64(), mask=sizes == 0))
        return pa.table([docs.column("doc_id"), pa.array(sizes), *losses], ["doc_id", "n_tokens", "target_loss", "background_loss"])

    return (blocks.groupBy("block").cogroup(_count_pairs(blocks).groupBy("block"))
            .applyInArrow(score, "doc_id long, n_tokens long, target_loss double, background_loss double")
            .withColumn("difference", F.col("background_loss") - F.col("target_loss")))
