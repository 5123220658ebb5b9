"""Group near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact check.

1. Every text becomes its set of word shingles, and that set's band keys. Texts with equal
   sets form one class, and only one member goes on.
2. Classes that share a band key are candidates. Each band bucket names one pivot: the
   member with most company in all its buckets, so the centre of a large group serves
   all of that group's buckets.
3. Members are compared with their pivot first. Those not linked to it are then compared
   with that pivot's other members. Both happen in blocks of bounded size, so that no
   group meets whole in one task, and a well-centred group costs one comparison a member.
4. A comparison reads signatures batch by batch and drops a pair once the posterior chance
   of a link is below the chosen miss probability. Survivors are confirmed on full sets.
5. Links are contracted to connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldflow.llm.common import free_worker_memory, materialize, small_batches, text_slices, window_hashes, word_hashes

HASHES = 280
"""Values of a signature. The bands share them out."""
COMPARED = 128
"""Signature values that comparisons read."""
BATCH = 32
MISS_PROBABILITY = 1e-6
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 100_000, 500
"""About how much one comparison block holds."""

_MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles, A to Z lower-cased.

    A text of fewer than ``size`` words is one shingle; one without words has none.
    """
    words = text.encode().lower().split() if text else []  # in bytes, only ASCII letters and white space count
    found = np.sort(window_hashes(word_hashes(words), min(size, len(words)) or 1))
    return found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The signature: the least value of the set under each of ``HASHES`` hash functions."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_MULTIPLIERS), np.uint32(0xFFFFFFFF))
    for at in range(0, len(values), 256):
        np.minimum(least, (values[at:at + 256, None] * _MULTIPLIERS).min(axis=0), out=least)
    return least


def band_shape(percent: int) -> tuple[int, int]:
    """Number of bands and values in each: the longest bands that miss a pair at ``percent`` at most once in a million."""
    for rows in range(HASHES, 1, -1):
        bands = HASHES // rows
        if (1 - (percent / 100) ** rows) ** bands <= MISS_PROBABILITY:
            return bands, rows
    return HASHES, 1


def _banded(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Set size, set key and band keys of every text; texts without words have no keys."""
    shape = band_shape(percent)

    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker_memory()
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            counts, keys, bands = [], [], []
            for text in batch.column(1):
                shingles = shingle_hashes(text.as_py(), size)
                counts.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                bands.append(np.frombuffer(b"".join(
                    xxhash.xxh3_64_digest(rows.tobytes(), k) for k, rows in enumerate(min_hashes(shingles)[:shape[0] * shape[1]].reshape(shape))),
                    "<i8") if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "bands"])

    return docs.mapInArrow(band, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    """Signature and shingle set of every text, as little-endian numbers."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker_memory()
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            sets = [shingle_hashes(text.as_py(), size) for text in batch.column(1)]
            signatures = [(min_hashes(s)[:COMPARED] >> np.uint32(16)).astype("<u2").tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(signatures, pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["doc", "signature", "shingles"])

    return docs.mapInArrow(collect, "doc long, signature binary, shingles binary")


@lru_cache(maxsize=8)
def least_matches(similarity: float, miss: float) -> tuple[int, ...]:
    """After each batch, the fewest equal values that keep a pair in play.

    With a uniform prior, ``m`` equal values of ``n`` leave a chance of
    ``P(Binomial(n + 1, similarity) <= m)`` that the pair is similar enough.
    """
    out = []
    for n in range(BATCH, COMPARED + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += math.comb(n + 1, m) * similarity ** m * (1 - similarity) ** (n + 1 - m)
        out.append(m)
    return tuple(out)


def surviving_pairs(left: np.ndarray, right: np.ndarray, similarity: float, miss: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the signature pairs that no batch of values rules out."""
    i, j = np.indices((len(left), len(right))).reshape(2, -1)
    equal = np.zeros(len(i), np.int64)
    for k, least in enumerate(least_matches(similarity, miss)):
        part = slice(k * BATCH, (k + 1) * BATCH)
        equal += (left[i, part] == right[j, part]).sum(axis=1)
        keep = equal >= least
        i, j, equal = i[keep], j[keep], equal[keep]
    return i, j


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if percent * max(len(a), len(b)) > 100 * min(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def exact_links(left: list[np.ndarray], right: list[np.ndarray], i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Which of the pairs ``(i, j)`` have at least ``percent`` similarity on their full sets."""
    if len(i) < 64:
        return np.array([_similar(left[a], right[b], percent) for a, b in zip(i, j)], dtype=bool)
    rows, columns = np.unique(i), np.unique(j)
    sets = [left[a] for a in rows] + [right[b] for b in columns]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(rows), len(columns)))
    for at in range(0, len(values), 4096):  # membership matrices of some shingles at a time
        a, b = np.searchsorted(column, [at, at + 4096])
        member = np.zeros((len(sets), min(4096, len(values) - at)), np.float32)
        member[owner[a:b], column[a:b] - at] = 1
        shared += member[:len(rows)] @ member[len(rows):].T
    sizes = np.array([len(s) for s in sets])
    a, b = np.searchsorted(rows, i), np.searchsorted(columns, j)
    common = shared[a, b]
    return 100 * common >= percent * (sizes[a] + sizes[len(rows) + b] - common)


def _blocks(members: DataFrame, sets: DataFrame, name: str) -> DataFrame:
    """``(pivot, part, <name>)``: the members of each pivot, dealt into blocks of bounded size."""
    return (members.join(sets, "doc")
            .groupBy("pivot", F.pmod(F.xxhash64("doc"), F.col("parts")).alias(f"{name}_part"))
            .agg(F.collect_list(F.struct("doc", "signature", "shingles")).alias(name)))


def _compare(blocks: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between the documents of the blocks ``one`` and ``other`` of each row."""

    def unpack(block: pa.Scalar) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        signatures = b"".join(block.values.field("signature").to_pylist())
        return (block.values.field("doc").to_numpy(), np.frombuffer(signatures, "<u2").reshape(-1, COMPARED),
                [np.frombuffer(s, "<u8") for s in block.values.field("shingles").to_pylist()])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, other in zip(batch.column(0), batch.column(1)):
                (docs, signatures, sets), (docs_b, signatures_b, sets_b) = unpack(one), unpack(other)
                for at in range(0, len(docs), 64):
                    i, j = surviving_pairs(signatures[at:at + 64], signatures_b, percent / 100, MISS_PROBABILITY)
                    linked = exact_links(sets[at:at + 64], sets_b, i, j, percent)
                    if linked.any():
                        yield pa.RecordBatch.from_arrays([pa.array(docs[at + i[linked]]), pa.array(docs_b[j[linked]])], ["a", "b"])

    return blocks.select("one", "other").mapInArrow(compare, "a long, b long").where("a <> b")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (``a``, ``b``); the component is its least node.

    Each round merges every node into the neighbour that a fresh random order puts first,
    so long chains shrink as fast as dense groups. All steps are joins and aggregations.
    """
    members = None
    edges = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    edges = materialize(edges, "links")
    turn = 0
    while not edges.isEmpty():
        turn += 1
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("h"), F.col(c).alias("id"))
        merged = edges.groupBy("a").agg(F.least(F.min(order("b")), F.min(order("a")))["id"].alias("into"))
        merged = materialize(merged, "merged")
        if members is None:
            members = merged.select(F.col("a").alias("node"), F.col("into").alias("root"))
        else:
            members = members.join(merged, members["root"] == merged["a"], "left").select(
                "node", F.coalesce("into", "root").alias("root"))
        members = materialize(members, "members")
        ends = merged.select(F.col("a").alias("b"), F.col("into").alias("b_into"))
        edges = materialize(edges.join(merged, "a").join(ends, "b").where("into <> b_into")
                            .select(F.col("into").alias("a"), F.col("b_into").alias("b")).distinct(), "links")
    if members is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    nodes = members.groupBy("root").agg(F.min("node").alias("component"))
    return members.join(nodes, "root").select("node", "component")


def near_duplicates(docs: DataFrame, shingle_size: int = 5, percent: int = 80) -> DataFrame:
    """Group the texts of ``docs`` whose shingle sets have ``percent`` or more in common.

    Returns per row ``doc_id``, ``n_shingles`` (its set's size), ``component_id`` (the
    least ``doc_id`` reachable over links, itself included) and ``kept`` (whether it is
    that one). Null and empty texts have no shingles and link with nothing. A row without
    a ``doc_id`` takes no part: it is kept, with a null ``component_id``. Where rows repeat
    a ``doc_id``, each is grouped by its own text. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    banded = materialize(_banded(texts, shingle_size, percent), "banded")
    classes = materialize(banded.where("doc_id IS NOT NULL AND set_key IS NOT NULL").groupBy("set_key")
                          .agg(F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")),
                          "classes")
    pairs = _candidates(classes)
    ids = pairs.select("doc").union(pairs.select("pivot")).distinct()
    sets = materialize(_full_sets(texts.join(ids, texts["doc_id"] == ids["doc"]).select("doc", "text"), shingle_size)
                       .dropDuplicates(["doc", "shingles"]), "sets")

    pivots = sets.select(F.col("doc").alias("pivot"), F.array(F.struct("doc", "signature", "shingles")).alias("one"))
    with small_batches(docs.sparkSession):
        links = materialize(_compare(_blocks(pairs, sets, "other").join(pivots, "pivot"), percent), "pivot-links")
    # Members without a link to their pivot may still link with its other members.
    apart = pairs.where("members > 1").join(links, (pairs["pivot"] == links["a"]) & (pairs["doc"] == links["b"]), "left_anti")
    apart = materialize(apart, "apart")
    others = pairs.join(apart.select("pivot").distinct(), "pivot", "left_semi")
    with small_batches(docs.sparkSession):
        more = materialize(_compare(_blocks(apart, sets, "one").join(_blocks(others, sets, "other"), "pivot"), percent), "other-links")
    components = connected_components(links.union(more))

    grouped = classes.join(components, classes["doc"] == components["node"], "left").select(
        "set_key", F.coalesce("component", "doc").alias("class_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id"))
    return (banded.select("doc_id", "n_shingles", "set_key").join(grouped, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def _candidates(classes: DataFrame) -> DataFrame:
    """``(pivot, doc, members, parts)``: whom to compare with whom, linear in the number of classes."""
    entries = classes.select("doc", "n_shingles", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    entries = materialize(entries.join(shared, "bucket"), "entries")
    company = entries.groupBy("doc").agg(F.sum("size").alias("company"))
    pivots = entries.join(company, "doc").groupBy("bucket").agg(F.max(F.struct("company", "doc"))["doc"].alias("pivot"))
    pairs = entries.join(pivots, "bucket").where("doc <> pivot").select("pivot", "doc", "n_shingles").distinct()
    pairs = materialize(pairs, "pairs")
    sizes = pairs.groupBy("pivot").agg(
        F.count(F.lit(1)).alias("members"),
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_DOCUMENTS)).alias("parts"))
    return materialize(pairs.join(sizes, "pivot").select("pivot", "doc", "members", "parts"), "candidates")
