"""Byte-level BPE encoding and decoding with a segment tree over byte positions.

The tree's leaves hold the merge rank of the pair that starts at each byte; its root
names the leftmost pair of least rank. A merge changes three leaves, each in
logarithmic time, so a pre-token of any length takes O(n log n).
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldflow.llm.common import Cache, worker_cache

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""Where texts are split before merging; the public vocabularies were made with it."""

_NONE = 1 << 60


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, rank_file.splitlines()))}


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: merge the leftmost pair of least rank until none is left."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    width = 1 << (n - 1).bit_length()
    # A leaf orders by rank first, then by position, so the least value is the leftmost pair.
    tree = [_NONE] * (2 * width)
    after = list(range(1, n + 1))     # where the token after the one at i starts
    before = list(range(-1, n - 1))   # where the token before the one at i starts
    for i in range(n - 1):
        rank = ranks.get(piece[i:i + 2])
        if rank is not None:
            tree[width + i] = rank * n + i
    for node in range(width - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b

    def update(i: int) -> None:
        """Set the leaf at ``i`` to its pair's rank and carry the change towards the root."""
        second = after[i]
        rank = ranks.get(piece[i:after[second]]) if second < n else None
        node, value = width + i, _NONE if rank is None else rank * n + i
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            node >>= 1
            value = other if other < value else value
            if tree[node] == value:
                break
            tree[node] = value

    while tree[1] != _NONE:
        left = tree[1] % n
        gone = after[left]
        after[left] = after[gone]
        if after[gone] < n:
            before[after[gone]] = left
        after[gone] = n  # its leaf has no pair any more
        update(gone)
        update(left)
        if before[left] >= 0:
            update(before[left])
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


class _Pieces(Cache):
    """Ids of pre-tokens, merged as they are first asked for."""

    def __init__(self, rank_file: bytes):
        self.ranks = parse_ranks(rank_file)
        self.tokens = {rank: token for token, rank in self.ranks.items()}

    def __missing__(self, piece: str) -> bytes:
        ids = merge_bytes(piece.encode(), self.ranks)
        return self.keep(piece, struct.pack(f"<{len(ids)}I", *ids))


def encode_documents(docs: DataFrame, rank_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit) of every text of ``docs``.

    Null and empty texts give no ids. Rows with null or repeated ids stay as they are;
    other columns are ignored. Special tokens' strings are ordinary text.
    """
    with open(rank_path, "rb") as file:
        rank_file = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged, find = worker_cache(_Pieces, rank_file).__getitem__, regex.compile(pattern).findall
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([b"".join(map(merged, find(t.as_py() or ""))) for t in part.column(1)], pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, rank_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for; null ids give null."""
    with open(rank_path, "rb") as file:
        rank_file = file.read()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = worker_cache(_Pieces, rank_file).tokens.__getitem__
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                texts = [None if ids.as_py() is None else b"".join(map(token, np.frombuffer(ids.as_py(), "<u4").tolist()))
                         for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")
