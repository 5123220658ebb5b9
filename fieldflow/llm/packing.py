"""Pack tokenized documents into training windows by sum-of-squares online packing.

Each document goes to the open window whose choice keeps the sum of squared counts of
partially filled windows, taken per fill level, smallest. That keeps windows of many
fill levels open, so that later documents find a window they complete exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fieldflow.llm.word_tokens import WordTokenizer

OPEN_WINDOWS = 4096
"""Partially filled windows a task keeps; beyond it the fullest are completed, which bounds its memory."""

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_TASK_SEQUENCES = 1 << 36


class WindowPacker:
    """Places pieces ``(doc_id, start, ids, doc_tokens)`` into windows of ``size`` tokens.

    ``ids`` holds little-endian unsigned 32-bit token ids. Finished windows collect in
    ``done``. ``counts[level]`` is the number of open windows filled to that level.
    """

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, dtype=np.int64)
        self.windows: dict[int, list[list[tuple]]] = defaultdict(list)
        self.done: list[list[tuple]] = []

    def add(self, doc_id, ids: bytes) -> None:
        """Cut full windows off a long document and place what is left."""
        total, step = len(ids) // 4, 4 * self.size
        full = len(ids) - len(ids) % step
        self.done += [[(doc_id, at // 4, ids[at:at + step], total)] for at in range(0, full, step)]
        if full < len(ids):
            self._place((doc_id, full // 4, ids[full:], total))
        if self.counts.sum() > OPEN_WINDOWS:
            self.close(OPEN_WINDOWS)

    def _place(self, piece: tuple) -> None:
        length = len(piece[2]) // 4
        before, after = self.counts[:self.size - length + 1], self.counts[length:]
        # Half the change of the sum of squares; a new or a completed window changes one count only.
        change = (after - before + 1).astype(float)
        change[0] -= 0.5
        change[-1] -= 0.5
        usable = before > 0
        usable[0] = True
        change[~usable] = np.inf
        level = len(change) - 1 - int(np.argmin(change[::-1]))  # the fullest among equals
        window = self.windows[level].pop() if level else []
        self.counts[level] -= level > 0
        self._put(window + [piece], level + length)

    def _put(self, window: list[tuple], level: int) -> None:
        if level == self.size:
            self.done.append(window)
        elif level:
            self.windows[level].append(window)
            self.counts[level] += 1

    def close(self, still_open: int = 0) -> None:
        """Complete the fullest open windows with pieces cut from the emptiest ones, until ``still_open`` are left.

        If none may stay open, the last partial window is cut at powers of two, which need no padding.
        """
        waiting = [(level, w) for level in sorted(self.windows) for w in self.windows[level]]
        self.windows.clear()
        self.counts[:] = 0
        spare: list[tuple] = []
        low, high = 0, len(waiting) - 1
        while low <= high and high - low + 1 + bool(spare) > still_open:
            level, window = waiting[high]
            high -= 1
            while level < self.size and (spare or low <= high):
                if not spare:
                    spare = list(waiting[low][1])
                    low += 1
                piece, room = spare.pop(), 4 * (self.size - level)
                if len(piece[2]) > room:
                    spare.append((piece[0], piece[1] + room // 4, piece[2][room:], piece[3]))
                    piece = (piece[0], piece[1], piece[2][:room], piece[3])
                window = window + [piece]
                level += len(piece[2]) // 4
            self._put(window, level)
        if spare:
            self._put(spare, sum(len(p[2]) for p in spare) // 4)
        for level, window in waiting[low:high + 1]:
            self._put(window, level)
        if not still_open:
            # At most one window is still partial here.
            rest = [p for level in sorted(self.windows) for w in self.windows[level] for p in w]
            self.windows.clear()
            self.counts[:] = 0
            self._cut(rest)

    def _cut(self, rest: list[tuple]) -> None:
        left = sum(len(p[2]) for p in rest) // 4
        while left:
            room = min(self.size, 1 << (left.bit_length() - 1))
            left -= room
            window = []
            while room:
                doc_id, start, ids, total = rest.pop(0)
                taken = ids[:4 * room]
                window.append((doc_id, start, taken, total))
                room -= len(taken) // 4
                if len(taken) < len(ids):
                    rest.insert(0, (doc_id, start + len(taken) // 4, ids[len(taken):], total))
            self.done.append(window)


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and pack them into windows of ``window`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` (its tokens before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (with the
    end id), ``sequence_id`` and ``offset`` within that sequence. A document stays whole
    unless it is longer than a window or closes one of the last windows of its task. Each task packs the rows it reads,
    so nothing is shuffled. Null and empty texts give the end id alone; rows with a null or a repeated id are packed
    like any other; no rows give no pieces. Other columns are ignored.
    """
    tokenizer = WordTokenizer.load(tokenizer_file)
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, sequence = WindowPacker(window), TaskContext.get().partitionId() * _TASK_SEQUENCES

        def rows(number: int) -> pa.RecordBatch:
            out = []
            for k, pieces in enumerate(packer.done):
                offset = 0
                for doc_id, start, ids, total in pieces:
                    out.append((doc_id, start, len(ids) // 4, ids, total, number + k, offset))
                    offset += len(ids) // 4
            packer.done = []
            columns = list(zip(*out)) if out else [[]] * len(PIECES)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)

        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                for doc_id, ids in zip(part.column(0).to_pylist(), tokenizer.encode(part.column(1).to_pylist())):
                    packer.add(doc_id, ids + end)
                finished = len(packer.done)
                if finished:
                    yield rows(sequence)
                    sequence += finished
        packer.close()
        if packer.done:
            yield rows(sequence)

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(pack, _SCHEMA)
