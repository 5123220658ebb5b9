"""Count the tokens of texts under a unigram piece model, sharing work through a trie.

Distinct words are inserted in a trie. The forward score of a prefix, the log
probability of its best segmentation, is computed once, when its node is made, and
serves every word that begins with it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRIE_NODES = 2_000_000
"""Nodes a task keeps before it starts a new trie; bounds its memory."""

WORD_START = "▁"


def read_piece_scores(model_file: str) -> dict[str, float]:
    """Log probabilities of a public vocabulary's pieces, by Zipf's law on their order."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / k for k in range(2, len(pieces) + 2)))
    return {piece: -math.log(k) - total for k, piece in enumerate(pieces, 2)}


class PieceTrie:
    """Token counts of words; ``scores`` and ``counts`` hold one entry per trie node."""

    def __init__(self, piece_scores: dict[str, float]):
        self.pieces = piece_scores
        # Every ending of a piece: text that ends otherwise, and all longer text, holds no piece at its end.
        self.endings = {piece[k:] for piece in piece_scores for k in range(len(piece))}
        self.unknown = min(piece_scores.values(), default=0.0) - 10.0
        self.clear()

    def clear(self) -> None:
        self.edges: dict[int, int] = {}  # by node and character, as one number
        self.scores, self.counts, self.words = [0.0], [0], {}

    def insert(self, word: str) -> int:
        """Insert a word; returns, and stores at its end, the tokens of its best segmentation."""
        path = [0]
        for end, char in enumerate(word, 1):
            edge = path[-1] << 21 | ord(char)
            node = self.edges.get(edge)
            if node is None:
                node = self.edges[edge] = len(self.scores)
                self._score(word, end, path)
            path.append(node)
        self.words[word] = self.counts[path[-1]]
        return self.words[word]

    def _score(self, word: str, end: int, path: list[int]) -> None:
        # A character without a piece of its own costs one token per UTF-8 byte.
        size = len(word[end - 1].encode())
        best, count = self.scores[path[end - 1]] + self.unknown * size, self.counts[path[end - 1]] + size
        for start in range(end - 1, -1, -1):
            if word[start:end] not in self.endings:
                break
            score = self.pieces.get(word[start:end])
            if score is not None and self.scores[path[start]] + score > best:
                best, count = self.scores[path[start]] + score, self.counts[path[start]] + 1
        self.scores.append(best)
        self.counts.append(count)


def count_tokens(docs: DataFrame, piece_scores: dict[str, float]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every text of ``docs``.

    Words are split at white space and begin with the word-start mark. Null and empty
    texts have none; rows with null or repeated ids stay; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PieceTrie(piece_scores)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1):
                times = Counter((text.as_py() or "").split())
                words.append(sum(times.values()))
                tokens.append(sum((trie.words.get(WORD_START + w) or trie.insert(WORD_START + w)) * k for w, k in times.items()))
                if len(trie.scores) > TRIE_NODES:
                    trie.clear()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                                             ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n_words long, n_tokens long")
