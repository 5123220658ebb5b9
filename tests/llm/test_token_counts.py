"""Trie counts equal a plain best segmentation of each word."""

import math
import random

from fieldflow.llm.token_counts import WORD_START, PieceTrie, count_tokens

PIECES = {WORD_START: -4.0, WORD_START + "a": -2.1, "a": -3.0, "b": -3.3, "ab": -4.0, "ba": -4.2, "abba": -6.5, "bab": -6.2, "c": -5.0}


def best_count(word):
    unknown = min(PIECES.values()) - 10
    best = [(0.0, 0)] + [(-math.inf, 0)] * len(word)
    for end in range(1, len(word) + 1):
        size = len(word[end - 1].encode())
        options = [(best[end - 1][0] + unknown * size, best[end - 1][1] + size)]
        options += [(best[k][0] + PIECES[word[k:end]], best[k][1] + 1) for k in range(end) if word[k:end] in PIECES]
        best[end] = max(options, key=lambda o: o[0])
    return best[-1][1]


def test_counts_match_plain_segmentation(spark):
    rng = random.Random(2)
    texts = [" ".join("".join(rng.choice("aabbcé") for _ in range(rng.randrange(1, 12))) for _ in range(k)) for k in range(1, 40)]
    texts += [None, "", "  ", "ab " * 20_000, "b" * 3000]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, n_words int")
    for row in count_tokens(docs, PIECES).collect():
        words = (texts[row.doc_id] or "").split()
        assert (row.n_words, row.n_tokens) == (len(words), sum(best_count(WORD_START + w) for w in words) if len(words) < 100
                                               else len(words) * best_count(WORD_START + words[0]))
    assert count_tokens(docs.limit(0), PIECES).count() == 0


def test_shared_prefixes_are_scored_once():
    trie = PieceTrie(PIECES)
    trie.insert("abba")
    nodes = len(trie.scores)
    trie.insert("abbab")
    assert len(trie.scores) == nodes + 1
