"""Ranks equal those of a scorer that reads every document for every query."""

import math
import random
import re

import numpy as np

from fieldflow.llm import ranked_search
from fieldflow.llm.ranked_search import best_documents, search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_search(docs, items, top):
    words = [plain_terms(text) for _, text in docs]
    n_docs, n_terms = sum(map(bool, words)), sum(map(len, words))
    out = []
    for item, texts in items.items():
        scores = []
        for (doc, _), held in zip(docs, words):
            damping = 10 + 90 * len(held) * n_docs // max(1, n_terms)
            score = 0
            for term in {t for text in texts for t in plain_terms(text)}:
                tf, df = held.count(term), sum(term in w for w in words)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * damping))
            if score and doc is not None:
                scores.append((-score, doc))
        out += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:top])]
    return out


def test_ranks_equal_full_scoring(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_DOCUMENTS", 17)
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", 3)
    rng = random.Random(6)
    vocabulary = [f"w{k}" for k in range(60)] + ["Éa", "éa", "ÉA", "KK", "日本"]
    text = lambda n: rng.choice([" ", "-", "\n", "_"]).join(rng.choices(vocabulary, weights=[1 / (k + 1) for k in range(len(vocabulary))], k=n))
    docs = [(k, text(rng.randint(0, 30)).upper() if k % 7 == 0 else text(rng.randint(0, 30))) for k in range(150)]
    docs += [(200, docs[3][1]), (201, docs[3][1]), (202, None), (203, ""), (None, docs[3][1]), (204, text(20_000)), (3, docs[4][1])]
    items = [(k, text(rng.randint(1, 12))) for k in range(8)] + [(8, None), (9, "..."), (1, "w5 w6"), (1, "w5 w6"), (10, "unknown")]
    found = search(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(4),
                   spark.createDataFrame(items, "item_id long, text string"))
    merged = {}
    for item, query in items:
        merged.setdefault(item, []).append(query)
    assert sorted(map(tuple, found.collect())) == sorted(plain_search(docs, merged, 10))


def test_best_documents_with_ties():
    rng = np.random.default_rng(1)
    for _ in range(30):
        lists, total = [], np.zeros(500, np.int64)
        for _ in range(5):
            docs = rng.permutation(500)[:rng.integers(1, 500)]
            gains = -np.sort(-rng.integers(1, 6, len(docs)))
            total[docs] += gains
            lists.append((docs, gains))
        found, scores = best_documents(lists, 500, 10)
        bar = np.sort(total)[-10]
        assert sorted(found) == np.flatnonzero(total >= bar).tolist() and (scores == total[found]).all()


def test_empty_tables(spark):
    none, some = (spark.createDataFrame(rows, "doc_id long, text string") for rows in ([], [(1, "a b")]))
    assert search(none, some.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert search(some, none.withColumnRenamed("doc_id", "item_id")).count() == 0
