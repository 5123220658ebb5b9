"""The loss difference tells held-out texts of the target apart."""

import math
import os
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from fieldflow.llm.lm_scores import START, VOCABULARY, encode_documents, score_documents
from fieldflow.llm.word_tokens import WordTokenizer


def text(rng, words):
    return " ".join(rng.choice(words) for _ in range(40))


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(3)
    oil, sea = "well pump pressure valve pipe flow drill oil".split(), "ship wave harbour sail pressure storm flow crew".split()
    schema = "doc_id long, text string, difference int"
    target = spark.createDataFrame([(k, text(rng, oil), 0) for k in range(60)], schema)
    other = spark.createDataFrame([(k, text(rng, sea), 0) for k in range(60)], schema)
    held_out = spark.createDataFrame([(k, text(rng, oil if k % 2 else sea), 0) for k in range(100)]
                                     + [(200, None, 0), (201, "", 0), (None, "well", 0)], schema)
    tokenizer = WordTokenizer.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    counted = lambda docs, target, background: encode_documents(docs, tokenizer).select(
        "*", F.lit(target).alias("target"), F.lit(background).alias("background"))
    trained = counted(target.union(other).withColumn("doc_id", F.lit(1000)), False, True).union(
        counted(target.withColumn("doc_id", F.lit(1000)), True, False))
    scored = score_documents(trained.union(counted(held_out, False, False))).where("doc_id IS NULL OR doc_id < 1000").collect()
    assert len(scored) == 103
    assert all((r.difference > 0) == bool(r.doc_id % 2) for r in scored if r.doc_id is not None and r.doc_id < 100)
    assert [r.difference for r in scored if r.doc_id in (200, 201)] == [None, None]
    assert {r.difference for r in score_documents(counted(held_out, False, False)).collect()} == {None, 0.0}
    assert score_documents(counted(held_out.limit(0), True, True)).count() == 0


def plain_loss(texts, doc, members):
    """The loss of one text under exact counts of all other members."""
    pairs = lambda ids: list(zip([START, *ids], ids))
    seen = Counter(p for d in members if d != doc for p in pairs(texts[d]))
    firsts, singles = Counter(), Counter()
    for (first, token), times in seen.items():
        firsts[first] += times
        singles[token] += times
    chance = lambda p: 0.7 * seen[p] / max(firsts[p[0]], 1) + 0.3 * (singles[p[1]] + 1) / (singles.total() + VOCABULARY)
    return -sum(math.log(chance(p)) for p in pairs(texts[doc])) / len(texts[doc])


def test_losses_are_exact_and_leave_out_the_text_itself(spark):
    rng = np.random.default_rng(8)
    texts = {k: rng.zipf(1.3, rng.integers(1, 200)).clip(max=START - 1).tolist() for k in range(60)}
    rows = [(k, np.array(ids, "<u2").tobytes(), k % 3 == 0 or None, True) for k, ids in texts.items()]
    encoded = spark.createDataFrame(rows, "doc_id long, ids binary, target boolean, background boolean").repartition(3)
    scored = score_documents(encoded, block_tokens=500).collect()
    assert sorted(r.doc_id for r in scored) == [*texts]
    for r in scored:
        assert r.n_tokens == len(texts[r.doc_id])
        assert math.isclose(r.target_loss, plain_loss(texts, r.doc_id, range(0, 60, 3)), rel_tol=1e-9)
        assert math.isclose(r.background_loss, plain_loss(texts, r.doc_id, texts), rel_tol=1e-9)
