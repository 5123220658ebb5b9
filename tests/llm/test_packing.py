"""Packing keeps every token in exactly one place and wastes no room."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from fieldflow.llm.packing import WindowPacker, pack_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(rows, expected, window):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length > 0
    assert {d: b"".join(ids for _, ids, _ in sorted(p)) for d, p in pieces.items()} == expected
    for doc, found in pieces.items():
        assert {total for _, _, total in found} == {len(expected[doc]) // 4}
        at = 0
        for start, ids, _ in sorted(found):
            assert start == at
            at += len(ids) // 4
    for found in sequences.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at == window or at < window and at & (at - 1) == 0


def test_documents_of_all_sizes(spark):
    rng = random.Random(1)
    texts = {k: " ".join(rng.choice(["well", "Pump", "Druck", "été", "42", "x_y"]) for _ in range(n))
             for k, n in enumerate([1, 2, 30, 63, 64, 65, 500, 700, *[rng.randrange(1, 90) for _ in range(60)]])}
    texts |= {100: None, 101: "", 102: " \n\t", 103: "a\x1cb c\x85d <|endoftext|>x"}
    tokenizer = Tokenizer.from_file(VOCABULARY)
    expected = {k: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4").tobytes() for k, t in texts.items()}
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, length string").repartition(3)
    check(pack_documents(docs, VOCABULARY, window=64).collect(), expected, 64)
    assert pack_documents(docs.limit(0), VOCABULARY).count() == 0


def test_null_and_repeated_ids_are_packed(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    rows = pack_documents(docs, VOCABULARY).collect()
    assert sum(r.length for r in rows) == 2 + 3 + 3 + 1
    assert zlib.crc32(b"".join(r.ids for r in rows if r.doc_id == 1)) > 0


def test_window_that_documents_complete_is_chosen():
    packer = WindowPacker(8)
    for size in (5, 3, 6, 2):
        packer.add(size, b"\0\0\0\0" * size)
    assert [sorted(p[0] for p in w) for w in packer.done] == [[3, 5], [2, 6]]


def test_too_many_open_windows_cut_few_documents(monkeypatch):
    from fieldflow.llm import packing

    monkeypatch.setattr(packing, "OPEN_WINDOWS", 20)
    rng, packer, ids = random.Random(8), WindowPacker(1000), {}
    for doc in range(400):
        ids[doc] = np.full(rng.randint(501, 600), doc, "<u4").tobytes()  # no two fit into one window
        packer.add(doc, ids[doc])
        assert packer.counts.sum() <= 20 and sum(map(len, packer.windows.values())) == packer.counts.sum()
    packer.close()
    pieces = sorted((doc, start, part) for window in packer.done for doc, start, part, _ in window)
    assert {doc: b"".join(part for d, _, part in pieces if d == doc) for doc in ids} == ids
    assert all(sum(len(part) for _, _, part, _ in window) // 4 == 1000 for window in packer.done[:-20])
    assert len({doc for doc, start, _ in pieces if start}) < 250  # the fullest windows keep their documents whole
