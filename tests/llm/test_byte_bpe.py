"""Byte-level BPE gives the ids of the tiktoken library, and decodes back to the text."""

import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldflow.llm.byte_bpe import SPLIT_PATTERN, decode_documents, encode_documents, merge_bytes, parse_ranks

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    with open(PATH, "rb") as file:
        return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(file.read()), special_tokens={})


def test_documents_round_trip(spark, library):
    texts = ["Hello, wörld's  end \n\n x", "", None, "скважина №4 давит", "日本語テキスト 🛢️🛢️", "a" * 5000 + " b", " \x1c\x85\u00a0\t ", "1234567 %%%###",
             "<|endoftext|>", "x\u0301y " * 300]
    docs = spark.createDataFrame([(k, t, b"x") for k, t in enumerate(texts)] + [(None, texts[0], b"x")], "doc_id long, text string, ids binary")
    rows = decode_documents(encode_documents(docs, PATH), PATH).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[row.doc_id or 0] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert decode_documents(encode_documents(docs.limit(0), PATH), PATH).count() == 0


@settings(deadline=None, max_examples=200)
@given(st.text(alphabet="abetin รüж漢 ", min_size=1, max_size=60))
def test_merges_match_the_library(library, text):
    assert merge_bytes(text.encode(), library._mergeable_ranks) == library._encode_single_piece(text.encode())
