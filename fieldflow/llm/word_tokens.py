"""Fast tokenization with a public word-level BPE vocabulary.

The vocabulary's rules lower-case texts and split them, at white space and between letters,
digits and other characters, before anything is merged. So the tokenizers library encodes
each distinct part once, and its ids are reused wherever it occurs.
"""

from __future__ import annotations

import json
import os
import struct

import regex

from fieldflow.llm.common import Cache, worker_cache


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Parts(Cache):
    """Ids of the parts of words, encoded as they are first asked for."""

    def __init__(self, tokenizer):
        from tokenizers import pre_tokenizers

        self.merge = tokenizer.model.tokenize
        self.byte_names = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def encode(self, part: str) -> bytes:
        # A byte-level vocabulary names each byte by a character; printable ASCII stands for itself.
        named = part if part.isascii() and part.isprintable() else self.byte_names(part)[0][0]
        return _packed([token.id for token in self.merge(named)])

    def __missing__(self, part: str) -> bytes:
        return self.keep(part, self.encode(part))


class _Words(Cache):
    """Ids of words, put together from their parts as they are first asked for."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        rules = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.parts = _Parts(self.tokenizer)
        self.split = regex.compile(rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.special = [token["content"].encode() for token in rules["added_tokens"]]

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if word.isalpha():  # ASCII letters only: one part, and remembered here
            found = self.parts.get(text) or self.parts.encode(text)
        elif word[:-1].isalpha() and word[-1:] in b".,!?;:|":
            found = self.parts[text[:-1]] + self.parts[text[-1]]
        else:
            parts = self.split(text if word.isascii() else self.tokenizer.normalizer.normalize_str(text))
            found = b"".join([self.parts[p] for p in parts])
        return self.keep(word, found)

    def encode(self, text: str | None) -> bytes:
        raw = text.encode() if text else b""
        if any(special in raw for special in self.special):
            return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.__getitem__, raw.lower().split()))  # in bytes, only ASCII letters and white space count


class WordTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens added.

    Holds the vocabulary's definition, so tasks need no file of their own.
    """

    def __init__(self, definition: str):
        self.definition = definition

    @classmethod
    def load(cls, path: str) -> "WordTokenizer":
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null gives none."""
        return [*map(worker_cache(_Words, self.definition).encode, texts)]
