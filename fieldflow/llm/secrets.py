"""Find secrets in texts: fixed patterns, and credential values that are hard to guess.

Values that follow a credential word are judged by how many guesses an attacker needs:
a dynamic program finds the cheapest way to spell the value as known words, dates,
repeated characters, keyboard walks and brute-forced characters.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "guess")
"""Kinds of span in the order used for spans that start together."""

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")  # longest runs, so the same as runs of any length of which 32 and up are kept

_CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "api", "credential", "private", "access", "auth", "encryption", "signing")
# The credential word may stand within a longer name, as in aws_secret_access_key, clientSecret or DB_PASSWORD_2.
# Only "pass" must begin a part of the name, as it ends common words like "bypass".
_CONTEXT = re.compile(r"""(?:(?:secret|api|access|private|auth|encryption|signing)[ _-]?key|pass(?:word|wd|phrase|code)|pwd|secret|token|credential"""
                      r"""|(?:(?<![^\W_])|(?-i:(?<=[a-z0-9])(?=P)))pass)s?(?:(?:[_.-]|(?-i:(?=[A-Z0-9])))[\w.-]{0,64}+)?"""
                      r"""["']?\]?[ \t]*(?:=>|:=|[:=])[ \t]*(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;]+))""", re.IGNORECASE)

KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
_DATE = re.compile(r"(?:19|20)\d\d[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01])"
                   r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d|(?:19|20)\d\d")
_LONGEST_WORD = 20


def read_word_ranks(vocabulary_file: str) -> dict[str, int]:
    """Common words and their ranks, from a public word-level vocabulary in order of frequency."""
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    words = [token[:-4] for token, _ in sorted(vocabulary.items(), key=lambda x: x[1]) if token.endswith("</w>")]
    return {word: rank for rank, word in enumerate((w for w in words if 3 <= len(w) <= _LONGEST_WORD and w.isalpha()), 1)}


def _alphabet(char: str) -> int:
    return 10 if char.isdigit() else 26 if char.isascii() and char.isalpha() else 33 if char.isascii() else 1000


def guess_cost(value: str, word_ranks: dict[str, int]) -> float:
    """Decimal digits of the least number of guesses that reaches ``value``."""
    lower, n = value.lower(), len(value)
    if len(lower) != n:  # a few letters grow when lower-cased
        lower = value
    dates: dict[int, list[int]] = {}
    for m in re.finditer(r"(?=(%s))" % _DATE.pattern, value):
        dates.setdefault(m.end(1), []).append(m.start(1))
    keys = {c: (row, k) for row, line in enumerate(KEYBOARD_ROWS) for k, c in enumerate(line)}
    best = [0.0] + [math.inf] * n
    repeat = walk = step = 0
    for j in range(1, n + 1):
        char = lower[j - 1]
        cost = best[j - 1] + math.log10(_alphabet(char))
        for i in range(max(0, j - _LONGEST_WORD), j - 2):
            rank = word_ranks.get(lower[i:j])
            if rank:
                # Capitals anywhere but in front double the spellings to try, once for each.
                capitals = sum(c.isupper() for c in value[i + 1:j]) if value[i:j] != lower[i:j] else 0
                cost = min(cost, best[i] + math.log10(rank + 1) + 0.3 * (capitals + value[i].isupper()))
        for i in dates.get(j, ()):
            cost = min(cost, best[i] + math.log10(200 * 366))
        if j > 1:
            repeat = repeat if value[j - 2] == value[j - 1] else j - 1
            (row, k), (last_row, last_k) = keys.get(char, (-1, 0)), keys.get(lower[j - 2], (-2, 0))
            now = k - last_k if row == last_row and abs(k - last_k) == 1 else 0
            if not now or now != step:
                walk = j - 2 if now else j - 1
            step = now
        # A run of three or more costs its first character, its length and, for walks, the direction.
        if j - repeat >= 3:
            cost = min(cost, best[repeat] + math.log10(_alphabet(char) * (j - repeat)))
        if j - walk >= 3:
            cost = min(cost, best[walk] + math.log10(47 * 2 * (j - walk)))
        best[j] = cost
    return best[n]


def find_spans(text: str | None, word_ranks: dict[str, int], least_cost: float) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret of a text, by start and then kind."""
    if not text:
        return []
    spans = [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in _CONTEXT_WORDS):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
        for m in _CONTEXT.finditer(text):
            if guess_cost(m[m.lastindex], word_ranks) >= least_cost:
                spans.append(("guess", *m.span(m.lastindex)))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan_secrets(docs: DataFrame, word_ranks: dict[str, int], least_cost: float = 10.0) -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``(kind, start, end)``, for every row of ``docs``.

    Positions count code points; ends are exclusive. ``assign``, ``access`` and ``hex``
    are whole matches of the fixed patterns; ``guess`` is a value in a credential context
    that takes at least ``10 ** least_cost`` guesses. Null and empty texts have no spans;
    rows with null or repeated ids stay as they are; other columns are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t.as_py(), word_ranks, least_cost)]
                     for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")
