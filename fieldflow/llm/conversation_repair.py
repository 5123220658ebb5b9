"""Repair conversations with the fewest edits, by weighted CYK interval parsing.

A sound conversation is an optional system turn followed by pairs of a user's and an
assistant's turn. The repair grammar is in Chomsky normal form: its symbols are pairs of
parser states, ``X(p,q) -> X(p,r) X(r,q)``, and one turn gives ``X(p,q)`` by an edit that
leads from state ``p`` to ``q``. Missing turns can be inserted anywhere, so every cell is
closed under insertion. The cell of a span holds, for each symbol, the cheapest edits of its
turns as (cost, audit); of equally cheap ones the least audit text.

Cells are combined bottom-up by span length. With state pairs as symbols, every way to split
a span gives the same cell, so one split of each span is enough and a conversation of ``n``
turns takes about ``n`` combinations. A long conversation is cut into blocks of turns that
different tasks parse; only their cells meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldflow.llm.common import materialize

BLOCK_TURNS = 256
"""Turn numbers that one block covers."""
RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
"""Costs of the edits, and of keeping a turn whose text is cut off."""

START, SYSTEM, USER, PAIR = range(4)
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): PAIR, (PAIR, "u"): USER}
"""Parser states, and where a role's initial leads. START and PAIR may end a conversation."""
ROLES = {"u": "user", "a": "assistant"}

SYMBOLS = [(START, START), (START, SYSTEM), (START, USER), (START, PAIR), (SYSTEM, SYSTEM), (SYSTEM, USER), (SYSTEM, PAIR),
           (USER, USER), (USER, PAIR), (PAIR, USER), (PAIR, PAIR)]
RULES = [[(SYMBOLS.index((p, r)), SYMBOLS.index((r, q))) for r in range(4) if (p, r) in SYMBOLS and (r, q) in SYMBOLS]
         for p, q in SYMBOLS]

Cell = list  # per symbol None or (cost, audit, cuts); cuts lists each block's entry state and number of edits


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together."""
    return [min(((left[a][0] + right[b][0], left[a][1] + right[b][1], left[a][2] + right[b][2])
                 for a, b in rules if left[a] and right[b]), default=None) for rules in RULES]


def _cell(edits: dict[tuple[int, int], tuple[int, str]]) -> Cell:
    return [(*edits[symbol], ()) if symbol in edits else None for symbol in SYMBOLS]


@lru_cache(maxsize=1)
def no_turns() -> Cell:
    """The insertion closure: the fewest inserted turns that lead from state to state."""
    stay = {(p, p): (0, "") for p in range(4)}
    insert = _cell(stay | {(p, q): (INSERT, "I") for (p, initial), q in STEPS.items() if initial in ROLES})
    return combine(combine(insert, insert), insert)


@lru_cache(maxsize=1024)
def one_turn(initial: str, useless: bool, cut_off: bool) -> Cell:
    """The cell of one turn: keep, relabel or delete it; a useless one must go."""
    edits = {(p, p): (DELETE, "D") for p in range(4)}
    if not useless:
        extra = CUT_OFF * cut_off
        options = [(q, (extra, "K") if role == initial else (extra + RELABEL, "R"), p)
                   for (p, role), q in STEPS.items() if role == initial or role in ROLES]
        for q, edit, p in options:
            edits[p, q] = min(edit, edits.get((p, q), edit))
    return combine(combine(no_turns(), _cell(edits)), no_turns())


def span_cell(cells: Iterable[Cell]) -> Cell:
    """The cell of a run of spans; neighbours of equal length are combined first."""
    waiting: list[tuple[int, Cell]] = []
    for cell in cells:
        length = 1
        while waiting and waiting[-1][0] <= length:
            before, left = waiting.pop()
            length, cell = length + before, combine(left, cell)
        waiting.append((length, cell))
    if not waiting:
        return no_turns()
    _, whole = waiting.pop()
    for _, left in reversed(waiting):
        whole = combine(left, whole)
    return whole


def cheapest(cell: Cell) -> tuple:
    """Cost, audit and cuts of the best repair that ends as a sound conversation."""
    return min(cell[SYMBOLS.index((START, end))] for end in (START, PAIR) if cell[SYMBOLS.index((START, end))])


def edited(state: int, audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The turns (role, text) that remain when ``audit`` is applied from parser state ``state`` on."""
    for edit in audit:
        role, text = next(turns) if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["a" if state == USER else "u"]
        state = STEPS[state, role[:1]]
        yield role, text


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)


_CELL = "costs array<long>, audits array<string>"
_BLOCK = (f"conv_id long, block long, {_CELL}, blank long, duplicate long, truncated long, illegal long, first string, last string, "
          "min_turn long, max_turn long, turns long")
_BLOCK_ARROW = pa.schema([
    ("conv_id", pa.int64()), ("block", pa.int64()), ("costs", pa.list_(pa.int64())), ("audits", pa.list_(pa.string())),
    *[(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal")], ("first", pa.string()), ("last", pa.string()),
    *[(name, pa.int64()) for name in ("min_turn", "max_turn", "turns")]])
_SOUND = {"su", "ua", "au"}


def _parse_block(key: tuple, turns: Iterator[tuple]) -> tuple:
    """Cell and statistics of one block; ``turns`` holds (turn, role, digest, blank, cut_off, repeated)."""
    counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
    first = last = low = high = before = None
    distinct = 0

    def cells() -> Iterator[Cell]:
        nonlocal first, last, low, high, before, distinct
        for turn, role, digest, blank, cut_off, repeated in turns:
            duplicate = not blank and (repeated or (turn, role, digest) == before)
            cut_off = cut_off and not blank and not duplicate
            counts["blank"] += blank
            counts["duplicate"] += duplicate
            counts["truncated"] += cut_off
            initial = role[:1]
            if last is not None:
                counts["illegal"] += last + initial not in _SOUND
            first, last = initial if first is None else first, initial
            if turn is not None:
                low, distinct, high = turn if low is None else low, distinct + (turn != high), turn
            before = turn, role, digest
            yield one_turn(initial, blank or duplicate, cut_off)

    cell = span_cell(cells())
    return (*key, [x[0] if x else None for x in cell], [x[1] if x else None for x in cell], *counts.values(), first, last, low, high, distinct)


_REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "edits array<struct<block:long,state:long,audit:string>>")
_REPORT_ARROW = pa.schema([
    ("conv_id", pa.int64()), *[(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
    ("audit", pa.string()), ("edits", pa.list_(pa.struct([("block", pa.int64()), ("state", pa.int64()), ("audit", pa.string())])))])


def _report(conv_id: int | None, blocks: list[dict]) -> tuple:
    """Put a conversation's blocks together, and share its best repair out among them."""
    cell = span_cell([[None if cost is None else (cost, audit, ((state, len(audit)),))
                       for (state, _), cost, audit in zip(SYMBOLS, b["costs"], b["audits"])] for b in blocks])
    cost, audit, cuts = cheapest(cell)
    edits, at = [], 0
    for block, (state, length) in zip(blocks, cuts):
        edits.append({"block": block["block"], "state": state, "audit": audit[at:at + length]})
        at += length
    illegal = sum(b["illegal"] for b in blocks) + sum(a["last"] + b["first"] not in _SOUND for a, b in zip(blocks, blocks[1:]))
    numbered = [b for b in blocks if b["turns"]]
    gaps = numbered[-1]["max_turn"] - numbered[0]["min_turn"] + 1 - sum(b["turns"] for b in numbered) if numbered else 0
    return (conv_id, gaps, *[sum(b[name] for b in blocks) for name in ("blank", "duplicate", "truncated")], illegal, cost, audit, edits)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find what is wrong with each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) and repair it.

    A conversation's rows are taken by ``turn``, those without one first; rows of equal ``turn``
    by role and text. The first frame has a row per conversation: ``conv_id``, ``gaps`` (turn
    numbers missing between the least and the greatest), rows that are ``blank``, else
    ``duplicate`` (role and text seen earlier), else ``truncated`` (not ending in ``.!?``),
    ``illegal`` (neighbours whose roles don't follow each other), and the repair's ``cost``
    and ``audit``: one letter per edit for keep, relabel, delete and insert. The second frame
    holds the repaired turns: ``conv_id``, ``block`` and ``place`` (their order), ``role``, ``text``.

    A null text is blank, and a null role counts as empty. Rows without a ``conv_id`` are one
    conversation. No rows give no conversations. Other columns are ignored.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.unhex(F.sha2(text, 256)).alias("digest"), F.floor(F.col("turn") / BLOCK_TURNS).cast("long").alias("block"), text.alias("text"))
    same = ["conv_id", "role", "digest"]
    # A row repeats an earlier one if its turn comes after the first with the same role and text.
    # Struct keys match nulls, and order them first.
    first = rows.groupBy(F.struct(*same).alias("same")).agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    ends = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    marked = rows.select(*rows.columns[:-1], (ends == "").alias("blank"), (~ends.isin(".", "!", "?")).alias("cut_off"), F.struct(*same).alias("same"))
    marked = marked.join(first, "same", "left").withColumn("repeated", F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)))
    order = ["conv_id", "block", "turn", "role", "digest"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = groupby(_rows(batches), itemgetter(0, 1))
        return _batches((_parse_block(key, (row[2:] for row in found)) for key, found in blocks), _BLOCK_ARROW)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((_report(*row) for row in _rows(batches)), _REPORT_ARROW)

    parsed = (marked.select(*order, "blank", "cut_off", "repeated").repartition("conv_id", "block").sortWithinPartitions(*order)
              .mapInArrow(parse, _BLOCK))
    blocks = parsed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*parsed.columns[1:]))).alias("blocks"))
    reports = materialize(blocks.mapInArrow(report, _REPORT), "repairs")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[tuple]:
            for (conv_id, block), found in groupby(_rows(batches), itemgetter(0, 1)):
                state, audit = next(found)[2:4]
                left = edited(state, audit, ((row[4], row[5]) for row in found))
                yield from ((conv_id, block, place, *turn) for place, turn in enumerate(left))

        return _batches(repaired(), pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("place", pa.int64()),
                                               ("role", pa.string()), ("text", pa.string())]))

    # Each block's edits come first among its rows, so both are read as one sorted stream.
    edits = reports.select("conv_id", F.inline("edits")).withColumn("is_turn", F.lit(False))
    stream = rows.withColumn("is_turn", F.lit(True)).unionByName(edits, allowMissingColumns=True)
    repaired = (stream.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "is_turn", "turn", "role", "digest")
                .select("conv_id", "block", "state", "audit", "role", "text")
                .mapInArrow(apply, "conv_id long, block long, place long, role string, text string"))
    return reports.drop("edits"), repaired


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of each repaired conversation's ``role:text`` lines, read as a sorted stream."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hashed() -> Iterator[tuple]:
            for (conv_id,), found in groupby(_rows(batches), lambda row: row[:1]):
                whole = hashlib.sha256()
                for k, (_, role, text) in enumerate(found):
                    whole.update(f"{chr(10) * (k > 0)}{role}:{text}".encode())
                yield conv_id, whole.hexdigest()

        return _batches(hashed(), pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())]))

    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "block", "place").select("conv_id", "role", "text")
            .mapInArrow(digest, "conv_id long, sha256 string"))
