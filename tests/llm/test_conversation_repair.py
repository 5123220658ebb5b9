"""Repairs equal those of a shortest-path search over all edits, and apply to the turns."""

import heapq
import random
import re

import pytest

from fieldflow.llm import conversation_repair
from fieldflow.llm.conversation_repair import cheapest, conversation_digests, one_turn, repair_conversations, span_cell

SOUND = re.compile(r"(s?(ua)+)?")


def plain_faults(turns):
    seen, faults = set(), []
    for role, text in turns:
        last = text.strip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def plain_repair(initials, faults):
    """Cheapest (cost, audit) by uniform-cost search over (place, roles so far as an automaton state)."""
    sound_prefix = {"": "su", "s": "u", "u": "a", "a": "u"}
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, last = heapq.heappop(queue)
        if at == len(initials) and last in ("", "a"):
            return cost, audit
        if (at, last) in done:
            continue
        done.add((at, last))
        for role in "ua":
            if role in sound_prefix[last]:
                heapq.heappush(queue, (cost + 5, audit + "I", at, role))
        if at < len(initials):
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, last))
            if faults[at] not in ("blank", "duplicate"):
                extra = 5 * (faults[at] == "truncated")
                for role in sound_prefix[last]:
                    if role == initials[at]:
                        heapq.heappush(queue, (cost + extra, audit + "K", at + 1, role))
                    elif role in "ua":
                        heapq.heappush(queue, (cost + extra + 1, audit + "R", at + 1, role))


def test_cells_give_the_cheapest_repair():
    rng = random.Random(3)
    for _ in range(400):
        initials = rng.choices("suax", (1, 4, 4, 1), k=rng.randint(0, 9))
        faults = rng.choices(["", "blank", "duplicate", "truncated"], (6, 1, 1, 2), k=len(initials))
        cell = span_cell(one_turn(i, f in ("blank", "duplicate"), f == "truncated") for i, f in zip(initials, faults))
        assert cheapest(cell)[:2] == plain_repair(initials, faults)


@pytest.mark.parametrize("block_turns", [3, 256])
def test_repair_of_conversations(spark, monkeypatch, block_turns):
    # Made-up chat turns with every fault, null values, repeated turn numbers and a clashing column.
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", block_turns)
    rng = random.Random(5)
    texts = ["Yes.", "No!", "And then", " \n", "", None, "Why?", "Well. ", "So it is."]
    rows = []
    for conv in [*range(40), None]:
        turn = 0
        for _ in range(rng.randint(1, 12)):
            turn += rng.choice([0, 1, 1, 1, 2])
            rows.append((conv, rng.choice([turn] * 12 + [None]), rng.choice(["system", "user", "assistant", "tool", None, "user", "assistant"]),
                         rng.choice(texts), "x"))
    rng.shuffle(rows)
    reports, repaired = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, block string"))
    reports = {r["conv_id"]: r for r in reports.collect()}
    after = {}
    for r in sorted(repaired.collect(), key=lambda r: (r["block"] is not None, r["block"] or 0, r["place"])):
        after.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(repaired).collect()}
    assert len(reports) == 41 and digests.keys() == after.keys()

    import hashlib
    for conv in [*range(40), None]:
        # Texts of equal turn and role are ordered by their digest.
        mine = sorted(((t is not None, t or 0, role or "", hashlib.sha256((text or "").encode()).digest(), text or "")
                       for c, t, role, text, _ in rows if c == conv))
        turns = [(role, text) for _, _, role, _, text in mine]
        numbers = {t for known, t, *_ in mine if known}
        faults = plain_faults(turns)
        report = reports[conv]
        assert [report[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert report["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        assert report["illegal"] == sum(pair not in ("su", "ua", "au") for pair in pairs)
        assert (report["cost"], report["audit"]) == plain_repair([role[:1] for role, _ in turns], faults)
        left, result = iter(turns), after.get(conv, [])
        kept = [next(left) if edit != "I" else (None, "") for edit in report["audit"]]
        kept = [(edit, *turn) for edit, turn in zip(report["audit"], kept) if edit != "D"]
        assert [text for _, text in result] == [text for _, _, text in kept]
        assert all(role == new for (edit, role, _), (new, _) in zip(kept, result) if edit == "K")
        assert SOUND.fullmatch("".join(role[0] for role, _ in result))
        if result:
            assert digests[conv] == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in result).encode()).hexdigest()


def test_no_rows_give_no_conversations(spark):
    reports, repaired = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert reports.count() == repaired.count() == conversation_digests(repaired).count() == 0
