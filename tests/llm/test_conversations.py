"""Repairs of conversations, against a search over all edits."""

from __future__ import annotations

import heapq
import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from kopascore.llm import conversations

AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def plain_repair(rows: list[tuple]) -> tuple:
    """Faults and repair of the (turn, role, text) rows of one conversation, by trying edits in order of cost and name."""
    seen, kinds = set(), []
    for _, role, text in rows:
        said = re.findall(r"[^\x20\x09-\x0D]", text)
        kinds.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    initials, turns = [r[1][:1] for r in rows], {r[0] for r in rows} - {None}
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    open_, closed = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, state, lines = heapq.heappop(open_)
        if i == len(rows) and state in ("", "a"):
            break
        if (i, state) in closed:
            continue
        closed.add((i, state))
        steps = [(3, "I", 0, role, "") for role in ("user", "assistant")]
        if i < len(rows):
            heapq.heappush(open_, (cost + 4, edits + "D", i + 1, state, lines))
            if kinds[i] in ("", "truncated"):
                extra = 3 * bool(kinds[i])
                steps += [(extra, "K", 1, *rows[i][1:])] + [(3 + extra, "R", 1, role, rows[i][2]) for role in ("user", "assistant")]
        for price, edit, used, role, text in steps:
            if after := AFTER.get((state, role[:1])):
                heapq.heappush(open_, (cost + price, edits + edit, i + used, after, (*lines, f"{role}:{text}")))
    counts = [kinds.count(k) for k in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, edits, sha256("\n".join(lines).encode()).hexdigest()


def made_up_turns(seed: int, n: int) -> list[tuple]:
    """Deliberately broken chat turns, made up for these tests."""
    r = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", "User", None]
    texts = ["Yes.", "No", "Why? ", "…", "", " \n", None, "é!", *(f"Text {i}." for i in range(12))]
    rows = []
    for conv in range(n):
        long = 120 if conv % 17 == 0 else 12
        for turn in range(r.randint(1, long)):
            row = (conv if conv else None, None if r.random() < 0.05 else turn + r.randint(0, 2), r.choice(roles), r.choice(texts))
            rows += [row] * r.choice([1] * 9 + [2])
    return rows


@pytest.mark.parametrize("turns", [conversations.TURNS, 5])
def test_repairs_are_the_cheapest_ones(spark, monkeypatch, turns):
    monkeypatch.setattr(conversations, "TURNS", turns)
    rows = made_up_turns(turns, 90)
    grouped = defaultdict(list)
    for conv, turn, role, text in rows:
        grouped[conv].append((turn, " " if role is None else role, " " if text is None else text))
    want = {c: plain_repair(sorted(g, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2].encode()))) for c, g in grouped.items()}
    schema = "conv_id long, turn int, role string, text string, said int, low string, whole string"
    frame = spark.createDataFrame([(*r, 1, "x", None) for r in rows], schema).repartition(6)
    named = spark.createDataFrame([(i,) for i in (None, 1, 2, 2, 5000, *range(3, 90))], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in conversations.repair_report(frame, named).collect()}
    assert got.pop(5000) == (0, 0, 0, 0, 0, 0, "", sha256().hexdigest())
    assert got == want


def test_repaired_turns_and_empty_tables(spark):
    # Made up for this test: the second answer breaks off, the last one is missing.
    turns = [("a", 0, "user", "Hi."), ("a", 1, "assistant", "Hello!"), ("a", 2, "user", "More?"), ("a", 3, "robot", "Well."), ("a", 4, "user", "Bye.")]
    frame = spark.createDataFrame(turns, "conv_id string, turn long, role string, text string")
    row = conversations.repair(frame).first()
    assert (row.edits, row.cost) == ("KKKRKI", 6)
    assert row.repaired == "user:Hi.\nassistant:Hello!\nuser:More?\nassistant:Well.\nuser:Bye.\nassistant:"
    assert conversations.repair_report(frame.where("false")).count() == 0
    assert conversations.repair_report(frame.where("false"), frame.select("conv_id")).count() == 1


def test_tables_agree_with_single_steps():
    blocks = conversations.Blocks()
    r = random.Random(5)
    for _ in range(200):
        turns = [r.randint(1, 9) for _ in range(conversations.BLOCK)]
        after = r.randrange(len(blocks.vectors))
        costs = blocks.vectors[after]
        for turn in reversed(turns):
            costs = conversations._before(turn, costs)
        number = blocks.before[after, int("".join(map(str, turns)))]
        assert blocks.vectors[number] == tuple(c - min(costs) for c in costs)
