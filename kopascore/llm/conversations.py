"""Repair the structure of conversations with as few edits as possible.

A well-formed conversation is an optional system turn followed by pairs of a
user and an assistant turn.  The cheapest repair is a shortest path: a vector
holds, for each thing that may have come before, what the turns from here on
cost.  Only a few such vectors occur once their smallest cost is taken off, so
tables tell in advance how every block of four turns changes every vector.
Conversations are read block by block from the end; then each block is expanded
backward from the vector behind it, which shows all its cheapest edits, and the
first of these in the alphabet is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from kopascore.llm.texts import Scratch

# What an edit costs; a turn that breaks off costs more if it stays.
REROLE, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3
BLOCK = 4
# A longer conversation is cut into stretches of so many turns or characters.
TURNS, CHARS = 4096, 8_000_000
SPACE = " \t\n\v\f\r"
# What came before: nothing, the system turn, a user turn, an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_ROLES = [None, "system", "user", "assistant"]
_NEXT = [_USER, _USER, _ASSISTANT, _USER]
_LEGAL = {"su", "ua", "au"}
# A turn as a digit: 0 none, 1 one that must go, then system, user, assistant and other, each whole or broken off.
_MUST_GO = 1
_KINDS = {"s": 2, "u": 4, "a": 6}
_OTHER = 8


def _moves(state: int, turn: int) -> Iterator[tuple[str, int, int, bool]]:
    """Edits possible before a turn, in alphabetical order: (initial, cost, state after it, whether the turn is used up)."""
    yield "D", DELETE, state, True
    yield "I", INSERT, _NEXT[state], False
    if turn == _MUST_GO:
        return
    kind, broken = turn // 2 * 2, turn % 2 * BROKEN_OFF
    if kind == (_KINDS["a"] if state == _USER else _KINDS["u"]):
        yield "K", broken, _NEXT[state], True
    if kind == _KINDS["s"] and state == _START:
        yield "K", broken, _SYSTEM, True
    yield "R", REROLE + broken, _NEXT[state], True


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in costs:
        costs = [min(c, INSERT + costs[_NEXT[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


def _before(turn: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The costs before a turn, from those after it."""
    if not turn:
        return after
    return _with_inserts([min(c + after[to] for _, c, to, used in _moves(s, turn) if used) for s in range(4)])


class Blocks:
    """What every block of turns does to every vector of costs."""

    def __init__(self):
        # Nothing follows: the conversation may end here or after an assistant turn.
        self.vectors = [_with_inserts([0, 99, 99, 0])]
        one = []
        for vector in self.vectors:
            one.append([])
            for turn in range(10):
                costs = _before(turn, vector)
                costs = tuple(c - min(costs) for c in costs)
                if costs not in self.vectors:
                    self.vectors.append(costs)
                one[-1].append(self.vectors.index(costs))
        one = np.array(one)
        self.before = np.arange(len(one))[:, None]
        for _ in range(BLOCK):
            # One more turn in front; it is the leading digit of the block.
            self.before = one[self.before].transpose(0, 2, 1).reshape(len(one), -1)
        self._expanded: dict[tuple[int, int, int], tuple[str, int, int]] = {}

    def read(self, turns: bytes, after: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
        """Turns as blocks, and for every block the numbers of the vectors behind it."""
        digits = np.frombuffer(bytes(-len(turns) % BLOCK) + turns, np.uint8).reshape(-1, BLOCK).astype(int)
        blocks = (digits @ 10 ** np.arange(BLOCK)[::-1]).tolist()
        behind = [after]
        for block in reversed(blocks):
            behind.append(self.before[behind[-1], block])
        return blocks, behind[::-1]

    def expand(self, block: int, behind: int, state: int) -> tuple[str, int, int]:
        """(edits, cost, state after them) of a block, the alphabetically first of the cheapest."""
        key = (block, behind, state)
        if key not in self._expanded:
            turns = [int(d) for d in str(block) if d != "0"]
            costs = [self.vectors[behind]]
            for turn in reversed(turns):
                costs.insert(0, _before(turn, costs[0]))
            edits, total, i = "", 0, 0
            while i < len(turns):
                for edit, cost, to, used in _moves(state, turns[i]):
                    if cost + costs[i + used][to] == costs[i][state]:
                        edits, total, state, i = edits + edit, total + cost, to, i + used
                        break
            self._expanded[key] = edits, total, state
        return self._expanded[key]

    def edits(self, turns: bytes, after: int, state: int, last: bool) -> tuple[str, int, int]:
        """(edits, cost, state after them) of a stretch of turns; behind the last one missing turns are added."""
        blocks, behind = self.read(turns, np.array(after))
        found, total = [], 0
        for block, number in zip(blocks, behind[1:]):
            edits, cost, state = self.expand(block, int(number), state)
            found.append(edits)
            total += cost
        while last and self.vectors[0][state]:
            found.append("I")
            total, state = total + INSERT, _NEXT[state]
        return "".join(found), total, state

    def summary(self, turns: bytes) -> tuple[list[int], list[int]]:
        """For every vector behind a stretch: the one before it, and the state after it for each state before it."""
        every = np.arange(len(self.vectors))
        before = self.read(turns, every)[1][0]
        return before.tolist(), [self.edits(turns, int(v), s, False)[2] for v in every for s in range(4)]


def repaired_lines(edits: str, roles: list[str], texts: list[str], state: int) -> Iterator[str]:
    """The turns that the edits leave, as ``role:text``."""
    rows = zip(roles, texts)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        state = _SYSTEM if edit == "K" and role[:1] == "s" else _NEXT[state]
        yield f"{role if edit == 'K' else _ROLES[state]}:{text}"


COUNTS = ["blank", "duplicate", "truncated", "illegal"]
_STRETCH = (
    "task int, part int, whole boolean, blank long, duplicate long, truncated long, illegal long, low long, high long, n_turns long, "
    "head string, tail string, before array<int>, states array<int>, turns binary, roles array<string>, texts array<string>"
)
_REPAIRED = "task int, part int, whole boolean, blank long, duplicate long, truncated long, illegal long, low long, high long, n_turns long, cost long, edits string, repaired string"
_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _arrow(schema: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}
    kinds |= {f"array<{name}>": pa.list_(kind) for name, kind in kinds.items()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split(" ") for field in schema.split(", "))])


def _batch(rows: list[tuple], id_type: pa.DataType, schema: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(["conv_id", *_arrow(schema).names], row)) for row in rows], pa.schema([("conv_id", id_type), *_arrow(schema)])
    )


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns to one row for each conversation, or several for one that is long or reaches over an end of the task."""
    task, blocks, out, size, part = TaskContext.get().partitionId(), Blocks(), [], 0, 0
    conversation, previous, whole, held = None, None, False, []

    def stretch(whole: bool) -> tuple:
        nonlocal part
        faults, turns, initials, days = dict.fromkeys(COUNTS, 0), bytearray(), [r[1][:1] for r in held], [r[0] for r in held if r[0] is not None]
        for _, role, text, repeats in held:
            last = text.rstrip(SPACE)[-1:]
            fault = "blank" if not last else "duplicate" if repeats else "truncated" if last not in ".!?" else None
            if fault:
                faults[fault] += 1
            turns.append(_MUST_GO if fault in ("blank", "duplicate") else _KINDS.get(role[:1], _OTHER) + (fault is not None))
        faults["illegal"] = sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:]))
        turns, part = bytes(turns), part + 1
        days = (days[0], days[-1], len(set(days))) if days else (None, None, 0)
        return (
            conversation, task, part, whole, *faults.values(), *days, initials[0], initials[-1],
            *((None, None) if whole else blocks.summary(turns)), turns, [r[1] for r in held], [r[2] for r in held],
        )

    for batch in batches:
        id_type = batch.schema.field(0).type
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if held and (row[0] != conversation or len(held) >= TURNS or size > CHARS):
                ends = row[0] != conversation
                out.append(stretch(whole and ends))
                # The first conversation of a task may have begun in another one.
                whole, held, size = ends, [], 0
                if len(out) >= 1000 or sum(len(t) for t in out[-1][-1]) > CHARS / 10:
                    yield _batch(out, id_type, _STRETCH)
                    out = []
            repeats = row[4] or row[:4] == previous
            conversation, previous = row[0], row[:4]
            held.append((*row[1:4], repeats))
            size += len(row[3])
    if held:
        yield _batch([*out, stretch(False)], id_type, _STRETCH)


def _joints(parts: pd.DataFrame) -> pd.DataFrame:
    """For the stretches of one conversation: vector behind, state before, and what the borders add to the counts."""
    parts = parts.sort_values(["task", "part"])
    behind, after = [], 0
    for before in parts["before"][::-1]:
        behind.append(after)
        after = int(before[after])
    rows, state, tail, high = [], _START, None, None
    for row, after in zip(parts.itertuples(), behind[::-1]):
        low = None if pd.isna(row.low) else row.low
        rows.append((row.task, row.part, after, state, tail is not None and tail + row.head not in _LEGAL, low is not None and low == high))
        state, tail, high = int(row.states[4 * after + state]), row.tail, high if low is None else row.high
    joints = pd.DataFrame(rows, columns=["task", "part", "after", "state", "seam", "same_turn"])
    return joints.assign(last=[False] * (len(rows) - 1) + [True])


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = Blocks()
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            edits, cost, _ = blocks.edits(row["turns"], row["after"], row["state"], row["last"])
            text = "\n".join(repaired_lines(edits, row["roles"], row["texts"], row["state"]))
            row["illegal"] += row["seam"]
            row["n_turns"] -= row["same_turn"]
            rows.append((row["conv_id"], *(row[n] for n in _arrow(_REPAIRED).names[:-3]), cost, edits, text))
        yield _batch(rows, batch.schema.field("conv_id").type, _REPAIRED)


def _part_of(turns: DataFrame) -> Column:
    """A 128-bit key of what a turn says in its conversation."""
    conv, role, text = F.col("conv_id").cast("string"), F.col("role"), F.col("text")
    sizes = [F.coalesce(F.length(c), F.lit(-1)) for c in (conv, role)]
    return F.unhex(F.md5(F.concat_ws(":", *sizes, conv, role, text)))


def repair(turns: DataFrame) -> DataFrame:
    """The repaired conversations, one row each, or several in the order of ``task`` and ``part`` for some.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns are taken by turn, those without a number first, equal ones by role
    and text.  A missing role or text counts as one space, which makes a blank
    turn.  ``repaired`` holds the turns that are left as ``role:text`` lines,
    ``edits`` the initials of Keep, Rerole, Delete and Insert.  A conversation
    may be longer than a task's memory: it is cut into stretches, and only a
    small summary of each is needed to find the state between them.
    """
    scratch = Scratch(turns.sparkSession, "conversations")
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    rows = rows.withColumns({"said": _part_of(rows), "at": F.struct(F.col("turn").isNotNull().alias("known"), "turn")})
    repeated = rows.groupBy("said").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last")
    # Written, so that adaptive execution knows its size before it moves any text.
    repeated = scratch.write(repeated.select("said", "first"))
    rows = rows.join(repeated, "said", "left").select("conv_id", "turn", "role", "text", F.coalesce(F.col("at") > F.col("first"), F.lit(False)).alias("later"))
    rows = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32)).sortWithinPartitions("conv_id", "turn", "role", "text")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    stretches = scratch.write(rows.mapInArrow(_stretches, f"conv_id {id_type}, {_STRETCH}"))
    alone = {"after": F.lit(0), "state": F.lit(_START), "seam": F.lit(False), "same_turn": F.lit(False), "last": F.lit(True)}
    parts = stretches.where("not whole")
    joints = parts.select("conv_id", "task", "part", "before", "states", "head", "tail", "low", "high").groupBy("conv_id").applyInPandas(
        _joints, "task int, part int, after int, state int, seam boolean, same_turn boolean, last boolean"
    )
    whole = stretches.where("whole").withColumns(alone)
    return whole.unionByName(parts.join(joints, ["task", "part"])).drop("before", "states").mapInArrow(_repair, f"conv_id {id_type}, {_REPAIRED}")


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted stretches to one report for each conversation."""
    conversation, at, digest, edits, low, high = None, None, None, [], None, None

    def report() -> tuple:
        gaps = 0 if low is None else high - low + 1 - totals["n_turns"]
        return conversation, gaps, *(totals[n] for n in [*COUNTS, "cost"]), "".join(edits), digest.hexdigest()

    for batch in batches:
        out, id_type = [], batch.schema.field("conv_id").type
        for row in batch.to_pylist():
            if digest is None or row["conv_id"] != conversation:
                if digest is not None:
                    out.append(report())
                conversation, digest, edits, low, high, empty = row["conv_id"], sha256(), [], None, None, True
                totals = dict.fromkeys([*COUNTS, "cost", "n_turns"], 0)
            for name in totals:
                totals[name] += row[name]
            if row["low"] is not None:
                low, high = row["low"] if low is None else low, row["high"]
            edits.append(row["edits"])
            if row["repaired"]:
                digest.update(("" if empty else "\n").encode() + row["repaired"].encode())
                empty = False
        if out:
            yield _batch(out, id_type, _REPORT)
    if digest is not None:
        yield _batch([report()], id_type, _REPORT)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation: its faults, the cheapest repair, and a digest of the repaired turns.

    ``gaps`` counts turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first
    fault; ``illegal`` counts neighbours whose roles may not follow each other.
    ``conversations`` may name (conv_id) conversations that must have a row
    even if none of their turns is left: zeros, no edits, the digest of no text.
    """
    done = Scratch(turns.sparkSession, "conversations").write(repair(turns))
    gaps = F.coalesce(F.expr("high - low + 1 - n_turns"), F.lit(0)).alias("gaps")
    whole = done.where("whole").select("conv_id", gaps, *COUNTS, "cost", F.col("edits").alias("audit"), F.sha2("repaired", 256).alias("repaired_sha256"))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    parts = done.where("not whole").repartition("conv_id").sortWithinPartitions("conv_id", "task", "part")
    report = whole.unionByName(parts.mapInArrow(_joined, f"conv_id {id_type}, {_REPORT}"))
    if conversations is None:
        return report
    named = conversations.select(F.col("conv_id").alias("named")).distinct()
    report = named.join(report, F.col("named").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
    empty = {"audit": "", "repaired_sha256": sha256().hexdigest()} | dict.fromkeys(["gaps", *COUNTS, "cost"], 0)
    return report.withColumnRenamed("named", "conv_id").fillna(empty)
