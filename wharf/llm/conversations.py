"""Repair the structure of chat conversations with the cheapest edits.

A well-formed conversation is empty or has an optional system turn followed by
pairs of a user and an assistant turn.  Turns can be kept (free), given another
role (1), deleted (2) or inserted without text (5); keeping a turn that breaks
off in the middle of a sentence costs 5 more, and blank or repeated turns must
go.  Of all cheapest edits the one whose initials (D, I, K, R) come first in
ASCII order is chosen.

The search needs one byte per turn, its role and fault.  These codes are made in
parallel for ranges of turns, so a very long conversation is spread over many
tasks, and only its codes come together.  The dynamic programme then runs over
them backwards and keeps its cost vectors at every square-root-th turn only; the
walk forwards computes each block of vectors again when it gets there.  Texts
are streamed past the chosen edits and never held as a whole.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.llm.byte_bpe import by_size
from wharf.session import stage

#: What a turn's code says: its role's place in ROLES (3: any other) and its
#: fault's place in FAULTS, as role + 4 * fault.
ROLES = ("system", "user", "assistant")
FAULTS = ("none", "blank", "duplicate", "truncated")

KEEP, REROLE, DELETE, INSERT, BROKEN = 0, 1, 2, 5, 5

# States: 0 nothing yet, 1 after a system turn, 2 after a user turn, 3 after an
# assistant turn.  An inserted or re-roled turn leads to _NEXT and has its role.
_NEXT = (2, 2, 3, 2)
_END = (0, 2 * INSERT, INSERT, 0)

REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _kept(state: int, role: int) -> int | None:
    """The state after a turn with this role is kept; None where it may not
    stand."""
    if role == 0:
        return 1 if state == 0 else None
    return _NEXT[state] if role < 3 and _NEXT[state] == role + 1 else None


@functools.cache
def _before(code: int, after: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """Costs of each state before a turn, given those after it: the least of
    them, and the vector without it.  Vectors without their least element are
    few, so nearly every turn finds its answer here."""
    role, fault = code % 4, code // 4
    extra = BROKEN if fault == 3 else 0
    costs = []
    for state in range(4):
        options = [DELETE + after[state]]
        if fault not in (1, 2):
            options.append(REROLE + extra + after[_NEXT[state]])
            if (kept := _kept(state, role)) is not None:
                options.append(KEEP + extra + after[kept])
        costs.append(min(options))
    # Up to two inserted turns are of use before a turn.
    for _ in range(2):
        costs = [min(c, INSERT + costs[_NEXT[s]]) for s, c in enumerate(costs)]
    least = min(costs)
    return least, tuple(c - least for c in costs)


@functools.cache
def _edits(code: int, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The ASCII-least tight edits from a state over one turn, insertions before
    it included, and the state they lead to."""
    role, fault = code % 4, code // 4
    extra = BROKEN if fault == 3 else 0
    least, before = _before(code, after)
    left, done = before[state] + least, ""
    while True:
        if left == DELETE + after[state]:
            return done + "D", state
        if left == INSERT + before[_NEXT[state]] + least:
            done, left, state = done + "I", left - INSERT, _NEXT[state]
            continue
        kept = _kept(state, role) if fault not in (1, 2) else None
        if kept is not None and left == KEEP + extra + after[kept]:
            return done + "K", kept
        return done + "R", _NEXT[state]


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and initials of the cheapest edits for a conversation's codes.

    Memory beside the codes and the answer grows with the square root of their
    number."""
    step = max(1, math.isqrt(len(codes)))
    checkpoints, vector, cost = {len(codes): _END}, _END, 0
    for at in range(len(codes) - 1, -1, -1):
        least, vector = _before(codes[at], vector)
        cost += least
        if at % step == 0:
            checkpoints[at] = vector
    cost += vector[0]
    done, state = [], 0
    for begin in range(0, len(codes), step):
        end = min(begin + step, len(codes))
        after = [checkpoints[end]]
        for at in range(end - 1, begin, -1):
            after.append(_before(codes[at], after[-1])[1])
        for at in range(begin, end):
            edits, state = _edits(codes[at], after.pop(), state)
            done.append(edits)
    return cost, "".join(done) + "I" * (_END[state] // INSERT)


def _known(turns: DataFrame) -> list[Column]:
    """The columns that count, nulls in role and text as one space."""
    role, text = (F.coalesce(turns[c], F.lit(" ")).alias(c) for c in ("role", "text"))
    return [turns["conv_id"].alias("conv_id"), text, turns["turn"].cast("long").alias("turn"), role]


def _mark() -> Column:
    """Digest of role and text; also the order of turns with one number."""
    return F.unhex(F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"))).alias("mark")


def _facts(turns: DataFrame) -> DataFrame:
    """Distinct turns of each conversation with their code, and how often they
    occur.  Texts stay behind."""
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    seen = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    fault = F.when(seen == "", 1).when(F.right(seen, F.lit(1)).isin(".", "!", "?"), 0).otherwise(3)
    narrow = turns.select(*_known(turns)).select("conv_id", "turn", _mark(), (role + 4 * fault).cast("int").alias("code"))
    facts = narrow.groupBy("conv_id", "turn", "mark", "code").agg(F.count("*").alias("copies"))
    # Where a role and text occur at several turns, only the first is no repeat.
    spread = facts.groupBy(F.col("conv_id").alias("in_conv"), F.col("mark").alias("same")).agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n"))
    joined = facts.join(spread.where("n > 1"), F.col("conv_id").eqNullSafe(F.col("in_conv")) & (F.col("mark") == F.col("same")), "left")
    later = F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn"))
    return joined.select("conv_id", "turn", "mark", "code", "copies", later.alias("later"))


def _stretches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Codes of sorted facts, one row per conversation and batch."""
    place = TaskContext.get().partitionId() << 32
    for batch in incoming:
        if not batch.num_rows:
            continue
        code, copies, later = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("code", "copies", "later"))
        repeat = np.where(code // 4 == 1, code, code % 4 + 8).astype(np.uint8)
        ends = np.cumsum(copies)
        codes = np.repeat(repeat, copies)
        codes[ends - copies] = np.where(later, repeat, code)
        ids = batch.column("conv_id").dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
        begins = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        turns = batch.column("turn")
        numbered, turn = turns.is_valid().to_numpy(zero_copy_only=False), turns.fill_null(0).to_numpy()
        new = numbered & np.append(True, (turn[1:] != turn[:-1]) | ~numbered[:-1])
        new[begins] = numbered[begins]
        limits = np.append(begins, len(ids))
        rows = []
        for a, b in zip(limits[:-1], limits[1:]):
            known = turn[a:b][numbered[a:b]]
            bounds = (int(known[0]), int(known[-1])) if len(known) else (None, None)
            rows.append((codes[ends[a] - copies[a] : ends[b - 1]].tobytes(), *bounds, int(new[a:b].sum())))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64(), pa.int64()))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id").take(pa.array(begins)), pa.array(np.full(len(begins), place)), *columns],
            names=["conv_id", "place", "codes", "first", "last", "numbers"],
        )
        place += 1


_ILLEGAL = np.ones(16, bool)
_ILLEGAL[[0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1]] = False


def _planned(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults and cheapest edits of conversations, from their stretches."""
    for batch in incoming:
        rows = []
        for parts in batch.column("parts").to_pylist():
            codes = b"".join(p["codes"] for p in parts)
            each = np.frombuffer(codes, np.uint8)
            numbered = [p for p in parts if p["numbers"]]
            numbers = sum(p["numbers"] for p in numbered) - sum(a["last"] == b["first"] for a, b in zip(numbered, numbered[1:]))
            gaps = numbered[-1]["last"] - numbered[0]["first"] + 1 - numbers if numbered else 0
            faults = np.bincount(each // 4, minlength=4)[1:].tolist()
            illegal = int(_ILLEGAL[each[:-1] % 4 * 4 + each[1:] % 4].sum())
            rows.append((gaps, *faults, illegal, *cheapest_edits(codes)))
        if rows:
            columns = [pa.array(c, pa.string() if i == 6 else pa.int64()) for i, c in enumerate(zip(*rows))]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], names=["conv_id", *(p.split()[0] for p in REPORT.split(", "))])


def repair_plans(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation in ``turns(conv_id, turn,
    role, text)``.

    Returns one row per ``conv_id``: ``gaps`` in the turn numbers, the numbers
    of ``blank``, ``duplicate`` and ``truncated`` turns (the first fault
    counts), of ``illegal`` neighbouring roles, and ``cost`` and ``audit`` of
    the edits.  Turns are taken by number, nulls first; those with one number
    by a digest of role and text.  Null roles and texts count as one space,
    rows without conv_id as one conversation.  An empty table gives no rows;
    other columns are left out.

    The audit holds one character per turn in one value, so gathering one byte
    per turn of a conversation asks for no more memory than the answer.
    """
    facts, _ = stage(_facts(turns), "conversations")
    order = ["conv_id", "turn", "mark"]
    kind = dict(facts.dtypes)["conv_id"]
    stretches = facts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _stretches, f"conv_id {kind}, place long, codes binary, first long, last long, numbers long"
    )
    parts = F.sort_array(F.collect_list(F.struct("place", "codes", "first", "last", "numbers")))
    return stretches.groupBy("conv_id").agg(parts.alias("parts")).mapInArrow(_planned, f"conv_id {kind}, {REPORT}")


class _Walk:
    """The turns of one conversation after its edits, in the order of the
    incoming ones."""

    def __init__(self, audit: str):
        self._audit, self._at, self._state = audit, 0, 0

    def inserted(self) -> Iterator[tuple[str, str, str]]:
        while self._audit[self._at : self._at + 1] == "I":
            self._at, self._state = self._at + 1, _NEXT[self._state]
            yield "I", ROLES[self._state - 1], ""

    def turn(self, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        yield from self.inserted()
        edit = self._audit[self._at]
        self._at += 1
        if edit == "D":
            return
        self._state = 1 if edit == "K" and role[0] == "s" else _NEXT[self._state]
        yield edit, role if edit == "K" else ROLES[self._state - 1], text


def _walked(turns: DataFrame, plans: DataFrame, consume: Callable, schema: str) -> DataFrame:
    """Stream every conversation's plan and then its turns through ``consume``."""
    fields = [p.split()[0] for p in REPORT.split(", ")]
    heads = plans.select("conv_id", F.lit(None).cast("string").alias("text"), F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"), F.lit(None).cast("binary").alias("mark"), F.struct(*fields).alias("plan"))
    rows = turns.select(*_known(turns)).select("*", _mark()).withColumn("plan", F.lit(None).cast(heads.schema["plan"].dataType))
    ordered = heads.union(rows).repartition("conv_id").sortWithinPartitions("conv_id", F.col("plan").isNull(), "turn", "mark")
    return ordered.select("conv_id", "text", "role", "plan").mapInArrow(consume, f"conv_id {dict(turns.dtypes)['conv_id']}, {schema}")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations after the edits of ``repair_plans``: ``conv_id``,
    ``turn`` (from 1, without gaps), ``role``, ``text`` and ``edit`` (K, R or
    I).  Conversations that lose all their turns have no rows."""

    def consume(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, walk, number = None, None, 0
        out = []

        def take(found: Iterator[tuple[str, str, str]]) -> None:
            nonlocal number
            for edit, role, text in found:
                number += 1
                out.append((conv_id, number, role, text, edit))

        def packed(kind: pa.DataType) -> pa.RecordBatch:
            types = (kind, pa.int64(), pa.string(), pa.string(), pa.string())
            columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, types)]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, names=["conv_id", "turn", "role", "text", "edit"])

        kind = None
        for whole in incoming:
            for batch in by_size(whole):
                kind = batch.column("conv_id").type
                for key, text, role, plan in zip(*(c.to_pylist() for c in batch.columns)):
                    if plan is None:
                        take(walk.turn(role, text))
                        continue
                    if walk:
                        take(walk.inserted())
                    conv_id, walk, number = key, _Walk(plan["audit"]), 0
                yield packed(kind)
        if walk:
            take(walk.inserted())
            yield packed(kind)

    return _walked(turns, plans, consume, "turn long, role string, text string, edit string")


def repair_report(turns: DataFrame) -> DataFrame:
    """``repair_plans`` with ``repaired_sha256``, the lowercase hex SHA-256 of
    each repaired conversation, its turns as ``role:text`` joined by newlines.

    A digest of a whole conversation is made in turn order by one task, which
    streams the texts and keeps none of them.
    """

    def consume(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, plan, walk, digest, first = None, None, None, None, True
        out = []

        def take(found: Iterator[tuple[str, str, str]]) -> None:
            nonlocal first
            for _, role, text in found:
                digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                first = False

        def packed(kind: pa.DataType) -> pa.RecordBatch:
            columns = [pa.array([r[0] for r in out], kind)]
            for name in names:
                columns.append(pa.array([r[1][name] for r in out], pa.string() if name == "audit" else pa.int64()))
            columns.append(pa.array([r[2] for r in out], pa.string()))
            out.clear()
            return pa.RecordBatch.from_arrays(columns, names=["conv_id", *names, "repaired_sha256"])

        def finish() -> None:
            take(walk.inserted())
            out.append((conv_id, plan, digest.hexdigest()))

        kind = None
        for whole in incoming:
            for batch in by_size(whole):
                kind = batch.column("conv_id").type
                for key, text, role, found in zip(*(c.to_pylist() for c in batch.columns)):
                    if found is None:
                        take(walk.turn(role, text))
                        continue
                    if walk:
                        finish()
                    conv_id, plan, walk, digest, first = key, found, _Walk(found["audit"]), hashlib.sha256(), True
                yield packed(kind)
        if walk:
            finish()
            yield packed(kind)

    names = [p.split()[0] for p in REPORT.split(", ")]
    plans, _ = stage(repair_plans(turns), "conversations")
    return _walked(turns, plans, consume, f"{REPORT}, repaired_sha256 string")
