"""Conversation repair against a search over all edits.  All turns here are
made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from wharf.llm import conversations
from wharf.llm.conversations import cheapest_edits, repair_plans, repair_report, repaired_turns

TURNS = "conv_id long, turn long, role string, text string, audit string, plan int, mark string"


def all_edits(codes, most_inserts=3):
    """The cheapest (cost, initials) among all edits with few insertions."""
    best = None

    def go(at, inserts, cost, done, roles):
        nonlocal best
        if best and cost > best[0]:
            return
        if at == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, done), (cost, done))
        if inserts < most_inserts:
            for role in "ua":
                go(at, inserts + 1, cost + 5, done + "I", roles + role)
        if at < len(codes):
            role, fault = codes[at] % 4, codes[at] // 4
            go(at + 1, inserts, cost + 2, done + "D", roles)
            if fault not in (1, 2):
                extra = 5 if fault == 3 else 0
                go(at + 1, inserts, cost + extra, done + "K", roles + "sua?"[role])
                for new in "ua":
                    go(at + 1, inserts, cost + extra + 1, done + "R", roles + new)

    go(0, 0, 0, "", "")
    return best


def test_edits_equal_a_search_over_all():
    rng = random.Random(3)
    short = [bytes(c) for n in range(3) for c in itertools.product(range(16), repeat=n)]
    longer = [bytes(rng.choice((0, 1, 1, 2, 2, 3, 5, 9, 13, 14)) for _ in range(rng.randrange(3, 7))) for _ in range(120)]
    for codes in short + longer:
        assert cheapest_edits(codes) == all_edits(codes), codes


def literal(rows):
    """The report of one conversation, turn by turn."""
    rows = sorted(((t is not None, t or 0, hashlib.md5(f"{len(r)}:{r}{x}".encode()).digest(), r, x) for t, r, x in rows))
    codes, seen, numbers = [], set(), {r[1] for r in rows if r[0]}
    for _, _, _, role, text in rows:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = 1 if not visible else 2 if (role, text) in seen else 3 if visible[-1] not in ".!?" else 0
        seen.add((role, text))
        codes.append("sua".find(role[:1] or "?") % 4 + 4 * fault)
    cost, audit = cheapest_edits(bytes(codes))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    pairs = ["sua?"[a % 4] + "sua?"[b % 4] for a, b in zip(codes, codes[1:])]
    lines, left, previous = [], iter(rows), ""
    for edit in audit:
        if edit != "I":
            *_, role, text = next(left)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if previous == "u" else "user"
        lines.append(f"{role}:{'' if edit == 'I' else text}")
        previous = role[0]
    faults = [sum(c // 4 == f for c in codes) for f in (1, 2, 3)]
    return (gaps, *faults, sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def made_up():
    """Conversations with odd rows; number 7 is long, 8 has one turn number."""
    rng = random.Random(8)
    texts = ["Yes.", "No!", "And then", "", " \n", "Why?", "é ü。", "word " * 3000 + "."]
    rows = []
    for conv in (1, 2, 3, 4, 5, 6, None):
        for turn in range(rng.randrange(1, 9)):
            rows.append((conv, rng.choice([turn, turn, turn * 2, None]), rng.choice(["user", "assistant", "system", "tool", "", None]), rng.choice([*texts, None])))
    for turn in range(3000):
        rows.append((7, turn + turn // 1000, ("user", "assistant")[turn % 2], f"Line {turn}{'.' if turn % 50 else ''}" if turn % 3 else "Same."))
    rows += [(8, None, "user", f"Text {i % 40}.") for i in range(200)]
    return rows


def test_report_equals_a_literal_walk(spark, made_up):
    turns = spark.createDataFrame([(*r, "x", 1, "y") for r in made_up], TURNS)
    expected = {}
    for conv, turn, role, text in made_up:
        expected.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(turns.repartition(5)).collect()}
    assert found == {conv: literal(rows) for conv, rows in expected.items()}


def test_repaired_turns_are_well_formed(spark, made_up):
    turns = spark.createDataFrame([(*r, "x", 1, "y") for r in made_up], TURNS)
    plans = repair_plans(turns)
    rows = repaired_turns(turns, plans)
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "edit"))).alias("turns"))
    reports = {r.conv_id: r for r in repair_report(turns).collect()}
    for conv_id, found in ordered.collect():
        assert re.fullmatch("(s?(ua)+)?", "".join(t.role[0] for t in found))
        assert [t.turn for t in found] == list(range(1, len(found) + 1))
        assert "".join(t.edit for t in found) == reports[conv_id].audit.replace("D", "")
        assert hashlib.sha256("\n".join(f"{t.role}:{t.text}" for t in found).encode()).hexdigest() == reports[conv_id].repaired_sha256


def test_no_turns_give_no_rows(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert repair_report(nothing).count() == 0
    assert repaired_turns(nothing, repair_plans(nothing)).count() == 0


def test_memory_of_costs_is_shared():
    cheapest_edits(bytes(random.Random(1).randrange(16) for _ in range(20_000)))
    assert conversations._before.cache_info().currsize < 5_000
