"""Repairs against a search through all edits; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from gridcast.llm import conversation_repair as repair

SPACES = "\x20\t\n\x0b\x0c\r"


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    out = []
    for i, (role, text) in enumerate(turns):
        end = text.rstrip(SPACES)[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in turns[:i] else None if end in ".!?" else "truncated")
    return out


def all_repairs(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cheapest repair, ties to the first string of edits, out of every way to edit with up to two inserts in a row."""
    found = []

    def go(i: int, cost: int, kinds: str, lines: tuple, inserts: int) -> None:
        roles = "".join(line[0] for line in lines)
        if not re.fullmatch("s?(ua)*u?", roles) or cost > 2 * len(turns):
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, kinds, list(lines)))
        if inserts < 2:
            for role in ("user", "assistant"):
                go(i, cost + 5, kinds + "I", (*lines, role + ":"), inserts + 1)
        if i == len(turns):
            return
        (role, text), fault = turns[i], kinds_of_faults[i]
        go(i + 1, cost + 2, kinds + "D", lines, 0)
        if fault in ("blank", "duplicate"):
            return
        stay = 5 if fault else 0
        if role[:1] in ("s", "u", "a"):
            go(i + 1, cost + stay, kinds + "K", (*lines, f"{role}:{text}"), 0)
        for new in ("user", "assistant"):
            go(i + 1, cost + stay + 1, kinds + "R", (*lines, f"{new}:{text}"), 0)

    kinds_of_faults = faults(turns)
    go(0, 0, "", (), 0)
    return min(found)


def made_up_turns(rng: random.Random) -> list[tuple[str, str]]:
    roles = rng.choice([["user", "assistant"], ["user"], ["user", "assistant", "system", "tool", ""], ["system", "assistant"]])
    return [(rng.choice(roles), rng.choice(["Yes.", "No!", "", " \t", "cut off", "Why? ", f"Number {i}."])) for i in range(rng.randint(1, 7))]


def test_cheapest_repair_with_the_first_edits(spark):
    rng = random.Random(4)
    cases = [made_up_turns(rng) for _ in range(400)]
    rows = [(c, t, role, text, "x") for c, turns in enumerate(cases) for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, conv string")
    reports = {r.conv_id: r for r in repair.report_repairs(table).collect()}
    edits = {}
    for r in repair.repair_conversations(table).orderBy("conv_id", "position").collect():
        edits.setdefault(r.conv_id, []).append(r)
    for c, turns in enumerate(cases):
        cost, kinds, lines = all_repairs(turns)
        r = reports[c]
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, kinds, hashlib.sha256("\n".join(lines).encode()).hexdigest()), turns
        assert [e.position for e in edits[c]] == list(range(len(kinds)))
        assert [f"{e.role}:{e.text}" for e in edits[c] if e.edit != "D"] == lines
        marks = faults(turns)
        assert (r.blank, r.duplicate, r.truncated) == tuple(marks.count(k) for k in ("blank", "duplicate", "truncated"))
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_gaps_and_odd_rows(spark):
    rows = [(1, 4, "user", "Hello?"), (1, 9, "assistant", "Hi."), (1, None, None, None), (1, 4, "user", "Hello?"),
            (None, None, "user", "Who?"), (None, None, "assistant", "Me."), (2, 3, "assistant", None)]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    got = {r[0]: tuple(r)[1:8] for r in repair.report_repairs(table).collect()}
    assert got[1] == (4, 1, 1, 0, 2, 4, "DKDK")
    # Without numbers turns follow each other by role.
    assert got[None] == (0, 0, 0, 0, 0, 2 * 1, "RR")
    assert got[2] == (0, 1, 0, 0, 0, 2, "D")
    assert repair.report_repairs(table.limit(0)).count() == repair.repair_conversations(table.limit(0)).count() == 0


def test_settled_edits_leave_memory():
    work, unsettled = repair.Repair(), 0
    for i in range(20_000):
        settled = work.feed("user" if i % 2 == 0 else "assistant", f"Line {i}.", False, False)
        unsettled += 1 - len(settled)
        assert unsettled < 20
    cost, rest = work.finish()
    assert cost == 0 and len(rest) == unsettled


def test_ties_that_stay_open_take_linear_time():
    work = repair.Repair()
    edits = [e for i in range(50_001) for e in work.feed("user", f"Line {i}.", False, False)]
    cost, rest = work.finish()
    assert cost == 25_002 and "".join(e[0] for e in edits + rest) == "D" + "KR" * 25_000
