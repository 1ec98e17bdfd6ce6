"""Repairs of conversations against a search through all edits, and faults against plain Python."""

from __future__ import annotations

import random

from paddock.llm.turn_repair import find_faults, plan_repair, repair_conversations, repair_report

CONVERSATIONS = "conv_id long, turn long, role string, text string"
# Made up for the test: turns out of order, missing, repeated, cut off and without content.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
    (2, 5, "user", "One?"), (2, 8, "user", "One?"), (2, 9, "assistant", "cut off"), (2, None, "assistant", "First."),
    (3, 1, "user", None), (3, 2, None, "No role."), (3, 3, "assistant", " \n\t"), (3, 3, "assistant", " \n\t"),
    (4, 0, "user", ""), (5, 0, "assistant", "Alone. \n"), (None, 0, "user", "Nobody's."),
]


def _next(last: str) -> str:
    return "a" if last == "u" else "u"


def _cheapest(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """All sequences of edits with at most two insertions in a row, compared by cost, then letters."""
    found = []

    def go(i, last, cost, audit, inserted):
        if found and cost > found[0][0]:
            return
        if i == len(turns) and last in ("", "a"):
            found.append((cost, audit))
            found.sort()
        if inserted < 2:
            go(i, _next(last), cost + 3, audit + "I", inserted + 1)
        if i == len(turns):
            return
        role, fault = turns[i]
        go(i + 1, last, cost + 4, audit + "D", 0)
        if fault != "unusable":
            more = cost + 3 * (fault == "truncated")
            go(i + 1, _next(last), more + 3, audit + "R", 0)
            if role == _next(last) or (role == "s" and last == ""):
                go(i + 1, role, more, audit + "K", 0)

    go(0, "", 0, "", 0)
    return found[0]


def test_plans_are_the_cheapest_and_first_in_order():
    rng = random.Random(11)
    for size in range(7):
        for _ in range(150):
            turns = [(rng.choice("?suauaua"), rng.choice(["fine", "fine", "fine", "truncated", "unusable"])) for _ in range(size)]
            codes = [3 * "?sua".index(role) + ("fine", "truncated", "unusable").index(fault) for role, fault in turns]
            cost, audit, result = plan_repair(codes)
            assert (cost, audit) == _cheapest(turns), turns
            roles = "".join(new[0] if new else turns[at - 1][0] for at, new in result)
            assert roles.removeprefix("s") == "ua" * (len(roles) // 2)
            assert [at for at, _ in result if at] == sorted({at for at, _ in result if at})


def test_a_very_long_conversation():
    cost, audit, result = plan_repair([3 * (2 + i % 2) for i in range(30_000)] + [6])
    assert (cost, len(audit), len(result)) == (3, 30_002, 30_002)


def test_faults(spark):
    found = find_faults(spark.createDataFrame(TURNS, CONVERSATIONS).repartition(3)).where("conv_id is not null")
    assert [tuple(r) for r in found.orderBy("conv_id", "position").select("conv_id", "position", "fault", "illegal").collect()] == [
        (1, 1, None, False), (1, 2, None, False), (1, 3, None, False),
        (2, 1, None, False), (2, 2, None, False), (2, 3, "duplicate", True), (2, 4, "truncated", False),
        (3, 1, "blank", False), (3, 2, None, True), (3, 3, "blank", True), (3, 4, "blank", True),
        (4, 1, "blank", False), (5, 1, None, False),
    ]


def test_repaired_turns(spark):
    rows = spark.createDataFrame(TURNS, CONVERSATIONS).selectExpr("*", "1 as position", "'x' as fault", "2 as place")
    plans, repaired = repair_conversations(rows)
    lines = {}
    for r in repaired.orderBy("conv_id", "place").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines == {
        1: ["system:Be kind.", "user:Hi!", "assistant:Hello."],
        2: ["user:", "assistant:First.", "user:One?", "assistant:cut off"],
        5: ["user:", "assistant:Alone. \n"], None: ["user:Nobody's.", "assistant:"],
    }
    assert {r.conv_id: (r.gaps, r.cost, r.audit) for r in plans.collect()} == {
        1: (0, 0, "KKK"), 2: (2, 10, "IKKDK"), 3: (0, 16, "DDDD"), 4: (0, 4, "D"), 5: (0, 3, "IK"), None: (0, 3, "KI"),
    }


def test_conversations_without_turns_are_reported(spark):
    none = spark.createDataFrame([], CONVERSATIONS)
    assert repair_report(none).count() == 0
    row = repair_report(none, spark.createDataFrame([(9, 0, "user", "x")], CONVERSATIONS)).collect()
    assert [tuple(r)[:8] for r in row] == [(9, 0, 0, 0, 0, 0, 0, "")]
    assert row[0].repaired_sha256.startswith("e3b0c44298fc1c14")
