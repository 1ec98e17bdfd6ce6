"""Conversations brought back to a trainable order of turns, with as few edits as possible.

A good conversation is empty, or has an optional system turn and then pairs of a user and an
assistant turn. Turns can be kept, given another role, deleted or inserted at a price each, and the
cheapest edits are wanted. What has been written so far matters only through four states: nothing,
a system turn, a user turn or an assistant turn last. So the costs up to any turn are a vector of
four numbers, and so are the costs from there to the end.

The edits are rebuilt without storing a vector for each turn: one vector computed forward and one
backward meet in the middle of the conversation, the best crossing is chosen, and both halves are
solved the same way. Where crossings cost the same, the one whose edits come first in ASCII order is
taken; for that the forward vector also ranks the edits that lead to each state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.storing import stored

START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
FOLLOWING = (USER, USER, ASSISTANT, USER)  # the state after writing the only role that may come next
MISSING_AT_END = (0, 2, 1, 0)  # turns to insert after the last one
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = "sua"
FINE, TRUNCATED, UNUSABLE = range(3)
FAULTS = {"blank": UNUSABLE, "duplicate": UNUSABLE, "truncated": TRUNCATED}
BLANKS = r"\x20\x09-\x0D"


def _steps(role: int, fault: int) -> list[tuple[int, int, int, str]]:
    """The best way past one turn between any two states: from, to, cost, edits.

    ``role`` is the turn's state or START if it is none of the three roles.
    """
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for before in STATES:
        state = before
        for inserted in range(3):
            after = {(state, DELETE_COST, DELETE)}
            if fault != UNUSABLE:
                cost = TRUNCATED_COST if fault == TRUNCATED else 0
                after.add((FOLLOWING[state], cost + REROLE_COST, REROLE))
                if role == FOLLOWING[state] or (role == SYSTEM and state == START):
                    after.add((role, cost, KEEP))
            for to, cost, edit in after:
                way = (cost + inserted * INSERT_COST, INSERT * inserted + edit)
                best[before, to] = min(way, best.get((before, to), way))
            state = FOLLOWING[state]
    return [(before, to, *way) for (before, to), way in sorted(best.items())]


STEPS = [_steps(role, fault) for role in STATES for fault in range(3)]
EDITS = [{(before, to): edits for before, to, _, edits in steps} for steps in STEPS]
Costs = dict[int, tuple[int, int]]


def _forward(turns: list[int], begin: int, end: int, state: int) -> Costs:
    """Cost of reaching each state from ``state`` over ``turns[begin:end]``, with the rank of the
    cheapest edits among the states' in ASCII order."""
    reached: Costs = {state: (0, 0)}
    for turn in turns[begin:end]:
        ways: dict[int, tuple[int, int, str]] = {}
        for before, to, cost, edits in STEPS[turn]:
            if before in reached:
                so_far, rank = reached[before]
                way = (so_far + cost, rank, edits)
                if to not in ways or way < ways[to]:
                    ways[to] = way
        order = sorted(ways, key=lambda to: ways[to][1:])
        reached = {to: (ways[to][0], rank) for rank, to in enumerate(order)}
    return reached


def _backward(turns: list[int], begin: int, end: int, state: int) -> dict[int, int]:
    """Cost of getting from each state to ``state`` over ``turns[begin:end]``."""
    left = {state: 0}
    for turn in reversed(turns[begin:end]):
        costs: dict[int, int] = {}
        for before, to, cost, _ in STEPS[turn]:
            if to in left:
                costs[before] = min(costs.get(before, left[to] + cost), left[to] + cost)
        left = costs
    return left


def _edits(turns: list[int], begin: int, end: int, before: int, after: int) -> str:
    """The cheapest edits of ``turns[begin:end]`` between two states, the first in ASCII order."""
    if end - begin == 1:
        return EDITS[turns[begin]][before, after]
    middle = (begin + end) // 2
    forward, backward = _forward(turns, begin, middle, before), _backward(turns, middle, end, after)
    crossing = min(forward.keys() & backward.keys(), key=lambda s: (forward[s][0] + backward[s], forward[s][1]))
    return _edits(turns, begin, middle, before, crossing) + _edits(turns, middle, end, crossing, after)


def plan_repair(turns: list[int]) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """Cost, edits and result for turns given as 3 * role + fault, with the roles as in ``_steps``.

    The result lists the repaired turns: the position of the turn (from 1; None if inserted) and
    its new role (None if it keeps its own).
    """
    if not turns:
        return 0, "", []
    ends = _forward(turns, 0, len(turns), START)
    last = min(ends, key=lambda s: (ends[s][0] + INSERT_COST * MISSING_AT_END[s], ends[s][1]))
    edits = _edits(turns, 0, len(turns), START, last) + INSERT * MISSING_AT_END[last]
    result: list[tuple[int | None, str | None]] = []
    position, state = 0, START
    for edit in edits:
        position += edit != INSERT
        if edit == DELETE:
            continue
        kept = turns[position - 1] // 3 if edit == KEEP else None
        state = FOLLOWING[state] if kept is None else kept
        result.append((None if edit == INSERT else position, ROLE_NAMES[state] if kept is None else None))
    return ends[last][0] + INSERT_COST * MISSING_AT_END[last], edits, result


def find_faults(conversations: DataFrame) -> DataFrame:
    """The turns of each conversation numbered in order (``position``), each with its first ``fault``.

    'blank': no text but white space; 'duplicate': role and text as in an earlier turn; 'truncated':
    the last sign is none of ``.!?``; NULL: no fault. Also ``new_turn`` (no turn of this number came
    before) and ``illegal`` (its role may not follow the one before). Turns are ordered by ``turn``,
    NULL first, then by role and text. A NULL text is blank; a NULL role is no role. Reads
    ``conv_id``, ``turn``, ``role`` and ``text``.
    """
    rows = conversations.select("conv_id", F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text")
    initials = F.concat(F.lag(_initial()).over(in_order), _initial())
    return (
        rows.select(
            "*",
            F.row_number().over(in_order).alias("position"),
            (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order))).alias("new_turn"),
            F.coalesce(~initials.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        )
        .withColumn("first", F.min("position").over(same))
        .withColumn(
            "fault",
            F.when(~F.coalesce(F.col("text").rlike(f"[^{BLANKS}]"), F.lit(False)), "blank")
            .when(F.col("first") < F.col("position"), "duplicate")
            .when(~F.col("text").rlike(rf"[.!?][{BLANKS}]*\z"), "truncated"),
        )
        .drop("first")
    )


def _initial() -> Column:
    """The first letter of the role; a space where there is none."""
    return F.rpad(F.coalesce("role", F.lit("")), 1, " ")


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong in each conversation and its cheapest repair, and the repaired turns.

    The first table has a row for each conversation: ``conv_id``; ``gaps``, the turn numbers missing
    between the smallest and the largest; how many turns are ``blank``, ``duplicate`` and
    ``truncated`` (see ``find_faults``); ``illegal``, the neighbours whose roles may not follow each
    other; ``cost``; and ``audit``, a letter for each edit in order: Keep, Rerole, Delete (a must for
    blank and duplicate turns) or Insert. The second has ``conv_id``, ``place`` (from 0), ``role``
    and ``text`` of each repaired turn; inserted turns have an empty text. A conversation of which
    nothing is left has no row there. A role counts by its first letter.
    """
    turns = stored(find_faults(conversations), "turns")
    role = F.instr(F.lit(INITIALS), _initial())
    fault = F.coalesce(F.create_map(*[F.lit(x) for pair in FAULTS.items() for x in pair])[F.col("fault")], F.lit(FINE))
    in_order = F.array_sort(F.collect_list(F.struct("position", (3 * role + fault).alias("code"))))
    plan = F.udf(plan_repair, "cost long, audit string, turns array<struct<position: int, role: string>>", useArrow=True)
    plans = stored(
        turns.groupBy("conv_id").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
            *[F.count_if(F.col("fault") == name).alias(name) for name in FAULTS],
            F.count_if("illegal").alias("illegal"),
            in_order["code"].alias("codes"),
        ).withColumn("plan", plan("codes")).select("*", "plan.*").drop("codes", "plan"),
        "repairs",
    )
    edited = plans.select("conv_id", F.posexplode("turns").alias("place", "edit")).select(
        "conv_id", "place", F.col("edit.position").alias("position"), F.col("edit.role").alias("new_role")
    )
    own = turns.select(F.col("conv_id").alias("id"), F.col("position").alias("at"), "role", "text")
    repaired = edited.join(
        own, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("position") == F.col("at")), "left"
    ).select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return plans.drop("turns"), repaired


def repair_report(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """The repair of each conversation with a digest of the repaired ``role:text`` lines.

    ``conv_ids`` names conversations to report in any case: those without a turn count zeros, with
    an empty audit and the digest of an empty string. One conversation's turns are joined to one text
    for its digest.
    """
    plans, repaired = repair_conversations(conversations)
    lines = F.array_sort(F.collect_list(F.struct("place", F.concat_ws(":", "role", "text").alias("line"))))
    written = repaired.groupBy(F.col("conv_id").alias("id")).agg(F.array_join(lines["line"], "\n").alias("written"))
    report = plans.join(written, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
    if conv_ids is not None:
        wanted = conv_ids.select(F.col("conv_id").alias("id")).distinct()
        report = wanted.join(report, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("conv_id")
        report = report.withColumnRenamed("id", "conv_id")
    counts = ["gaps", *FAULTS, "illegal", "cost"]
    return report.select(
        "conv_id", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.sha2(F.coalesce("written", F.lit("")), 256).alias("repaired_sha256"),
    )
