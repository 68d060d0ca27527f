"""Repairing the structure of conversations.

A sound conversation is empty, or users and assistants take turns in it, the
user first and the assistant last, perhaps after a system message. Turns are
kept, given another role, deleted or inserted, at the least total cost. The
cheapest edits are found by iterative-deepening A*: a depth-first search that
tries edits in alphabetical order under a growing bound of cost, and remembers
for each failed state what it costs at least. The first way to the end is the
answer, and so the alphabetically first of the cheapest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gondola.session import keep

DELETE, INSERT, RENAME, CUT_OFF = 3, 2, 2, 1
WHITE_SPACE = " \t\n\x0b\f\r"

# What came last: nothing, a system message, the user or the assistant. FOLLOWED
# says which state a turn leads to; in each, one of two roles can be put in.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWED = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
PUT_IN = [USER, USER, ASSISTANT, USER]
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Inserts that complete a conversation after its last turn.
MISSING = ["", "II", "I", ""]
# Turns searched through at a time; what lies behind them is known exactly.
SPAN = 64

SEARCH = "cost long, audit string, edits array<struct<edit: string, place: int, role: string>>"


def cheapest_edits(turns: str) -> tuple[int, str, list[tuple[str, int | None, str | None]]]:
    """Cost and initials of the edits, and each edit with its turn and new role.

    A turn is the initial of its role, in capitals if its text is cut off, or x
    if it must go. The last turns are searched first: their exact costs tell the
    search of the turns before them how much is left to pay.
    """
    goals = [*range(0, len(turns), SPAN), len(turns)]
    # What it costs at least to get from a turn and state to the end.
    least = [[0] * 4 for _ in turns] + [[INSERT * len(m) for m in MISSING]]

    def search(place: int, state: int, goal: int, bound: int, path: list[tuple[str, int]]) -> bool:
        if place == goal:
            return least[place][state] <= bound
        turn = turns[place]
        edits = [("D", DELETE, place + 1, state), ("I", INSERT, place, PUT_IN[state])]
        if turn != "x":
            cut_off = CUT_OFF * turn.isupper()
            if (after := FOLLOWED[state].get(turn.lower())) is not None:
                edits.append(("K", cut_off, place + 1, after))
            edits.append(("R", RENAME + cut_off, place + 1, PUT_IN[state]))
        for edit, cost, at, after in edits:
            if cost + least[at][after] <= bound:
                path.append((edit, after))
                if search(at, after, goal, bound - cost, path):
                    return True
                path.pop()
        least[place][state] = min(cost + least[at][after] for _, cost, at, after in edits)
        return False

    def walk(place: int, state: int, goal: int) -> list[tuple[str, int]]:
        path: list[tuple[str, int]] = []
        while not search(place, state, goal, least[place][state], path):
            pass
        return path

    for start, goal in reversed(list(zip(goals, goals[1:]))):
        ahead = min(least[goal])
        for place in range(goal - 1, start - 1, -1):
            ahead += DELETE if turns[place] == "x" else CUT_OFF * turns[place].isupper()
            least[place] = [ahead] * 4
        for state in range(4):
            walk(start, state, goal)
    state, path = NOTHING, []
    for start, goal in zip(goals, goals[1:]):
        path += walk(start, state, goal)
        state = path[-1][1] if path else state
    for _ in MISSING[state]:
        state = PUT_IN[state]
        path.append(("I", state))

    edits, place = [], 0
    for edit, after in path:
        place += edit != "I"
        edits.append((edit, None if edit == "I" else place, ROLES[after] if edit in "IR" else None))
    return least[0][NOTHING], "".join(e for e, _ in path), edits


def find_faults(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation and name the first fault of each.

    ``turns`` has conv_id, turn, role and text. Adds ``place`` from 1, ``fault``
    (blank, duplicate, truncated or null) and ``illegal``, true if the turn's role
    cannot follow the one before. Null turns come first, and turns with equal
    numbers are ordered by role and text; null roles and texts are one space.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    repeats = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    initial = F.left("role", F.lit(1))
    return turns.withColumns({
        "place": F.row_number().over(in_order),
        "illegal": F.coalesce(~F.concat(F.lag(initial).over(in_order), initial).isin("su", "ua", "au"), F.lit(False)),
        "again": F.row_number().over(repeats) > 1,
    }).withColumn("fault", F.when(last == "", "blank").when(F.col("again"), "duplicate").when(~last.isin(*".!?"), "truncated")).drop("again")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of :func:`find_faults`: its faults and cheapest edits.

    ``gaps`` counts the numbers missing between the first turn and the last. The
    search sees one letter per turn, so conversations of any length fit.
    """

    @F.pandas_udf(SEARCH)
    def search(turns: pd.Series) -> pd.DataFrame:
        found = {t: cheapest_edits(t) for t in turns.unique()}
        return pd.DataFrame([found[t] for t in turns], columns=["cost", "audit", "edits"])

    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    letters = F.array_sort(F.collect_list(F.struct("place", letter.alias("letter"))))
    faults = [F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in ("blank", "duplicate", "truncated")]
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    planned = turns.groupBy("conv_id").agg(
        gaps.alias("gaps"), *faults, F.count_if("illegal").alias("illegal"), F.array_join(F.transform(letters, lambda x: x["letter"]), "").alias("letters"))
    return planned.withColumn("found", search("letters")).select("*", "found.*").drop("letters", "found")


def apply_repairs(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, ``step``, role and text, in order of step."""
    steps = repairs.select("conv_id", F.posexplode("edits").alias("step", "edit")).select(
        F.col("conv_id").alias("of"), "step", "edit.edit", F.col("edit.place").alias("at"), F.col("edit.role").alias("new_role"))
    same = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("place") == F.col("at"))
    return steps.where("edit <> 'D'").join(turns.select("conv_id", "place", "role", "text"), same, "left").select(
        F.col("of").alias("conv_id"), "step", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, read as a stream."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv, role, text in zip(batch["conv"], batch["role"], batch["text"]):
                if digest is None or conv != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pd.DataFrame(done, columns=["conv", "sha256"])
        if digest is not None:
            yield pd.DataFrame([(current, digest.hexdigest())], columns=["conv", "sha256"])

    # Ids as text, so that a null id compares like any other.
    conv = F.coalesce(F.col("conv_id").cast("string"), F.lit(" ")).alias("conv")
    return repaired.select(conv, "step", "role", "text").repartition("conv").sortWithinPartitions("conv", "step").mapInPandas(run, "conv string, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and digest of the repaired turns of conversations.

    One row per distinct conv_id of ``conversations``. Those without turns have
    no faults, no edits and the digest of an empty text.
    """
    turns = keep(find_faults(turns), "turns")
    repairs = keep(plan_repairs(turns), "repairs")
    conv = F.coalesce(F.col("conv_id").cast("string"), F.lit(" "))
    found = repairs.drop("edits").withColumn("conv", conv).drop("conv_id").join(digests(apply_repairs(turns, repairs)), "conv", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return conversations.select("conv_id").distinct().withColumn("conv", conv).join(found, "conv", "left").select(
        "conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
