"""Repairing the structure of conversations by the cheapest edits.

A sound conversation is empty, or has an optional system turn and then pairs
of a user and an assistant turn. A dynamic program over (turn, state) finds
the cheapest edits, where the state is the role that came last. Its cost
vectors are computed backward and kept only at checkpoints, one for about
every square root of the number of turns. Walking forward, each block
between two checkpoints is computed again, and the first edit by letter that
still leads to the least cost is taken.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
#: What an edit costs; a turn that breaks off costs TRUNCATED more unless it is deleted.
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED = 3

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn with the role that is due next.
DUE = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The states in which a turn may be kept, by its role's first letter.
KEPT = {("s", NOTHING): SYSTEM, ("u", NOTHING): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
#: The mark of a turn that must be deleted, and of one with a role of no use.
DELETED, OTHER = "-", "o"

Costs = tuple[float, float, float, float]
RESULT = "struct<cost:bigint,edits:array<struct<edit:string,row:int,role:string>>>"

# Functions travel to Python workers by value, so that workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_inserts(costs: Costs) -> Costs:
    """The same costs if turns may be inserted first."""
    relaxed = list(costs)
    for _ in range(3):  # the longest useful chain: a user turn, its answer, the next user turn
        relaxed = [min(c, COST[INSERT] + relaxed[DUE[s]]) for s, c in enumerate(relaxed)]
    return tuple(relaxed)


def choices(turn: str, state: int) -> list[tuple[str, int, int]]:
    """The edits of a turn in a state, with their cost and the state after them.

    ``turn`` is its role's first letter, in upper case if it breaks off.
    """
    edits = [(DELETE, COST[DELETE], state)]
    if turn != DELETED:
        extra = TRUNCATED if turn.isupper() else 0
        if (turn.lower(), state) in KEPT:
            edits.append((KEEP, extra, KEPT[turn.lower(), state]))
        edits.append((REROLE, COST[REROLE] + extra, DUE[state]))
    return edits


def costs_before(turn: str, after: Costs) -> Costs:
    """The least cost of the rest from each state, before ``turn``."""
    return with_inserts(tuple(min(cost + after[then] for _, cost, then in choices(turn, s)) for s in range(4)))


def cheapest_edits(turns: str, before: Callable[[str, Costs], Costs] = costs_before) -> tuple[int, list[tuple[str, int, int]]]:
    """The least cost, and its edits as (letter, turn or -1, state after it); the first in ASCII order, if several."""
    step = math.isqrt(len(turns)) + 1
    costs = with_inserts((0, math.inf, math.inf, 0))
    checkpoints = {len(turns): costs}
    for at in range(len(turns) - 1, -1, -1):
        costs = before(turns[at], costs)
        if at % step == 0:
            checkpoints[at] = costs
    total, state, edits = int(costs[NOTHING]), NOTHING, []

    def insert_while_cheapest(state: int, here: Costs, cost_of_turn) -> int:
        while here[state] != 0 and here[state] == COST[INSERT] + here[DUE[state]] and not cost_of_turn(state):
            state = DUE[state]
            edits.append((INSERT, -1, state))
        return state

    for start in range(0, len(turns), step):
        end = min(start + step, len(turns))
        block = [checkpoints[end]]
        for at in range(end - 1, start - 1, -1):
            block.append(before(turns[at], block[-1]))
        for at in range(start, end):
            here, after = block[end - at], block[end - at - 1]
            # Only a deletion comes before an insertion in ASCII order.
            state = insert_while_cheapest(state, here, lambda s: here[s] == COST[DELETE] + after[s])
            tight = [(e, then) for e, cost, then in choices(turns[at], state) if here[state] == cost + after[then]]
            edit, state = min(tight)
            edits.append((edit, at, state))
    insert_while_cheapest(state, checkpoints[len(turns)], lambda s: False)
    return total, edits


def _repair_all(turns: pa.Array) -> pa.Array:
    rows, before = [], lru_cache(maxsize=100_000)(costs_before)  # few marks and cost vectors occur
    for text in turns.to_pylist():
        cost, edits = cheapest_edits(text, before)
        role = lambda edit, state: ROLES[state] if edit in (INSERT, REROLE) else None
        rows.append({"cost": cost, "edits": [{"edit": e, "row": at, "role": role(e, s)} for e, at, s in edits]})
    edit_type = pa.struct([("edit", pa.string()), ("row", pa.int32()), ("role", pa.string())])
    return pa.array(rows, pa.struct([("cost", pa.int64()), ("edits", pa.list_(edit_type))]))


def _repeated(rows: Column) -> Column:
    """For each row of a conversation, whether an earlier one has its role and text."""
    ordered = F.array_sort(F.transform(rows, lambda r, i: F.struct(r["role"].alias("role"), r["text"].alias("text"), i.alias("i"))))
    before = F.slice(F.concat(F.array(F.lit(None)), ordered), F.lit(1), F.size(ordered))
    flags = F.zip_with(ordered, before, lambda x, y: F.struct(
        x["i"].alias("i"), F.coalesce((x["role"] == y["role"]) & (x["text"] == y["text"]), F.lit(False)).alias("repeated")))
    return F.transform(F.array_sort(flags), lambda x: x["repeated"])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's faults and cheapest edits, and its turns after them.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Rows are taken
    by turn (nulls first), then role and text; null roles and texts count as
    one space. ``conversations`` may list more ``conv_id``s: those without
    rows are returned as empty. Returns ``conv_id``, ``rows``, ``faults`` (of
    each row: blank, duplicate, truncated or null, the first that applies),
    ``cost``, ``edits`` and ``repaired`` (role and text). A conversation's
    rows meet in one task, since they make up one row of the result.
    """
    space = lambda c: F.coalesce(c, F.lit(" ")).alias(c)
    rows = turns.select("conv_id", F.struct("turn", space("role"), space("text")).alias("row"))
    if conversations is not None:
        ids = conversations.select("conv_id").distinct()
        rows = rows.unionByName(ids.withColumn("row", F.lit(None).cast(rows.schema["row"].dataType)))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    grouped = grouped.select("*", _repeated(F.col("rows")).alias("repeated"))

    def fault(row: Column, repeated: Column) -> Column:
        text = F.rtrim(row["text"], F.lit(SPACES))
        return F.when(text == "", "blank").when(repeated, "duplicate").when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated")

    def mark(row: Column, fault: Column) -> Column:
        first = F.left(row["role"], F.lit(1))
        role = F.when(first.isin("s", "u", "a"), first).otherwise(OTHER)
        return F.when(fault.isin("blank", "duplicate"), DELETED).when(fault == "truncated", F.upper(role)).otherwise(role)

    judged = grouped.select("conv_id", "rows", F.zip_with("rows", "repeated", fault).alias("faults"))
    marks = F.array_join(F.zip_with("rows", "faults", mark), "")
    edited = judged.select("*", F.arrow_udf(_repair_all, RESULT)(marks).alias("repair"))
    left = F.filter("repair.edits", lambda e: e["edit"] != DELETE)
    old = lambda e: F.get("rows", e["row"])
    repaired = F.transform(left, lambda e: F.struct(
        F.coalesce(e["role"], old(e)["role"]).alias("role"),
        F.when(e["edit"] == INSERT, "").otherwise(old(e)["text"]).alias("text"),
    ))
    return edited.select("conv_id", "rows", "faults", "repair.*", repaired.alias("repaired"))
