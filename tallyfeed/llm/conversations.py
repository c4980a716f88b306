"""Repairs conversations so that user and assistant take turns.

The cheapest edits come from costs computed backwards: for every place in a
conversation, what the rest will cost from each state that the roles so far can be
in. Walking forward, the first letter in order that keeps to those costs is taken.

Only some places keep their costs. A conversation is cut into blocks of about the
square root of its turns. What a block costs from each state to each other is all
that is needed to get the costs at the ends of all blocks; within a block they are
computed again when it is walked. Blocks are worked on apart, each from all states
it may be entered in, so one endless conversation is spread over many tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfeed.llm.frames import keyed_schema, stored
from tallyfeed.operators.ordered import ordered_scan

#: Turns in a block, at least.
LEAST_BLOCK = 64
#: Costs of edits: keep, change the role, delete, insert an empty turn; and of a truncated turn that stays.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1

# What the roles so far end in: nothing, system, user, assistant. Only the first and the last may end a conversation.
START, SYSTEM, USER, ASSISTANT = range(4)
FAR = 1 << 50
END = (0, 2 * INSERT, INSERT, 0)
# The role that comes next, and its letter.
NEXT = (USER, USER, ASSISTANT, USER)
LETTER = "-sua"
BLANKS = " \t\n\x0b\x0c\r"


def _before(code: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs in front of a turn, given those behind it.

    ``code`` is the first letter of its role, a capital if the turn is truncated,
    x if it must go, or o for any other role.
    """
    costs = []
    for state in range(4):
        best = DELETE + after[state]
        if code != "x":
            stay = TRUNCATED * code.isupper()
            best = min(best, stay + REROLE + after[NEXT[state]])
            kept = _kept(code, state)
            if kept:
                best = min(best, stay + KEEP + after[kept])
        costs.append(best)
    # A turn may be inserted first, which changes the state.
    user, assistant = min(costs[USER], INSERT + costs[ASSISTANT]), min(costs[ASSISTANT], INSERT + costs[USER])
    return (min(costs[START], INSERT + user), min(costs[SYSTEM], INSERT + user), user, assistant)


def _kept(code: str, state: int) -> int:
    """The state after a turn that stays as it is, or 0 if it may not."""
    role = LETTER.find(code.lower())
    return role if role == NEXT[state] or (role == SYSTEM and state == START) else 0


@lru_cache(maxsize=100_000)
def block_costs(codes: str) -> tuple[tuple[int, ...], ...]:
    """What a block costs from each state in front of it (inner) to each state behind it (outer)."""
    out = []
    for end in range(4):
        costs = tuple(0 if s == end else FAR for s in range(4))
        for code in reversed(codes):
            costs = _before(code, costs)
        out.append(costs)
    return tuple(out)


@lru_cache(maxsize=100_000)
def walk(codes: str, after: tuple[int, ...], last: bool) -> tuple[tuple[int, tuple[str, ...]], ...]:
    """For each state in front of a block: the state behind it and the edits of each turn.

    ``after`` holds the costs behind the block. An edit is a letter (D, I, K or R) and
    the role that the turn has then. The ``last`` block also ends the conversation.
    """
    costs = [after]
    for code in reversed(codes):
        costs.append(_before(code, costs[-1]))
    costs.reverse()
    out = []
    for state in range(4):
        edits = []
        for at, code in enumerate(codes):
            edit = ""
            while True:
                here, behind, then = costs[at][state], costs[at + 1], NEXT[state]
                if here == DELETE + behind[state]:
                    edit += "D-"
                    break
                if here == INSERT + costs[at][then]:
                    edit, state = f"{edit}I{LETTER[then]}", then
                    continue
                stay, kept = TRUNCATED * code.isupper(), _kept(code, state)
                if kept and here == stay + KEEP + behind[kept]:
                    edit, state = f"{edit}K{LETTER[kept]}", kept
                else:
                    edit, state = f"{edit}R{LETTER[then]}", then
                break
            edits.append(edit)
        while last and after[state]:
            state = NEXT[state]
            edits[-1] += f"I{LETTER[state]}"
        out.append((state, tuple(edits)))
    return tuple(out)


def costs_behind(chain: list[list[list[int]]]) -> list[list[int]]:
    """The costs behind each block of a conversation, given what each block costs."""
    after = [list(END)]
    for costs in reversed(chain[1:]):
        after.append([min(costs[end][start] + after[-1][end] for end in range(4)) for start in range(4)])
    return after[::-1]


def states_before(exits: list[list[int]]) -> list[int]:
    """The state in front of each block, given where each leads from every state."""
    states = [START]
    for ends in exits[:-1]:
        states.append(ends[states[-1]])
    return states


def find_faults(turns: DataFrame) -> DataFrame:
    """Every row of ``turns`` (conv_id, turn, role, text) with its place in the conversation and its first fault.

    Returns conv_id, place (from 0), turn, role, text, fault and illegal. ``fault`` is
    blank (nothing but white space), duplicate (role and text stand earlier in the
    conversation), truncated (no full stop, exclamation or question mark at the end)
    or null. ``illegal`` tells that the role may not follow the one before.

    Turns are in order of ``turn``, null first; rows of equal turns are in order of role and
    text. Null roles and texts count as one space, null conv_ids as one conversation.
    No turns give no rows. Other columns are left out.
    """
    space = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    # Structs are equal where their fields are both null, so null ids can be joined.
    rows = turns.select(F.struct("conv_id").alias("conv"), F.col("turn").cast("long").alias("turn"), space("role"), space("text"))
    rows = rows.withColumn("_initial", F.substring("role", 1, 1))
    placed = ordered_scan(rows, ["turn", "role", "text"], [("count", None, "place"), ("last", "_initial", "_earlier")], ["conv"])
    last = F.substring(F.rtrim(F.col("text"), F.lit(BLANKS)), -1, 1)
    firsts = placed.where(last != "").groupBy("conv", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
    found = placed.join(firsts.select("conv", "place", F.lit(True).alias("_first")), ["conv", "place"], "left")
    fault = F.when(last == "", "blank").when(F.col("_first").isNull(), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    illegal = (F.col("place") > 0) & ~F.concat("_earlier", "_initial").isin("su", "ua", "au")
    return found.select("conv.conv_id", "place", "turn", "role", "text", fault.alias("fault"), illegal.alias("illegal"))


def cheapest_edits(faults: DataFrame, block: int | None = None) -> DataFrame:
    """(conv, place, edits) for each row of ``find_faults``; each edit is a letter and the role's initial after it."""
    initial = F.substring("role", 1, 1)
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault") == "truncated", F.upper(code)).otherwise(code)
    if block is None:
        longest = faults.agg(F.max("place")).first()[0] or 0
        block = max(LEAST_BLOCK, math.isqrt(longest))
    numbered = faults.select(F.struct("conv_id").alias("conv"), F.floor(F.col("place") / block).alias("block"), "place", code.alias("code"))
    sorted_list = lambda *columns: F.array_sort(F.collect_list(F.struct(*columns)))
    blocks = numbered.groupBy("conv", "block").agg(F.array_join(sorted_list("place", "code")["code"], "").alias("codes"))
    blocks = stored(blocks, "turns")

    # One conversation's lists hold a few numbers per block, so they are as short as a block.
    costs = F.udf(block_costs, "array<array<long>>", useArrow=False)("codes")
    chains = blocks.select("conv", "block", costs.alias("costs")).groupBy("conv").agg(sorted_list("block", "costs")["costs"].alias("chain"))
    behind = F.udf(costs_behind, "array<array<long>>", useArrow=False)("chain")
    after = chains.select("conv", F.size("chain").alias("_blocks"), F.posexplode(behind).alias("block", "after"))
    walks = F.udf(lambda codes, after, last: walk(codes, tuple(after), last), "array<struct<state int, edits array<string>>>")
    walked = blocks.join(after, ["conv", "block"]).select("conv", "block", walks("codes", "after", F.col("block") == F.col("_blocks") - 1).alias("walks"))
    walked = stored(walked, "walks")
    exits = walked.groupBy("conv").agg(sorted_list("block", F.col("walks.state").alias("state"))["state"].alias("exits"))
    states = exits.select("conv", F.posexplode(F.udf(states_before, "array<int>", useArrow=False)("exits")).alias("block", "state"))
    edits = F.posexplode(F.element_at("walks", F.col("state") + 1)["edits"]).alias("_at", "edits")
    chosen = walked.join(states, ["conv", "block"]).select("conv", "block", edits)
    return chosen.select("conv", (F.col("block") * block + F.col("_at")).alias("place"), "edits")


def repair_conversations(faults: DataFrame, block: int | None = None) -> DataFrame:
    """The cheapest edits that make each conversation of ``find_faults`` take turns.

    Roles must read as an optional system turn and then pairs of user and assistant. A
    turn is kept (cost 0), gets the role user or assistant (2) or is deleted (3), as blank
    and duplicate ones must be; an empty turn of user or assistant is inserted anywhere (2).
    A truncated turn that stays costs 1 more. Of equally cheap edits, those whose letters
    come first in order are taken.

    Returns a row per edit: conv_id, place and step (their order), edit (D, I, K or R), cost,
    turn, role and text (both as they are after the edit; those of a deleted turn stay).
    The repaired conversations are the rows with other edits than D. ``block`` sets how
    many turns are worked on together; the result doesn't depend on it.
    """
    edits = cheapest_edits(faults, block)
    rows = faults.withColumn("conv", F.struct("conv_id")).join(edits, ["conv", "place"])
    steps = F.explode(F.sequence(F.lit(0), (F.length("edits") / 2).cast("int") - 1))
    rows = rows.select("*", steps.alias("step"))
    letter = lambda k: F.substring(F.col("edits"), 2 * F.col("step") + k, F.lit(1))
    rows = rows.withColumn("edit", letter(1)).withColumn("_role", F.when(letter(2) == "u", "user").otherwise("assistant"))
    inserted, edit = F.col("edit") == "I", F.col("edit")
    cost = F.when(edit == "D", DELETE).when(inserted, INSERT).otherwise(
        F.when(edit == "R", REROLE).otherwise(KEEP) + F.when(F.col("fault") == "truncated", TRUNCATED).otherwise(0)
    )
    return rows.select(
        "conv_id", "place", "step", "edit", cost.cast("long").alias("cost"),
        F.when(~inserted, F.col("turn")).alias("turn"),
        F.when(edit.isin("I", "R"), F.col("_role")).otherwise(F.col("role")).alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )


def repair_reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: conv_id, cost, audit and repaired_sha256.

    ``audit`` has the letters of all edits in order. The hash is that of the lines
    ``role:text`` of the repaired conversation. Turns stream through the task in order,
    so only the letters of one conversation are held at a time.
    """
    schema = keyed_schema(repaired, "conv_id", "cost long, audit string, repaired_sha256 string")
    turns = repaired.select("conv_id", "place", "step", "edit", "cost", F.when(F.col("edit") != "D", F.concat_ws(":", "role", "text")).alias("line"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, cost, letters, lines, digest = None, 0, [], 0, hashlib.sha256()
        for batch in batches:
            done = []
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "place", "step", "edit", "cost", "line"))
            for conv, place, step, edit, price, line in zip(*columns):
                if place == step == 0:
                    if letters:
                        done.append((now, cost, "".join(letters), digest.hexdigest()))
                    now, cost, letters, lines, digest = conv, 0, [], 0, hashlib.sha256()
                cost += price
                letters.append(edit)
                if line is not None:
                    digest.update((b"\n" if lines else b"") + line.encode())
                    lines += 1
            yield table(batch, done)
        if letters:
            yield table(batch, [(now, cost, "".join(letters), digest.hexdigest())])

    def table(batch: pa.RecordBatch, done: list[tuple]) -> pa.RecordBatch:
        kinds = (batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], kind) for k, kind in enumerate(kinds)], schema.names)

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").mapInArrow(run, schema)


def conversation_reports(turns: DataFrame) -> DataFrame:
    """Faults and repairs of each conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, gaps (turn numbers missing between the lowest and the highest),
    blank, duplicate, truncated, illegal (numbers of turns) and the columns of ``repair_reports``.
    """
    faults = stored(find_faults(turns), "faults")
    number = lambda condition: F.count(F.when(condition, 1))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    kinds = (number(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated"))
    counts = faults.groupBy(F.struct("conv_id").alias("conv")).agg(gaps, *kinds, number(F.col("illegal")).alias("illegal"))
    repairs = repair_reports(repair_conversations(faults)).withColumn("conv", F.struct("conv_id"))
    return counts.join(repairs, "conv").select("conv_id", *counts.columns[1:], "cost", "audit", "repaired_sha256")
