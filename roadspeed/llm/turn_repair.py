"""Repair the structure of conversations with the fewest, cheapest edits.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in alternation, ending with an assistant's.  Turns are aligned
to that pattern by edit distance.  Long conversations are cut into blocks: each
block is aligned for every state of the pattern that it can start and end in,
and blocks are joined by those states, level by level, so no task ever holds a
whole conversation.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadspeed.llm.common import WORD
from roadspeed.operators.trajectories import with_previous
from roadspeed.session import ship_package, stage

#: Costs of the edits; Keep is free.  A cut-off turn that stays costs CUT_OFF more.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: Turns in a block, and blocks that are joined at once.
BLOCK = 64
#: Where in the pattern a conversation is: before it, after the system's turn, a user's, an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What is missing at the end of a conversation that stops in a state.
MISSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
NEVER = 1 << 40
OPTIONS = "array<struct<enter: int, leave: int, cost: long, rank: int, way: string>>"
_OPTIONS = pa.list_(pa.struct([("enter", pa.int32()), ("leave", pa.int32()), ("cost", pa.int64()), ("rank", pa.int32()), ("way", pa.string())]))


def _suffix_costs(turns: str, last: str, incumbent: int) -> dict[tuple[int, int], int]:
    """Least cost of aligning ``turns[i:]`` to k alternating roles that end with ``last``.

    An alignment that costs at most ``incumbent`` deletes and inserts only so
    much, which bounds how far i and k drift apart: the band of the table.
    """
    n, cost = len(turns), {(len(turns), 0): 0}
    other = {"u": "a", "a": "u"}[last]
    for i in range(n - 1, -1, -1):
        turn, rest = turns[i], n - i
        stay = NEVER if turn == "d" else CUT_OFF * turn.isupper()
        for k in range(max(0, rest - incumbent // DELETE), rest + incumbent // INSERT + 1):
            least = cost.get((i + 1, k), NEVER) + DELETE
            if k:
                role = last if k % 2 else other
                used = cost.get((i + 1, k - 1), NEVER) + stay + REROLE * (turn.lower() != role)
                least = min(least, used, cost.get((i, k - 1), NEVER) + INSERT)
            if least <= incumbent:
                cost[i, k] = least
    return cost


def _trace(turns: str, last: str, cost: dict[tuple[int, int], int], i: int, k: int) -> str:
    """The edits of a cheapest alignment from (i, k) on, first in the alphabet."""
    edits, n = [], len(turns)
    other = {"u": "a", "a": "u"}[last]
    while i < n:
        now, turn = cost[i, k], turns[i]
        if cost.get((i + 1, k), NEVER) + DELETE == now:
            edits.append("D")
            i += 1
        elif k and cost.get((i, k - 1), NEVER) + INSERT == now:
            edits.append("I")
            k -= 1
        else:
            edits.append("K" if turn.lower() == (last if k % 2 else other) else "R")
            i, k = i + 1, k - 1
    return "".join(edits)


def _direct_cost(turns: str) -> int:
    """Cost of deleting what must go and giving all other turns the roles of the
    pattern, with one insertion at either end to fit its state."""
    return sum(DELETE if t == "d" else REROLE + CUT_OFF * t.isupper() for t in turns) + 2 * INSERT


@lru_cache(maxsize=20_000)
def crossings(turns: str) -> list[dict]:
    """For each pair of states that ``turns`` can lead between, the cheapest edits.

    A letter stands for a turn: s, u, a or o for its role, a capital if its text
    is cut off, and d if it must be deleted.  ``way`` has the edits D, I, K and
    R, of which the last concerns the last turn; ``rank`` orders the ways from one
    state by them.
    """
    n, best = len(turns), {}

    def offer(enter: int, leave: int, cost: int, edits) -> None:
        held = best.get((enter, leave))
        if held is None or cost <= held[0]:
            found = (cost, edits())
            best[enter, leave] = found if held is None else min(held, found)

    for state in (START, SYSTEM, USER, ASSISTANT):
        offer(state, state, DELETE * n, lambda: "D" * n)
    incumbent = _direct_cost(turns)
    for last, leave in (("u", USER), ("a", ASSISTANT)):
        cost = _suffix_costs(turns, last, incumbent)
        for k in range(1, n + incumbent // INSERT + 1):  # each feasible length of the pattern
            enters = (USER,) if (last == "a") == (k % 2 == 1) else (START, SYSTEM, ASSISTANT)
            if (0, k) in cost:
                for enter in enters:
                    offer(enter, leave, cost[0, k], lambda: _trace(turns, last, cost, 0, k))
            if START in enters:
                for i, turn in enumerate(turns):
                    if turn in "sS" and (i + 1, k) in cost:
                        offer(START, leave, DELETE * i + CUT_OFF * (turn == "S") + cost[i + 1, k],
                              lambda: "D" * i + "K" + _trace(turns, last, cost, i + 1, k))
    for i, turn in enumerate(turns):
        if turn in "sS":
            offer(START, SYSTEM, DELETE * (n - 1) + CUT_OFF * (turn == "S"), lambda: "D" * i + "K" + "D" * (n - i - 1))
    return _ranked([(enter, leave, cost, way) for (enter, leave), (cost, way) in best.items()])


def joined(blocks: list[list[dict]]) -> list[dict]:
    """What `crossings` tells of neighbouring blocks, for all of them as one.

    ``way`` has the state after each block.  Of equal costs, the way wins whose
    first different block ranks first, which is the order of the edits.
    """
    out = []
    for start in (START, SYSTEM, USER, ASSISTANT):
        best = {start: (0, "", "")}
        for options in blocks:
            further = {}
            for o in options:
                if o["enter"] in best:
                    cost, ranks, way = best[o["enter"]]
                    found = (cost + o["cost"], ranks + str(o["rank"]), way + str(o["leave"]))
                    further[o["leave"]] = min(found, further.get(o["leave"], found))
            best = further
        out += [(start, leave, cost, ranks, way) for leave, (cost, ranks, way) in best.items()]
    return _ranked(out)


def _ranked(options: list[tuple]) -> list[dict]:
    """Options as structs; their fourth value orders those of one entry, the last is the way."""
    order = {o[:2]: i for i, o in enumerate(sorted(options, key=lambda o: o[3]))}
    rank = {(e, x): sum(order[e, y] < order[e, x] for f, y in order if f == e) for e, x in order}
    return [{"enter": o[0], "leave": o[1], "cost": o[2], "rank": rank[o[:2]], "way": o[-1]} for o in options]


def _positions(turns: DataFrame) -> DataFrame:
    """The turns in stored files, with ``conv`` and their ``position`` in it from 0:
    by number, nulls first, then by role and text.  Null roles and texts are empty.

    Spark sorts all turns by ranges, so that a long conversation lies in several
    files.  Each file's share of a conversation is numbered from what lies
    before it.  ``conv`` wraps conv_id, since a join would lose a null.
    """
    order = ["turn", "role", "text"]
    rows = turns.select(F.struct("conv_id").alias("conv"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")],
                        F.monotonically_increasing_id().alias("_uid"))
    ranged = rows.repartitionByRange("conv", *order, "_uid").sortWithinPartitions("conv", *order, "_uid").drop("_uid")
    placed = stage(ranged.withColumn("place", F.monotonically_increasing_id()), "turns")
    part = F.shiftright("place", 33)
    in_order = Window.partitionBy("of").orderBy("part")
    shares = (
        placed.groupBy(F.col("conv").alias("of"), part.alias("part"))
        .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
        .select("of", "part", (F.sum("n").over(in_order) - F.col("n") - F.col("first")).alias("shift")))
    return placed.join(shares, (F.col("conv") == F.col("of")) & (part == F.col("part"))).select(
        "conv", (F.col("place") + F.col("shift")).alias("position"), "turn", "role", "text")


def _with_faults(placed: DataFrame) -> DataFrame:
    """Each turn's first ``fault``: blank (no text but ASCII white space),
    duplicate (a turn before it has its role and text), truncated (the text does
    not end with ``.``, ``!`` or ``?``), or null.

    The texts stay in their files; only digests of them are shuffled.
    """
    said = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    rows = placed.select(
        "conv", "position", "turn", F.substring("role", 1, 1).alias("initial"), F.sha2(said, 256).alias("said"),
        F.col("text").rlike(WORD).alias("_speaks"), F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z").alias("_ends"))
    rows = stage(rows, "turn-digests")
    firsts = (
        rows.groupBy(F.col("conv").alias("of"), F.col("said").alias("same"))
        .agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    fault = (F.when(~F.col("_speaks"), "blank").when(F.col("first") < F.col("position"), "duplicate")
             .when(~F.col("_ends"), "truncated"))
    return rows.join(firsts, (F.col("conv") == F.col("of")) & (F.col("said") == F.col("same")), "left").select(
        "conv", "position", "turn", "initial", fault.alias("fault"))


def _code() -> Column:
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    return (F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(role))
            .otherwise(role))


def _in_order(at: str, value: str) -> Column:
    """The group's values of one column as an array in the order of another."""
    return F.transform(F.array_sort(F.collect_list(F.struct(at, value))), lambda x: x[value])


def _block_of(position: str) -> Column:
    return F.floor(F.col(position) / BLOCK).cast("long")


def _block_edits(faulty: DataFrame) -> DataFrame:
    """The edits of each block of a conversation: conv, block, the state in which
    it is entered, edits and cost.  Those of all blocks, in their order, are the
    conversation's cheapest, and of equally cheap ones the first in the alphabet."""
    @F.arrow_udf(OPTIONS)
    def cross(codes: pa.Array) -> pa.Array:
        return pa.array(map(crossings, codes.to_pylist()), _OPTIONS)

    @F.arrow_udf(OPTIONS)
    def join(blocks: pa.Array) -> pa.Array:
        return pa.array(map(joined, blocks.to_pylist()), _OPTIONS)

    codes = faulty.withColumn("code", _code()).groupBy("conv", "block").agg(
        F.array_join(_in_order("position", "code"), "").alias("codes"))
    levels = [stage(codes.select("conv", "block", cross("codes").alias("options")), "turn-blocks")]
    while (levels[-1].agg(F.max("block")).first()[0] or 0) > 0:
        below = levels[-1].select("conv", _block_of("block").alias("above"), "block", "options")
        above = below.groupBy("conv", "above").agg(_in_order("block", "options").alias("blocks"))
        levels.append(stage(above.select("conv", F.col("above").alias("block"), join("blocks").alias("options")), "turn-blocks"))

    # From the top down: each way names the states between the blocks that it joins.
    end = F.create_map(*[F.lit(x) for state, missing in MISSING.items() for x in (state, missing)])
    whole = F.filter("options", lambda o: o["enter"] == F.lit(START))
    ends = F.transform(whole, lambda o: F.struct(
        (o["cost"] + INSERT * F.length(end[o["leave"]])).alias("total"), o["rank"].alias("rank"), o["leave"].alias("leave")))
    chosen = levels[-1].withColumn("_end", F.array_min(ends)).select(
        "conv", "block", F.lit(START).alias("enter"), "_end.leave", end[F.col("_end.leave")].alias("missing"))
    taken = F.filter("options", lambda o: (o["enter"] == F.col("enter")) & (o["leave"] == F.col("leave")))[0]
    way, at = F.col("option.way"), F.col("at")
    for level in reversed(levels):
        chosen = level.join(chosen, ["conv", "block"]).select("conv", "block", "enter", "missing", taken.alias("option"))
        if level is not levels[0]:
            each = chosen.select("*", F.explode(F.sequence(F.lit(0), F.length(way) - 1)).alias("at"))
            chosen = each.select(
                "conv", (F.col("block") * BLOCK + at).alias("block"),
                F.when(at == 0, F.col("enter")).otherwise(F.substring(way, at, F.lit(1)).try_cast("int")).alias("enter"),
                F.substring(way, at + 1, F.lit(1)).cast("int").alias("leave"),
                F.when(at == F.length(way) - 1, F.col("missing")).otherwise("").alias("missing"))
    return chosen.select("conv", "block", "enter", F.concat("option.way", "missing").alias("edits"),
                         (F.col("option.cost") + INSERT * F.length("missing")).alias("cost"))


def _steps(enter: pd.Series, edits: pd.Series, initials: pd.Series) -> pd.Series:
    """Each edit with the turn of the block that it concerns (the next one, for an
    insertion) and the role that it gives; a kept turn has its own."""
    def steps(state: int, edits: str, initials) -> list[dict]:
        at, out = 0, []
        for edit in edits:
            role = None
            if edit != "D":
                state = SYSTEM if edit == "K" and initials[at] == "s" else ASSISTANT if state == USER else USER
                role = None if edit == "K" else "user" if state == USER else "assistant"
            out.append({"at": at, "edit": edit, "role": role})
            at += edit != "I"
        return out

    return pd.Series([steps(*row) for row in zip(enter, edits, initials)])


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation, and its repaired turns.

    Keeping a turn is free, another role (user or assistant) costs 1, deleting
    a turn 2, inserting an empty one 5.  Blank and duplicate turns must go; a
    truncated one that stays costs 5 more.  The cheapest edits win, and of equally
    cheap ones those whose initials come first in the alphabet.

    ``turns`` has conv_id, turn, role and text.  Null ids form one conversation,
    null numbers come first,
    and null roles and texts are empty; only the first letter of a role counts.

    The report has conv_id, gaps (turn numbers missing between the least and the
    greatest), the counts blank, duplicate, truncated and illegal (neighbours in
    an order that the pattern forbids), cost, and audit: the edits' initials.
    The repaired turns have conv_id, position and nth, which give their order,
    edit (K, R or I), role and text.
    """
    ship_package(turns.sparkSession)
    placed = _positions(turns)
    faulty = stage(_with_faults(placed), "turn-faults").withColumn("block", _block_of("position"))
    blocks = stage(_block_edits(faulty), "turn-edits")

    pair = F.concat("prev_initial", "initial")
    counts = with_previous(faulty, ["conv"], ["position"], ["initial"], "block").groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if(~pair.isin("su", "ua", "au")).alias("illegal"))
    audits = blocks.groupBy("conv").agg(
        F.sum("cost").alias("cost"), F.array_join(_in_order("block", "edits"), "").alias("audit"))
    report = counts.join(audits, "conv").select("conv.conv_id", *counts.columns[1:], "cost", "audit")

    steps_of = F.pandas_udf(_steps, "array<struct<at: int, edit: string, role: string>>")
    steps = (
        faulty.groupBy("conv", "block").agg(_in_order("position", "initial").alias("initials"))
        .join(blocks, ["conv", "block"])
        .select("conv", "block", F.posexplode(steps_of("enter", "edits", "initials")).alias("nth", "step"))
        .filter("step.edit != 'D'")
        .select("conv", (F.col("block") * BLOCK + F.col("step.at")).alias("position"), "nth", "step.edit", F.col("step.role").alias("given")))
    added = F.col("edit") == "I"
    repaired = steps.join(placed.select("conv", "position", "role", "text"), ["conv", "position"], "left").select(
        "conv.conv_id", "position", "nth", "edit", F.coalesce("given", "role").alias("role"),
        F.when(added, "").otherwise(F.col("text")).alias("text"))
    return report, repaired


def text_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's turns as ``role:text``, joined by newlines.

    A digest needs its texts one after the other, so a conversation streams
    through one task, which holds a batch of its turns at a time.
    """
    ship_package(repaired.sparkSession)

    def digests(batches):
        now, digest = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if digest is None or conv_id != now:
                    if digest is not None:
                        done.append((now, digest.hexdigest()))
                    now, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield _digest_batch(done)
        if digest is not None:
            yield _digest_batch([(now, digest.hexdigest())])

    rows = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "position", "nth")
    return rows.select("conv_id", "role", "text").mapInArrow(digests, "conv_id long, sha256 string")


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {"conv_id": pa.array([r[0] for r in rows], pa.int64()), "sha256": pa.array([r[1] for r in rows], pa.string())})


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The report of `repair` with the digest of each repaired conversation.

    ``conversations`` has the conv_id of all that the report must name; those
    without a turn have nothing to repair.
    """
    report, repaired = repair(turns)
    report = report.join(
        text_digests(repaired).select(F.col("conv_id").alias("_of"), F.col("sha256").alias("repaired_sha256")),
        F.col("conv_id").eqNullSafe(F.col("_of")), "left").drop("_of")
    if conversations is not None:
        every = conversations.select(F.col("conv_id").alias("_of")).distinct()
        report = every.join(report, F.col("conv_id").eqNullSafe(F.col("_of")), "left").drop("conv_id").withColumnRenamed("_of", "conv_id")
    numbers = [c for c in report.columns if c not in ("conv_id", "audit", "repaired_sha256")]
    return report.fillna(0, numbers).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
