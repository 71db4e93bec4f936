"""Repair the turns of chat conversations by the cheapest edits.

A sound conversation may open with a system turn and then goes user, assistant, user,
assistant. Turns can be kept, given another role, deleted or inserted. Iterative-deepening A*
finds the edits: a depth-first search tries them in the order of their letters under a rising
cost bound, never enters a state twice that failed with as much budget left, and takes the first
path that ends well. That path has the least cost and, among those, the first audit string.

Turns are dealt out by ranges of conversation and turn, so one very long conversation is spread
over many tasks. It is cut into segments of bounded length; the search then runs between all
pairs of states at a segment's ends, and segments are chained by these small results alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marquee.llm.stage import prepare, stored
from marquee.llm.words import slices

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
#: Added for a truncated turn that isn't deleted.
TRUNCATED_COST = 5

#: What the repaired turns end with: nothing yet, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a user or assistant turn, which is the only one that may follow each state.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Turns to insert at a conversation's end, by the state reached there.
MISSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}

#: Turns in a segment.
SEGMENT = 32
WHITE = " \t\n\v\f\r"

_PLANS = pa.schema([
    *((c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()),
    ("parts", pa.list_(pa.struct([("segment", pa.int64()), ("start", pa.int32()), ("edits", pa.string())])))])
_TURNS = pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), ("place", pa.int32()), ("edit", pa.string()),
                    ("role", pa.string()), ("text", pa.string())])


@lru_cache(maxsize=1 << 16)
def cheapest_edits(codes: str, start: int, end: int) -> tuple[int, str] | None:
    """Cost and audit string of the best edits that lead from state ``start`` to ``end`` over all turns.

    ``codes`` has two characters for each turn: its role's initial and its fault, ``b`` for blank
    and ``d`` for duplicate (both must go), ``t`` for truncated or ``.`` for none. Insertions
    stand before a turn, so the last edit belongs to the last turn. None if no edits lead there.
    """
    turns = list(zip(codes[::2], codes[1::2]))
    if end < start and end < USER or (start, end) == (START, SYSTEM) and not {"s.", "st"} & set(map("".join, turns)):
        return None
    sure = [0] * (len(turns) + 1)  # what the faults of the turns from here on cost at least
    for k in range(len(turns) - 1, -1, -1):
        sure[k] = sure[k + 1] + (COST[DELETE] if turns[k][1] != "." else 0)

    failed: dict[tuple[int, int], int] = {}
    over = math.inf

    def search(k: int, state: int, left: int) -> str | None:
        nonlocal over
        if sure[k] > left:
            over = min(over, sure[k] - left)
            return None
        if k == len(turns):
            return "" if state == end else None
        if failed.get((k, state), -1) >= left:
            over = min(over, 1)
            return None
        initial, fault = turns[k]
        extra = TRUNCATED_COST if fault == "t" else 0
        follows = NEXT[state]
        steps = [(DELETE, k + 1, state, COST[DELETE]), (INSERT, k, follows, COST[INSERT])]
        if fault not in "bd":
            if initial == ROLES[follows][0]:
                steps.append((KEEP, k + 1, follows, extra))
            elif initial == "s" and state == START:
                steps.append((KEEP, k + 1, SYSTEM, extra))
            steps.append((REROLE, k + 1, follows, COST[REROLE] + extra))
        for edit, at, then, cost in steps:
            if cost > left:
                over = min(over, cost - left)
                continue
            rest = search(at, then, left - cost)
            if rest is not None:
                return edit + rest
        failed[k, state] = left
        return None

    # Deleting all turns and inserting up to three costs this much, so no best path costs more.
    bound, most = sure[0], COST[DELETE] * len(turns) + 3 * COST[INSERT]
    while bound <= most:
        over = math.inf
        found = search(0, start, bound)
        if found is not None:
            return bound, found
        if over == math.inf:
            return None
        bound += over
    return None


def chain_segments(segments: list[str]) -> tuple[int, list[tuple[int, str]]]:
    """The best edits of a conversation cut into segments: total cost, and start state and audit string of each.

    The last segment's audit string ends with the turns inserted after it. For every state the
    best way to reach it is kept, as its cost, its rank among the audit strings so far, and
    the step that led there, so strings are never joined to be compared.
    """
    reached, steps = {START: (0, 0)}, []
    for codes in segments:
        best = {}
        for start, (cost, rank) in reached.items():
            for end in range(4):
                found = cheapest_edits(codes, start, end)
                if found is not None:
                    way = (cost + found[0], rank, found[1], start)
                    best[end] = min(best.get(end, way), way)
        order = {way: k for k, way in enumerate(sorted({way[1:3] for way in best.values()}))}
        reached = {end: (way[0], order[way[1:3]]) for end, way in best.items()}
        steps.append(best)
    cost, _, state = min((cost + MISSING[end] * COST[INSERT], rank, end) for end, (cost, rank) in reached.items())
    path, tail = [], INSERT * MISSING[state]
    for best in reversed(steps):
        _, _, audit, start = best[state]
        path.append((start, audit + tail))
        state, tail = start, ""
    return cost, path[::-1]


def apply_edits(roles: list[str], texts: list[str], start: int, audit: str) -> list[tuple[str, str, str]]:
    """The repaired turns of a segment, deleted ones left out: edit, role and text."""
    out, k, state = [], 0, start
    for edit in audit:
        if edit == INSERT:
            state = NEXT[state]
            out.append((edit, ROLES[state], ""))
            continue
        if edit == KEEP:
            state = SYSTEM if state == START and roles[k][:1] == "s" else NEXT[state]
            out.append((edit, roles[k], texts[k]))
        elif edit == REROLE:
            state = NEXT[state]
            out.append((edit, ROLES[state], texts[k]))
        k += 1
    return out


def _segments(turns: DataFrame, length: int) -> DataFrame:
    """Turns in order, with their faults, gathered into rows of at most ``length`` turns of one conversation."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text)
    same = W.partitionBy("conv_id", "role", "text").orderBy("turn")
    shown = F.btrim(F.col("text"), F.lit(WHITE))
    fault = (F.when(shown == "", "b").when(F.row_number().over(same) > 1, "d")
             .when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), "t").otherwise("."))
    order = ["conv_id", "turn", "role", "text"]
    rows = rows.withColumn("fault", fault).repartitionByRange(*order).sortWithinPartitions(*order)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in (part for whole in batches for part in slices(whole, "text")):
            ids = batch.column("conv_id").to_pylist()
            ends = [k + 1 for k in range(len(ids)) if k + 1 == len(ids) or ids[k] != ids[k + 1]]
            found = [(a, min(a + length, end)) for begin, end in zip([0, *ends], ends) for a in range(begin, end, length)]
            turn, roles, texts, faults = (batch.column(c).to_pylist() for c in ("turn", "role", "text", "fault"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(number, number + len(found)), pa.int64()), pa.array([ids[a] for a, _ in found], pa.int64()),
                 pa.array(["".join((r[:1] or "-") + f for r, f in zip(roles[a:b], faults[a:b])) for a, b in found]),
                 *(pa.array([x[a:b] for a, b in found], pa.list_(kind))
                   for x, kind in ((turn, pa.int64()), (roles, pa.string()), (texts, pa.string())))],
                ["segment", "conv_id", "codes", "turns", "roles", "texts"])
            number += len(found)

    return rows.mapInArrow(
        cut, "segment long, conv_id long, codes string, turns array<long>, roles array<string>, texts array<string>")


def _summary(segments: list[dict]) -> dict:
    """Counts, least cost and edits of one conversation, from its segments in order."""
    codes = "".join(s["codes"] for s in segments)
    initials, faults = codes[::2], codes[1::2]
    numbered = [s for s in segments if s["low"] is not None]
    distinct = sum(s["distinct"] for s in numbered) - sum(a["high"] == b["low"] for a, b in zip(numbered, numbered[1:]))
    cost, path = chain_segments([s["codes"] for s in segments])
    return {"gaps": numbered[-1]["high"] - numbered[0]["low"] + 1 - distinct if numbered else 0,
            "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
            "illegal": sum(initials[k : k + 2] not in ("su", "ua", "au") for k in range(len(initials) - 1)),
            "cost": cost, "audit": "".join(audit for _, audit in path),
            "parts": [{"segment": s["segment"], "start": start, "edits": edits} for s, (start, edits) in zip(segments, path)]}


def plan_repairs(turns: DataFrame, segment: int = SEGMENT) -> tuple[DataFrame, DataFrame]:
    """Find the faults of every conversation and the cheapest edits that repair it.

    ``turns`` needs conv_id (long), turn, role and text; other columns are ignored. Turns are
    taken in order of their number, null first, then role and text. Null role or text counts as one
    space; rows without conv_id form one conversation. Returns the stored segments, and one
    row per conversation: conv_id; gaps (turn numbers missing between the first and the last);
    blank, duplicate, truncated (turns by their first fault); illegal (neighbours whose roles
    don't follow each other); cost; audit (the letters of the edits); and the edits per segment.
    """
    prepare(turns.sparkSession)
    segments = stored(_segments(turns, segment), "turn-repair")
    known = F.array_compact("turns")
    small = segments.select("conv_id", F.struct(
        "segment", "codes", F.array_min(known).alias("low"), F.array_max(known).alias("high"),
        F.size(F.array_distinct(known)).alias("distinct")).alias("part"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{"conv_id": row["conv_id"], **_summary(row["parts"])} for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(found, schema=_PLANS)

    grouped = small.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    plans = grouped.mapInArrow(judge, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                               "cost long, audit string, parts array<struct<segment: long, start: int, edits: string>>")
    return segments, stored(plans, "turn-repair")


def repaired_turns(segments: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that :func:`plan_repairs` leaves: conv_id, segment and place (their order), edit, role, text."""
    edits = plans.select(F.explode("parts").alias("part")).select("part.*")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"conv_id": row["conv_id"], "segment": row["segment"], "place": place, "edit": edit, "role": role, "text": text}
                    for row in batch.to_pylist()
                    for place, (edit, role, text) in enumerate(apply_edits(row["roles"], row["texts"], row["start"], row["edits"]))]
            yield pa.RecordBatch.from_pylist(rows, schema=_TURNS)

    both = segments.select("segment", "conv_id", "roles", "texts").join(edits, "segment")
    return both.mapInArrow(apply, "conv_id long, segment long, place int, edit string, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame, segment: int = SEGMENT) -> DataFrame:
    """Per conversation: its faults, the cost and letters of its repair, and a digest of the repaired turns.

    ``conversations`` (conv_id) names those to report; one without turns has no faults and nothing to repair.
    """
    segments, plans = plan_repairs(turns, segment)
    line = F.struct("segment", "place", F.concat_ws(":", "role", "text").alias("line"))
    texts = (repaired_turns(segments, plans).groupBy(F.col("conv_id").alias("repaired"))
             .agg(F.sort_array(F.collect_list(line))["line"].alias("lines")))
    counts = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in
              ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    named = conversations.select(F.col("conv_id").alias("named")).distinct()
    return (named.join(plans, F.col("named").eqNullSafe(F.col("conv_id")), "left")
            .join(texts, F.col("named").eqNullSafe(F.col("repaired")), "left")
            .select(F.col("named").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                    F.sha2(F.coalesce(F.array_join("lines", "\n"), F.lit("")), 256).alias("repaired_sha256")))
