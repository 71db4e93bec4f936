"""Edits equal the cheapest and first of a plain search over whole conversations, however they are cut."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from marquee.llm.turn_repair import chain_segments, plan_repairs, repair_report, repaired_turns


def plain_edits(codes: str) -> tuple[int, str]:
    """Dijkstra over (turn, roles so far), ordered by cost and audit string."""
    n, heap, done = len(codes) // 2, [(0, "", 0, "")], set()
    while heap:
        cost, audit, k, last = heapq.heappop(heap)
        if (k, last) in done:
            continue
        done.add((k, last))
        if k == n and last in ("", "a"):
            return cost, audit
        then = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 5, audit + "I", k, then))
        if k < n:
            role, fault = codes[2 * k], codes[2 * k + 1]
            heapq.heappush(heap, (cost + 2, audit + "D", k + 1, last))
            if fault not in "bd":
                more = 5 * (fault == "t")
                heapq.heappush(heap, (cost + more + 1, audit + "R", k + 1, then))
                if role == then or role == "s" and last == "":
                    heapq.heappush(heap, (cost + more, audit + "K", k + 1, role))


def test_edits_equal_a_plain_search():
    rng = random.Random(11)
    for _ in range(3000):
        codes = "".join(rng.choice("suuuaaa-") + rng.choice("......tbd") for _ in range(rng.randrange(9)))
        cost, path = chain_segments([codes])
        assert (cost, "".join(x for _, x in path)) == plain_edits(codes), codes


def test_segments_change_nothing():
    rng = random.Random(12)
    for _ in range(300):
        codes = "".join(rng.choice("suuuaaa-") + rng.choice("......tbd") for _ in range(rng.randrange(1, 60)))
        cuts = sorted({0, *(2 * rng.randrange(len(codes) // 2) for _ in range(6)), len(codes)})
        cost, path = chain_segments([codes[a:b] for a, b in zip(cuts, cuts[1:])])
        assert (cost, "".join(x for _, x in path)) == plain_edits(codes), codes


def plain_report(rows: list[tuple]) -> tuple:
    """Counts, cost, audit and digest of one conversation, turn by turn."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode()))
    seen, codes = set(), ""
    for _, role, text in rows:
        shown = re.sub(r"[ \t-\r]+\Z", "", text)
        fault = "b" if not shown else "d" if (role, text) in seen else "." if shown[-1] in ".!?" else "t"
        seen.add((role, text))
        codes += (role[:1] or "-") + fault
    turns = {t for t, _, _ in rows if t is not None}
    cost, audit = plain_edits(codes)
    lines, k, last = [], 0, ""
    for edit in audit:
        then = "a" if last == "u" else "u"
        name = {"u": "user", "a": "assistant"}[then]
        if edit == "I":
            lines.append(f"{name}:")
        elif edit == "R":
            lines.append(f"{name}:{rows[k][2]}")
        elif edit == "K":
            lines.append(f"{rows[k][1]}:{rows[k][2]}")
            then = rows[k][1][0]
        last = last if edit == "D" else then
        k += edit != "I"
    initials = [r[:1] for _, r, _ in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, codes[1::2].count("b"), codes[1::2].count("d"),
            codes[1::2].count("t"), sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_turns() -> list[tuple]:
    """Chat turns invented for the test: (conv_id, turn, role, text)."""
    rng = random.Random(13)
    texts = ["Hello.", "Why?", "So", "", " \n", "Done! \t", None, "Ünïcode.", "no end", " "]
    rows = [(c, rng.choice([*range(9), None]), rng.choice(["user", "user", "assistant", "assistant", "system", "tool", "", None]),
             rng.choice(texts)) for c in range(150) for _ in range(rng.randrange(1, 8))]
    rows += [(900, k, ("assistant", "user")[k % 2], f"Turn {k}." if k % 7 else "cut") for k in range(700)]
    return rows + [(None, 1, "user", "No id."), (901, 1, "user", "x" * 100_000), (902, 5, "user", "Same."), (902, 5, "user", "Same.")]


@pytest.mark.parametrize("length", [32, 3])
def test_report_equals_a_plain_walk(spark, length):
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn int, role string, text string, segment int")
    ids = spark.createDataFrame([(r[0],) for r in rows] + [(5000,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(turns, ids, length).collect()}
    own = {}
    for conv_id, *row in rows:
        own.setdefault(conv_id, []).append(tuple(row))
    assert got == {c: plain_report(r) for c, r in own.items()} | {5000: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}


def test_repaired_turns_alternate(spark):
    turns = spark.createDataFrame(made_up_turns(), "conv_id long, turn long, role string, text string")
    own = {}
    for r in sorted(repaired_turns(*plan_repairs(turns)).collect(), key=lambda r: (r.segment, r.place)):
        own.setdefault(r.conv_id, []).append(r.role[0])
    assert all(re.fullmatch("s?(ua)+", "".join(x)) for x in own.values())
    assert repair_report(turns.limit(0), turns.limit(0)).count() == 0
