"""Dropped lines equal those that SQL drops, and the text is put together in order."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from marquee.llm.repeated_lines import LINE_REPORT_SQL, drop_repeated_lines, line_report
from tests.helpers import assert_same


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_report_equals_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same(line_report(spark, path), path, LINE_REPORT_SQL)


def test_order_case_blanks_and_odd_rows(spark):
    line = "This line is long enough and many documents share it É"
    other = "Another long line that only four of the documents have in them"
    rows = [(k, f"start {k}\n {line.upper() if k % 2 else line}\t\nmiddle\n\n{line}\nend {k}\n") for k in range(1, 5)]
    rows = [(a, t.replace("É".upper(), "É") + other) for a, t in rows] + [(9, line), (10, None), (11, ""), (None, line), (3, rows[2][1] + other)]
    docs = spark.createDataFrame([(a, t, 5, 6) for a, t in rows], "doc_id long, text string, pos int, dropped int")
    out = drop_repeated_lines(docs)
    got = sorted(((r.row.doc_id or 0, r.row.text, r.n_lines, r.n_dropped) for r in out.collect()), key=str)
    want = [(k, f"start {k}\nmiddle\n\nend {k}\n{other}", 7, 2) for k in (1, 2, 3, 3, 4)]
    want += [(9, line, 1, 0), (10, None, 1, 0), (11, "", 1, 0), (0, line, 1, 0)]
    assert got == sorted(want, key=str)
    assert out.select("row.*").columns == docs.columns
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def plain_drop(rows, min_chars, min_docs):
    """(doc_id, text, dropped lines) of each row, line by line."""
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars and doc_id is not None:
                holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == doc_id]
        out.append((doc_id, text if len(kept) == len(lines) else "\n".join(kept), len(lines) - len(kept)))
    return out


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_repeated_ids_equal_a_plain_walk(spark, ansi):
    rng = random.Random(41)
    lines = ["shared one", "Shared TWO ", "\tthree is shared", "mine", "", "x"] + [f"only {k}" for k in range(30)]
    rows = [(rng.choice([None, *range(40)]), rng.choice([None, *["\n".join(rng.choices(lines, k=rng.randrange(1, 9))) for _ in range(9)]]))
            for _ in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = [(r.row.doc_id, r.row.text, r.n_dropped) for r in drop_repeated_lines(docs, 4, 3).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert sorted(got, key=str) == sorted(plain_drop(rows, 4, 3), key=str)


def test_runs_on_the_jvm(spark, small_dir):
    plan = line_report(spark, small_dir)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
