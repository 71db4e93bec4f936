"""Benchmark hits equal those of a brute-force search for every window."""

from __future__ import annotations

import hashlib
import re

import pytest

from marquee.llm import decontamination
from marquee.llm.decontamination import contamination_report, find_benchmark


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, size=13):
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[k : k + size]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    out = {}
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for k in range(len(w) - n + 1):
                if (run := tuple(w[k : k + n])) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[run]
        out[doc_id] = (len(w), len(hit), sorted(found))
    return out


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_whole_corpus(spark, folder, request):
    path = request.getfixturevalue(folder)
    tables = [[(r[0], r.text) for r in spark.read.parquet(f"{path}/{t}.parquet").collect()] for t in ("documents", "benchmark")]
    want = brute_force(*tables)
    rows = contamination_report(spark, path).collect()
    assert len(rows) == len(want) and sum(r.contaminated for r in rows) > 5
    for r in rows:
        n, hit, found = want[r.doc_id]
        digest = hashlib.sha256(",".join(found).encode()).hexdigest()
        assert tuple(r[:6]) == (r.doc_id, n, hit, len(found), digest, hit > 0 and 20 * hit >= n)


@pytest.mark.parametrize("pass_bytes", [1 << 20, 90])
def test_short_items_overlaps_ties_and_passes(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
    long = " ".join(f"w{k}" for k in range(20))
    items = [(1, long), (2, "The cat"), (3, ""), (4, None), (5, "cat"), (5, "cat"), (6, "a a a a a a a a a a a a a"), (7, "Émile É"), (8, "...")]
    docs = [(1, None), (2, ""), (3, "the CAT, the-cat; cat"), (4, "x " + long.upper() + " w3 w4 " + long), (5, "a " * 15), (6, "the"),
            (7, "émile É Émile É"), (8, "w0 " + " ".join(f"w{k}" for k in range(1, 13))), (9, "the"), (10, "cat")]
    found = find_benchmark(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, n_hit int"),
                           spark.createDataFrame(items, "item_id int, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == brute_force(docs, items)


@pytest.mark.parametrize("pass_bytes", [1 << 20, 9])
def test_repeated_and_missing_ids_keep_their_rows(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
    docs = spark.createDataFrame([(1, "a cat"), (1, "a dog"), (1, "a cat"), (None, "a dog"), (None, "a cow")], "doc_id long, text string")
    bench = spark.createDataFrame([(k, t) for k, t in enumerate(["cat", "dog", "horse", "sheep"])], "item_id int, text string")
    found = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in find_benchmark(docs, bench).collect()]
    assert sorted(found, key=str) == sorted([(1, 2, 1, ["0"]), (1, 2, 1, ["1"]), (1, 2, 1, ["0"]), (None, 2, 1, ["1"]), (None, 2, 0, [])], key=str)


def test_proximity_and_empty_tables(spark):
    text = " ".join(f"w{k}" for k in range(13))
    docs = spark.createDataFrame([(1, text.replace("w6", "w6 new")), (2, text.replace("w6", "w6 b c d")), (3, text)], "doc_id long, text string")
    bench = spark.createDataFrame([("q", text)], "item_id string, text string")
    found = {r.doc_id: (r.n_hit, r["items"], r.near_items) for r in find_benchmark(docs, bench, slop=1).collect()}
    assert found == {1: (0, [], ["q"]), 2: (0, [], []), 3: (13, ["q"], ["q"])}
    assert find_benchmark(docs.limit(0), bench).count() == 0
    assert [r.n_hit for r in find_benchmark(docs, bench.limit(0)).collect()] == [0, 0, 0]
