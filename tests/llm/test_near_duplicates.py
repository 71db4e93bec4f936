"""Near-duplicate groups equal those of a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm.components import connected_components
from marquee.llm.near_duplicates import _details, _matrix, near_duplicate_groups, near_duplicates, survivors


def brute_force(rows, size, percent):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or {tuple(words)}
        sets[doc_id] = runs if words else set()
    parent = {d: d for d in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    holders = {}
    for d in sorted(sets):
        seen = {}
        for run in sets[d]:
            for other in holders.setdefault(run, []):
                seen[other] = seen.get(other, 0) + 1
            holders[run].append(d)
        for other, common in seen.items():
            if common * 100 >= percent * (len(sets[d]) + len(sets[other]) - common):
                a, b = find(d), find(other)
                parent[max(a, b)] = min(a, b)
    return {d: (len(s), find(d), find(d) == d) for d, s in sets.items()}


def test_signatures_tell_pairs_apart():
    rng = np.random.default_rng(1)
    common = rng.integers(0, 2**63, (200, 300), dtype=np.uint64)
    pairs = {}
    for percent, n in ((60, 100), (90, 16)):  # n values of each side are its own
        texts = [" ".join(map(str, [*row[: 300 - n].tolist(), *rng.integers(0, 2**60, n).tolist()])) for row in common for _ in "ab"]
        batch = pa.RecordBatch.from_arrays([pa.array(range(400)), pa.array(texts)], ["doc_id", "text"])
        checks = np.concatenate([_matrix(b.column("checks")) for b in _details(iter([batch]), 1)])
        pairs[percent] = len(survivors(checks[::2], checks[1::2], 80, 1e-4))
    assert pairs == {60: 0, 90: 200}


def as_dict(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_whole_corpus(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    assert as_dict(near_duplicate_groups(spark, path)) == brute_force(rows, 4, 80)


def test_one_large_group_of_near_copies_and_odd_rows(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(10**6)}" for _ in range(120)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "Two words"), (5, "two  WORDS"), (6, "two words more"), (7, "é É"), (8, "É É")]
    for k in range(10, 500):
        words = list(base)
        for _ in range(rng.randrange(0, 12)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        rows.append((k, " ".join(words)))
    docs = spark.createDataFrame([(a, b, 1) for a, b in rows], "doc_id long, text string, kept int")
    assert as_dict(near_duplicates(docs, shingle=4)) == brute_force(rows, 4, 80)


def test_empty_table_null_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e f"), (9, "a b c d e f"), (9, "a b c d e f"), (None, None)], schema)
    rows = sorted((str(r.doc_id), str(r.component_id), r.kept) for r in near_duplicates(docs).collect())
    assert rows == [("9", "9", True), ("9", "9", True), ("None", "None", True), ("None", "None", True)]


def test_different_texts_of_one_id_are_one_document(spark):
    """Document 5 links 3 with 7 through its two texts; null and empty texts change nothing."""
    one, two, far = "a b c d e f g h", "p q r s t u v w", "k l m n o"
    rows = [(3, one), (5, one), (5, two), (5, None), (7, two), (8, far), (8, ""), (9, None), (9, far + " x"), (11, far)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {(3, 3, True), (5, 3, False), (7, 3, False), (8, 8, True), (9, 9, True), (11, 8, False)}
    assert near_duplicates(docs).count() == len(rows)


def test_components_of_long_chains(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, 9), (9, 8), (5, 5), (3, 200), (200, 139)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 3 for k in (3, 200, *range(100, 141))}, 7: 7, 8: 7, 9: 7}
