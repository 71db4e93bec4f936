"""Targets equal a plain water-filling, sources come near them, and copies follow the rates."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee.llm.source_mix import count_words, mix_report, mix_sources, plan_copies
from tests.llm.corpus import ODD, random_texts


def plain_targets(sizes: dict, weights: tuple, total: float, most: float) -> dict:
    """Share words by weight again and again, until no source is over its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    target, free, full = dict.fromkeys(sizes, 0.0), total * sum(sizes.values()), set()
    while free > 1e-6 and len(full) < len(sizes):
        going = [s for s in order if s not in full]
        whole = sum(weight[s] for s in going)
        for s in going:
            target[s] += free * weight[s] / whole
        free = 0.0
        for s in going:
            if target[s] >= most * sizes[s]:
                free += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                full.add(s)
    return target


def test_words_equal_a_regular_expression():
    texts = ODD + random_texts(300)
    assert count_words(pa.array(texts)).tolist() == [len(re.findall(r"[^ \t-\r]+", t or "")) for t in texts]
    assert count_words(pa.array([], pa.string())).tolist() == []


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_sources_come_near_their_targets(spark, folder, request):
    path = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "source", "text").collect()
    rows = mix_report(spark, path).collect()
    assert Counter(r.doc_id for r in rows) == Counter(d.doc_id for d in docs)
    sizes, source = Counter(), {}
    for d in docs:
        sizes[d.source] += len(re.findall(r"[^ \t-\r]+", d.text or ""))
        source[d.doc_id] = d.source
    want = plain_targets(sizes, (5, 2, 1), 1.5, 2.0)
    taken = Counter()
    for r in rows:
        own = source[r.doc_id]
        assert r.source_size == sizes[own] and r.target == pytest.approx(want[own], rel=1e-9)
        assert r.taken <= 2 * r.size
        taken[own] += r.taken
    for own in sizes:
        assert taken[own] == pytest.approx(want[own], rel=0.03)
    assert sorted(rows) == sorted(mix_report(spark, path).collect())


def test_odd_rows(spark):
    rng = random.Random(5)
    rows = [(k, rng.choice(["a", "b", None]), "w " * rng.randrange(40), 1) for k in range(600)]
    rows += [(None, "a", "x y z", 1), (7, "empty", None, 1), (8, "empty", "", 1), (9, "lone", "word " * 5000, 1)] + [rows[0]] * 3
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, copies int")
    plan = plan_copies(docs, (5, 2, 1)).collect()
    assert len(plan) == len(rows)
    assert all(r.copies <= 2 for r in plan) and [r.copies for r in plan if r.source_size == 0] == [0, 0]
    mixed = mix_sources(docs, (5, 2, 1))
    assert mixed.agg(F.sum("size")).first()[0] == sum(r.size * r.copies for r in plan)
    assert mixed.where("copy > 2").count() == 0
    assert plan_copies(docs.limit(0), (5, 2, 1)).count() == 0


def test_fractions_are_probabilities(spark):
    docs = spark.range(40000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("two words").alias("text"))
    copies = Counter(r.copies for r in plan_copies(docs, (1,), total_share=1.25).select("copies").collect())
    assert set(copies) == {1, 2} and copies[2] == pytest.approx(10000, rel=0.02)
