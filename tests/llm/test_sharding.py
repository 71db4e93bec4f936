"""Shards have exact sizes and gapless slots, and the counts drawn follow their distribution."""

from __future__ import annotations

import random
from collections import Counter
from math import comb

import pytest

from marquee.llm.sharding import communication_matrix, hypergeometric, shard_documents, shuffle_into_shards


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_whole_corpus(spark, folder, request):
    import zlib

    path = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    rows = shard_documents(spark, path).collect()
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "rows", None)
    for shard in range(16):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) - len(rows) // 16 in (0, 1)


def test_counts_follow_the_distribution():
    rng = random.Random(1)
    for good, bad, n in ((5, 7, 4), (60, 90, 70), (90, 60, 100), (40, 400, 35), (3, 500, 400)):
        drawn = Counter(hypergeometric(rng, good, bad, n) for _ in range(20_000))
        gap = sum(abs(drawn[k] / 20_000 - comb(good, k) * comb(bad, n - k) / comb(good + bad, n)) for k in range(min(good, n) + 1) if n - k <= bad)
        assert gap < 0.06, (good, bad, n)
    big = hypergeometric(rng, 4 * 10**9, 6 * 10**9, 10**6)
    assert abs(big - 400_000) < 5_000
    matrix = communication_matrix([0, 7, 1000, 1], [500, 504, 4], 3)
    assert [sum(x) for x in matrix] == [0, 7, 1000, 1] and [sum(x) for x in zip(*matrix)] == [500, 504, 4]


def test_order_is_uniform_and_odd_rows_stay(spark):
    docs = spark.range(3).selectExpr("id", "null as shard", "'x' as slot")
    seen = Counter(tuple(r.row.id for r in sorted(shuffle_into_shards(docs, 1, seed).collect(), key=lambda r: r.slot)) for seed in range(8))
    assert len(seen) >= 3
    same = spark.createDataFrame([(None, None)] * 5 + [(1, "a")], "doc_id long, text string")
    rows = shuffle_into_shards(same, 4).collect()
    assert sorted(Counter(r.shard for r in rows).values()) == [1, 1, 2, 2] and sum(r.row.doc_id is None for r in rows) == 5
    assert shuffle_into_shards(same.limit(0), 4).count() == 0


def test_runs_on_the_jvm(spark, small_dir):
    plan = shard_documents(spark, small_dir)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
