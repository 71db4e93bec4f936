"""Shuffle rows uniformly into shards of exact sizes, with DataFrame functions only.

Rows first fall into buckets. How many rows each bucket gives to each shard is drawn from the
multivariate hypergeometric distribution, which is what a uniform shuffle of all rows would
give. Rows are then permuted inside their bucket and dealt out by those counts, exchanged,
and permuted again inside their shard. Only the counts pass through the driver.
"""

from __future__ import annotations

import math
import random
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marquee.llm.stage import documents, small, stored

#: Rows that one bucket holds at most, on average.
BUCKET_ROWS = 500_000


def hypergeometric(rng: random.Random, good: int, bad: int, n: int) -> int:
    """How many of ``n`` draws without replacement from ``good`` + ``bad`` items are good.

    Few draws are made one by one. Many are drawn by the ratio of uniforms under the
    distribution's log-density, whose cost doesn't grow with the counts.
    """
    total, draws = good + bad, min(n, good + bad - n)
    rare, common = min(good, bad), max(good, bad)
    if draws < 32 or rare < 32:
        if rare < draws:  # The two roles can be swapped.
            draws, rare, common = rare, draws, total - draws
        hits = 0
        for k in range(draws):
            hits += rng.random() * (total - k) < rare - hits
        draws = min(n, total - n)
    else:
        share = min(good, bad) / total
        spread = math.sqrt((total - draws) * draws * share * (1 - share) / (total - 1) + 0.5)
        middle = draws * share + 0.5
        width = 2 * math.sqrt(2 / math.e) * spread + 3 - 2 * math.sqrt(3 / math.e)

        def log_density(k: int) -> float:
            return -sum(map(math.lgamma, (k + 1, rare - k + 1, draws - k + 1, common - draws + k + 1)))

        top = log_density((draws + 1) * (rare + 1) // (total + 2))
        while True:
            u, v = 1 - rng.random(), rng.random()
            at = middle + width * (v - 0.5) / u
            if 0 <= at < min(draws, rare) + 1 and 2 * math.log(u) <= log_density(int(at)) - top:
                hits = int(at)
                break
    if good > bad:
        hits = draws - hits
    return hits if draws == n else good - hits


def communication_matrix(buckets: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows that each bucket gives to each shard, for a uniform shuffle with these exact sizes."""
    rng, free, matrix = random.Random(seed), list(shards), []
    for size in buckets:
        row, left, rest = [], size, sum(free)
        for k, room in enumerate(free):
            rest -= room
            row.append(hypergeometric(rng, room, rest, left) if left else 0)
            left -= row[-1]
            free[k] -= row[-1]
        matrix.append(row)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Give every row a shard and a slot in it: (row, shard int, slot long).

    Shard sizes differ by one at most, and every arrangement is equally likely. Slots count
    from 0 without gaps. ``row`` is the input row, so no column name can clash. The result
    depends on the rows' values, their number and ``seed`` alone, so a lost task gives the
    same rows again. Equal rows are interchangeable. Nulls are values like others.
    """
    spark = rows.sparkSession
    chance = F.xxhash64(F.lit(seed), F.struct("*"))
    rows = stored(rows.select(F.struct("*").alias("row"), chance.alias("chance")), "sharding")
    total = rows.count()
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // BUCKET_ROWS + 1)
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(F.lit("bucket"), "chance"), F.lit(buckets)).cast("int"))

    sizes = {r.bucket: r["count"] for r in rows.groupBy("bucket").count().collect()}
    room = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = communication_matrix([sizes.get(b, 0) for b in range(buckets)], room, seed)
    ends = spark.createDataFrame([(b, list(accumulate(row))) for b, row in enumerate(matrix)],
                                 "bucket int, ends array<long>")

    place = F.row_number().over(W.partitionBy("bucket").orderBy(F.xxhash64(F.lit("deal"), "chance"), "chance"))
    dealt = (rows.withColumn("place", place).join(F.broadcast(ends), "bucket")
             .withColumn("shard", F.size(F.filter("ends", lambda end: end < F.col("place"))))
             .withColumn("chance", F.xxhash64(F.lit("order"), "chance", "bucket"))
             .withColumn("part", F.pmod("chance", F.lit(buckets)).cast("int"))
             .select("row", "chance", "shard", "part"))
    dealt = stored(dealt, "sharding")
    before = F.sum("count").over(W.partitionBy("shard").orderBy("part")) - F.col("count")
    offsets = small(stored(dealt.groupBy("shard", "part").count().select("shard", "part", before.alias("before")), "sharding"))
    order = F.row_number().over(W.partitionBy("shard", "part").orderBy("chance"))
    return (dealt.withColumn("order", order).join(offsets, ["shard", "part"])
            .select("row", "shard", (F.col("before") + F.col("order") - 1).alias("slot")))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by one at most."""
    sizes = documents(spark, data_dir).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return shuffle_into_shards(sizes, 16).select(
        "row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
