"""Mix the sources of a corpus to target shares of its words.

Words are summed per source, a source's repetition rate is its target over its size, and every
document is taken floor(rate) times, plus once more with a probability equal to the rate's
fraction. That last draw comes from a hash of the document, so a rerun takes the same copies.

A few very long documents can carry a source far from its target by chance. So the draws are
made with several seeds in the pass that sums them up, and each source keeps the seed whose
total comes nearest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marquee.llm.stage import documents, prepare, small, stored
from marquee.llm.words import SPACES, slices, text_bytes

#: Seeds tried per source.
SEEDS = 64


def count_words(texts: pa.Array) -> np.ndarray:
    """Runs of characters other than white space in each text; null has none."""
    data, at = text_bytes(texts)
    opens = ~SPACES[data]
    begins = at[:-1][at[:-1] < at[1:]]
    first = opens[begins]
    opens[1:] &= SPACES[data[:-1]]
    opens[begins] = first
    return np.diff(np.append(0, np.cumsum(opens))[at])


def sized(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, source, size (words of its text) and draw, a hash of id and text."""
    prepare(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array(count_words(batch.column("text"))),
                 batch.column("draw")], ["doc_id", "source", "size", "draw"])

    rows = docs.select("doc_id", "source", "text", F.xxhash64("doc_id", "text").alias("draw"))
    return rows.mapInArrow(count, "doc_id long, source string, size long, draw long")


def weigh_in_turn(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give the sources ``weights`` in turn, by code point order with null last.

    ``sources`` has one row per source, however many documents there are.
    """
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*map(F.lit, map(float, weights)))
    return sources.withColumn("weight", F.element_at(turn, (place % len(weights) + 1).cast("int")))


def share_out(sources: DataFrame, total_share: float, most: float) -> DataFrame:
    """Add ``target`` to sources (source, source_size, weight): words to take from each.

    All targets sum to ``total_share`` of all sizes and follow the weights, but none exceeds
    ``most`` times its source's size; what is over goes to the others by weight, until none is
    above. Each round is one small aggregate and settles a source at least.
    """
    limit, rate = F.col("source_size") * most, None
    while True:
        full = F.lit(False) if rate is None else F.col("weight") * rate >= limit
        row = sources.agg(F.sum("source_size"), F.sum(F.when(full, limit).otherwise(0.0)),
                          F.sum(F.when(~full, F.col("weight"))), F.count_if(full)).first()
        if rate is not None and row[3] == settled or not row[2]:
            break
        rate, settled = (row[0] * total_share - row[1]) / row[2], row[3]
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(rate or 0.0)).cast("double"))


def _copies(rate: Column, draw: Column, seed: Column | int) -> Column:
    """How often a document is taken: the whole part of the rate, and one more if its draw lies under the fraction."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    chance = F.shiftrightunsigned(F.xxhash64(draw, seed), 11) / float(1 << 53)
    return F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")


def plan_copies(docs: DataFrame, weights: Sequence[float], total_share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often to take each document so that every source comes near its target.

    ``docs`` needs doc_id (long), source (string) and text; other columns are ignored. Sources
    weigh ``weights`` in turn (see :func:`weigh_in_turn`) and share ``total_share`` times all
    words; none gives more than ``most`` times its own. Returns one row per input row: doc_id,
    size, source_size, target (both of its source) and copies. Null or empty text has size 0;
    rows without source form a source of their own; fully equal rows get equal decisions.
    """
    rows = stored(sized(docs), "source-mix")
    sources = stored(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "source-mix")
    targets = share_out(stored(weigh_in_turn(sources, weights), "source-mix"), total_share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stored(targets.withColumn("rate", rate), "source-mix")

    def planned(per_source: DataFrame) -> DataFrame:
        other = small(per_source.withColumnRenamed("source", "named"))
        return rows.join(other, F.col("source").eqNullSafe(F.col("named")), "left")

    taken = planned(targets).groupBy("source").agg(*(
        F.sum(F.col("size") * _copies(F.col("rate"), F.col("draw"), seed)).alias(f"s{seed}") for seed in range(SEEDS)))
    misses = F.array(*(F.struct(F.abs(F.col(f"s{k}") - F.col("target")).alias("miss"), F.lit(k).alias("seed"))
                       for k in range(SEEDS)))
    chosen = (taken.withColumnRenamed("source", "own").join(targets, F.col("own").eqNullSafe(F.col("source")))
              .select("source", "source_size", "target", "rate", F.array_min(misses)["seed"].alias("seed")))
    return planned(stored(chosen, "source-mix")).select(
        "doc_id", "size", "source_size", "target", _copies(F.col("rate"), F.col("draw"), F.col("seed")).alias("copies"))


def mix_sources(docs: DataFrame, weights: Sequence[float], total_share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mixed corpus: each doc_id as often as :func:`plan_copies` says, with its copy number from 1."""
    plan = plan_copies(docs, weights, total_share, most).where("copies > 0")
    return plan.select("doc_id", "size", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes from it.

    Sources weigh 5, 2 and 1 in turn and share one and a half times all words.
    """
    plan = plan_copies(documents(spark, data_dir), weights=(5, 2, 1))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
