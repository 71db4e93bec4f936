"""Language identification by rank-order profiles of frequent n-grams.

A profile lists a language's most frequent runs of one to three characters by rank. A
document's own ranking is compared with each profile by the sum of how far every n-gram is out
of place, and the closest language wins.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marquee.llm.stage import documents, prepare, stored
from marquee.llm.words import slices

#: N-grams in a profile and in a document's ranking.
RANKS = 400
#: Labelled documents that a language's profile is learned from, at most.
TRAINING_DOCS = 500


@lru_cache
def _letters() -> np.ndarray:
    """Each code point itself if it is a letter or a mark, else a blank."""
    return np.array([c if unicodedata.category(chr(c))[0] in "LM" else 32 for c in range(0x110000)], np.uint64)


def ngrams(text: str | None) -> np.ndarray:
    """Runs of one to three characters of the lower-cased text, packed into integers.

    Everything but letters counts as one blank, and no run has a blank in its middle.
    """
    points = _letters()[np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le"), np.uint32)]
    blank = points == 32
    points = points[~(blank & np.append(False, blank[:-1]))]
    blank = points == 32
    pairs = points[:-1] << np.uint64(21) | points[1:]
    triples = pairs[:-1] << np.uint64(21) | points[2:]
    return np.concatenate([points[~blank], pairs if len(pairs) > 1 else pairs[:0], triples[~blank[1:-1]]])


def ranking(grams: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, first the most frequent; ties go by value."""
    values, counts = np.unique(grams, return_counts=True)
    return values[np.argsort(-counts, kind="stable")[:RANKS]]


def learn_profiles(labelled: DataFrame, docs_per_language: int = TRAINING_DOCS) -> dict[str, np.ndarray]:
    """A profile for each value of ``lang``, from at most ``docs_per_language`` texts each.

    ``labelled`` needs doc_id, text and lang; rows with a null text or lang are left out. The
    texts are those with the smallest hashes of their doc_id. N-grams are counted by Spark;
    the driver gets :data:`RANKS` of them per language.
    """
    prepare(labelled.sparkSession)
    pick = F.row_number().over(W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = stored(labelled.where("text is not null and lang is not null").select("doc_id", "lang")
                    .withColumn("pick", pick).where(F.col("pick") <= docs_per_language).select("doc_id", "lang"), "languages")
    texts = labelled.select("doc_id", "text", "lang").join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                    values, counts = np.unique(ngrams(text), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(values), pa.string()), pa.array(values.view(np.int64)), pa.array(counts)],
                        ["lang", "gram", "n"])

    totals = texts.select("text", "lang").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list] = {}
    for row in totals.withColumn("rank", rank).where(F.col("rank") <= RANKS).orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(grams, np.uint64) for lang, grams in profiles.items()}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """The closest language of every text: doc_id, lang_pred, score.

    The score is 1 for a ranking equal to the profile and 0 for one that shares nothing with
    it. A null text or one without letters gives ``und`` and 0. Equally close languages go by
    name. ``docs`` needs doc_id and text; other columns are ignored.
    """
    prepare(docs.sparkSession)
    names = sorted(profiles)
    known = np.unique(np.concatenate([np.empty(0, np.uint64), *profiles.values()]))
    place = np.full((len(names), len(known) + 1), RANKS, np.int32)  # the last column is for unknown n-grams
    for k, name in enumerate(names):
        place[k, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

    def closest(text: str | None) -> tuple[str, float]:
        if not names or not any(map(str.isalpha, text or "")):  # marks alone are no text
            return "und", 0.0
        grams = ranking(ngrams(text))
        at = np.searchsorted(known, grams)
        at[np.append(known, 0)[at] != grams] = len(known)
        ranks = place[:, at]
        distance = np.where(ranks < RANKS, np.abs(ranks - np.arange(len(grams))), RANKS).sum(axis=1)
        best = int(distance.argmin())
        return names[best], 1 - float(distance[best]) / (RANKS * len(grams))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                found = [closest(x) for x in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([x[0] for x in found], pa.string()),
                     pa.array([x[1] for x in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted languages of all documents; a quarter of them, told by a hash of doc_id, is held out of learning."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predicted = identify(docs, learn_profiles(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
