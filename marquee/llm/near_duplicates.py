"""Near-duplicate documents by MinHash bands, sequential Bayesian pruning and exact checks.

1. A document's set holds hashes of its distinct runs of words. Documents with equal sets
   form a class, and only its representative (the smallest doc_id) goes on.
2. Signatures are cut into bands. Representatives that agree on a whole band share a bucket.
   No pairs are made inside a bucket: every member is compared with the bucket's smallest
   one, so a bucket with very many members costs one comparison each.
3. A comparison reads the signatures in batches and stops as soon as the posterior
   probability that the similarity reaches the threshold falls under ``miss``. What survives
   is confirmed on the full sets, and confirmed links give components.
4. Only buckets that still hold several components are searched in full, in blocks of bounded
   size, and only between different components. Links inside one component change nothing.

A document without words is linked with nothing, as is a row without doc_id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.stage import documents, prepare, small, stored
from marquee.llm.words import hash_words, mix, short_sequences, slices, windows

#: Bands and hashes in each: a pair at similarity 0.8 shares no band with probability 3e-6.
BANDS, BAND_ROWS = 32, 5
#: Hashes in the signatures that comparisons read, one byte each, and hashes read at a time.
CHECKS, BATCH = 512, 64
#: Members of one block when a bucket is searched in full.
BLOCK = 128

_FACTORS = np.random.default_rng(7).integers(1, 2**63, CHECKS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, miss: float = 1e-4) -> DataFrame:
    """Group documents whose sets of word runs have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` needs doc_id (long) and text; other columns are ignored. Returns one row per
    input row: doc_id, n_shingles (size of its set), component_id (the smallest doc_id that
    links reach, itself included) and kept (doc_id = component_id). Rows that repeat a doc_id
    are one document, linked with all that any of its texts is linked with. Null text has an empty set; a null doc_id gives a null component and is
    kept.
    """
    prepare(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    text = F.xxhash64("text")
    several = stored(docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(text).alias("low"), F.max(text).alias("high"))
                     .where("low != high").select("doc_id"), "near-duplicates")
    if several.isEmpty():
        return _groups(docs, None, shingle, percent, miss)

    # Texts that share a doc_id are compared under ids of their own, above all others, and linked with it.
    own = F.lit(1 << 62) + F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 62))
    docs = docs.join(small(several.withColumn("shared", F.lit(True))), "doc_id", "left").withColumn(
        "own", F.when(F.col("shared"), own).otherwise(F.col("doc_id")))
    names = stored(docs.where("shared").select("own", F.col("doc_id").alias("named")).distinct(), "near-duplicates")
    found = _groups(docs.select(F.col("own").alias("doc_id"), "text"), names.toDF("a", "b"), shingle, percent, miss)
    found = stored(found.join(small(names), F.col("doc_id") == F.col("own"), "left").select(
        F.coalesce("named", "doc_id").alias("doc_id"), "n_shingles", "named",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.coalesce("named", "doc_id")).alias("component_id")),
        "near-duplicates")
    least = found.where("named is not null").groupBy("named").agg(F.min("component_id").alias("least"))
    component = F.coalesce("least", "component_id")
    return found.join(small(stored(least, "near-duplicates")), "named", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _groups(docs: DataFrame, known: DataFrame | None, shingle: int, percent: int, miss: float) -> DataFrame:
    """:func:`near_duplicates` of rows whose texts are equal where their doc_id is; ``known`` links are added."""
    sketches = stored(docs.mapInArrow(
        lambda batches: _sketch(batches, shingle),
        "doc_id long, n_shingles long, class binary, bands array<long>"), "near-duplicates")
    classes = (sketches.where("n_shingles > 0 and doc_id is not null")
               .groupBy("class").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
               .select("class", F.col("first.doc_id").alias("node"), "first.bands"))
    classes = stored(classes, "near-duplicates")
    members = classes.select("node", F.posexplode("bands").alias("band", "key"))
    shared = members.groupBy("band", "key").agg(F.min("node").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(shared.drop("n"), ["band", "key"]), "near-duplicates")
    needed = stored(members.select(F.col("node").alias("doc_id")).distinct(), "near-duplicates")
    details = stored(docs.join(small(needed), "doc_id", "left_semi").mapInArrow(
        lambda batches: _details(batches, shingle),
        "node long, shingles array<long>, checks binary, bands binary").dropDuplicates(["node"]), "near-duplicates")

    stars = members.where("node != pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
    links = _confirm(_likely(stars, details, percent, miss), details, percent)
    if known is not None:  # between representatives
        known = (sketches.join(small(known), F.col("doc_id") == F.col("a")).join(classes, "class")
                 .select(F.col("node").alias("a"), "b"))
        links = links.unionByName(known)
    links = stored(links, "near-duplicates")
    labels = stored(connected_components(links), "near-duplicates")

    rest = stored(_across(members, labels, details, percent, miss), "near-duplicates")
    more = _confirm(rest, details, percent)
    labels = connected_components(links.unionByName(more))

    named = (classes.join(labels, "node", "left")
              .select("class", F.coalesce("component", "node").alias("component_id")))
    alone = F.col("n_shingles") == 0
    return (sketches.select("doc_id", "n_shingles", "class")
            .withColumn("class", F.when(~alone & F.col("doc_id").isNotNull(), F.col("class")))
            .join(named, "class", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _sets(batch: pa.RecordBatch, shingle: int) -> Iterator[np.ndarray]:
    """The sorted set of each text in a batch."""
    words = hash_words(batch.column("text"))
    hashes, at = windows(words, shingle)
    short, rows = short_sequences(words, shingle)
    alone = dict(zip(rows.tolist(), short))
    first = np.searchsorted(at, words.first)
    for row in range(batch.num_rows):
        if row in alone:
            yield np.array([alone[row]], np.uint64)
        else:
            yield np.unique(hashes[first[row] : first[row + 1]])


def _signature(members: np.ndarray, size: int) -> np.ndarray:
    """The smallest value of each of ``size`` hash functions over a set that isn't empty."""
    factors = _FACTORS[:size]
    return np.min([(members[k : k + 256, None] * factors).min(axis=0) for k in range(0, len(members), 256)], axis=0)


def _band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a signature."""
    rows = signature[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS)
    return mix((mix(rows) * _FACTORS[:BAND_ROWS]).sum(axis=1)).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            sizes, classes, bands = [], [], []
            for members in _sets(batch, shingle):
                sizes.append(len(members))
                if len(members):
                    twice = np.array([members.sum(), mix(members).sum()], np.uint64)
                    classes.append(twice.tobytes() + len(members).to_bytes(4, "little"))
                    bands.append(_band_keys(_signature(members, BANDS * BAND_ROWS)))
                else:
                    classes.append(None)
                    bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "class", "bands"])


def _details(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            sets = [x for x in _sets(batch, shingle)]
            signatures = [_signature(x, CHECKS) for x in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64())),
                 pa.array([mix(x).astype(np.uint8).tobytes() for x in signatures], pa.binary()),
                 pa.array([_band_keys(x).tobytes() for x in signatures], pa.binary())],
                ["node", "shingles", "checks", "bands"])


@lru_cache
def least_matches(percent: int, miss: float) -> tuple[int, ...]:
    """Per batch read, the fewest matching hashes at which a pair may still reach the threshold.

    With a uniform prior, the similarity's posterior after m matches of n is a beta
    distribution; a pair is dropped once the mass above the threshold is under ``miss``. One
    byte of two different hashes agrees by chance once in 256 times, which raises the
    matching probability at the threshold a little.
    """
    similar = percent / 100
    p = similar + (1 - similar) / 256

    def mass_above(matches: int, n: int) -> float:
        # Beta(m + 1, n - m + 1) above p equals a binomial tail: at most m successes of n + 1.
        terms = (math.lgamma(n + 2) - math.lgamma(k + 1) - math.lgamma(n + 2 - k) + k * math.log(p)
                 + (n + 1 - k) * math.log1p(-p) for k in range(matches + 1))
        return sum(map(math.exp, terms))

    return tuple(next(m for m in range(n + 1) if mass_above(m, n) >= miss) for n in range(BATCH, CHECKS + 1, BATCH))


def survivors(left: np.ndarray, right: np.ndarray, percent: int, miss: float) -> np.ndarray:
    """Indices of the rows whose signatures stay likely to reach the threshold through all batches."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
    for k, least in enumerate(least_matches(percent, miss)):
        part = slice(k * BATCH, (k + 1) * BATCH)
        matches = matches + (left[alive, part] == right[alive, part]).sum(axis=1)
        going = matches >= least
        alive, matches = alive[going], matches[going]
    return alive


def _likely(pairs: DataFrame, details: DataFrame, percent: int, miss: float) -> DataFrame:
    """The pairs (a, b) that sequential comparison of their signatures doesn't rule out."""
    checks = details.select("node", "checks")
    both = (pairs.join(checks.toDF("a", "left"), "a").join(checks.toDF("b", "right"), "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (_matrix(batch.column(x)) for x in ("left", "right"))
            yield batch.select(["a", "b"]).take(pa.array(survivors(left, right, percent, miss)))

    return both.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _confirm(pairs: DataFrame, details: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the threshold."""
    sets = details.select("node", "shingles")
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    common = F.size(F.array_intersect("left", "right"))
    return (both.select("a", "b", common.alias("common"), (F.size("left") + F.size("right")).alias("total"))
            .where(F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent).select("a", "b"))


def _across(members: DataFrame, labels: DataFrame, details: DataFrame, percent: int, miss: float) -> DataFrame:
    """Likely pairs between different components that share a bucket, each pair once.

    In each bucket, the component of its smallest member is the core, and all other members
    are probes. Probes and core members are dealt into blocks of bounded size. Every two
    blocks of probes and every probe and core block meet in one row; core blocks never meet,
    so a large group with few strays costs in proportion to its size.
    """
    labels = labels.withColumnRenamed("component", "label")
    members = (members.join(labels, "node", "left")
               .select("band", "key", "node", "pivot", F.coalesce("label", "node").alias("label")))
    core = (members.groupBy("band", "key")
            .agg(F.min(F.struct("node", "label"))["label"].alias("core"), F.min("label").alias("low"),
                 F.max("label").alias("high"), F.count("*").alias("n"))
            .where("low != high and n > 2").select("band", "key", "core"))
    members = stored(members.join(core, ["band", "key"]).withColumn("probe", F.col("label") != F.col("core")),
                     "near-duplicates")
    sizes = members.groupBy("band", "key").agg(
        F.ceil(F.count_if("probe") / BLOCK).alias("probes"), F.ceil(F.count_if(~F.col("probe")) / BLOCK).alias("cores"))
    probes, cores, chance = F.col("probes"), F.col("cores"), F.xxhash64("node")
    met = (members.join(sizes, ["band", "key"])
           .withColumn("own", F.when(F.col("probe"), F.pmod(chance, probes)).otherwise(probes + F.pmod(chance, cores)))
           .withColumn("other", F.explode(F.sequence(
               F.lit(0), F.when(F.col("probe"), probes + cores - 1).otherwise(probes - 1).cast("int"))))
           .select("band", "key", "node", "label", "pivot", "own", F.least("own", "other").alias("i"),
                   F.greatest("own", "other").alias("j")))
    rows = (met.join(details.select("node", "checks", "bands"), "node").groupBy("band", "key", "i", "j")
            .agg(F.first("pivot").alias("pivot"),
                 F.collect_list(F.struct("node", "label", "own", "checks", "bands")).alias("members")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield _search_block(batch.slice(row, 1), percent, miss)

    return rows.mapInArrow(search, "a long, b long")


def _search_block(row: pa.RecordBatch, percent: int, miss: float) -> pa.RecordBatch:
    """Likely pairs of two blocks, but for those with the bucket's smallest member, which are done.

    A pair that shares several bands belongs to the first of them.
    """
    band, i, j, pivot = (row.column(x)[0].as_py() for x in ("band", "i", "j", "pivot"))
    members = row.column("members").flatten()
    node, label, own = (members.field(k).to_numpy() for k in range(3))
    checks, bands = _matrix(members.field(3)), _matrix(members.field(4)).view(np.int64)
    left, right = np.triu_indices(len(node), 1)
    wanted = (label[left] != label[right]) & (node[left] != pivot) & (node[right] != pivot)
    if i != j:
        wanted &= own[left] != own[right]
    left, right = left[wanted], right[wanted]
    alive = survivors(checks[left], checks[right], percent, miss)
    left, right = left[alive], right[alive]
    first = (bands[left] == bands[right]).argmax(axis=1) == band
    return pa.RecordBatch.from_arrays([pa.array(node[left[first]]), pa.array(node[right[first]])], ["a", "b"])


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word runs, similarity 0.8."""
    return near_duplicates(documents(spark, data_dir), shingle=4, percent=80)
