"""Find benchmark passages in training documents through a positional inverted index.

The index is spread by documents: each block of it covers a run of documents and lists, for
every term, the positions where it stands. A benchmark item becomes windows of consecutive
words. In every block, a window's search starts from the postings of its rarest term and
intersects them with the other terms' postings, each moved by the term's place in the window.
Windows that miss a term in a block end there, so most cost one lookup.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.stage import documents, prepare, stored
from marquee.llm.words import NOT_ALPHANUMERIC, hash_words, slices

#: Bytes of benchmark text searched in one pass over the index. A larger benchmark takes more passes.
PASS_BYTES = 32 << 20

INDEX_SCHEMA = ("doc_id array<long>, first array<int>, terms array<long>, ends array<int>, postings array<int>")
MATCH_SCHEMA = ("block long, place int, doc_id long, n_words long, spans array<struct<begin:int,end:int>>, items array<string>, near_items array<string>")


class Windows(NamedTuple):
    """Each row of ``terms`` has the places in ``vocabulary`` of a window's words; short ones end in -1."""

    vocabulary: np.ndarray
    terms: np.ndarray
    item: np.ndarray
    items: list[str]


def item_windows(ids: list[str], texts: list[str | None], size: int) -> Windows:
    """All runs of ``size`` words of each item; an item with fewer words is one window."""
    words = hash_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)
    vocabulary, place = np.unique(words.hash, return_inverse=True)
    count = np.diff(words.first)
    n = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    item = np.repeat(np.arange(len(ids)), n)
    start = words.first[item] + np.arange(len(item)) - np.repeat(np.cumsum(n) - n, n)
    at = start[:, None] + np.arange(size)
    terms = np.where(at < words.first[item + 1][:, None], np.append(place, -1)[np.minimum(at, len(place))], -1)
    return Windows(vocabulary, terms.astype(np.int32), item, ids)


def build_index(docs: DataFrame, vocabulary: np.ndarray | None = None) -> DataFrame:
    """The positional inverted index of ``docs`` (doc_id, text), in blocks of about a megabyte of text.

    A position counts the words of all documents in the block; ``first`` has where each
    document begins, so position and document need one number. ``ends`` has where each
    term's postings end; ``block`` numbers the blocks once the index is stored. With ``vocabulary`` (sorted word hashes), only those terms are kept.
    Null or empty text gives a document without words.
    """
    prepare(docs.sparkSession)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                words = hash_words(batch.column("text"), NOT_ALPHANUMERIC)
                at = np.arange(len(words.hash))
                if vocabulary is not None:
                    place = np.searchsorted(vocabulary, words.hash)
                    at = at[np.append(vocabulary, 0)[place] == words.hash]
                at = at[np.argsort(words.hash[at], kind="stable")]
                terms, counts = np.unique(words.hash[at], return_counts=True)
                columns = [batch.column("doc_id"), words.first.astype(np.int32), terms.view(np.int64),
                           np.cumsum(counts).astype(np.int32), at.astype(np.int32)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c], pa.list_(t)) for c, t in zip(
                        (columns[0].to_pylist(), *columns[1:]),
                        (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32()))],
                    ["doc_id", "first", "terms", "ends", "postings"])

    return docs.select("doc_id", "text").mapInArrow(index, INDEX_SCHEMA).withColumn("block", F.monotonically_increasing_id())


def _starts(lists: list[np.ndarray], places: np.ndarray, slop: int, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a window starts, and in which document: the rarest term's postings that every other term stands near to.

    ``first`` has the place of each document's first word; all terms must stand in one document.
    """
    order = np.argsort([len(x) for x in lists], kind="stable")
    rarest = lists[order[0]]
    starts, doc = rarest - places[order[0]], np.searchsorted(first, rarest, side="right") - 1
    for k in order[1:]:
        postings, want = lists[k], starts + places[k]
        near = np.searchsorted(postings, np.maximum(want - slop, first[doc]))
        there = np.append(postings, np.iinfo(np.int32).max)[near] <= np.minimum(want + slop, first[doc + 1] - 1)
        starts, doc = starts[there], doc[there]
        if not len(starts):
            break
    return starts, doc


def _search(block: dict, windows: Windows, slop: int) -> dict[str, list]:
    """Merged spans and item ids for every document of one block."""
    first, terms, ends, postings = (block[k] for k in ("first", "terms", "ends", "postings"))
    bounds = np.append(0, ends)
    # Vocabulary place -> postings of this block; the last entry stands for "no word here".
    place = np.searchsorted(terms, windows.vocabulary)
    there = np.append(terms, 0)[place] == windows.vocabulary if len(terms) else np.zeros(len(place), bool)
    possible = (np.append(there, True)[windows.terms]).all(axis=1)
    total = int(first[-1])
    change = np.zeros(total + 1, np.int64)
    exact: dict[int, set] = {}
    near: dict[int, set] = {}
    for w in np.flatnonzero(possible):
        row = windows.terms[w][windows.terms[w] >= 0]
        lists = [postings[bounds[place[t]] : bounds[place[t] + 1]] for t in row]
        places = np.arange(len(row), dtype=np.int64)
        for found, allowed in ((exact, 0), (near, slop)):
            if allowed == 0 and found is near:
                continue
            starts, doc = _starts(lists, places, allowed, first)
            for d in np.unique(doc):
                found.setdefault(int(d), set()).add(windows.items[windows.item[w]])
            if found is exact:
                np.add.at(change, starts, 1)
                np.add.at(change, starts + len(row), -1)
    hit = np.append(np.cumsum(change[:-1]) > 0, False)
    edge = np.append(False, hit[:-1]) != hit
    edge[first[:-1]] |= hit[first[:-1]]
    out = {"spans": [], "items": [], "near_items": []}
    for d in range(len(first) - 1):
        spans = []
        if d in exact:
            a, b = int(first[d]), int(first[d + 1])
            cuts = np.append(np.flatnonzero(edge[a:b]), b - a)
            spans = [{"begin": int(x), "end": int(y)} for x, y in zip(cuts, cuts[1:]) if hit[a + x]]
        out["spans"].append(spans)
        out["items"].append(sorted(exact.get(d, ())))
        out["near_items"].append(sorted(exact.get(d, set()) | near.get(d, set())))
    return out


def search_index(index: DataFrame, windows: Windows, slop: int = 0) -> DataFrame:
    """Per document: its block and place there, its number of words, the word spans that windows cover, and the items found.

    ``items`` have a window that stands in the document word for word. ``near_items`` also
    have those whose window's words all stand within ``slop`` words of their places.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                ids = one.column("doc_id").flatten()
                block = {k: one.column(k).flatten().to_numpy() for k in ("first", "ends", "postings")}
                block["terms"] = one.column("terms").flatten().to_numpy().view(np.uint64)
                found = _search(block, windows, slop)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), one.column("block")[0].as_py()), pa.int64()), pa.array(np.arange(len(ids)), pa.int32()),
                     ids, pa.array(np.diff(block["first"]), pa.int64()),
                     pa.array(found["spans"], pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))),
                     pa.array(found["items"], pa.list_(pa.string())), pa.array(found["near_items"], pa.list_(pa.string()))],
                    ["block", "place", "doc_id", "n_words", "spans", "items", "near_items"])

    return index.mapInArrow(search, MATCH_SCHEMA)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = 13, slop: int = 0) -> DataFrame:
    """Search every document for every window of ``size`` words of the benchmark's items.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. Words hold letters, digits and all non-ASCII characters; A-Z count as a-z.
    Returns one row per document row: doc_id, n_words, n_hit (words inside any occurrence),
    items and near_items (ids as sorted strings). Null texts have no words; an item without
    words or without item_id is never found. Repeated items count once.

    The benchmark is the set of search terms and is held by every task, in passes of at most
    :data:`PASS_BYTES`; documents are never gathered.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("item_id is not null and text is not null")
    size_bytes = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = max(1, math.ceil(size_bytes / PASS_BYTES))
    parts, index = [], None
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        windows = item_windows([r[0] for r in rows], [r[1] for r in rows], size)
        if index is None:
            index = stored(build_index(docs, windows.vocabulary if passes == 1 else None), "decontamination")
        parts.append(search_index(index, windows, slop))
    found = parts[0]
    if passes > 1:
        for part in parts[1:]:
            found = found.unionByName(part)
        merged = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("spans", "items", "near_items")]
        found = found.groupBy("block", "place", "doc_id", "n_words").agg(*merged)
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, s: F.struct((acc["n"] + F.greatest(s["end"] - F.greatest(s["begin"], acc["end"]), F.lit(0))).alias("n"),
                                F.greatest(acc["end"], s["end"]).alias("end")), lambda acc: acc["n"].cast("long"))
    return found.select("doc_id", "n_words", covered.alias("n_hit"), "items", "near_items")


#: A document is contaminated if benchmark windows cover a twentieth of its words or more.
CONTAMINATED = "n_hit > 0 and 20 * n_hit >= n_words"


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and which items."""
    found = find_benchmark(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"), slop=2)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), F.expr(CONTAMINATED).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))
