"""Token ids in compact files: adaptive context mixing drives a range coder.

Ids are coded in blocks of bounded length, each of which starts anew and has a checksum. For
every id, three predictions are mixed: the ids that followed the last two ids and the last id
before (order 2 and 1), each weighted by how often such predictions came true in this block,
and how often ids of each class stood in this block so far (order 0). The mixture gives the id's interval in one coding
step. Many blocks are coded side by side, one array element each.

Files are Parquet tables of segments, so any store that Spark writes to will do. A segment
holds whole documents: their ids, lengths, place in their part of the corpus, how often it uses
each token id, and coded blocks. Texts are tokenized and coded in one pass, so ids are never stored or moved uncoded.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marquee.llm.stage import documents, prepare, small
from marquee.llm.words import hash_words, slices, text_bytes
from marquee.sources.sinks import run_folder, write_table

#: Ids in a block, and blocks in a segment of short documents, which are coded side by side.
BLOCK, SEGMENT_BLOCKS = 2048, 2048
#: Classes of ids for order 0; bits of a class's frequency, of an id's place in its class, and of the mixing weights.
CLASSES, CLASS_BITS, PLACE_BITS, WEIGHT_BITS = 16, 10, 14, 6
#: Bits of the number of contexts that a block remembers, per order.
SLOT_BITS = 10
#: Cached words per worker; the cache starts anew when full.
CACHE = 600_000
#: Words given to the tokenizer in one text.
JOINED = 512

#: Bytes between words: space and line feed.
BLANKS = np.zeros(256, dtype=bool)
BLANKS[[0x20, 0x0A]] = True
MARKS = np.zeros(256, dtype=bool)
MARKS[list(b".,;:!?*$%&#")] = True
ASCII_LETTERS = np.zeros(256, dtype=bool)
ASCII_LETTERS[0x41:0x5B] = ASCII_LETTERS[0x61:0x7B] = True

_WORD, _WORD_MASK = np.uint64(32), np.uint64((1 << 32) - 1)
_ORDER_0_BITS = CLASS_BITS + PLACE_BITS
_TOTAL_BITS = np.uint64(_ORDER_0_BITS + WEIGHT_BITS)
_COLUMNS = {"part": pa.int32(), "start": pa.int64(), "n": pa.int64(), "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int32()),
            "used": pa.list_(pa.int32()), "counts": pa.list_(pa.int32()), "blocks": pa.list_(pa.binary()),
            "checksums": pa.list_(pa.int64())}
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77], np.uint32)

SEGMENT_SCHEMA = ("part int, start long, n long, doc_ids array<long>, lengths array<int>, used array<int>, counts array<int>, "
                  "blocks array<binary>, checksums array<long>")


class Classes(NamedTuple):
    """The class of each id, and the id's part of it."""

    of: np.ndarray
    begin: np.ndarray
    width: np.ndarray
    id_at: np.ndarray


def id_classes(used: np.ndarray, counts: np.ndarray) -> Classes:
    """Deal the ids of a segment, given in ascending order with their counts, out to classes of neighbours.

    Classes are about equally frequent, and none has more ids than it has places.
    """
    most, load = 1 << PLACE_BITS, counts / counts.sum() + 1 / len(used)
    own = np.minimum((np.cumsum(load) - load) * (CLASSES / 2), CLASSES - 1).astype(np.int64)
    if len(used) > CLASSES // 4 * most:
        raise ValueError(f"{len(used)} different ids are too many for {CLASSES} classes")
    size, whole = np.bincount(own, minlength=CLASSES), np.bincount(own, counts, CLASSES)
    width = 1 + (counts * ((most - size) / np.maximum(whole, 1))[own]).astype(np.int64)
    first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
    width[first] += most - np.add.reduceat(width, first)  # what rounding left over
    of, begin, wide = (np.zeros(int(used[-1]) + 1, np.int32) for _ in range(3))
    ends = np.cumsum(width)
    of[used], begin[used], wide[used] = own, (ends - width) % most, width
    id_at = np.zeros((CLASSES, most), np.int32)
    id_at[own[first]] = np.repeat(used, width).reshape(len(first), most)
    return Classes(of, begin, wide, id_at)


class _Mixer:
    """Predictions of order 1 and 2 (in this order) for many blocks, and the weights that they have earned.

    A cell holds the id that last followed a context, times four, plus how often in a row it
    did so (three at most). Weights are the rates at which predictions of this certainty came
    true, out of 256; what they leave goes to order 0, which never gets nothing. Order 0 is a
    running sum of class frequencies per block, which moves towards the class of each id.
    """

    def __init__(self, lanes: int, classes: Classes):
        self.classes, self.lanes, self.n = classes, np.arange(lanes, dtype=np.int32), lanes
        self.steps = np.arange(CLASSES + 1, dtype=np.int16)[:, None]
        self.sums = np.repeat(self.steps << CLASS_BITS >> (CLASSES.bit_length() - 1), lanes, axis=1)
        places = np.arange(2 * lanes).reshape(2, lanes)
        self.cells, self.first_cell = np.zeros(2 * lanes << SLOT_BITS, np.int32), places << SLOT_BITS
        self.rates, self.first_rate = np.tile(np.array([16, 96, 160, 208], np.int32), 2 * lanes), places * 4
        self.context = np.zeros((2, lanes), np.uint32)

    def predict(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For the first ``n`` blocks: the two ids predicted, their shares, and the weight of order 0."""
        self.at = self.first_cell[:, :n] + (self.context[:, :n] * _FACTORS[0] >> np.uint32(32 - SLOT_BITS))
        self.cell = self.cells[self.at]
        self.row = self.first_rate[:, :n] + (self.cell & 3)
        self.rate = self.rates[self.row]
        weights, whole = self.rate >> (8 - WEIGHT_BITS), 1 << WEIGHT_BITS
        weights[0] = (whole - weights[1]) * weights[0] >> WEIGHT_BITS
        self.guess = self.cell >> 2
        return self.guess, weights << _ORDER_0_BITS, whole - weights[0] - weights[1]

    def order_0(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each id's part of order 0 begins in its block, and how wide it is."""
        at = self.classes.of[ids] * self.n + self.lanes[: ids.shape[-1]]
        low = self.sums.take(at).astype(np.int32)
        share = self.sums.take(at + self.n) - low
        return (low << PLACE_BITS) + share * self.classes.begin[ids], share * self.classes.width[ids]

    def find(self, target: np.ndarray) -> np.ndarray:
        """The id in whose part of order 0 each target lies."""
        own = np.add.reduce(self.sums[1:, : len(target)] <= (target >> PLACE_BITS).astype(np.int16), axis=0, dtype=np.int32)
        at = own * self.n + self.lanes[: len(target)]
        low = self.sums.take(at).astype(np.int32)
        place = (target - (low << PLACE_BITS)) // (self.sums.take(at + self.n) - low)
        return self.classes.id_at.take((own << PLACE_BITS) + place)

    def learn(self, n: int, actual: np.ndarray) -> None:
        right = self.guess == actual
        self.rates[self.row] = self.rate + ((right * np.int32(255) - self.rate) >> 4)
        # Where the sums would go if this class came for ever; every class keeps a share.
        goals = (self.steps > self.classes.of[actual].astype(np.int16)) * np.int16((1 << CLASS_BITS) - CLASSES)
        goals += self.steps
        goals -= self.sums[:, :n]
        goals >>= 5
        self.sums[:, :n] += goals
        self.cells[self.at] = np.where(right, np.minimum(self.cell + 1, self.cell | 3), actual << 2)
        last = actual.astype(np.uint32) + np.uint32(1)
        self.context[1, :n] = self.context[0, :n] * _FACTORS[1] + last
        self.context[0, :n] = last


def _interval(ids: np.ndarray, mixer: _Mixer, guess: np.ndarray, shares: np.ndarray,
              general: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each id's part of the mixture begins, and how wide it is."""
    first, size = mixer.order_0(ids)
    begin = first * general + (shares * (guess < ids)).sum(axis=0, dtype=np.int32)
    width = size * general + (shares * (guess == ids)).sum(axis=0, dtype=np.int32)
    return begin, width


def _find(target: np.ndarray, mixer: _Mixer, guess: np.ndarray, shares: np.ndarray, general: np.ndarray) -> np.ndarray:
    """The id whose interval holds ``target``: take out the predictions' shares, then look up order 0."""
    begins, swap = mixer.order_0(guess)[0] * general, guess[0] > guess[1]
    for one, share in ((np.where(swap, begins[1], begins[0]), np.where(swap, shares[1], shares[0])),
                       (np.where(swap, begins[0], begins[1]), np.where(swap, shares[0], shares[1]))):
        target = target - np.minimum(np.maximum(target - one, 0), share)
    return mixer.find(target // general)


def _by_length(sizes: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the blocks from the longest to the shortest, their sizes, and how many reach each step."""
    order = np.argsort(-np.array(sizes, np.int64), kind="stable")
    sizes = np.array(sizes, np.int64)[order]
    return order, sizes, np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)))


def encode_blocks(blocks: list[np.ndarray], classes: Classes) -> list[bytes]:
    """Code each block of ids by itself, all of them side by side."""
    order, sizes, reach = _by_length([len(b) for b in blocks])
    ids = np.zeros((len(reach), len(blocks)), np.int32)
    for lane, k in enumerate(order):
        ids[: sizes[lane], lane] = blocks[k]
    mixer = _Mixer(len(blocks), classes)
    low, width = np.zeros(len(blocks), np.uint64), np.full(len(blocks), 2**64 - 1, np.uint64)
    out, used = np.zeros((len(blocks), len(ids) + 1), np.uint32), np.zeros(len(blocks), np.int64)
    for step, n in enumerate(reach.tolist()):
        actual = ids[step, :n]
        begin, share = _interval(actual, mixer, *mixer.predict(n))
        mixer.learn(n, actual)
        unit = width[:n] >> _TOTAL_BITS
        low[:n] += unit * begin.astype(np.uint64)
        width[:n] = unit * share.astype(np.uint64)
        going = np.flatnonzero(width[:n] <= _WORD_MASK)
        if len(going):
            out[going, used[going]] = low[going] >> _WORD
            used[going] += 1
            _widen(low, width, going)
    out[np.arange(len(blocks)), used] = (low + _WORD_MASK) >> _WORD  # the interval's first value that ends in zeros
    coded: list[bytes] = [b""] * len(blocks)
    for lane, k in enumerate(order):
        coded[k] = out[lane, : used[lane] + 1].astype("<u4").tobytes()
    return coded


def _widen(low: np.ndarray, width: np.ndarray, going: np.ndarray) -> None:
    """Drop the leading word of narrow intervals; one that crosses a border is cut there to settle the word."""
    start = low[going]
    room = (~start & _WORD_MASK) + np.uint64(1)
    width[going] = np.minimum(width[going], room) << _WORD
    low[going] = start << _WORD


def decode_blocks(coded: list[bytes], sizes: list[int], classes: Classes) -> list[np.ndarray]:
    """The ids of each block, of which there are ``sizes``."""
    order, count, reach = _by_length(sizes)
    words = np.zeros((len(coded), max([len(x) // 4 for x in coded] + [len(reach)]) + 3), np.uint32)
    for lane, k in enumerate(order):
        words[lane, : len(coded[k]) // 4] = np.frombuffer(coded[k], "<u4")
    mixer, used = _Mixer(len(coded), classes), np.full(len(coded), 2)
    low, width = np.zeros(len(coded), np.uint64), np.full(len(coded), 2**64 - 1, np.uint64)
    value = words[:, 0].astype(np.uint64) << _WORD | words[:, 1]
    ids = np.zeros((len(reach), len(coded)), np.int32)
    most = np.uint64((1 << int(_TOTAL_BITS)) - 1)
    for step, n in enumerate(reach.tolist()):
        mixed = mixer.predict(n)
        unit = width[:n] >> _TOTAL_BITS
        target = np.minimum((value[:n] - low[:n]) // unit, most).astype(np.int32)
        actual = ids[step, :n] = _find(target, mixer, *mixed)
        begin, share = _interval(actual, mixer, *mixed)
        mixer.learn(n, actual)
        low[:n] += unit * begin.astype(np.uint64)
        width[:n] = unit * share.astype(np.uint64)
        going = np.flatnonzero(width[:n] <= _WORD_MASK)
        if len(going):
            value[going] = value[going] << _WORD | words[going, used[going]]
            used[going] += 1
            _widen(low, width, going)
    out: list[np.ndarray] = [np.empty(0, np.int32)] * len(coded)
    for lane, k in enumerate(order):
        out[k] = ids[: count[lane], lane]
    return out


class _Ids:
    """Ids of words. Words between blanks are encoded apart, as no token crosses a blank.

    Known words are found by a 64-bit hash of their bytes, all words of a batch at once, and
    their ids are copied from one array. Only new words are handled one by one. Where the
    tokenizer ignores the case of letters and parts them from punctuation, so does the look-up.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.ends_word[[k for token, k in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        one, two, both = (self._packed(x) for x in ("word", ".,", "Word.,"))
        self.by_letters = one + two == both
        self._forget()

    def _packed(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _forget(self) -> None:
        self.hashes, self.begins, self.sizes = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text begins there, with one more entry."""
        words = hash_words(texts, BLANKS, self.by_letters, _punctuation if self.by_letters else None)
        found, place = np.unique(words.hash, return_inverse=True)
        if max(len(self.hashes) + len(found), len(self.ids) // 8) > CACHE:
            self._forget()
        at = np.searchsorted(self.hashes, found)
        new = np.flatnonzero(np.append(self.hashes, 0)[at] != found) if len(self.hashes) else np.arange(len(found))
        if len(new):
            some = np.empty(len(found), np.int64)
            some[place] = np.arange(len(place))  # any word with this hash
            data, some = text_bytes(texts)[0].tobytes(), some[new]
            learned = self._learn([data[a:b].decode() for a, b in zip(words.begin[some].tolist(), words.end[some].tolist())])
            sizes = np.fromiter(map(len, learned), np.int64, len(learned)) // 4
            self.begins = np.insert(self.begins, at[new], len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes = np.insert(self.sizes, at[new], sizes)
            self.hashes = np.insert(self.hashes, at[new], found[new])
            self.ids = np.append(self.ids, np.frombuffer(b"".join(learned), "<u4"))
            at = np.searchsorted(self.hashes, found)
        known = at[place]
        ends = np.append(0, np.cumsum(self.sizes[known]))
        shift = np.repeat(self.begins[known] - ends[:-1], self.sizes[known])
        return self.ids[shift + np.arange(ends[-1])], ends[words.first]

    def _learn(self, words: list[str]) -> list[bytes]:
        """Packed ids of new words. Plain ones are given to the tokenizer many at a time, as each ends in one word end."""
        packed, plain, other = [b""] * len(words), [], []
        for k, word in enumerate(words):
            (plain if _plain(word) else other).append(k)
        groups = [plain[k : k + JOINED] for k in range(0, len(plain), JOINED)]
        texts = [" ".join([words[k] for k in group]) for group in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(group):
                data, ends = ids.tobytes(), (4 * ends).tolist()
                for k, a, b in zip(group, [0, *ends], ends):
                    packed[k] = data[a:b]
            else:
                other += group
        for k, found in zip(other, self.tokenizer.encode_batch_fast([words[k] for k in other], add_special_tokens=False)):
            packed[k] = np.array(found.ids, "<u4").tobytes()
        return packed


def _plain(word: str) -> bool:
    """Whether a word is made of Latin letters alone."""
    return word.isalpha() and (word.isascii() or max(word) < "\u0250")


def _punctuation(data: np.ndarray) -> np.ndarray:
    """Marks punctuation that follows a Latin letter, where tokens always end."""
    letter = ASCII_LETTERS[data]
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # all but the signs for times and divided by
    marks = MARKS[data]
    marks[1:] &= letter[:-1]
    marks[0] = False
    return marks


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> _Ids:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
    return _Ids(path)


class _Segment(NamedTuple):
    start: int
    doc_ids: list[int | None]
    lengths: list[int]
    ids: np.ndarray


def _segments(batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int) -> Iterator[_Segment]:
    """Tokenize texts in their order; a segment ends with the document that fills its blocks."""
    start, doc_ids, lengths, found, size = 0, [], [], [], 0
    for batch in chain.from_iterable(slices(whole, "text") for whole in batches):
        ids, at = _tokenizer(tokenizer_path).encode(batch.column("text"))
        ids = np.insert(ids, at[1:], end_id)
        at = at + np.arange(len(at))
        begin = 0
        for row, (doc_id, end) in enumerate(zip(batch.column("doc_id").to_pylist(), at[1:].tolist())):
            doc_ids.append(doc_id)
            lengths.append(end - int(at[row]))
            size += lengths[-1]
            if size >= SEGMENT_BLOCKS * BLOCK:
                yield _Segment(start, doc_ids, lengths, np.concatenate([*found, ids[begin:end]]))
                start, begin = start + size, end
                doc_ids, lengths, found, size = [], [], [], 0
        found.append(ids[begin:])
    if doc_ids:
        yield _Segment(start, doc_ids, lengths, np.concatenate(found))


def _coded(part: int, segment: _Segment) -> pa.RecordBatch:
    """A row of the segment table."""
    used, counts = np.unique(segment.ids, return_counts=True)
    blocks = [segment.ids[k : k + BLOCK] for k in range(0, len(segment.ids), BLOCK)]
    row = {"part": part, "start": segment.start, "n": len(segment.ids), "doc_ids": segment.doc_ids, "lengths": segment.lengths,
           "used": used, "counts": counts, "blocks": encode_blocks(blocks, id_classes(used, counts)),
           "checksums": [zlib.crc32(b.tobytes()) for b in blocks]}
    return pa.RecordBatch.from_arrays([pa.array([row[name]], kind) for name, kind in _COLUMNS.items()], list(_COLUMNS))


def write_ids(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Write the ids of every text, each followed by ``end_id``, to ``path`` in ascending doc_id order.

    ``docs`` needs doc_id (long) and text; other columns are ignored. Null text is empty; rows
    without doc_id come first; rows that repeat a doc_id stand side by side. The documents are
    dealt out by ranges of doc_id and sorted range by range, so no task holds all of them. Next
    to the segments, ``path`` holds the place of each range.
    """
    spark = prepare(docs.sparkSession)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None or not first.num_rows:
            return
        part = first.column("part")[0].as_py()
        for segment in _segments(chain([first], batches), tokenizer_path, end_id):
            yield _coded(part, segment)

    order = ["doc_id", F.xxhash64("text")]
    ranges = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    write_table(ranges.withColumn("part", F.spark_partition_id()).mapInArrow(code, SEGMENT_SCHEMA), f"{path}/segments")
    parts = spark.read.parquet(f"{path}/segments").groupBy("part").agg(F.sum("n").alias("n"))
    write_table(parts.select("part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("before")), f"{path}/parts")


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """The ids written to ``path``: doc_id, start (ids of all documents before it), n, ids (packed).

    Raises an error where a block doesn't match its checksum.
    """
    prepare(spark)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, 1) for whole in batches for k in range(whole.num_rows)):
            classes = id_classes(*(batch.column(x).flatten().to_numpy() for x in ("used", "counts")))
            lengths = batch.column("lengths").to_pylist()
            total = sum(lengths[0])
            sizes = [min(BLOCK, total - k) for k in range(0, total, BLOCK)]
            blocks = [x.astype("<u4").tobytes() for x in decode_blocks(batch.column("blocks")[0].as_py(), sizes, classes)]
            if [zlib.crc32(x) for x in blocks] != batch.column("checksums").flatten().to_pylist():
                raise ValueError("a block of token ids is damaged")
            data, n = b"".join(blocks), np.concatenate(lengths).astype(np.int64)
            ends = np.cumsum(n)
            within = np.concatenate([np.cumsum(row) - row for row in lengths])
            start = np.repeat(batch.column("start").to_numpy(), [len(row) for row in lengths]) + within
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_ids").flatten(), pa.array(start, pa.int64()), pa.array(n, pa.int64()),
                 pa.array([data[4 * (e - k) : 4 * e] for e, k in zip(ends.tolist(), n.tolist())], pa.binary())],
                ["doc_id", "start", "n", "ids"])

    placed = (spark.read.parquet(f"{path}/segments").join(small(spark.read.parquet(f"{path}/parts")), "part")
              .select("doc_ids", "lengths", "used", "counts", "blocks", "checksums", (F.col("start") + F.col("before")).alias("start")))
    return placed.mapInArrow(run, "doc_id long, start long, n long, ids binary")


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and list each document's place and checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = run_folder(spark, "token-ids")
    write_ids(documents(spark, data_dir), path, tokenizer, 2)
    return read_ids(spark, path).select("doc_id", "start", F.col("n").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
