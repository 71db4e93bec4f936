"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

Texts are cut into pieces without a regular expression. Each character gets a class, each
class is a function from state to next state of a small automaton, and such functions
compose associatively. A scan over compositions therefore gives the state before every
character of a whole batch at once, and a piece begins wherever the automaton starts anew.
Pieces repeat a lot, so their merged ids are cached.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.stage import documents, prepare
from marquee.llm.words import slices, text_bytes

#: Characters that count as white space in the split pattern.
WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

#: Character classes. A blank that ends a run of white space before another character JOINS
#: the piece after it; other white space at such an end stands ALONE. An apostrophe that can
#: open a contraction is SHORT or LONG by the number of letters after it ('s, 're).
LETTER, NUMBER, OTHER, SPACE, JOINS, ALONE, SHORT, LONG, BREAK = range(9)

#: States: what the current piece holds so far, and how many letters a contraction still takes.
START, LETTERS, NUMBERS, OTHERS, SPACES, BLANK, ONE_MORE, TWO_MORE = range(8)

#: Cached pieces per worker; the cache starts anew when full.
CACHE = 400_000


def _next_state(state: int, kind: int) -> int:
    if kind == BREAK:
        return START
    if kind in (JOINS, ALONE, SPACE):
        return {JOINS: BLANK, ALONE: START, SPACE: SPACES}[kind]
    if state in (ONE_MORE, TWO_MORE):
        return state - 1 if state == TWO_MORE else START
    if kind in (SHORT, LONG) and state not in (OTHERS, BLANK):
        return ONE_MORE if kind == SHORT else TWO_MORE
    return {LETTER: LETTERS, NUMBER: NUMBERS}.get(kind, OTHERS)


def _continues(state: int, kind: int) -> bool:
    """Whether a character of this class belongs to the piece before it."""
    if kind in (LETTER, NUMBER, OTHER, SHORT, LONG):
        own = {LETTER: LETTERS, NUMBER: NUMBERS}.get(kind, OTHERS)
        return state in (own, BLANK) or kind == LETTER and state in (ONE_MORE, TWO_MORE)
    return kind == SPACE and state == SPACES


@lru_cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Function number of each class, compositions, values at START, and the continue table."""
    functions = [tuple(_next_state(s, kind) for s in range(8)) for kind in range(9)]
    known = {f: k for k, f in enumerate(dict.fromkeys([tuple(range(8)), *functions]))}
    todo = list(known)
    for f in todo:
        for g in functions:
            h = tuple(g[x] for x in f)
            if h not in known:
                known[h] = len(known)
                todo.append(h)
    compose = np.array([[known.setdefault(tuple(g[x] for x in f), len(known)) for g in todo] for f in todo], np.uint8)
    return (np.array([known[f] for f in functions], np.uint8), compose, np.array([f[START] for f in todo], np.uint8),
            np.array([[_continues(s, kind) for kind in range(9)] for s in range(8)]))


def scan(functions: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """Running compositions of all functions up to each place.

    Blocks are composed side by side, then the blocks' totals are scanned the same way and
    put before each block's own results.
    """
    n, width = len(functions), 64
    if n <= width:
        out = functions.copy()
        for k in range(1, n):
            out[k] = compose[out[k - 1], functions[k]]
        return out
    padded = np.zeros(-(-n // width) * width, np.uint8)  # function 0 changes no state
    padded[:n] = functions
    blocks = np.ascontiguousarray(padded.reshape(-1, width).T)
    for k in range(1, width):
        blocks[k] = compose[blocks[k - 1], blocks[k]]
    before = np.append(np.uint8(0), scan(blocks[-1].copy(), compose)[:-1])
    return compose[before[None, :], blocks].T.reshape(-1)[:n]


@lru_cache
def _classes() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for every code point."""
    table = np.array([{"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], OTHER)
                      for c in range(0x110000)], np.uint8)
    table[WHITE] = SPACE
    return table


def piece_starts(joined: str, breaks: np.ndarray) -> np.ndarray:
    """Where pieces begin in texts that are joined by one character each, at the places ``breaks``."""
    points = np.append(np.frombuffer(joined.encode("utf-32-le"), np.uint32), [0, 0]).astype(np.uint32)
    kinds = _classes()[points]
    kinds[breaks] = kinds[len(joined) :] = BREAK
    points[breaks] = 0
    here, then, after = points[:-2], points[1:-1], points[2:]
    run_ends = (kinds[:-2] == SPACE) & (kinds[1:-1] != SPACE) & (kinds[1:-1] != BREAK)
    quote = here == ord("'")
    short = quote & np.isin(then, [ord(c) for c in "stmd"])
    long = quote & np.logical_or.reduce([(then == ord(a)) & (after == ord(b)) for a, b in ("re", "ve", "ll")])
    kinds = kinds[:-2]
    kinds[run_ends] = np.where(here[run_ends] == ord(" "), JOINS, ALONE)
    kinds[short], kinds[long] = SHORT, LONG
    numbers, compose, at_start, continues = _automaton()
    before = np.append(np.uint8(START), at_start[scan(numbers[kinds], compose)][:-1])
    return np.flatnonzero(~continues[before, kinds] & (kinds != BREAK))


@lru_cache(maxsize=2)
def load_ranks(path: str) -> tuple[dict[bytes, int], list[bytes]]:
    """Token bytes to id, and back, from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return ranks, tokens


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Join the neighbours whose union has the lowest rank, leftmost first, until none has one.

    A heap holds candidate pairs, so the cost of a long piece stays near linear.
    """
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    end, left = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[piece[k : k + 2]], k, k + 2) for k in range(n - 1) if piece[k : k + 2] in ranks]
    heapify(heap)
    while heap:
        _, start, stop = heappop(heap)
        middle = end[start]
        if middle <= start or middle >= n or end[middle] != stop:
            continue  # one of the two has changed since
        end[start], end[middle] = stop, -1
        if stop < n:
            left[stop] = start
            rank = ranks.get(piece[start : end[stop]])
            if rank is not None:
                heappush(heap, (rank, start, end[stop]))
        if start:
            rank = ranks.get(piece[left[start] : stop])
            if rank is not None:
                heappush(heap, (rank, left[start], stop))
    out, at = [], 0
    while at < n:
        out.append(ranks[piece[at : end[at]]])
        at = end[at]
    return out


class _Pieces(dict):
    """Piece to its packed ids; pieces not seen yet are merged and kept."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHE:
            self.clear()
        ids = array("I", merge_pairs(piece.encode(), self.ranks)).tobytes()
        if len(piece) <= 64:
            self[piece] = ids
        return ids


@lru_cache(maxsize=1)
def _pieces(path: str) -> _Pieces:
    return _Pieces(load_ranks(path)[0])


def encode_texts(texts: list[str], path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and where each text's ids start, with one more entry."""
    joined = "\n".join([*texts, ""])
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    breaks = np.cumsum(lengths + 1) - 1
    starts = piece_starts(joined, breaks)
    stops = np.sort(np.append(starts, breaks))
    stops = stops[np.searchsorted(stops, starts, side="right")]
    packed = list(map(_pieces(path).__getitem__, map(joined.__getitem__, map(slice, starts.tolist(), stops.tolist()))))
    sizes = np.append(0, np.cumsum(np.fromiter(map(len, packed), np.int64, len(packed)) // 4))
    first = np.append(0, np.searchsorted(starts, breaks))
    return np.frombuffer(b"".join(packed), np.uint32), sizes[first]


def encode(docs: DataFrame, ranks_path: str, check: bool = False) -> DataFrame:
    """Encode every text: doc_id, ids, and ends, the byte offset where each token ends in the UTF-8 text.

    ``ranks_path`` names a tiktoken rank file that every worker can open. ``docs`` needs
    doc_id and text; other columns are ignored. One row comes back for each row given. Null
    and empty text have no ids. Special tokens in a text are ordinary text. With ``check``, all
    ids are decoded again, and an error is raised where that doesn't give back the text.
    """
    prepare(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = load_ranks(ranks_path)[1]
        sizes = np.fromiter(map(len, tokens), np.int64)
        for whole in batches:
            for batch in slices(whole, "text"):
                ids, first = encode_texts(batch.column("text").fill_null("").to_pylist(), ranks_path)
                ends = np.append(0, np.cumsum(sizes[ids]))
                if check:
                    data, at = text_bytes(batch.column("text"))
                    if (ends[first] != at).any() or b"".join(map(tokens.__getitem__, ids.tolist())) != data.tobytes():
                        raise ValueError("token ids don't decode to the text that they were made from")
                ends = ends[1:] - np.repeat(ends[first[:-1]], np.diff(first))
                at = pa.array(first, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.ListArray.from_arrays(at, pa.array(ids.view(np.int32))),
                     pa.ListArray.from_arrays(at, pa.array(ends, pa.int32()))], ["doc_id", "ids", "ends"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, ends array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Bring ids back to bytes: doc_id, n_tokens, ids_sha256 (over 32-bit little-endian ids) and data."""
    prepare(encoded.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = load_ranks(ranks_path)[1]
        for batch in batches:
            ids = [x.values.to_numpy() for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([sha256(x.tobytes()).hexdigest() for x in ids]),
                 pa.array([b"".join(map(tokens.__getitem__, x.tolist())) for x in ids], pa.binary())],
                ["doc_id", "n_tokens", "ids_sha256", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, data binary")


def default_ranks() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the number of tokens, a digest of the ids, and one of the bytes that they decode to."""
    path = default_ranks()
    decoded = decode(encode(documents(spark, data_dir), path), path)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("data", 256).alias("decoded_sha256"))
