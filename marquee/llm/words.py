"""Words of a batch of texts as arrays: positions, owning row and a 64-bit hash of each word.

Texts arrive as Arrow string arrays. Their UTF-8 bytes are classified through a 256-entry
table, so a word is a run of word bytes and no regular expression or Python string per word
is needed. Every function here works on one bounded batch inside a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes that end a word when words are separated by white space: space and \x09 to \x0D.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes that end a word when words hold letters, digits and every non-ASCII character.
NOT_ALPHANUMERIC = np.ones(256, dtype=bool)
NOT_ALPHANUMERIC[0x30:0x3A] = NOT_ALPHANUMERIC[0x41:0x5B] = NOT_ALPHANUMERIC[0x61:0x7B] = False
NOT_ALPHANUMERIC[0x80:] = False

#: Maps A-Z to a-z and keeps every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

#: Texts are worked on in slices of about this many bytes, whatever the batch size.
SLICE_BYTES = 1 << 20

_RNG = np.random.default_rng(20240917)
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES[LOWER]
_BASE = 0x9E3779B97F4A7C15
_PLACES = _RNG.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Words(NamedTuple):
    """Words in reading order. ``first`` has, per row, the index of its first word, and one more entry.

    ``begin`` and ``end`` are places in the bytes of all texts.
    """

    row: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and, per text, where it starts, with one more entry; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.empty(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text; one long text stands alone."""
    if batch.num_rows == 0:
        return
    _, at = text_bytes(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + limit, side="right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


@lru_cache(maxsize=1)
def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number modulo 2**64, and of its inverse."""
    powers = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.full(n, base, np.uint64)
        table[0] = 1
        powers.append(np.multiply.accumulate(table))
    return powers[0], powers[1]


def hash_words(texts: pa.Array, ends_word: np.ndarray = SPACES, lower: bool = True,
               begins_word: Callable[[np.ndarray], np.ndarray] | None = None) -> Words:
    """Split texts at the bytes marked in ``ends_word`` and hash each word's (lower-cased) bytes.

    ``begins_word`` marks bytes, given all of them, at which a word is cut in two.

    The hash of a word is a difference of two running sums of byte values times powers of an
    odd number, shifted back to the word's start, so its cost doesn't depend on word lengths.
    """
    data, at = text_bytes(texts)
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~ends_word[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cuts = np.flatnonzero(begins_word(data) & inside[:-1]) if begins_word and len(data) else []
    opens[cuts] = True
    begins = at[:-1][at[:-1] < at[1:]]
    opens[begins] = inside[begins]
    starts = np.flatnonzero(opens)
    first = np.searchsorted(starts, at)
    if not len(starts):
        return Words(np.empty(0, np.int64), np.empty(0, np.uint64), first, starts, starts)
    closes = ~inside
    closes[1:] &= inside[:-1]
    closes[cuts] = inside[np.asarray(cuts, np.int64) - 1] if len(cuts) else False
    closes[0] = False
    closes[begins[1:]] |= inside[begins[1:] - 1]
    ends = np.flatnonzero(closes)
    power, inverse = _power_tables(1 << max(SLICE_BYTES.bit_length(), len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * power[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return Words(np.repeat(np.arange(len(at) - 1), np.diff(first)), hashes, first, starts, ends)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of one row, and the index of each run's first word."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    at = np.flatnonzero(words.row[:n] == words.row[size - 1 :])
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total += words.hash[at + k] * _PLACES[k]
    return mix(total), at


def short_sequences(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For rows with some words but fewer than ``size``: a hash of their whole sequence, and the row."""
    count = np.diff(words.first)
    rows = np.flatnonzero((count > 0) & (count < size))
    total = count[rows].astype(np.uint64) * _PLACES[-1]
    for k in range(size - 1):
        there = count[rows] > k
        total[there] += words.hash[words.first[rows[there]] + k] * _PLACES[k]
    return mix(total), rows
