"""Token counts of greedy longest-match word pieces, in one pass over each word.

A trie of the vocabulary gets failure links. Where no piece goes on with the next character,
the link leads to the longest start of a later piece that is still open, and a precomputed
number says how many pieces were completed on the way. So a word's count needs each character
once and builds no piece.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marquee.llm.stage import documents, prepare
from marquee.llm.words import slices

#: Marks a piece that begins a word.
WORD_START = "▁"
#: Counts kept per worker; the cache starts anew when full.
CACHE = 500_000
ROOT = 0


class PieceCounter:
    """Greedy piece counts for the words of a vocabulary with byte fallback.

    A word is read with ``▁`` before it. A character that no piece covers counts as its UTF-8 bytes.
    """

    def __init__(self, pieces: Iterable[str]):
        self.next: list[dict[str, int]] = [{}]
        ends = set()
        for piece in (WORD_START, *pieces):
            node = ROOT
            for char in piece:
                node = self.next[node].setdefault(char, len(self.next))
                if node == len(self.next):
                    self.next.append({})
            if piece:
                ends.add(node)
        self.link = [ROOT] * len(self.next)
        self.popped = [0] * len(self.next)
        queue = deque((ROOT, char, node) for char, node in self.next[ROOT].items())
        while queue:
            parent, char, node = queue.popleft()
            if node in ends:
                self.popped[node] = 1
            elif parent == ROOT:
                self.popped[node] = len(char.encode())
            else:
                self.link[node], self.popped[node] = self._follow(self.link[parent], char, self.popped[parent])
            queue.extend((node, c, child) for c, child in self.next[node].items())

    def _follow(self, node: int, char: str, count: int) -> tuple[int, int]:
        """From ``node``, take failure links until ``char`` can go on, or add its bytes if no piece begins with it."""
        while char not in self.next[node]:
            if node == ROOT:
                return ROOT, count + len(char.encode())
            count += self.popped[node]
            node = self.link[node]
        return self.next[node][char], count

    def count(self, word: str) -> int:
        """The number of pieces of a word; 0 for none."""
        if not word:
            return 0
        node, count = self.next[ROOT][WORD_START], 0
        for char in word:
            node, count = self._follow(node, char, count)
        while node != ROOT:
            count += self.popped[node]
            node = self.link[node]
        return count


class _Counts(dict):
    def __init__(self, counter: PieceCounter):
        super().__init__()
        self.counter = counter

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE:
            self.clear()
        self[word] = n = self.counter.count(word.decode())
        return n


@lru_cache(maxsize=1)
def _counts(path: str) -> _Counts:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return _Counts(PieceCounter(model.id_to_piece(i) for i in ids
                                if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))))


def count_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Words and greedy word pieces of every text: doc_id, n_words, n_tokens.

    ``model_path`` names a sentencepiece model with byte fallback that every worker can open; its
    pieces are the vocabulary. Words end at ASCII white space. ``docs`` needs doc_id and text; other columns
    are ignored. One row comes back for each row given. Null and empty text have no words.
    """
    prepare(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counts(model_path)
        for whole in batches:
            for batch in slices(whole, "text"):
                words = [x.split() for x in batch.column("text").fill_null("").cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(map(len, words), pa.int64()),
                     pa.array((sum(map(counts.__getitem__, w)) for w in words), pa.int64())],
                    ["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with the vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return count_pieces(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
