"""Group spelling variants of a corpus's words through an index of variable-length grams.

1. Words are counted over all texts.
2. All grams of the words are counted, and only frequent ones are kept as a dictionary. It is
   bounded: the more words there are, the more often a gram must occur.
3. A word is cut into one gram per position: the shortest one there that isn't frequent. Such a
   gram depends on its own letters only, so an edit changes no gram but those that cover it.
4. The most grams that cover one letter bound what an edit can change. Of that many grams and
   one more, the rarest ones first, one survives any edit. So two words that are one edit apart
   agree in such a gram at the same place, and only these short lists are merged.
5. Words that meet are verified by their edit distance.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.stage import prepare, stored
from marquee.llm.words import slices

#: Letters of a word.
LETTERS = "A-Za-zÀ-ÿ"
#: Shortest and longest grams; frequent grams in the dictionary at most.
SHORTEST, LONGEST, DICTIONARY = 3, 8, 50_000
#: Distinct words or grams that a task counts before it passes them on.
COUNTED = 500_000


def _counted(found: Iterator[list[str]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Sum up lists of strings; a bounded number of distinct ones is held at a time."""
    counts: Counter[str] = Counter()
    for some in found:
        counts.update(some)
        if len(counts) >= COUNTED:
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names)
            counts.clear()
    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names)


def count_words(docs: DataFrame, min_chars: int = 7, min_count: int = 2) -> DataFrame:
    """Words of at least ``min_chars`` letters that occur ``min_count`` times or more: word, n.

    A word is a longest run of Latin letters, with A-Z in lower case. Null text has none.
    """
    prepare(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        long_runs = re.compile(f"[{LETTERS}]{{{min_chars},}}")
        texts = (text for whole in batches for batch in slices(whole, "text") for text in batch.column("text").to_pylist())
        return _counted((long_runs.findall(text) for text in texts if text), ["word", "n"])

    lower = F.translate("word", string.ascii_uppercase, string.ascii_lowercase).alias("word")
    return (docs.select("text").mapInArrow(count, "word string, n long").groupBy(lower)
            .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _marked(word: str) -> str:
    return f"^{word}$"


def frequent_grams(words: DataFrame, size: int = DICTIONARY) -> dict[str, int]:
    """The grams that make up more than one in ``size`` of all grams of all words, with their counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = (_marked(word) for batch in batches for word in batch.column("word").to_pylist())
        return _counted(([x[p : p + q] for q in range(SHORTEST, LONGEST) for p in range(len(x) - q + 1)] for x in marked),
                        ["gram", "n"])

    grams = stored(words.select("word").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n")),
                   "spelling")
    total = grams.agg(F.sum("n")).first()[0] or 0
    return dict(grams.where(F.col("n") * size > total).collect())  # at most ``size`` rows


def cut(word: str, longest: int, frequent: dict[str, int]) -> list[tuple[int, str]]:
    """One gram for each place of the marked word: the shortest that isn't frequent, or ``longest`` letters.

    A place without room for such a gram has none.
    """
    word, grams = _marked(word), []
    for place in range(len(word) - SHORTEST + 1):
        end = place + SHORTEST
        while end - place < longest and word[place:end] in frequent:
            end += 1
        if end <= len(word):
            grams.append((place, word[place:end]))
    return grams


def enough_grams(word: str, longest: int, frequent: dict[str, int]) -> list[tuple[int, str]]:
    """The rarest grams of a word, one more than an edit can change: at least one survives any edit."""
    grams = cut(word, longest, frequent)
    covered = [0] * (len(word) + 3)
    for place, gram in grams:
        covered[place] += 1
        covered[place + len(gram)] -= 1
    most = total = 0
    for place, change in enumerate(covered[: len(word) + 1]):
        total += change
        most = max(most, total if place else 0)
    grams.sort(key=lambda x: (frequent.get(x[1], 0), x[1], x[0]))
    return grams[: most + 1]


def _letters(word: str) -> int:
    """A bit for each letter that occurs an odd number of times; one edit changes two bits at most."""
    bits = 0
    for letter in word:
        bits ^= 1 << (ord(letter) * 37 % 61)
    return bits


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter: a, b, a_n, b_n.

    ``words`` has distinct words of four letters or more, and n. Words of ``size`` letters meet
    each other and those with one letter more, which are cut by the same rule: half of the
    shorter word stays whole, so grams are at most that long. After an inserted letter, the
    longer word's grams stand one place later.
    """
    frequent = frequent_grams(words)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
                letters = _letters(word)
                for size in (len(word), len(word) - 1):
                    for place, gram in enough_grams(word, min(LONGEST, size // 2 + 1), frequent):
                        rows.append((size, place, gram, word, n, letters))
                        if size < len(word):
                            rows.append((size, place - 1, gram, word, n, letters))
            columns = zip(*rows) if rows else [[]] * 6
            kinds = (pa.int32(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)],
                                             ["size", "place", "gram", "word", "n", "letters"])

    rows = words.select("word", "n").mapInArrow(
        index, "size int, place int, gram string, word string, n long, letters long")
    rows = stored(rows.select(F.xxhash64("size", "place", "gram").alias("key"), "word", "n", "letters",
                              (F.char_length("word") > F.col("size")).alias("longer")), "spelling")
    a = rows.where("not longer").select("key", F.col("word").alias("a"), F.col("n").alias("a_n"), F.col("letters").alias("a_letters"))
    b = rows.select("key", F.col("word").alias("b"), F.col("n").alias("b_n"), F.col("letters").alias("b_letters"), "longer")
    likely = F.bit_count(F.col("a_letters").bitwiseXOR(F.col("b_letters"))) <= 2
    met = a.join(b, (a.key == b.key) & (F.col("longer") | (F.col("a") < F.col("b"))) & likely
                 & (F.levenshtein("a", "b", 1) == 1))
    return met.select("a", "b", "a_n", "b_n").distinct()


def spelling_groups(words: DataFrame, times: int = 10) -> DataFrame:
    """Give every word the spelling that it is likely to be a variant of.

    ``words`` has distinct words of four letters or more, and n (see :func:`count_words`).
    A word's form is the most frequent word one edit away (ties: the first in code point
    order) if that occurs at least ``times`` as often. Returns word, form, root (the last form
    when forms are followed; the word itself without form), n, n_near (words one edit away) and form_n.
    """
    words = stored(words, "spelling")
    near = near_words(words).select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))).alias("x")).select("x.*")
    near = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    clear = -F.col("best.col1") >= times * F.col("n")
    forms = stored(words.join(near, "word", "left").select(
        "word", F.when(clear, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(clear, -F.col("best.col1")).alias("form_n")), "spelling")

    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or 1
    steps = int(math.log(most, times)) + 1  # each form is ``times`` as frequent, so no chain is longer
    for _ in range(steps.bit_length()):  # each round doubles the steps that a root is away
        further = roots.toDF("root", "next")
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling")
    return (forms.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def spelling_report(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of seven letters or more that occur at least twice in ``docs``."""
    return spelling_groups(count_words(docs))
