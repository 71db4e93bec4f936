"""Quality rules for documents as a cascade that stops at the first rule a document fails.

Every rule reads a few measures of the text. On a bounded sample, each rule's running time
and share of rejected documents are taken, and rules then run in the order of most
rejections per second. Later rules only see documents that all earlier ones let through. The
order changes the cost, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.stage import documents, prepare
from marquee.llm.words import SPACES, hash_words, mix, slices, text_bytes, windows

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def _per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many bytes of each text are flagged."""
    return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[at])


def _size(texts: pa.Array) -> dict[str, np.ndarray]:
    data, at = text_bytes(texts)
    inside = np.append(~SPACES[data], False)
    opens = inside[:-1] & ~np.append(False, inside[:-1])[:-1]
    begins = at[:-1][at[:-1] < at[1:]]
    opens[begins] = inside[begins]
    return {"n_words": _per_text(opens, at), "word_chars": _per_text(inside[:-1] & (data & 0xC0 != 0x80), at)}


def _symbols(texts: pa.Array) -> dict[str, np.ndarray]:
    data, at = text_bytes(texts)
    return {"n_symbols": _per_text(SYMBOLS[data], at)}


def _lines(texts: pa.Array) -> dict[str, np.ndarray]:
    counts = []
    for text in texts.fill_null("").to_pylist():
        lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        counts.append((len(lines), len(lines) - len(set(lines))))
    n = np.array(counts, np.int64).reshape(-1, 2)
    return {"n_lines": n[:, 0], "n_dup_lines": n[:, 1]}


def _repeats(texts: pa.Array) -> dict[str, np.ndarray]:
    words = hash_words(texts, lower=False)
    hashes, at = windows(words, 3)
    keys = mix(hashes + words.row[at].astype(np.uint64))
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    twice = at[order[same[:-1] | same[1:]]]
    covered = np.zeros(len(words.hash), dtype=bool)
    for k in range(3):
        covered[twice + k] = True
    return {"n_repeat_words": np.bincount(words.row[covered], minlength=len(texts)).astype(np.int64)}


class Measure(NamedTuple):
    columns: tuple[str, ...]
    take: Callable[[pa.Array], dict[str, np.ndarray]]


MEASURES = (Measure(("n_words", "word_chars"), _size), Measure(("n_symbols",), _symbols),
            Measure(("n_lines", "n_dup_lines"), _lines), Measure(("n_repeat_words",), _repeats))


class Rule(NamedTuple):
    """``rejects`` gets the named columns as arrays and says which documents fail."""

    name: str
    columns: tuple[str, ...]
    rejects: Callable[..., np.ndarray]


#: Fewer than 50 words; more than half of the words in repeated three-word runs.
BASE_RULES = (
    Rule("few_words", ("n_words",), lambda words: words < 50),
    Rule("repeated_runs", ("n_words", "n_repeat_words"), lambda words, repeated: 100 * repeated > 50 * words),
)
#: Also: a symbol for every fifth word or more; over 30 % of the lines repeat an earlier one.
RULES = BASE_RULES + (
    Rule("symbols", ("n_words", "n_symbols"), lambda words, symbols: 100 * symbols > 20 * words),
    Rule("repeated_lines", ("n_lines", "n_dup_lines"), lambda lines, repeated: 100 * repeated > 30 * lines),
)


class _Texts:
    """Measures of one batch, each taken only for the rows that need it."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.values = {c: np.zeros(len(texts), np.int64) for m in MEASURES for c in m.columns}
        self.done = {m: np.zeros(len(texts), dtype=bool) for m in MEASURES}

    def require(self, columns: tuple[str, ...], rows: np.ndarray) -> None:
        for measure in MEASURES:
            if set(measure.columns) & set(columns):
                left = rows[~self.done[measure][rows]]
                if len(left):
                    for name, values in measure.take(self.texts.take(pa.array(left))).items():
                        self.values[name][left] = values
                    self.done[measure][left] = True

    def rejected(self, rule: Rule, rows: np.ndarray) -> np.ndarray:
        self.require(rule.columns, rows)
        return rule.rejects(*(self.values[c][rows] for c in rule.columns))


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 500) -> tuple[Rule, ...]:
    """Sort rules by rejections per second of running time on the first ``sample_rows`` documents."""
    texts = pa.array([r.text for r in docs.select("text").head(sample_rows)], pa.string())
    gain = []
    for rule in rules:
        began = time.perf_counter()
        failed = _Texts(texts).rejected(rule, np.arange(len(texts))).sum()
        gain.append(failed / max(time.perf_counter() - began, 1e-9))
    return tuple(rules[k] for k in sorted(range(len(rules)), key=lambda k: -gain[k]))


def _cascade(texts: _Texts, rules: tuple[Rule, ...]) -> np.ndarray:
    """The first rule that each text fails, or None."""
    left = np.arange(len(texts.texts))
    failed = np.full(len(left), None, dtype=object)
    for rule in rules:
        bad = texts.rejected(rule, left)
        failed[left[bad]] = rule.name
        left = left[~bad]
    return failed


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] | None = None, measures: bool = False) -> DataFrame:
    """Judge every document: doc_id, kept, and the rule that it failed first (null if kept).

    ``docs`` needs doc_id and text; other columns are ignored. One row comes back for each
    row given, repeated ones included. Null or empty text has no words and fails. ``rules``
    run as given; by default :data:`RULES`, sorted on a sample. With ``measures``, all
    measures of all documents are returned too, those that the cascade skipped included.
    """
    prepare(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    rules = order_rules(docs) if rules is None else rules
    names = [c for m in MEASURES for c in m.columns] if measures else []

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                texts = _Texts(batch.column("text"))
                failed = _cascade(texts, rules)
                if names:
                    texts.require(tuple(names), np.arange(batch.num_rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([x is None for x in failed], pa.bool_()),
                     pa.array(failed, pa.string()), *(pa.array(texts.values[c]) for c in names)],
                    ["doc_id", "kept", "failed_rule", *names])

    columns = ["doc_id long", "kept boolean", "failed_rule string", *(f"{c} long" for c in names)]
    return docs.mapInArrow(judge, ", ".join(columns))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] | None = None) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with all their columns, in one pass over the table."""
    prepare(docs.sparkSession)
    rules = order_rules(docs) if rules is None else rules

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                failed = _cascade(_Texts(batch.column("text")), rules)
                yield batch.filter(pa.array([x is None for x in failed], pa.bool_()))

    return docs.mapInArrow(passed, docs.schema)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = apply_rules(documents(spark, data_dir), measures=True)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"), "kept")
