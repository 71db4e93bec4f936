"""Secrets in texts: fixed patterns, and a character network that judges every other candidate.

A candidate is a long run of characters that keys are made of. The network reads it with the
text around it, by itself, and each long part between separators by itself, since a key may end
a path; long runs take several overlapping windows. The highest score counts. Each character's weights are summed over a short window, the strongest
response of every filter is kept, and a logistic layer gives a score. It is trained on all
labelled findings but a quarter. Its scores are calibrated on these, and the threshold is the
highest one that still finds the demanded share of them.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.stage import documents, prepare, stored
from marquee.llm.words import slices

#: Kind, pattern, group whose length counts, and its least length. Order breaks ties of place.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
PART = re.compile(r"[A-Za-z0-9+]{16,}")

#: Characters read before a candidate, and in all; filter width and number of filters.
BEFORE, LENGTH, WIDTH, FILTERS = 24, 88, 5, 24
#: Characters from one window to the next. The last one reads at least 24 after the candidate.
STEP = 40
#: Blanks the codes outside a run.
ALONE = bytes(range(0x80)) + b"\x80" * 0x80
#: Findings that one task learns from in a pass, until there are as many tasks as the limit.
TASK_FINDINGS, TASKS = 16384, 64


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the fixed patterns as (kind, start, end), by start and then by kind."""
    found = [(m.start(), order, kind, m.end()) for order, (kind, pattern, group, least) in enumerate(PATTERNS)
             for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def candidates(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Start and end of every candidate, and the stretches of it that ``spans`` cover."""
    joined: list[list[int]] = []
    for _, start, end in spans:
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    ends = [end for _, end in joined]
    for m in CANDIDATE.finditer(text):
        touching = takewhile(lambda s: s[0] < m.end(), islice(joined, bisect_right(ends, m.start()), None))
        yield m.start(), m.end(), [(max(a, m.start()), min(b, m.end())) for a, b in touching]


def windows(text: str, start: int, end: int) -> list[bytes]:
    """Overlapping windows over a run of characters and the text around it.

    There is one code per character. Those outside the run have the high bit set.
    """
    read = []
    for first in range(start - BEFORE, end - BEFORE, STEP):
        around = text[max(0, first) : first + LENGTH]
        codes = bytearray(ord(c) | 0x80 if ord(c) < 0x80 else 0x81 for c in around)
        codes = bytearray([0x80] * max(0, -first)) + codes
        inside = slice(max(0, start - first), end - first)
        codes[inside] = bytes(x & 0x7F for x in codes[inside])
        read.append(bytes(codes.ljust(LENGTH, b"\x80")))
    return read


def views(text: str, start: int, end: int) -> list[bytes]:
    """What the network reads: a candidate with the text around it, then it and its long parts by themselves."""
    read = windows(text, start, end)
    parts = [m.span() for m in PART.finditer(text, start, end) if m.span() != (start, end)]
    return read + [x.translate(ALONE) for x in [*read, *(w for part in parts for w in windows(text, *part))]]


class Network(NamedTuple):
    """Weights per place in the window, character and filter; then the logistic layer and the threshold."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    threshold: float

    def responses(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter and where it is."""
        steps = LENGTH - WIDTH + 1
        total = self.filters[0][codes[:, :steps]]
        for k in range(1, WIDTH):
            total = total + self.filters[k][codes[:, k : k + steps]]
        at = total.argmax(axis=1)
        return np.maximum(np.take_along_axis(total, at[:, None], 1)[:, 0] + self.bias, 0), at

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """The calibrated probability that each candidate is a secret."""
        parts = [self.responses(codes[k : k + 512])[0] @ self.weights for k in range(0, len(codes), 512)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate([np.empty(0), *parts]) + self.offset, -30, 30)))


def untrained(seed: int = 0) -> Network:
    """Random filters to begin with, and a threshold out of reach."""
    rng = np.random.default_rng(seed)
    return Network(rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                   rng.normal(0, 0.3, FILTERS).astype(np.float32), 0.0, 2.0)


def descend(net: Network, codes: np.ndarray, labels: np.ndarray, share: np.ndarray, rate: float = 0.1) -> Network:
    """One pass of gradient steps over findings in the given order; ``share`` weighs the two labels."""
    for rows in np.array_split(np.arange(len(labels)), len(labels) // 32 + 1):
        strongest, at = net.responses(codes[rows])
        weigh = share[labels[rows]]
        error = (1 / (1 + np.exp(-(strongest @ net.weights + net.offset))) - labels[rows]) * weigh / max(weigh.sum(), 1e-9)
        back = (error[:, None] * net.weights * (strongest > 0)).astype(np.float32)
        for k in range(WIDTH):
            np.add.at(net.filters[k], (np.take_along_axis(codes[rows], at + k, 1), np.arange(FILTERS)), -rate * 10 * back)
        net.bias[:] -= rate * back.sum(axis=0)
        net.weights[:] -= rate * (error @ strongest)
        net = net._replace(offset=float(net.offset - rate * error.sum()))
    return net


def calibrate(net: Network, raw: np.ndarray, labels: np.ndarray, n: np.ndarray, recall: float) -> Network:
    """Set scale and threshold by findings kept apart: their raw scores, labels and how many there are of each."""
    # Platt scaling: slope and offset that make the held findings' scores honest probabilities.
    slope, shift = 1.0, 0.0
    for _ in range(300):
        gap = 1 / (1 + np.exp(-np.clip(slope * raw + shift, -30, 30))) - labels
        slope, shift = slope - 0.05 * np.average(gap * raw, weights=n), shift - 0.05 * np.average(gap, weights=n)
    net = net._replace(weights=(net.weights * slope).astype(np.float32), offset=float(net.offset * slope + shift))
    secret = labels == 1
    order = np.argsort(raw[secret])
    reached = np.cumsum(n[secret][order])
    lowest = raw[secret][order][np.searchsorted(reached, int((1 - recall) * reached[-1]), side="right")]
    # A hair lower, since scores are summed in single precision.
    return net._replace(threshold=float(1 / (1 + np.exp(-np.clip(slope * lowest + shift - 1e-4, -30, 30)))))


def train(codes: np.ndarray, labels: np.ndarray, recall: float = 0.995, epochs: int = 6, seed: int = 0) -> Network:
    """Fit a network to findings in memory; a quarter of them calibrates it and sets the threshold.

    Without both labels there is nothing to learn, and the threshold is out of reach.
    """
    rng, net = np.random.default_rng(seed), untrained(seed)
    order = rng.permutation(len(labels))
    held, used = order[: len(order) // 4], order[len(order) // 4 :]
    count = np.bincount(labels[used], minlength=2)
    if min(np.bincount(labels[held], minlength=2).min(), count.min()) == 0:
        return net
    for _ in range(epochs):
        rows = rng.permutation(used)
        net = descend(net, codes[rows], labels[rows], 1 / count)
    raw = (net.responses(codes[held])[0] @ net.weights + net.offset).astype(np.float64)
    return calibrate(net, raw, labels[held], np.ones(len(held)), recall)


def labelled_findings(docs: DataFrame) -> DataFrame:
    """Candidates labelled by the fixed patterns: (view, label), 1 for what spans cover, 0 where none touches.

    Of a candidate covered in part, the covered stretch counts if it is long enough for a candidate.
    Every finding comes a second time by itself, so that the network also learns what secrets
    look like where no telling word announces them.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                codes, labels = [], []
                for text in batch.column("text").fill_null("").to_pylist():
                    for start, end, covered in candidates(text, pattern_spans(text)):
                        for a, b in covered or [(start, end)]:
                            if CANDIDATE.fullmatch(text, a, b):
                                codes += views(text, a, b)
                                labels += [int(bool(covered))] * (len(codes) - len(labels))
                yield pa.RecordBatch.from_arrays([pa.array(codes, pa.binary()), pa.array(labels, pa.int32())], ["view", "label"])

    prepare(docs.sparkSession)
    return docs.select("text").mapInArrow(find, "view binary, label int")


def _findings(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer(b"".join(batch.column("view").to_pylist()), np.uint8).reshape(-1, LENGTH)
    return codes, batch.column("label").to_numpy().astype(np.int64)


def train_on(findings: DataFrame, recall: float = 0.995, epochs: int = 6) -> Network:
    """Train on all distinct findings; a quarter of them, chosen by hash, calibrates the network.

    In every pass each task takes gradient steps over its own part of the findings, and the
    tasks' networks are averaged. Parts and their order change from pass to pass, by hash, so
    reruns agree. Both labels weigh the same, however rare one is.
    """
    held = F.pmod(F.xxhash64("view"), F.lit(4)) == 0
    findings = stored(findings.distinct().withColumn("held", held), "secret-findings")
    count = {(r.label, r.held): r["count"] for r in findings.groupBy("label", "held").count().collect()}
    net = untrained()
    if len(count) < 4:
        return net
    used = np.array([count[0, False], count[1, False]])
    share, tasks = 1 / used, int(min(TASKS, used.sum() // TASK_FINDINGS + 1))
    shapes = [x.shape for x in net[:3]]
    cuts = np.cumsum([np.prod(shape) for shape in shapes])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, n = net, 0
        for batch in batches:
            own, n = descend(own, *_findings(batch), share), n + batch.num_rows
        if n:
            values = np.concatenate([*(x.ravel() for x in own[:3]), [own.offset]])
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([values.tobytes()], pa.binary())], ["n", "weights"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, labels = _findings(batch)
            parts = [(net.responses(codes[k : k + 512])[0] * net.weights).sum(axis=1) for k in range(0, len(codes), 512)]
            raw = np.concatenate([np.empty(0), *parts]) + net.offset
            yield pa.RecordBatch.from_arrays([pa.array(raw), pa.array(labels)], ["raw", "label"])

    for epoch in range(epochs):
        turn = F.xxhash64(F.lit(epoch), "view")
        parts = (findings.where("not held").select("view", "label").repartition(tasks, turn)
                 .sortWithinPartitions(turn, "view", "label").mapInArrow(learn, "n long, weights binary").collect())
        mean = np.average([np.frombuffer(r.weights) for r in parts], axis=0, weights=[r.n for r in parts])
        *layers, offset = np.split(mean, cuts)
        net = Network(*(x.reshape(shape).astype(np.float32) for x, shape in zip(layers, shapes)), float(offset[0]), 2.0)
    # Raw scores are counted in steps of a hundredth, so what comes back doesn't grow with the findings.
    step = F.round(F.greatest(F.lit(-100.0), F.least(F.lit(100.0), "raw")), 2)
    steps = findings.where("held").select("view", "label").mapInArrow(judge, "raw double, label long").groupBy(
        step.alias("step"), "label").agg(F.count("*").alias("n"), F.min("raw").alias("raw")).orderBy("step", "label").collect()
    return calibrate(net, *(np.array([r[c] for r in steps]) for c in ("raw", "label", "n")), recall)


def scan_secrets(docs: DataFrame, network: Network) -> DataFrame:
    """Every secret of every text: doc_id and spans of (kind, start, end, score), by start and kind.

    Spans of the fixed patterns always stay and have score 1. Candidates that they don't
    cover completely get the kind ``model`` where the network's score reaches its threshold. Places
    count code points, the end excluded. Null and empty text have no spans. ``docs`` needs
    doc_id and text; other columns are ignored.
    """
    prepare(docs.sparkSession)
    kinds = {kind: k for k, (kind, *_) in enumerate(PATTERNS)}
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                found, codes, where = [], [], []
                for row, text in enumerate(batch.column("text").fill_null("").to_pylist()):
                    spans = pattern_spans(text)
                    found.append([(kind, a, b, 1.0) for kind, a, b in spans])
                    for start, end, covered in candidates(text, spans):
                        if covered != [(start, end)]:
                            where.append((row, start, end, len(codes)))
                            codes += views(text, start, end)
                scores = network.scores(np.frombuffer(b"".join(codes), np.uint8).reshape(-1, LENGTH))
                if where:
                    scores = np.maximum.reduceat(scores, [first for *_, first in where])
                for (row, start, end, _), score in zip(where, scores.tolist()):
                    if score >= network.threshold:
                        found[row].append(("model", start, end, score))
                spans = [[dict(zip(("kind", "start", "end", "score"), s)) for s in sorted(x, key=lambda s: (s[1], kinds.get(s[0], 9)))]
                         for x in found]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, spans array<struct<kind:string,start:int,end:int,score:double>>")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets of all documents, by a network trained on their own findings."""
    docs = documents(spark, data_dir)
    found = scan_secrets(docs, train_on(labelled_findings(docs)))
    base = F.filter("spans", lambda s: s["kind"] != "model")
    return found.select("doc_id", *(_number_of(kind).alias(f"n_{kind}") for kind, *_ in PATTERNS),
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def _number_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
