"""Pattern spans equal plain regular expressions, and the network finds secrets that it never saw.

All keys and passwords here are random characters made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import secret_scan
from marquee.llm.secret_scan import LENGTH, labelled_findings, scan_secrets, secret_report, train, train_on
from tests.llm.corpus import ODD


def spans(text):
    text, out = text or "", []
    for m in re.finditer(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        out += [(m.start(), 0, f"assign:{m.start()}:{m.end()}")] * (len(m[2]) >= 12)
    for k, (kind, pattern) in enumerate((("access", "AKIA[A-Z0-9]{14,}"), ("hex", "[0-9a-f]{16,}")), 1):
        out += [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text)]
    return [x[2] for x in sorted(out)]


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_whole_corpus(spark, folder, request):
    path = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    rows = secret_report(spark, path).collect()
    assert len(rows) == len(texts)
    added = 0
    for r in rows:
        want = spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(x.startswith(k) for x in want) for k in ("assign", "access", "hex"))
        assert [x for x in r.spans.split(",") if x and not x.startswith("model")] == want
        added += r.spans.count("model")
    assert added < 0.02 * len(rows)  # long plain words are left alone


def test_held_out_findings_and_odd_texts(spark):
    rng = random.Random(4)
    key = lambda: "".join(rng.choices(string.ascii_letters + string.digits, k=rng.randrange(24, 40)))
    word = lambda: "".join(rng.choices(["tion", "er", "the", "an", "ing", "ou"], k=rng.randrange(6, 9)))
    text = lambda k: f"some words {'api_key = ' if k % 2 else 'and then '}{key() if k % 2 else word()} go on"
    train = spark.createDataFrame([(k, text(k)) for k in range(1500)], "doc_id long, text string")
    network = train_on(labelled_findings(train))
    bare = [f"left in a note {key()} without a name" for _ in range(200)] + [f"left in a note {word()} without a name" for _ in range(200)]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(bare + ODD)] + [(None, "x", 0)], "doc_id long, text string, spans int")
    found = {r.doc_id: [s.kind for s in r.spans] for r in scan_secrets(docs, network).collect()}
    assert sum("model" in found[k] for k in range(200)) >= 190 and sum("model" in found[k] for k in range(200, 400)) <= 4
    path = "/".join(["the", "other", "station", "under", "an", "outing"] * 6)
    long = [f"see {path}/{key()}" for _ in range(100)] + [f"see {path}/{word()}" for _ in range(100)] + [f"{path}/{key()}/{path} end" for _ in range(100)]
    rows = scan_secrets(spark.createDataFrame(list(enumerate(long)), "doc_id long, text string"), network).collect()
    found = {r.doc_id: "model" in [s.kind for s in r.spans] for r in rows}
    counts = [sum(found[k] for k in range(a, a + 100)) for a in (0, 100, 200)]
    assert counts[0] >= 95 and counts[1] <= 2 and counts[2] >= 95, counts
    mixed = [f"left in a note {key()}0123456789abcdef{key()} without a name" for _ in range(50)]
    rows = scan_secrets(spark.createDataFrame(list(enumerate(mixed)), "doc_id long, text string"), network).collect()
    whole = [("model", 15, len(mixed[r.doc_id]) - 15) in [(s.kind, s.start, s.end) for s in r.spans] for r in rows]
    assert sum(whole) >= 47 and all("hex" in [s.kind for s in r.spans] for r in rows)
    assert scan_secrets(docs.limit(0), network).count() == 0
    untrained = train_on(labelled_findings(docs.limit(0)))
    assert all("model" not in [s.kind for s in r.spans] for r in scan_secrets(docs, untrained).collect())


def test_demanded_recall_where_secrets_look_like_words():
    rng = np.random.default_rng(5)
    labels = (rng.random(2000) < 0.3).astype(np.int64)
    plain = (labels == 0) | (rng.random(2000) < 0.2)  # a fifth of the secrets can't be told from words
    codes = np.where(plain[:, None], rng.integers(97, 123, (2000, LENGTH)), rng.integers(48, 58, (2000, LENGTH))).astype(np.uint8)
    network = train(codes, labels)
    assert network.threshold < 0.5
    assert np.mean(network.scores(codes[labels == 1]) >= network.threshold) > 0.97


def test_every_finding_is_learnt_from(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "TASK_FINDINGS", 8000)
    rng = np.random.default_rng(6)
    labels = np.arange(24000) % 2
    codes = np.where(labels[:, None] == 1, rng.integers(48, 58, (24000, LENGTH)), rng.integers(97, 123, (24000, LENGTH))).astype(np.uint8)
    findings = spark.createDataFrame([(bytes(c), int(x)) for c, x in zip(codes, labels)], "view binary, label int")
    network = train_on(findings)
    found = network.scores(codes) >= network.threshold
    assert found[labels == 1].mean() > 0.99 and found[labels == 0].mean() < 0.01
    assert train_on(findings.repartition(5)).threshold == network.threshold
    fewer = train_on(findings.orderBy(F.xxhash64("view")).limit(23800))
    assert not np.array_equal(fewer.filters, network.filters)
