"""Measures equal those of regular expressions, and the order of the rules never changes a verdict."""

from __future__ import annotations

import re

import pytest

from marquee.llm.quality_rules import RULES, apply_rules, order_rules, quality_report
from tests.llm.corpus import ODD, random_texts


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    repeated = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)} if len(set(runs)) < len(runs) else ()
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_whole_corpus(spark, folder, request):
    path = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = quality_report(spark, path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n = measures(texts[r.doc_id])
        assert tuple(r[1:6]) == n
        assert r.base_failed == (n[0] < 50 or 100 * n[4] > 50 * n[0])
        assert not (r.base_failed and r.kept)
    good = {r.doc_id for r in spark.read.parquet(f"{path}/labels.parquet").where("quality = 1").collect()}
    kept = {r.doc_id for r in rows if r.kept}
    long = {r.doc_id for r in rows if not r.base_failed}
    assert len(good & kept) > 0.98 * len(good & long)


def test_odd_texts_and_any_order(spark):
    texts = ODD + random_texts(300) + [f"w{k} word number {k} stands here once " * 3 for k in range(40)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)] + [(None, "a", 2), (0, None, 1)],
                                 "doc_id long, text string, kept int")
    one = apply_rules(docs, RULES, measures=True)
    for r in one.where("doc_id is not null").collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(texts[r.doc_id])
    verdicts = [sorted((str(r.doc_id), r.kept) for r in apply_rules(docs, rules).collect()) for rules in (RULES, RULES[::-1])]
    assert verdicts[0] == verdicts[1] and len(verdicts[0]) == len(texts) + 2
    assert {r.name for r in order_rules(docs)} == {r.name for r in RULES}
    assert apply_rules(docs.limit(0)).count() == 0


def test_batch_without_three_words_in_any_text(spark):
    docs = spark.createDataFrame([(0, "two words"), (1, ""), (2, None)], "doc_id long, text string").coalesce(1)
    rows = apply_rules(docs, RULES, measures=True).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_repeat_words, r.kept) for r in rows] == [(2, 0, False), (0, 0, False), (0, 0, False)]
