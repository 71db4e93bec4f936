"""Held-out documents get the right language; odd texts get a defined one."""

from __future__ import annotations

import zlib

import pytest

from marquee.llm.languages import identify, language_report, learn_profiles
from tests.llm.corpus import ODD


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_held_out_accuracy(spark, folder, request):
    path = request.getfixturevalue(folder)
    docs = {r.doc_id: r for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    rows = language_report(spark, path).collect()
    assert len(rows) == len(docs)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    tested = [r for r in rows if r.held_out and docs[r.doc_id].lang and len((docs[r.doc_id].text or "").split()) > 5]
    assert sum(r.lang_pred == docs[r.doc_id].lang for r in tested) >= 0.98 * len(tested) > 100


def test_odd_texts(spark, small_dir):
    profiles = learn_profiles(spark.read.parquet(f"{small_dir}/documents.parquet"), 20)
    docs = spark.createDataFrame([(k, t, "fr") for k, t in enumerate(ODD)] + [(None, None, None)], "doc_id long, text string, lang_pred string")
    rows = {r.doc_id: r for r in identify(docs, profiles).collect()}
    for k, text in enumerate(ODD):
        assert (rows[k].lang_pred == "und") == (not any(c.isalpha() for c in text or "")), text
    assert identify(docs.limit(0), profiles).count() == 0
    none = learn_profiles(docs.selectExpr("doc_id", "text", "null as lang"))
    assert none == {} and {r.lang_pred for r in identify(docs, none).collect()} == {"und"}
