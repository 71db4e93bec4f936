"""The pipeline's stages keep columns, act on what is left, and end in ids that decode to the text."""

from __future__ import annotations

import corpus_pipeline
from marquee.llm.byte_pairs import decode, default_ranks


def test_stages_in_turn(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, left = docs.columns, {r.doc_id: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir)
        assert docs.columns == columns, name
        rows = {r.doc_id: r for r in docs.collect()}
        assert 0 < len(rows) <= len(left) and rows.keys() <= left.keys(), name
        left = rows
    assert all(r.n_chars == len(r.text) for r in left.values())
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    texts = {r.doc_id: bytes(r.data).decode() for r in decode(encoded, default_ranks()).collect()}
    assert texts == {k: r.text for k, r in left.items()}
    assert corpus_pipeline.run(spark, odd_dir).count() == len(texts)


def test_empty_corpus(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd_dir)
    assert docs.count() == 0
