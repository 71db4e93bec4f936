"""Byte-pair ids equal those of the tiktoken library, and decode to the very bytes of the text."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
import tiktoken

from marquee.llm.byte_pairs import decode, default_ranks, encode, load_ranks, token_digests
from tests.llm.corpus import ODD, random_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=load_ranks(default_ranks())[0], special_tokens={})


def test_odd_and_random_texts(spark, library):
    texts = ODD + random_texts(3000)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = encode(docs, default_ranks())
    for row in encoded.collect():
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text), text
        assert row.ends == np.cumsum([len(library.decode_single_token_bytes(i)) for i in row.ids]).tolist()
    for row in decode(encoded, default_ranks()).collect():
        assert row.data == (texts[row.doc_id] or "").encode()
    assert encode(docs.limit(0), default_ranks()).count() == 0


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_whole_corpus(spark, library, folder, request):
    path = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    rows = token_digests(spark, path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode_ordinary(texts[row.doc_id])
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
