"""Token files give back the very ids of the tokenizers library, and tell damaged blocks."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.llm.token_files import decode_blocks, encode_blocks, id_classes, read_ids, token_file_report, write_ids
from tests.llm.corpus import ODD, random_texts

#: Made up: letters whose case or composition changes, joined and cut by punctuation.
SPECIAL = ["ΣΑΣ ΟΔΟΣ. İstanbul, ǅ ŉa ǰ ẞ", "A\u030angstrom e\u0301 x\n\u0301y", "dogs' it's*** 'S !!! a$%& <|endoftext|>, b<|endoftext|>c",
           "wasth.\nHash ***\n\n...", "K Å Ω ſs ªb ºc", "a\u00adb \u1100\u1161 क़ख"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_blocks_round_trip():
    rng = np.random.default_rng(3)
    blocks = [rng.integers(0, 65536, 300), np.zeros(500, int), np.array([], int), np.array([65535]), np.tile([5, 6, 7, 5, 9], 90),
              np.minimum(rng.zipf(1.3, 700), 65535), *(rng.integers(0, 9, n) for n in range(40))]
    classes = id_classes(*np.unique(np.concatenate(blocks), return_counts=True))
    coded = encode_blocks(blocks, classes)
    for block, back in zip(blocks, decode_blocks(coded, [len(b) for b in blocks], classes)):
        assert block.tolist() == back.tolist()
    assert len(coded[1]) < 100 and len(coded[4]) < 300  # predicted ids cost little


def test_order_0_adapts_in_each_block():
    """Ids without any order cost less in blocks that use one part of the vocabulary, whichever it is."""
    rng = np.random.default_rng(4)
    blocks = [first + rng.integers(0, width, 2048) for first, width in ((0, 49000), (20000, 1500), (47000, 1500)) for _ in range(20)]
    sizes = [len(x) for x in encode_blocks(blocks, id_classes(*np.unique(np.concatenate(blocks), return_counts=True)))]
    assert max(sizes[20:]) < 0.8 * min(sizes[:20])


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_whole_corpus(spark, library, folder, request):
    path = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    rows = {r.doc_id: tuple(r)[1:] for r in token_file_report(spark, path).collect()}
    start = 0
    for doc_id in sorted(texts):
        ids = [*library.encode(texts[doc_id], add_special_tokens=False).ids, 2]
        assert rows.pop(doc_id) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert not rows


def test_odd_texts_empty_tables_and_damage(spark, library, tmp_path):
    texts = ODD + SPECIAL + random_texts(500)
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, n int")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_ids(docs, str(tmp_path / "a"), tokenizer, 2)
    for r in read_ids(spark, str(tmp_path / "a")).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
    write_ids(docs.limit(0), str(tmp_path / "b"), tokenizer, 2)
    assert read_ids(spark, str(tmp_path / "b")).count() == 0
    wrong = spark.read.parquet(str(tmp_path / "a/segments")).selectExpr("part", "start", "n", "doc_ids", "lengths", "used", "counts", "blocks", "transform(checksums, x -> x + 1) as checksums")
    wrong.write.parquet(str(tmp_path / "c/segments"))
    spark.read.parquet(str(tmp_path / "a/parts")).write.parquet(str(tmp_path / "c/parts"))
    with pytest.raises(Exception, match="damaged"):
        read_ids(spark, str(tmp_path / "c")).collect()
