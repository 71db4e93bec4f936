"""Piece counts equal those of a matcher that builds every piece."""

from __future__ import annotations

import os
import random

import sentencepiece

from marquee.llm.piece_counts import PieceCounter, count_pieces, token_counts
from tests.llm.corpus import ODD


def greedy(word, vocabulary):
    text, start, n = "▁" + word if word else "", 0, 0
    while start < len(text):
        end = next((end for end in range(len(text), start, -1) if text[start:end] in vocabulary), None)
        n += 1 if end else len(text[start].encode())
        start = end or start + 1
    return n


def test_words_without_a_piece_for_their_start_or_a_character():
    counter = PieceCounter(["▁", "▁a", "ab", "2", "0", "4", "世", "éa"])
    words = {"2024": 5, "a": 1, "世2世": 4, "界": 4, "a界ab": 5, "é": 3, "éa": 2, "aé2": 4, "": 0}
    assert {w: counter.count(w) for w in words} == words


def test_random_vocabularies():
    rng = random.Random(2)
    for _ in range(300):
        vocabulary = {rng.choice(["", "▁"]) + "".join(rng.choices("abcé", weights=[9, 9, 9, 1], k=rng.randrange(1, 6))) for _ in range(rng.randrange(25))} | {"▁"}
        counter = PieceCounter(vocabulary)
        for _ in range(60):
            word = "".join(rng.choices("abcé▁", weights=[9, 9, 9, 1, 1], k=rng.randrange(12)))
            assert counter.count(word) == greedy(word, vocabulary), (word, vocabulary)


def test_corpus_and_odd_texts(spark, small_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    vocabulary = {model.id_to_piece(i) for i in range(3, model.get_piece_size()) if not model.is_byte(i)}
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-k - 1, t[:300] if t else t) for k, t in enumerate(ODD)] + [(None, "a")], "doc_id long, text string")
    rows = docs.unionByName(odd)
    texts = {r.doc_id: [w.decode() for w in (r.text or "").encode().split()] for r in rows.collect()}
    for r in count_pieces(rows, path).collect():
        words = texts[r.doc_id]
        assert (r.n_words, r.n_tokens) == (len(words), sum(greedy(w, vocabulary) for w in words))
    assert token_counts(spark, small_dir).count() == docs.count()
    assert count_pieces(rows.limit(0), path).count() == 0
