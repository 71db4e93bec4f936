"""Near words, forms and roots equal those of plain deletion lists."""

from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict

import pytest

from marquee.llm.spelling import count_words, cut, enough_grams, near_words, spelling_groups, spelling_report

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_near(words) -> dict[str, set[str]]:
    """Words one edit apart: equal after deleting one letter from one of them, or from both at one place."""
    words, near, by_gap = set(words), defaultdict(set), defaultdict(set)
    for w in words:
        for k in range(len(w)):
            by_gap[w[:k], w[k + 1 :]].add(w)
            shorter = w[:k] + w[k + 1 :]
            if shorter in words:
                near[w].add(shorter)
                near[shorter].add(w)
    for group in by_gap.values():
        for w in group:
            near[w] |= group - {w}
    return near


def plain_groups(counts: dict[str, int]) -> dict[str, tuple]:
    """word: (form, root, n, n_near, form_n)."""
    near, form = plain_near(counts), {}
    for w, n in counts.items():
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best is not None and counts[best] >= 10 * n else None
    out = {}
    for w, n in counts.items():
        root = w
        while form[root] is not None:
            root = form[root]
        out[w] = (form[w], root, n, len(near[w]), counts.get(form[w]))
    return out


def plain_words(texts) -> dict[str, int]:
    counts = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    return {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}


def made_up_words() -> dict[str, int]:
    rng = random.Random(21)
    words = {"".join(rng.choices(["an", "ti", "on", "ß", "é", "re", "a"], k=rng.randrange(4, 8))) for _ in range(900)}
    words |= {w[:k] + x + w[k + 1 :] for w in sorted(words)[:300] for k, x in [(rng.randrange(len(w)), rng.choice("ax"))]}
    words |= {"a" * k for k in range(4, 40)} | {"ab" * 3000, "ab" * 3000 + "a", "É" * 9}
    return {w: rng.choice([2, 3, 25, 400, 9000]) for w in words if len(w) >= 4}


def test_near_words_and_groups(spark):
    counts = made_up_words()
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    pairs = [(r.a, r.b) for r in near_words(words).collect()]
    near = plain_near(counts)
    assert len(pairs) == len(set(pairs)) == sum(map(len, near.values())) // 2
    assert all(b in near[a] for a, b in pairs)
    assert {r.word: tuple(r)[1:] for r in spelling_groups(words).collect()} == plain_groups(counts)


def test_some_gram_survives_every_edit():
    rng = random.Random(22)
    frequent = {"^an": 9, "ana": 8, "anan": 7, "nan": 9, "nana": 5}
    for _ in range(2000):
        word = "".join(rng.choices("an", k=rng.randrange(4, 15)))
        at, size = rng.randrange(len(word)), len(word)
        other = word[:at] + "n" + word[at + 1 :]
        mine, theirs = (set(enough_grams(w, size // 2 + 1, frequent)) for w in (word, other))
        assert mine & theirs
        longer = word[:at] + "n" + word[at:]
        theirs = enough_grams(longer, size // 2 + 1, frequent)
        assert mine & {(p - k, g) for p, g in theirs for k in (0, 1)}
    assert cut("abcd", 3, {}) == [(0, "^ab"), (1, "abc"), (2, "bcd"), (3, "cd$")]


def test_words_of_odd_texts(spark):
    texts = [None, "", "Abcdefg abcdefg ABCDEFG", "short words", "Ünïcödé Ünïcödé ünïcödé", "x" * 2000, "x" * 2000,
             "abcdefgh1abcdefgh", "漢字abcdefgx漢字abcdefgx"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert {r.word: r.n for r in count_words(docs).collect()} == plain_words(texts)
    assert {r.word: tuple(r)[1:] for r in spelling_report(docs).collect()} == plain_groups(plain_words(texts))
    assert spelling_report(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["mid_dir"])
def test_documents(spark, folder, request):
    docs = spark.read.parquet(f"{request.getfixturevalue(folder)}/documents.parquet")
    want = plain_groups(plain_words(r.text for r in docs.select("text").collect()))
    assert {r.word: tuple(r)[1:] for r in spelling_report(docs).collect()} == want
