"""Texts made up for the tests, odd ones included."""

from __future__ import annotations

import random

ODD = [None, "", " ", "\n", "\n\n a \n", "a", "'", "''s", "it's we'll they've I'm'd 'tis", "'re're 'rx x'l", "a  b \t\n c\r\n",
       "tab\tword  \n  end   ", "1234 ab12cd ٣٤ ½ Ⅷ", "é é ß ﬁ 漢字 かな 한국어 😀😀 👩‍👩‍👧", "  x \x1cy\x85z​w", "<|endoftext|>",
       "=" * 3000, "ab" * 5000, " " * 500 + "x", "ÀÉÎ ÃŠ" * 40, "word next　last ", "!!!'s ??'ll .'t", "\x00\x01 �"]


def random_texts(n: int, seed: int = 3) -> list[str]:
    rng = random.Random(seed)
    alphabet = ["a", "s", "t", "re", "ve", "ll", "d", "m", "'", "'", " ", " ", "  ", "\n", "\t", ".", "$", "7", "é", "漢", " ", "the", "Ing"]
    return ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(n)]
