from __future__ import annotations

import random

import numpy as np

from fathom.llm import words
from fathom.llm.words import word_hashes


def test_equal_words_and_only_those_have_equal_hashes(monkeypatch):
    rng = random.Random(21)
    texts = [None, "", " \n", "a", "A a\tb\x0bB", "ab ba aab aba", "é É 日本 \ud800 x\x85y \x1c", "long" * 60 + " x " + "y" * 300,
             *(" ".join("".join(rng.choices("abcß", k=rng.randrange(1, 6))) for _ in range(400)) for _ in range(5))]
    split = [(text or "").encode("utf-8", "surrogatepass").lower().split() for text in texts]
    whole = [word_hashes(text) for text in texts]
    assert [len(x) for x in whole] == [len(x) for x in split]
    pairs = {(word, int(code)) for own, codes in zip(split, whole) for word, code in zip(own, codes)}
    assert len(pairs) == len({word for word, _ in pairs}) == len({code for _, code in pairs})
    monkeypatch.setattr(words, "BLOCK", 16)
    monkeypatch.setattr(words, "UP", words.UP[:32])
    monkeypatch.setattr(words, "DOWN", words.DOWN[:32])
    assert all(np.array_equal(word_hashes(text), codes) for text, codes in zip(texts, whole))
