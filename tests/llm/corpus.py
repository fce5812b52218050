"""Small documents tables for the operator tests; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, size string"


def documents(spark, rows):
    """A documents table from (doc_id, text, lang, source), with extra columns
    whose names operators use themselves."""
    return spark.createDataFrame(
        [(i, text, lang, source, None if text is None else len(text), "x", "y")
         for i, text, lang, source in rows], SCHEMA)


def odd_rows():
    """NULLs in every column, an empty and a blank text, ties, a repeated row."""
    return [(1, "one two  three", "en", "a"), (2, "one two three", "en", "a"), (3, "onetwo\tthree", "en", "b"),
            (4, None, "en", "b"), (5, "", None, None), (6, " \n", "de", "c"), (7, "é 日本 𝒳", "fr", None),
            (7, "é 日本 𝒳", "fr", None), (8, "other", "en", "a"), (None, "other", "en", "a"), (None, None, None, None)]


def random_text(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))
