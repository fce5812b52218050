"""Fast exact encoding of whole texts with a ``tokenizers`` vocabulary.

A text is cut at safe boundaries: single spaces between two characters that
are not white space.  No token crosses such a space from the left, so the
pieces' tokens, one after another, are the text's tokens.  Each distinct piece
is encoded once and remembered, since natural text repeats its words.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np

#: The space that a safe boundary stands at; it belongs to the piece after it.
BOUNDARY = re.compile(r" (?<!\s )(?!\s)")
#: A word of Latin letters and the marks after it, which begin another token.
TAILED = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([\W\d_]+)")
#: Characters encoded together, and characters of remembered pieces, at most.
BATCH_CHARS, MEMORY_CHARS = 1 << 20, 32_000_000


def blocks(text: str, limit: int = BATCH_CHARS) -> Iterator[str]:
    """Cut a long text at the first safe boundary after each ``limit`` characters.

    Every block but the first has lost the space before it.  A stretch without
    a safe boundary stays whole.
    """
    begin = 0
    while len(text) - begin > limit and (cut := BOUNDARY.search(text, begin + limit)):
        yield text[begin:cut.start()]
        begin = cut.end()
    yield text[begin:]


class PieceEncoder:
    """Sums up what ``measure`` gives for the token ids of each piece of a text."""

    def __init__(self, tokenizer_json: str, measure: Callable, add_up: Callable):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.measure, self.add_up = measure, add_up
        self.first: dict[str, object] = {}
        self.later: dict[str, object] = {}
        self.remembered = 0
        # Byte-level vocabularies write a token's leading space as this letter.
        spaced = [number for token, number in self.tokenizer.get_vocab().items() if token.startswith("Ġ")]
        self.begins_piece = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.begins_piece[spaced] = True
        self.keeps_spaces = self.tokenizer.token_to_id("Ġa") is not None

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def learn(self, known: dict[str, object], pieces: set[str], before: str) -> None:
        new = [p for p in pieces if p not in known]
        self.remembered += sum(map(len, new)) + 16 * len(new)
        if before and self.keeps_spaces:
            tailed = {p: parts for p in new if (parts := TAILED.fullmatch(p))}
            heads = {parts[1] for parts in tailed.values()}.difference(known)
            self.learn(self.first, {parts[2] for parts in tailed.values()}, "")
            self.learn_joined(known, [p for p in heads.union(new).difference(tailed)
                                      if p and " " not in p and not p[-1].isspace()])
            known.update((p, self.add_up((known[parts[1]], self.first[parts[2]]))) for p, parts in tailed.items())
            new = [p for p in new if p not in known]
        encoded = self.tokenizer.encode_batch_fast([before + p for p in new], add_special_tokens=False)
        known.update((p, self.measure(np.array(e.ids, "<u4"))) for p, e in zip(new, encoded))

    def learn_joined(self, known: dict[str, object], new: list[str]) -> None:
        """Encode many pieces as one text; only their first tokens begin with a space."""
        for begin in range(0, len(new), 2000):
            part = new[begin:begin + 2000]
            ids = self.ids(" " + " ".join(part))
            cuts = np.flatnonzero(self.begins_piece[ids]).tolist() + [len(ids)]
            known.update((p, self.measure(ids[i:j])) for p, i, j in zip(part, cuts, cuts[1:], strict=False))

    def encode(self, texts: Sequence[str]) -> list:
        """One result per text, working on about ``BATCH_CHARS`` characters at a time."""
        results: list[list] = [[] for _ in texts]
        waiting, chars = [], 0
        for place, text in enumerate(texts):
            for number, block in enumerate(blocks(text)):
                waiting.append((results[place], number == 0, BOUNDARY.split(block)))
                chars += len(block)
                if chars >= BATCH_CHARS:
                    self.settle(waiting)
                    waiting, chars = [], 0
        self.settle(waiting)
        return [self.add_up(parts) for parts in results]

    def settle(self, waiting: list[tuple[list, bool, list[str]]]) -> None:
        if self.remembered > MEMORY_CHARS:
            self.first, self.later, self.remembered = {}, {}, 0
        heads = {pieces[0] for _, is_first, pieces in waiting if is_first}
        self.learn(self.first, heads, "")
        self.learn(self.later, set().union(*(pieces[is_first:] for _, is_first, pieces in waiting)), " ")
        for result, is_first, pieces in waiting:
            if is_first:
                result.append(self.first[pieces[0]])
            result.append(self.add_up(map(self.later.__getitem__, pieces[is_first:])))


@lru_cache(maxsize=2)
def token_counter(tokenizer_json: str) -> PieceEncoder:
    """Numbers of tokens; kept by a Python worker until it does other work."""
    return PieceEncoder(tokenizer_json, len, sum)


@lru_cache(maxsize=2)
def token_writer(tokenizer_json: str) -> PieceEncoder:
    """Token ids as little-endian unsigned 32-bit integers."""
    return PieceEncoder(tokenizer_json, np.ndarray.tobytes, b"".join)


def forget_encoders() -> bool:
    """Drop the encoders of this process with all pieces they remember; whether there were any."""
    kept = [x for x in (token_counter, token_writer) if x.cache_info().currsize]
    for x in kept:
        x.cache_clear()
    return bool(kept)


def read_tokenizer(path: str) -> str:
    """The text of a vocabulary file, which tasks receive with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()
