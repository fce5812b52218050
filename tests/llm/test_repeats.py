from __future__ import annotations

import random

from corpus import documents, odd_rows, random_text
from fathom.llm.repeats import repeated_passages


def expected(rows):
    """Words covered by 50-word stretches that another document has too."""
    owners, texts = {}, {i: (text or "").lower().split() for i, text, *_ in rows}
    for i, words in texts.items():
        for begin in range(len(words) - 49):
            owners.setdefault(tuple(words[begin:begin + 50]), set()).add(i)
    covered = {}
    for i, words in texts.items():
        places = {p for begin in range(len(words) - 49) if len(owners[tuple(words[begin:begin + 50])]) > 1
                  for p in range(begin, begin + 50)}
        if places:
            covered[i] = places
    return covered


def found(docs):
    covered = {}
    for r in repeated_passages(docs).collect():
        assert r.n_words == r.end - r.begin >= 50
        covered.setdefault(r.doc_id, set()).update(range(r.begin, r.end))
    return covered


def test_passages_as_by_comparing_all_stretches(spark):
    rng = random.Random(16)
    rows = [r for r in odd_rows() if r[0] is not None]
    passages = [random_text(rng, n, 9000) for n in (30, 45, 49, 50, 51, 60, 90, 200)]
    for i in range(100, 260):
        parts = [random_text(rng, rng.randrange(40), 9000)]
        for _ in range(rng.randrange(3)):
            parts += [rng.choice(passages), random_text(rng, rng.randrange(1, 40), 9000)]
        rows.append((i, " ".join(parts).replace(" ", "\n", 1), "en", "a"))
    rows += [(300 + i, rows[-1 - i % 2 * 7][1], "en", "hot") for i in range(60)]
    assert found(documents(spark, rows).repartition(4)) == expected(rows)


def test_changed_copies_hide_no_passage(spark):
    rng = random.Random(22)
    rows = []
    for _ in range(40):
        passage = random_text(rng, 50, 9000).split()
        copies = [passage, passage]
        for place in rng.choices(range(50), k=20):
            copies.append(passage[:place] + [random_text(rng, 1, 9000)] + passage[place + 1:])
        rows += [(len(rows) + i, " ".join([random_text(rng, 30, 9000), *copy, random_text(rng, 30, 9000)]), "en", "a")
                 for i, copy in enumerate(copies)]
    assert found(documents(spark, rows)) == expected(rows)


def test_passages_that_one_document_repeats_often(spark):
    rng = random.Random(23)
    rows = []
    for i in range(0, 40, 2):
        passage = random_text(rng, rng.randrange(50, 74), 9000)
        often = " ".join(f"{random_text(rng, 30, 9000)} {passage}" for _ in range(30))
        rows += [(i, often, "en", "a"), (i + 1, f"{random_text(rng, 30, 9000)} {passage} end", "en", "a")]
    assert found(documents(spark, rows)) == expected(rows)


def test_clean_and_empty_tables(spark):
    rng = random.Random(17)
    rows = [(i, random_text(rng, 120, 9000), "en", "a") for i in range(40)]
    rows.append((99, " ".join([random_text(rng, 60, 9000)] * 2), "en", "a"))  # repeats only itself
    assert found(documents(spark, rows)) == {} and found(documents(spark, [])) == {}
