from __future__ import annotations

import random

import numpy as np

from corpus import documents, odd_rows
from fathom.llm.language import LanguageModel, document_languages_from, identify, known_languages, train, words

#: Syllables of two made-up languages.
SYLLABLES = {"aa": ["ka", "ri", "to", "mé", "lu"], "bb": ["sch", "öst", "ern", "ung", "be"]}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 5))) for _ in range(words)) + "."


def corpus(rng, size):
    return [(i, sentence(rng, lang := rng.choice(["aa", "bb"]), rng.randrange(2, 50)), lang, "s") for i in range(size)]


def test_probabilities_sum_to_one(spark):
    rng = random.Random(18)
    grams = {}
    for _ in range(300):
        word = "   " + "".join(rng.choices("abcde", k=rng.randrange(1, 6))) + " "
        for i in range(len(word) - 3):
            grams[word[i:i + 4]] = grams.get(word[i:i + 4], 0) + 1
    model = LanguageModel.fit(spark.createDataFrame([("x", *row) for row in grams.items()], "lang string, gram string, n long"))
    # All words of up to one letter, and longer ones by the chance of going on.
    ends = {w: np.exp(model.score([w])[0, 0]) for w in "abcde"}
    longer = {w + v: np.exp(model.score([w + v])[0, 0]) for w in "abcde" for v in "abcde"}
    assert 0 < sum(ends.values()) + sum(longer.values()) < 1
    everything = sum(np.exp(model.score([a + b + c + d])[0, 0]) for a in "abcde" for b in "abcde"
                     for c in "abcde" for d in "abcde")
    assert sum(ends.values()) + sum(longer.values()) + everything < 1


def test_held_out_texts_are_recognised(spark, scratch):
    rng = random.Random(19)
    rows = corpus(rng, 800) + [(5000, "12 !?", "aa", "s"), (5001, None, "bb", "s"), (5002, "", None, None)]
    documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    got = document_languages_from(spark, scratch).collect()
    truth = {i: lang for i, _, lang, _ in rows}
    tested = [r for r in got if r.held_out and r.doc_id < 5000]
    assert len(got) == len(rows) and len(tested) > 100
    assert sum(r.lang_pred == truth[r.doc_id] for r in tested) >= 0.99 * len(tested)
    assert {r.lang_pred for r in got if r.doc_id >= 5000} == {"und"}
    assert all(0 <= r.score <= 1 for r in got)


def test_rejection_keeps_clean_texts(spark):
    rng = random.Random(20)
    rows = corpus(rng, 600)
    strange = [(9000 + i, " ".join("".join(rng.choices("qxzwjvпжд", k=9)) for _ in range(60)), None, "s") for i in range(5)]
    docs = documents(spark, rows + strange + [(9100, None, "aa", "s"), (9101, "77", "aa", "s")])
    kept = known_languages(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, *_ in rows}


def test_each_text_goes_to_python_once(spark, monkeypatch):
    docs, sent = documents(spark, corpus(random.Random(25), 100)), []
    send = type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda rows, *rest: sent.append(rows.schema.simpleString()) or send(rows, *rest))
    assert known_languages(docs).count() == 100
    assert max(schema.count("text") for schema in sent) == 1


def test_small_language_beside_a_million_ngrams(spark):
    rng = random.Random(24)
    # Made-up text: random ideographs, of which nearly all n-grams differ.  Each
    # text stands several times, so the small language has the rarest n-grams.
    large = ["".join(map(chr, rng.choices(range(0x4E00, 0x9F00), k=11_000))) for _ in range(100)]
    docs = documents(spark, [(i, text, "zz", "s") for i, text in enumerate(large * 4)]
                     + [(1000, sentence(rng, "aa", 3), "aa", "s")])
    found = {r.doc_id: r.lang_pred for r in identify(docs, train(docs)).select("doc_id", "lang_pred").collect()}
    assert found == {r.doc_id: r.lang for r in docs.collect()}


def test_odd_rows_and_no_labels(spark):
    docs = documents(spark, odd_rows())
    assert identify(docs, train(docs)).count() == len(odd_rows())
    assert train(docs.limit(0)) is None
    assert {r.lang_pred for r in identify(docs, None).collect()} == {"und"}
    assert known_languages(docs.limit(0)).collect() == []


def test_numerals_are_no_letters():
    assert list(words("½ ² Ⅷ ① 12")) == []
    assert list(words("m² Größe 5x")) == ["m²", "größe", "x"]
