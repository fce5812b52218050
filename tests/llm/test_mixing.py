from __future__ import annotations

import random
from collections import Counter

import pytest

from corpus import documents, odd_rows, random_text
from fathom.llm.mixing import cyclic_weights, fair_queue, mix, targets


def filled(sizes, weights, share, passes):
    """Targets by repeated resharing: what is above a source's limit goes to the others."""
    left, open_sources, result = share * sum(sizes.values()), set(sizes), {}
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * unit >= passes * sizes[s]}
        if not full:
            return result | {s: weights[s] * unit for s in open_sources}
        result |= {s: passes * sizes[s] for s in full}
        left -= sum(passes * sizes[s] for s in full)
        open_sources -= full
    return result


def test_targets_fill_up_and_reshare(spark):
    rng = random.Random(3)
    for _ in range(4):
        sizes = {f"s{i}": rng.choice([0, 10, 200, 5000]) + rng.randrange(1, 9) for i in range(12)}
        weights = {s: float(rng.randrange(1, 5)) for s in sizes}
        table = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes],
                                      "source string, source_size long, weight double")
        got = {r.source: r.target for r in targets(table).collect()}
        assert got == pytest.approx(filled(sizes, weights, 1.5, 2))


def test_mix_is_near_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, random_text(rng, rng.randrange(1, 40)), "en", rng.choice(["a", "a", "a", "b", None])) for i in range(3000)]
    docs = documents(spark, rows)
    mixed = mix(docs, cyclic_weights(docs))
    assert mixed.columns == docs.columns
    texts = {doc_id: (source, len(text.split())) for doc_id, text, _, source in rows}
    times = Counter(r.doc_id for r in mixed.select("doc_id").collect())
    assert max(times.values()) <= 2
    sizes = Counter()
    for source, size in texts.values():
        sizes[source] += size
    want = filled(sizes, {"a": 3.0, "b": 1.0, None: 2.0}, 1.5, 2)
    for source in sizes:
        taken = sum(texts[i][1] * n for i, n in times.items() if texts[i][0] == source)
        assert abs(taken - want[source]) <= 40
    again = Counter(r.doc_id for r in mix(docs.repartition(5), cyclic_weights(docs)).select("doc_id").collect())
    assert again == times


def test_odd_rows_and_empty_table(spark):
    docs = documents(spark, odd_rows())
    assert {r.doc_id for r in mix(docs, cyclic_weights(docs)).collect()} <= {i for i, *_ in odd_rows()}
    assert mix(docs.limit(0), cyclic_weights(docs)).collect() == []
    rows = spark.createDataFrame([], "source string, ticket long, size long")
    assert fair_queue(rows, cyclic_weights(docs)).collect() == []
