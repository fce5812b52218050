from __future__ import annotations

import random

import corpus_pipeline
from corpus import documents
from test_language import corpus, sentence


def test_stages_take_effect(spark, scratch):
    rng = random.Random(21)
    rows = corpus(rng, 300) + [(7000, None, "aa", "s"), (None, None, None, None)]
    long = sentence(rng, "aa", 80)
    item = sentence(rng, "bb", 20)
    rows += [(1000, long, "aa", "s"), (1001, long + " more", "aa", "s"),
             (1002, f"{sentence(rng, 'bb', 30)} {item} {sentence(rng, 'bb', 30)}", "bb", "s")]
    documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/stage{number}")
        columns, docs = docs.columns, spark.read.parquet(f"{scratch}/stage{number}")
        assert docs.columns == columns or number == 4
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert None not in left[0] and 7000 not in left[0] and len(left[0]) == 303
    assert 1000 in left[1] and 1001 not in left[1]
    assert 1002 in left[1] and 1002 not in left[2] and len(left[2]) == len(left[1]) - 1
    assert left[4] == left[3]


def test_empty_tables(spark, scratch):
    documents(spark, []).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
