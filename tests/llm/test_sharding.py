from __future__ import annotations

import random

from corpus import documents, odd_rows, random_text
from pyspark.sql import functions as F

from fathom.llm.sharding import byte_shards, text_bytes, write_shards


def test_shards_are_contiguous_and_balanced(spark):
    rng = random.Random(1)
    sizes = [(i, rng.choice([1, 5, 40, 300])) for i in range(2000)]
    rng.shuffle(sizes)
    got = byte_shards(spark.createDataFrame(sizes, "doc_id long, size long").repartition(7), 9).collect()
    before, total = 0, sum(size for _, size in sizes)
    want, slots = {}, {}
    for doc_id, size in sorted(sizes):
        shard = (2 * before + size) * 9 // (2 * total)
        want[doc_id] = (shard, slots.get(shard, 0))
        slots[shard] = slots.get(shard, 0) + 1
        before += size
    assert {r.doc_id: (r.shard, r.slot) for r in got} == want
    by_shard = [sum(r["size"] for r in got if r.shard == s) for s in range(9)]
    assert max(by_shard) - min(by_shard) <= 2 * 300


def test_odd_rows_and_sizes(spark):
    docs = documents(spark, odd_rows()).select("doc_id", text_bytes("text").alias("size"))
    got = byte_shards(docs, 3).collect()
    assert len(got) == len(odd_rows())
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert byte_shards(docs.limit(0), 3).collect() == []


def test_written_shards_hold_whole_documents(spark, scratch):
    rng = random.Random(2)
    rows = [(i, random_text(rng, rng.randrange(60)), "en", "a") for i in range(200)]
    write_shards(documents(spark, rows).withColumn("slot", F.lit(7)), f"{scratch}/shards", 4)
    back = spark.read.parquet(f"{scratch}/shards")
    assert sorted((r.doc_id, r.text) for r in back.collect()) == [(i, text) for i, text, *_ in rows]
    assert {r.shard for r in back.select("shard").distinct().collect()} == {0, 1, 2, 3}
    assert {r.slot for r in back.where("shard = 0").collect()} == set(range(back.where("shard = 0").count()))
