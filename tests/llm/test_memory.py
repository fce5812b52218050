"""What tasks and their Python workers hold at once; all texts are made up."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest

from corpus import documents
from fathom.llm import decontaminate, jaccard, language, token_files
from fathom.llm.encoding import read_tokenizer
from fathom.llm.stored import no_rows
from fathom.session import BATCH_BYTES


def write_tokens(docs, folder):
    token_files.write_token_files(docs, read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), folder)


@pytest.mark.parametrize("operator", [
    lambda docs, _: language.train(docs), lambda docs, _: jaccard.near_duplicates(docs),
    lambda docs, _: decontaminate.positional_index(docs), write_tokens])
def test_long_texts_go_to_python_in_small_batches(spark, scratch, operator):
    session = spark.newSession()
    operator(documents(session, [(1, "one two three", "en", "a")]), f"{scratch}/files")

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], names=["size"])

    long = session.range(0, 3000, 1, 1).selectExpr("id", "repeat('x', 5000) AS text")
    found = [r.size for r in long.mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 15_000_000 and max(found) <= 1.1 * BATCH_BYTES


def test_a_limit_of_the_session_stays(spark, scratch):
    session, key = spark.newSession(), "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(key, "1000000")
    language.train(documents(session, []))
    assert session.conf.get(key) == "1000000"


def test_an_empty_table_needs_no_python(spark):
    table = no_rows(spark, "a bigint, b array<string>")
    assert table.dtypes == [("a", "bigint"), ("b", "array<string>")] and table.collect() == []
    assert "RDD" not in table._jdf.queryExecution().executedPlan().toString()
