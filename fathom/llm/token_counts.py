"""Token counts of whole documents."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.encoding import read_tokenizer, token_counter
from fathom.llm.stored import documents_in

#: Longest document, in tokens, that fits a training context.
TOKEN_LIMIT = 2048


def token_counts(docs: DataFrame, tokenizer_json: str, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    Counts are those of the ``tokenizers`` library for the whole text, without
    added special tokens.  A NULL text counts as empty; repeated rows and NULL
    ids stay as they are.  Texts are encoded in batches of about equal bytes,
    long ones in blocks cut at safe boundaries, and only lengths leave Python.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_counter(tokenizer_json)
        for batch in batches:
            texts = batch.column(1)
            yield pa.record_batch([batch.column(0), pc.binary_length(texts).cast(pa.int64()),
                                   pa.array(encoder.encode(texts.to_pylist()), pa.int64())],
                                  names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                  "n_bytes bigint, n_tokens bigint")


def document_token_counts_from(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts with the word vocabulary in the folder ``tokenizers``
    (``$TOKENIZER_DIR`` if not given), and whether a document exceeds the limit."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(documents_in(spark, folder), read_tokenizer(path)) \
        .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
