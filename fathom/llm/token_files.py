"""Token ids of a corpus in seekable binary files, and their reader."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.llm.encoding import read_tokenizer, token_writer
from fathom.llm.frames import FrameReader, FrameWriter
from fathom.llm.stored import documents_in
from fathom.session import limit_batches, scratch_path

#: Id written after each document.
END_ID = 2
#: Bytes of token ids in one batch of documents read.
READ_BYTES = 1 << 23


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int = END_ID,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Write every document's token ids, ``end_id`` after each, in ``doc_id`` order.

    ``folder`` is on storage that all executors share.  Each task writes one
    file for its range of ids; ``folder/index`` tells where each document lies.
    Only files named there count, so what a lost task leaves behind is never
    read.  A NULL text is empty; NULL ids come first; rows that share an id
    follow each other by a hash of their text.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = token_writer(tokenizer_json), np.array([end_id], "<u4").tobytes()
        range_no = TaskContext.get().partitionId()
        name, first = f"tokens-{range_no:06d}-{uuid.uuid4().hex}.zst", 0
        store, root = fs.FileSystem.from_uri(folder)
        with store.open_output_stream(f"{root}/{name}", compression=None) as stream:
            frames = FrameWriter(stream)
            for batch in batches:
                sizes = []
                for ids in encoder.encode(batch.column(1).to_pylist()):
                    frames.write(ids + end)
                    sizes.append(len(ids) // 4 + 1)
                ends = first + np.cumsum(sizes, dtype=np.int64)
                yield pa.record_batch([batch.column(0), pa.array([name] * len(sizes)),
                                       pa.array([range_no] * len(sizes), pa.int32()),
                                       pa.array(ends - sizes), pa.array(sizes, pa.int64())],
                                      names=["doc_id", "file", "range_no", "first", "n_tokens"])
                first = int(ends[-1]) if sizes else first
            frames.finish()

    limit_batches(docs.sparkSession)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(write, f"doc_id {kind}, file string, range_no int, first bigint, n_tokens bigint")
     .write.parquet(f"{folder}/index"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids lie: ``doc_id``, ``start`` in the whole corpus,
    ``n_tokens``, and the ``file`` with the ``first`` position in it."""
    index = spark.read.parquet(f"{folder}/index")
    earlier = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file", "range_no").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("file_start"))
    return index.join(files, "file").select(
        "doc_id", (F.col("file_start") + F.col("first")).alias("start"), "n_tokens", "file", "first")


def read_token_files(wanted: DataFrame, folder: str) -> DataFrame:
    """The token ids of the documents in ``wanted``, rows of :func:`token_index`.

    Adds ``tokens``: little-endian unsigned 32-bit ids.  Only frames that hold
    wanted documents are decompressed, and each is checked against its checksum.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        opened, reader = None, None
        for batch in batches:
            begin, held, tokens = 0, 0, []
            for name, first, count in zip(*(batch.column(c).to_pylist() for c in ("file", "first", "n_tokens"))):
                if name != opened:
                    path = f"{root}/{name}"
                    opened, reader = name, FrameReader(store.open_input_file(path), store.get_file_info(path).size)
                tokens.append(reader.read(4 * first, 4 * count))
                held += 4 * count
                if held >= READ_BYTES:
                    yield with_tokens(batch.slice(begin, len(tokens)), tokens)
                    begin, held, tokens = begin + len(tokens), 0, []
            yield with_tokens(batch.slice(begin, len(tokens)), tokens)

    tasks = int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wanted.schema)
    return (wanted.repartition(tasks, "file").sortWithinPartitions("file", "first")
            .mapInArrow(read, f"{schema}, tokens binary"))


def with_tokens(batch: pa.RecordBatch, tokens: list[bytes]) -> pa.RecordBatch:
    return pa.record_batch([*batch.columns, pa.array(tokens, pa.binary())], names=[*batch.schema.names, "tokens"])


def tokenized(docs: DataFrame, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write ``docs`` to ``folder`` with the byte vocabulary and read them all back:
    ``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of the ids."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(docs, read_tokenizer(path), folder)
    found = read_token_files(token_index(docs.sparkSession, folder), folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def document_token_files_from(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token files under the cluster's shared folder, read back."""
    return tokenized(documents_in(spark, folder), scratch_path(spark, "token-files"))
