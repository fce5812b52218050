"""Prepare a corpus for training: five stages from raw documents to token files.

Each stage is a function of (spark, docs, folder), where ``docs`` has the
columns of the ``documents`` table and ``folder`` holds the benchmark.  All but
the last return documents with the same columns; ``run`` writes every stage's
result to the cluster's shared folder and starts the next from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fathom.llm import decontaminate, jaccard, language, mixing, token_files
from fathom.llm.stored import documents_in, stored
from fathom.session import scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without letters, or in no language that the corpus teaches, go."""
    return language.known_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return jaccard.first_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item go."""
    return decontaminate.clean_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents recur or go so that sources have their target weights."""
    return mixing.mix(docs, mixing.cyclic_weights(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the mix, and where each document lies in them."""
    return token_files.tokenized(docs, scratch_path(spark, "corpus-tokens"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = documents_in(spark, folder)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus-stage")
    return docs
