"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface and a thin
query over a folder of tables.  All of them take a ``documents`` table with an
id and a text column, read whole texts, and keep intermediate tables in the
shared folder that ``spark.checkpoint.dir`` names.
"""
