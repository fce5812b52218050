"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("news", "feedback", "views", "chapters", "course_titles", "learners", "review_lines",
          "subtitles", "stop_words", "log_lines", "log_records", "exam_scores")


def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (no default)."""
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_dir(), name)


def duck(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(path, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


_SPARK_TO_DUCK = {
    "bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "string": "VARCHAR",
    "date": "DATE", "timestamp_ntz": "TIMESTAMP", "timestamp": "TIMESTAMP WITH TIME ZONE",
    "boolean": "BOOLEAN", "float": "FLOAT", "smallint": "SMALLINT",
}


def diff(spark_df, sql: str, con) -> str | None:
    """None when names, types and the multiset of rows agree; else a report."""
    rel = con.sql(sql)
    duck_names, duck_types = rel.columns, [str(t) for t in rel.types]
    names = spark_df.columns
    types = [_SPARK_TO_DUCK.get(f.dataType.simpleString(), f.dataType.simpleString())
             for f in spark_df.schema.fields]
    if names != duck_names:
        return f"columns differ: {names} vs {duck_names}"
    if types != duck_types:
        return f"types differ: {types} vs {duck_types}"
    a = normalize(spark_df.collect())
    b = normalize(rel.fetchall())
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        return (f"rows differ: spark {sum(a.values())} vs sql {sum(b.values())}; "
                f"only spark {only_a}; only sql {only_b}")
    return None
