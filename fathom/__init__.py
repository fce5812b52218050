"""fathom: content and engagement analytics as composable Spark DataFrame jobs.

Sub-packages:

* ``sources``   – table readers with declared schemas, file scans and sinks.
* ``functions`` – column expressions (lenient parsing, text cleansing, dates).
* ``operators`` – reusable table operators (size-checked joins, global rank,
  latest-row merges).
* ``plans``     – the analytics queries (courses, news, reviews, logs, exams,
  keywords, visits, feedback, models), each a function of DataFrames plus a
  ``*_from(spark, folder)`` convenience that reads the input tables.
* ``streaming`` – Structured Streaming versions of the incremental jobs.
* ``jobs``      – command-line entry points that read inputs and write outputs.
"""

__version__ = "0.1.0"
