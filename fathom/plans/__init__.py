"""The analytics queries, one module per domain.  Each module has functions of
DataFrames, ``*_from(spark, folder)`` readers and reference SQL stating the
results."""
