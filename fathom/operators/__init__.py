"""Reusable table operators: size-checked broadcast joins, distributed global
rank, latest-row merges and small relational helpers."""
