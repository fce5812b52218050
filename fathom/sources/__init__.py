"""Declared schemas, file scans and sinks, and the change-log layout of the
incremental tables."""
