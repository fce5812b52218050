"""Structured Streaming jobs that keep reports current as files arrive."""
