"""Memory of Python workers, which later stages use again."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa

from fathom.llm.encoding import forget_encoders


def release() -> None:
    """Give freed memory back to the system."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def releasing(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``work`` on a task's batches, after which freed memory goes back to the system.

    Encoders that earlier tasks left in the worker go before it begins.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if forget_encoders():
            release()
        yield from work(batches)
        release()
    return run
