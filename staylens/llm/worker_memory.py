"""Keep what Python workers hold small: Spark reuses them, so one task's memory burdens the next."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import TypeVar

import pyarrow as pa

Batch = TypeVar("Batch")

#: glibc keeps freed memory for later use unless told otherwise; other C libraries lack this call.
_malloc_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_free_memory() -> None:
    """Give memory that nothing uses any more back to the machine."""
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(0)


def frugally(batches: Iterator[Batch]) -> Iterator[Batch]:
    """The same batches, with free memory given back after each."""
    for batch in batches:
        yield batch
        del batch
        release_free_memory()
