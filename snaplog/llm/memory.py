"""Memory of Python workers, which outlive their tasks and share an executor's memory with others."""

from __future__ import annotations

import ctypes

import pyarrow as pa

_libc = ctypes.CDLL(None)


def release_memory() -> None:
    """Give memory that is freed, but kept for later use by Arrow or the C library, back to the system."""
    pa.default_memory_pool().release_unused()
    if hasattr(_libc, "malloc_trim"):
        _libc.malloc_trim(0)
