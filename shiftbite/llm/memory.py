"""Utilities for releasing Python worker memory between tasks.

Spark reuses Python workers, with separate pools for RDD and Arrow tasks. Memory retained by an idle
worker still counts against the executor's memory while other workers run.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from typing import TypeVar

Item = TypeVar("Item")


def then_release_memory(results: Iterable[Item]) -> Iterator[Item]:
    """Yield a task's results, then call :func:`release_memory`."""
    yield from results
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS, which allocators would otherwise retain for this process."""
    # Use PyArrow only if it is already loaded; importing it would increase the worker's footprint.
    if arrow := sys.modules.get("pyarrow"):
        arrow.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
