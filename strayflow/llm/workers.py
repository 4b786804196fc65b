"""Memory management for Python workers, which are reused across tasks and share executor memory with the JVM."""

from __future__ import annotations

import ctypes
import functools
import platform
from collections.abc import Callable, Iterator

import pyarrow as pa


def releasing_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Wrap a task to release freed memory to the OS on completion, so idle workers do not stay at peak usage."""

    @functools.wraps(task)
    def wrapper(batches):
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        if platform.libc_ver()[0] == "glibc":
            ctypes.CDLL(None).malloc_trim(0)

    return wrapper
