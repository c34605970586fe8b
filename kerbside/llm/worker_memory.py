"""Limit memory growth across tasks and stages in Spark's long-lived Python workers."""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext

_stage_caches = []
_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def kept_for_stage(make: Callable) -> Callable:
    """Cache the latest result of ``make`` until this worker starts a task from another stage."""
    cached_func = lru_cache(maxsize=1)(make)
    _stage_caches.append(cached_func)
    return cached_func


@contextmanager
def task_memory() -> Iterator[None]:
    """Clear caches from earlier stages on entry, and release unused memory to the OS on exit."""
    _enter_stage(TaskContext.get().stageId())
    try:
        yield
    finally:
        _release_unused_memory()


@lru_cache(maxsize=1)
def _enter_stage(stage_id: int) -> None:
    for cached_func in _stage_caches:
        cached_func.cache_clear()
    gc.collect()
    _release_unused_memory()


def _release_unused_memory() -> None:
    """Release the freed pages held by both the Arrow and libc allocators, as neither can reuse the other's."""
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(ctypes.c_size_t(0))
