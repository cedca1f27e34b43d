"""Memory management for Python workers, which are reused across stages and jobs and must release unused memory."""

import gc
from collections.abc import Callable, Iterator
from functools import cache, lru_cache, wraps

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

_LARGEST_REUSED_BYTES = 31 << 20

_last_task_by_cache: dict[Callable, int | None] = {}


def kept_by_worker(build: Callable) -> Callable:
    """Cache a function's latest result across tasks, evicting it when the worker runs a task that doesn't use it."""
    cached = lru_cache(maxsize=1)(build)

    @wraps(build)
    def wrapper(*args):
        _last_task_by_cache[cached] = _current_task()
        return cached(*args)

    return wrapper


def releasing_memory(batches: Iterator) -> Iterator:
    """Yield a task's batches and release freed memory, which the Arrow and system allocators otherwise retain."""
    if _freeze_long_lived_objects.cache_info().currsize:
        _freeze_long_lived_objects.cache_clear()
        gc.unfreeze()
    for batch in batches:
        yield batch
        _clear_stale_task_caches()
        pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def reusing_memory(batches: Iterator) -> Iterator:
    """Yield a task's batches, letting the allocators retain freed memory for reuse until a later task releases it."""
    # Raise the mmap threshold: the system allocator maps new pages for any block larger than the largest freed so far.
    np.empty(_LARGEST_REUSED_BYTES, np.uint8)
    for batch in batches:
        yield batch
        _clear_stale_task_caches()
    _freeze_long_lived_objects()


@cache
def _freeze_long_lived_objects() -> None:
    """Freeze existing objects so the garbage collection after each task doesn't traverse all loaded modules."""
    gc.freeze()


def _clear_stale_task_caches() -> None:
    for cached in [
        cached
        for cached, task_id in _last_task_by_cache.items()
        if task_id != _current_task()
    ]:
        del _last_task_by_cache[cached]
        cached.cache_clear()
        gc.collect()


def _current_task() -> int | None:
    return context.taskAttemptId() if (context := TaskContext.get()) else None
