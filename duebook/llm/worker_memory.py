"""A per-worker cache that persists across tasks. Spark reuses Python workers, including for other operators."""

import ctypes
from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa

Built = TypeVar("Built")

_cache: dict[tuple, object] = {}
_used_keys: set[tuple] = set()


def get_or_build_cached(factory: Callable[..., Built], *args: Hashable) -> Built:
    """Return `factory(*args)`, cached on the worker until a task finishes without using it."""
    key = (factory, *args)
    if key not in _cache:
        _cache[key] = factory(*args)
    _used_keys.add(key)
    return _cache[key]


def release_unused_memory() -> None:
    """Evict cache entries that this task did not use, and release unused allocator memory to the OS."""
    for key in _cache.keys() - _used_keys:
        del _cache[key]
    _used_keys.clear()
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)
