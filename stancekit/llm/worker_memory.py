"""What Python workers remember from task to task.

A worker serves one stage after another, and would end up holding the tables of all of them.  Functions whose results are
worth keeping are marked with ``remembered``; a task that starts names those that it needs, and the rest is given back.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa

_REMEMBERED: list = []


def remembered(maxsize: int) -> Callable:
    """``functools.lru_cache`` whose results ``keep_only`` may drop."""

    def mark(function: Callable) -> Callable:
        cached = lru_cache(maxsize=maxsize)(function)
        _REMEMBERED.append(cached)
        return cached

    return mark


def keep_only(*needed: Callable) -> None:
    """Forget the results of all marked functions but ``needed``, and return their memory to the system."""
    stale = [cached for cached in _REMEMBERED if cached not in needed and cached.cache_info().currsize]
    for cached in stale:
        cached.cache_clear()
    if stale and hasattr(library := ctypes.CDLL(None), "malloc_trim"):
        library.malloc_trim(0)
    # Arrow keeps what earlier tasks needed for their batches.
    pa.default_memory_pool().release_unused()
