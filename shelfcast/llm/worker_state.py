"""State that a reused Python worker keeps between tasks: one operator's at a time."""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable

import pyarrow as pa

_held: dict[Hashable, object] = {}


def held(key: Hashable, make: Callable[[], object] = lambda: None) -> object:
    """The state made for `key` by an earlier task of this process, or made now.

    Another operator's state is let go first, so that memory doesn't add up over a pipeline.
    """
    if key not in _held:
        _held.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()
        _held[key] = make()
    return _held[key]
