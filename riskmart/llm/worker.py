"""What a Python worker keeps between tasks, such as a compiled tokenizer.

Workers outlive their tasks and serve other jobs, so only one object is kept at a time,
and steps that need the memory themselves drop it.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable
from typing import TypeVar

Kept = TypeVar("Kept")

_KEPT: dict[object, object] = {}


def release() -> None:
    """Drop what is kept and give free memory back to the system, where the C library can."""
    _KEPT.clear()
    gc.collect()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def keep(key: object, make: Callable[[], Kept]) -> Kept:
    """The object kept under ``key``, made if there is none."""
    if key not in _KEPT:
        release()
        _KEPT[key] = make()
    return _KEPT[key]
