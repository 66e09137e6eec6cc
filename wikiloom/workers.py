"""State that a Python worker keeps between tasks."""

from __future__ import annotations

import sys
import types
import zlib
from collections.abc import Callable
from typing import Any


def once_per_worker(key: str, load: Callable[[], Any]) -> Any:
    """``load()``'s result, computed once in each Python worker process.

    The package's functions travel to workers by value, so module globals
    start empty in every task. The results are kept in a module of their own
    that stays registered while the worker lives. ``key`` names what is
    loaded; two different objects must not share a key.
    """
    module = sys.modules.setdefault("_wikiloom_worker", types.ModuleType("_wikiloom_worker"))
    kept = module.__dict__.setdefault("kept", {})
    if key not in kept:
        kept[key] = load()
    return kept[key]


def factory_key(factory: Callable[[], Any]) -> str:
    """A name for what ``factory`` makes, for :func:`once_per_worker`: equal
    for equal code and captured values, different for different ones."""
    from pyspark import cloudpickle

    name = getattr(factory, "__qualname__", type(factory).__qualname__)
    return f"{name}-{zlib.crc32(cloudpickle.dumps(factory)):08x}"
