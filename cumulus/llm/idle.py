"""Giving back the memory of Python workers that have nothing to do.

Spark keeps the workers of a finished stage for the next one.  What they have
cached would then take memory from stages that may not need Python at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Timer

import pyarrow as pa

_waiting: list[Timer] = []


@contextmanager
def forgets_when_idle(forget: Callable[[], None], seconds: float = 3.0) -> Iterator[None]:
    """Call ``forget`` once this process has had no such block for some seconds.

    Tasks that follow one another at once still find what was cached.
    """
    while _waiting:
        _waiting.pop().cancel()

    def rest() -> None:
        forget()
        pa.default_memory_pool().release_unused()

    try:
        yield
    finally:
        timer = Timer(seconds, rest)
        timer.daemon = True
        _waiting.append(timer)
        timer.start()
