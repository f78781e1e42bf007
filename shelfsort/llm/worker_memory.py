"""What operators remember in Python workers.

Spark keeps Python workers for later stages. Automata, vocabularies and remembered words are
worth keeping from task to task, but no longer: once a stage needs something else, they go.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable
from typing import Any

from pyspark import TaskContext

#: Bytes that a worker may spend on remembered words, and the longest word worth it.
MOST_BYTES = 96 << 20
LONGEST_WORD = 64
_ENTRY_BYTES = 100  # a place in the dictionary, on average

_stage: int | None = None
_kept: dict[Hashable, Any] = {}
_earlier: dict[Hashable, Any] = {}


def _enter_stage() -> None:
    global _stage, _kept, _earlier
    context = TaskContext.get()
    stage = context.stageId() if context else None
    if stage != _stage:
        _stage, _earlier, _kept = stage, _kept, {}


def free_earlier() -> None:
    """Frees what earlier stages have left in this worker; for operators that remember nothing themselves."""
    _enter_stage()
    _earlier.clear()


def kept(key: Hashable, build: Callable[[], Any]) -> Any:
    """What ``build`` returns, from this or the last stage's tasks in this worker if they have asked for it."""
    _enter_stage()
    if key not in _kept:
        if key not in _earlier:
            _earlier.clear()
        _kept[key] = _earlier.pop(key) if key in _earlier else build()
    return _kept[key]


class Remembered(dict):
    """A function's results by word; the half not asked for lately goes when memory is full."""

    def __init__(self, function: Callable[[str], Any], most_bytes: int = MOST_BYTES):
        super().__init__()
        self.function, self.most_bytes = function, most_bytes
        self.older: dict[str, Any] = {}
        self.bytes = 0

    def __missing__(self, word: str) -> Any:
        value = self.older.get(word)
        if value is None:
            value = self.function(word)
            if len(word) > LONGEST_WORD:
                return value
        size = sys.getsizeof(word) + sys.getsizeof(value) + _ENTRY_BYTES
        if self.bytes + size > self.most_bytes // 2:
            self.older = dict(self)
            self.clear()
            self.bytes = 0
        self.bytes += size
        self[word] = value
        return value
