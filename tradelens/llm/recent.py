"""A bounded memory for results that are costly per word."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any


class RecentWords(dict):
    """Results by word, computed when first asked for.

    Holds up to twice ``most`` words: once ``most`` are new, older ones that
    nobody asked for since are forgotten.
    """

    def __init__(self, compute: Callable[[str], Any], most: int = 400_000):
        super().__init__()
        self.compute, self.most = compute, most
        self.older: dict[str, Any] = {}

    def __missing__(self, word: str) -> Any:
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        value = self.older.pop(word, None)
        if value is None:
            value = self.compute(word)
        self[word] = value
        return value
