"""Words of whole texts, in pieces of bounded size, and a bounded store of word values."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

_SPACE = b" \t\n\v\f\r"


def word_lists(text: bytes | None, block: int = 1 << 22) -> Iterator[list[bytes]]:
    """Words of a text, A-Z lower-cased and split on ASCII white space, a list for each block of it.

    Only a word that is longer than a block is held whole beside it.
    """
    text = text or b""
    start = 0
    while start < len(text):
        end = start + block
        while end < len(text) and text[end] not in _SPACE:
            end += 1
        if words := text[start:end].lower().split():
            yield words
        start = end


class WordValues:
    """Rows of numbers for words, computed for many new words at once and kept up to a limit."""

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray], limit: int = 300_000):
        self._compute, self._limit = compute, limit
        self._places: dict[bytes, int] = {}
        self._values: np.ndarray | None = None

    def of(self, words: list[bytes]) -> np.ndarray:
        """One row for each word, in order."""
        if len(self._places) > self._limit:
            self._places, self._values = {}, None
        if new := list(set(words) - self._places.keys()):
            self._places.update(zip(new, range(len(self._places), len(self._places) + len(new)), strict=True))
            values = self._compute(new)
            self._values = values if self._values is None else np.concatenate([self._values, values])
        return self._values[np.fromiter(map(self._places.__getitem__, words), np.int64, len(words))]
