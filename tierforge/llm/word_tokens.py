"""Tokens of words, encoded once for each worker process.

A corpus repeats its words. A worker keeps the tokens of every word it has met in
one flat array, encodes only new words, and copies the others' tokens for a whole
batch at once. Beyond ``LIMIT`` bytes it starts anew, so its memory is bounded.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

LIMIT = 96 << 20
WORD_COST = 150  # bytes of Python objects that a word takes besides its own


class WordTokens:
    def __init__(self, encode: Callable[[str], Iterable[int]], limit: int = LIMIT):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.ends, self.cost = array("i"), array("q", [0]), 0

    def _places(self, words: list[bytes]) -> np.ndarray:
        if self.cost > self.limit:
            self._clear()
        known = self.known
        places = [known.get(word, -1) for word in words]
        for k, place in enumerate(places):
            if place < 0:
                word = words[k]
                places[k] = known[word] = len(known)
                self.ids.extend(self.encode(word.decode()))
                self.ends.append(len(self.ids))
                self.cost += WORD_COST + 5 * len(word)
        return np.array(places, np.int64)

    def of(self, codes: np.ndarray, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words in a row, and how many each word has. Words are given as numbers of distinct ones."""
        places = self._places(distinct.to_pylist())
        ends = np.frombuffer(self.ends, np.int64)
        first, size = ends[places][codes], (ends[places + 1] - ends[places])[codes]
        before = np.cumsum(size) - size
        at = np.repeat(first - before, size) + np.arange(size.sum())
        return np.frombuffer(self.ids, np.int32)[at] if len(at) else np.zeros(0, np.int32), size
