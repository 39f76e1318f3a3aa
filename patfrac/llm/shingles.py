"""Word and shingle hashes of texts, shared by the operators that compare documents."""

from __future__ import annotations

import numpy as np
import xxhash

_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class WordHashes(dict):
    """64-bit hash of each word; forgets all words when it is full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words; a shorter text is one shingle, a text without words has none."""
    n = len(words)
    if n == 0:
        return words
    length = min(length, n)
    value = words[: n - length + 1].copy()
    for i in range(1, length):
        value *= _STEP
        value += words[i : n - length + 1 + i]
    return mixed(value + np.uint64(length))
