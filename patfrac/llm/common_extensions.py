"""How far a word sequence agrees with itself from two places on.

Only suffixes at places of a difference cover are sorted: of any two places, some
shift below ``CYCLE`` moves both onto the cover.  An answer is therefore at most
``CYCLE`` words compared one by one, then the smallest common prefix between two
sorted suffixes, looked up in a sparse table of minima.
"""

from __future__ import annotations

import numpy as np

CYCLE = 31
COVER = np.array([1, 5, 11, 24, 25, 27])  # every difference modulo 31 occurs between two of these
_PLACE = np.full(CYCLE, -1)
_PLACE[COVER] = np.arange(len(COVER))


def _shifts() -> np.ndarray:
    """Smallest step onto the cover for a place and a second one, by the first's remainder and their distance."""
    steps = np.arange(CYCLE)
    first = (steps[:, None, None] + steps) % CYCLE
    both = (_PLACE[first] >= 0) & (_PLACE[(first + steps[None, :, None]) % CYCLE] >= 0)
    return both.argmax(axis=2)


_SHIFT = _shifts()


class CommonExtensions:
    """Answers for ``words``, an array of non-negative numbers below 2**31.

    Both places of a question must come before a number that occurs only once,
    such as a mark after each document; nothing agrees beyond it.
    """

    def __init__(self, words: np.ndarray) -> None:
        own = -len(words) % CYCLE + CYCLE
        self.words = np.concatenate([words, words.max(initial=0) + 1 + np.arange(own)]).astype(np.int64)
        starts = (np.arange(0, len(self.words), CYCLE)[:, None] + COVER).ravel()
        starts = starts[: len(starts) - len(COVER)]  # the last cycle only fills up the blocks before it
        names = [self._block_names(starts)]
        width = len(COVER)
        while names[-1].max() + 1 < len(starts):
            after = np.zeros_like(names[-1])
            after[:-width] = names[-1][width:] + 1
            names.append(np.unique(names[-1] << 32 | after, return_inverse=True)[1])
            width *= 2
        self.rank = names.pop()
        order = np.argsort(self.rank)
        self.minima = [self._neighbours(starts, order, names).astype(np.int32)]
        while 2 ** len(self.minima) <= len(self.minima[0]):
            half, last = 2 ** (len(self.minima) - 1), self.minima[-1]
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def _block_names(self, starts: np.ndarray) -> np.ndarray:
        """Ranks of the blocks of ``CYCLE`` words at the sampled places."""
        names = np.zeros(len(starts), np.int64)
        for step in range(CYCLE):
            names = np.unique(names << 32 | self.words[starts + step], return_inverse=True)[1]
            if names.max() + 1 == len(starts):
                break
        return names

    def _neighbours(self, starts: np.ndarray, order: np.ndarray, names: list[np.ndarray]) -> np.ndarray:
        """Common prefix of each sorted suffix and the next one, from whole blocks of falling size, then words."""
        a, b = order[:-1].copy(), order[1:].copy()
        length = np.zeros(len(a), np.int64)
        for level in range(len(names) - 1, -1, -1):
            inside = np.maximum(a, b) < len(starts)
            same = inside.copy()
            same[inside] = names[level][a[inside]] == names[level][b[inside]]
            a[same] += len(COVER) << level
            b[same] += len(COVER) << level
            length[same] += CYCLE << level
        return length + self._agreeing(starts[order[:-1]] + length, starts[order[1:]] + length, np.full(len(a), CYCLE))

    def _agreeing(self, i: np.ndarray, j: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Words that agree from both places on, at most ``limit``."""
        found = np.zeros(len(i), np.int64)
        left = np.flatnonzero(limit > 0)
        while len(left):
            at = found[left]
            left = left[self.words[i[left] + at] == self.words[j[left] + at]]
            found[left] += 1
            left = left[found[left] < limit[left]]
        return found

    def at(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of words that agree from ``i`` and from ``j`` on, for arrays of different places."""
        shift = _SHIFT[i % CYCLE, (j - i) % CYCLE]
        found = self._agreeing(i, j, shift)
        synced = np.flatnonzero(found == shift)
        a, b = ((p // CYCLE * len(COVER) + _PLACE[p % CYCLE]) for p in (i[synced] + shift[synced], j[synced] + shift[synced]))
        low, high = np.minimum(self.rank[a], self.rank[b]), np.maximum(self.rank[a], self.rank[b])
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            here = level == k
            table = self.minima[k]
            found[synced[here]] += np.minimum(table[low[here]], table[high[here] - 2**k])
        return found
