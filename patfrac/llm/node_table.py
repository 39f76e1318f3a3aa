"""A minimal perfect hash of 128-bit digests, for flat arrays with one entry per digest."""

from __future__ import annotations

import numpy as np

from patfrac.llm.shingles import mixed


class NodeTable:
    """Gives each distinct digest a slot from 0 to ``len(table) - 1``.

    ``digests`` has two columns of unsigned 64-bit halves and may repeat rows.  On
    each level digests fall into twice as many places; one that is alone in its
    place gets the next slot, the others go on to the next level.  Each slot
    stores its digest, so a digest that merely shares the hash is noticed.
    """

    def __init__(self, digests: np.ndarray) -> None:
        ordered = digests[np.lexsort(digests.T)]
        distinct = ordered[np.any(np.diff(ordered, axis=0, prepend=~ordered[:1]) != 0, axis=1)]
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, given = distinct, 0
        while len(left):
            place = self._place(left, len(self._levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            self._levels.append((alone, given + np.cumsum(alone) - 1))
            given += int(alone.sum())
            left = left[~alone[place]]
        self.digests = np.zeros((given, 2), np.uint64)
        self.digests[self._hashed(distinct)] = distinct

    def __len__(self) -> int:
        return len(self.digests)

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        salt = np.uint64(level * 2 + 1) * np.uint64(0xA24BAED4963EE407 >> 8)
        return (mixed(digests[:, 0] ^ mixed(digests[:, 1] + salt)) % np.uint64(size)).astype(np.int64)

    def _hashed(self, digests: np.ndarray) -> np.ndarray:
        slots, left = np.zeros(len(digests), np.int64), np.arange(len(digests))
        for level, (alone, slot) in enumerate(self._levels):
            place = self._place(digests[left], level, len(alone))
            settled = alone[place]
            slots[left[settled]] = slot[place[settled]]
            left = left[~settled]
        return slots

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Slots of digests that are in the table; an error if one isn't."""
        slots = self._hashed(digests)
        if np.any(self.digests[slots] != digests):
            raise KeyError("digest without a slot")
        return slots
