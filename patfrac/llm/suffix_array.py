"""Suffix arrays by induced sorting, and their common prefixes, for texts in numpy arrays.

Buckets of suffixes that begin with the same symbol are filled in order.  All
suffixes that one bucket induces are handed on together, so the number of steps
depends on the alphabet and on runs of one symbol, not on the length of the text.
"""

from __future__ import annotations

import numpy as np


def _types(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is small, that is, sorts before the next one."""
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    rising = np.append(text[ends[:-1]] < text[ends[:-1] + 1], True)
    return np.repeat(rising, np.diff(ends, prepend=-1))


def _hand_on(text: np.ndarray, chosen: np.ndarray, places: np.ndarray, symbol: int, buckets: list[list[np.ndarray]]) -> np.ndarray:
    """Put the suffixes one place before ``places``, if ``chosen``, into their buckets; those of ``symbol`` itself are returned."""
    before = places[places > 0] - 1
    before = before[chosen[before]]
    symbols = text[before]
    order = np.argsort(symbols, kind="stable")
    before, symbols = before[order], symbols[order]
    cuts = np.flatnonzero(symbols[1:] != symbols[:-1]) + 1
    own = before[:0]
    for part in np.split(before, cuts) if len(before) else ():
        if text[part[0]] == symbol:
            own = part
        else:
            buckets[text[part[0]]].append(part)
    return own


def _induced(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes, in the order that follows from that of the leftmost small ones."""
    size, large = int(text.max()) + 1, ~small
    seeds = seeds[np.argsort(text[seeds], kind="stable")]
    cuts = np.searchsorted(text[seeds], np.arange(size + 1))

    def filled(buckets: list[list[np.ndarray]], symbol: int, chosen: np.ndarray) -> np.ndarray:
        wave, done = np.concatenate([seeds[:0], *buckets[symbol]]), [seeds[:0]]
        while len(wave):
            done.append(wave)
            wave = _hand_on(text, chosen, wave, symbol, buckets)
        return np.concatenate(done)

    rising: list[list[np.ndarray]] = [[] for _ in range(size)]
    first = []
    for symbol in range(size):
        first.append(filled(rising, symbol, large))
        _hand_on(text, large, seeds[cuts[symbol] : cuts[symbol + 1]], symbol, rising)
    falling: list[list[np.ndarray]] = [[] for _ in range(size)]
    falling[0].append(np.array([len(text) - 1]))
    order = []
    for symbol in range(size - 1, -1, -1):
        order.append(filled(falling, symbol, small))
        order.append(first[symbol][::-1])
        _hand_on(text, small, order[-1], symbol, falling)
    return np.concatenate(order)[::-1]


def _agreeing(text: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Symbols that agree from ``a`` and ``b`` on, at most ``limit``; compared four at a time, then one by one."""
    padded = np.concatenate([text, np.zeros(4, np.uint16)]).astype(np.uint64)
    four = padded[:-3] | padded[1:-2] << np.uint64(16) | padded[2:-1] << np.uint64(32) | padded[3:] << np.uint64(48)
    shared = np.zeros(len(a), np.int64)
    for words, width in ((four, 4), (text, 1)):
        left = np.flatnonzero(shared + width <= limit)
        while len(left):
            at = shared[left]
            left = left[words[a[left] + at] == words[b[left] + at]]
            shared[left] += width
            left = left[shared[left] + width <= limit[left]]
    return shared


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order.

    ``text`` holds numbers below 65536 and ends with its only 0.  The leftmost small
    suffixes of each run are sorted first, by their parts up to the next one and,
    where these are equal, by twice as many parts each time; the order of all
    others follows from them in linear time.
    """
    text = np.asarray(text, np.uint16)
    if len(text) == 1:
        return np.zeros(1, np.int64)
    small = _types(text)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    order = _induced(text, small, leftmost)
    number = np.full(len(text), -1)
    number[leftmost] = np.arange(len(leftmost))
    sorted_parts = number[order]
    sorted_parts = sorted_parts[sorted_parts >= 0]
    lengths = np.diff(leftmost, append=len(text) - 1) + 1
    a, b = sorted_parts[:-1], sorted_parts[1:]
    same = lengths[a] == lengths[b]
    same[same] = _agreeing(text, leftmost[a[same]], leftmost[b[same]], lengths[a[same]]) == lengths[a[same]]
    rank = np.empty(len(leftmost), np.int64)
    rank[sorted_parts] = np.append(0, np.cumsum(~same))
    parts = 1
    while rank.max() + 1 < len(rank):
        following = np.zeros_like(rank)
        following[:-parts] = rank[parts:] + 1
        rank = np.unique(rank << 32 | following, return_inverse=True)[1]
        parts *= 2
    return _induced(text, small, leftmost[np.argsort(rank)])


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int | None = None) -> np.ndarray:
    """Length of the prefix that each suffix, by position, shares with the one sorted before it, counted up to ``limit``."""
    text, shared = np.asarray(text, np.uint16), np.zeros(len(text), np.int64)
    a, b = order[:-1], order[1:]
    most = len(text) - np.maximum(a, b)
    shared[b] = _agreeing(text, a, b, most if limit is None else np.minimum(most, limit))
    return shared
