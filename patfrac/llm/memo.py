"""A bounded memo for values that repeat across documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

LONG_KEY = 200


class Memo(dict):
    """Remembers the values of about the ``limit`` to ``2 * limit`` keys used last.

    ``make`` gives the values of a list of keys.  Lookups of known keys stay
    plain dictionary lookups.  When the young generation is full it replaces the
    old one; keys still in use move back up.  Keys over ``LONG_KEY`` long are not kept.
    """

    def __init__(self, make: Callable[[list], list], limit: int) -> None:
        super().__init__()
        self.make, self.limit, self.old = make, limit, {}

    def __missing__(self, key: str | bytes) -> Any:
        value = self.old.pop(key, None)
        if value is None:
            value = self.make([key])[0]
        if len(key) <= LONG_KEY:
            self._keep(key, value)
        return value

    def learn(self, keys: Iterable[str | bytes]) -> None:
        """Make the values of all unknown keys at once."""
        new = [k for k in set(keys).difference(self, self.old) if len(k) <= LONG_KEY]
        for key, value in zip(new, self.make(new), strict=True):
            self._keep(key, value)

    def _keep(self, key: str | bytes, value: Any) -> None:
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        self[key] = value
