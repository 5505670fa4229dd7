"""A store of results that were needed lately, of bounded size."""

from __future__ import annotations


class Recent(dict):
    """Makes the value of a missing key and keeps it; when full, only what was used since the last time stays.

    Long keys are not kept, so ``limit`` bounds the bytes as well.
    """

    def __init__(self, limit: int = 50_000, longest: int = 64):
        super().__init__()
        self.limit, self.longest, self.older = limit, longest, {}

    def make(self, key: str) -> bytes:
        raise NotImplementedError

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value
