"""Words of many texts at once, and hashes of words and word windows, as numpy arrays.

A word is a run of characters other than space and the control characters
tab to carriage return.  Hashes come from prefix sums over the bytes of a
block of texts, so the time is linear in the bytes, whatever the word length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Odd multiplier of the rolling hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)

# Bytes of text that are taken at a time: for hashing, and from a batch.
BLOCK, PART = 1 << 18, 1 << 22

LETTER = np.ones(256, bool)
LETTER[[9, 10, 11, 12, 13, 32]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in parts of about ``PART`` bytes, so that a worker's memory does not grow with Spark's batches."""
    for batch in batches:
        rows = max(1, len(batch) * PART // max(1, batch.nbytes))
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)
    pa.default_memory_pool().release_unused()


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values one to one; each seed gives another order."""
    x = values ^ np.uint64(seed * BASE % 2**64)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


CODE = mixed(np.arange(1, 257, dtype=np.uint64))


class Rolling:
    """Hashes of slices of a value sequence, from its prefix sums."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def slices(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        n = len(values)
        if len(self.up) <= n:
            steps = np.array([BASE, INVERSE], np.uint64)[:, None].repeat(n + 1, 1)
            steps[:, 0] = 1
            self.up, self.down = np.cumprod(steps, axis=1, dtype=np.uint64)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * self.up[:n], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.down[starts])

    def windows(self, values: np.ndarray, width: int) -> np.ndarray:
        """One hash per window of ``width`` values; none when there are fewer."""
        starts = np.arange(max(0, len(values) - width + 1))
        return self.slices(values, starts, starts + width)


@dataclass(frozen=True)
class Block:
    """Words of some consecutive texts: word ``i`` is ``data[starts[i]:ends[i]]``, with hash ``hashes[i]``.

    Text ``j`` is ``data[cuts[j]:cuts[j + 1]]``; its words are numbers ``bounds[j]`` to ``bounds[j + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    cuts: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def word_blocks(texts: pa.Array, lower: bool = False, rolling: Rolling | None = None,
                letters: np.ndarray = LETTER, size: int = BLOCK) -> Iterator[Block]:
    """The words of all ``texts``, in blocks of whole texts of about ``size`` bytes; a null text has none.

    ``letters`` tells for each byte whether it belongs to a word.
    """
    rolling = rolling or Rolling()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else []
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8) if len(texts) else None
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        own, cuts = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        own = LOWER[own] if lower else own
        letter = letters[own]
        inner = cuts[:-1][cuts[:-1] < len(own)]
        begins, stops = letter.copy(), letter.copy()
        begins[1:] &= ~letter[:-1]
        begins[inner] = letter[inner]
        stops[:-1] &= ~letter[1:]
        before = inner[inner > 0] - 1
        stops[before] = letter[before]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        yield Block(own, starts, ends, rolling.slices(CODE[own], starts, ends), np.searchsorted(starts, cuts), cuts)
        first = last
