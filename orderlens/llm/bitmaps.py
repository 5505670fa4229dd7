"""Sets of 64-bit hashes as bitmaps of fixed size, small enough for every worker.

A hash sets one bit, so a bitmap may claim a hash that is not in its set but
never misses one that is.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.scratch import saved

# Bits of a bitmap (16 MB), in parts of the size that Spark's bitmap functions have.
BITS, PART = 27, 1 << 15


def bitmap_of(hashes: DataFrame) -> np.ndarray:
    """The bitmap of the only column; built on the cluster, so the driver gets it in its fixed size."""
    bit = F.shiftrightunsigned(hashes.columns[0], 64 - BITS) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bitmap = np.zeros((1 << BITS) // 8, np.uint8)
    for row in saved(parts).collect():
        bitmap[(row["part"] - 1) * PART // 8:row["part"] * PART // 8] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def holds(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes have their bit set."""
    bit = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
