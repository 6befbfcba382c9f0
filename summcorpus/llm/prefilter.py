"""A small filter that tells, before a shuffle, which keys a join can need at all.

It is a bitmap of fixed size over the keys' upper bits: what it lets through
may be needless, but nothing needed is held back, so results never depend on it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a key that choose its place: 2**24 bits are 2 MB, whatever the number of keys.
BITS = 24


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """Bitmap of a column of 64-bit hashes; at most 2**(BITS - 6) numbers reach the driver."""
    place = F.shiftrightunsigned(column, 64 - BITS)
    bits = F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {64 - BITS}) & 63 as int))")
    words = keys.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bits).alias("bits")).toArrow()
    out = np.zeros(1 << (BITS - 6), np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint64)
    return out


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False only for keys (64-bit integers) that are not in the column."""
    place = keys.astype(np.uint64) >> np.uint64(64 - BITS)
    return (bitmap[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1
