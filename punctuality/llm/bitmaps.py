"""Sets of 64-bit keys as bitmaps of a fixed size, to be asked with numpy on every executor.

Two keys may share a bit, so a bitmap only tells which keys are surely not in
the set. However many keys there are, it takes 8 MB.
"""

from __future__ import annotations

import numpy as np
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26


def bitmap(keys: DataFrame, key: str) -> Broadcast:
    """The long column ``key``, whose high bits must be well mixed, as a bitmap of ``2**BITS`` bits."""
    at = F.shiftrightunsigned(key, 64 - BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(F.lit(63)).cast("int"))
    found = keys.select(F.shiftright(at, 6).alias("at"), bit.alias("bit")).groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(1 << (BITS - 6), np.uint64)
    bits[found.column("at").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(bits)


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for every key that is surely not in the set."""
    at = keys >> np.uint64(65 - (64 * len(bits)).bit_length())
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
