"""Blocked Bloom filters as small tables, built and asked with Spark expressions.

Every key has one block of 256 bits and sets eight of them, so asking about a
key reads one row of the filter. A filter is broadcast, so it never takes more
than a fixed number of blocks. With more keys than those are made for it lets
more others pass, but the rows to be asked stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 12
BLOCK_WORDS = 4
# The largest filter takes 10 MB and is made for 4 million keys.
MOST_BLOCKS = 200_000
_WORDS = [f"_w{i}" for i in range(BLOCK_WORDS)]


def blocks_for(keys: int) -> int:
    return min(keys * BITS_PER_KEY // (64 * BLOCK_WORDS) + 1, MOST_BLOCKS)


def _bits(key: Column) -> list[Column]:
    """The bits that a key sets in each word of its block: two of 64."""
    h = F.xxhash64(key, F.lit("bits"))
    places = [F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(2 * BLOCK_WORDS)]
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]
    return [bits[2 * i].bitwiseOR(bits[2 * i + 1]) for i in range(BLOCK_WORDS)]


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def bloom_filter(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """A filter of the column ``key``, one row for each block in use."""
    placed = keys.select(_block(F.col(key), blocks).alias("_block"), *[b.alias(w) for w, b in zip(_WORDS, _bits(F.col(key)))])
    return placed.groupBy("_block").agg(*[F.bit_or(w).alias(w) for w in _WORDS])


def asked(rows: DataFrame, key: str, bloom: DataFrame, blocks: int) -> DataFrame:
    """``rows`` with ``_listed``: false if ``key`` is surely not in the filter."""
    listed = F.col(_WORDS[0]).isNotNull()
    for word, bits in zip(_WORDS, _bits(F.col(key))):
        listed &= F.col(word).bitwiseAND(bits) == bits
    placed = rows.withColumn("_block", _block(F.col(key), blocks))
    return placed.join(F.broadcast(bloom), "_block", "left").withColumn("_listed", listed).drop("_block", *_WORDS)
