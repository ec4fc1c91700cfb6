"""Join helpers that broadcast only a side whose size has been checked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast by these helpers.
BROADCAST_ROW_LIMIT = 1_000_000


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True if ``df`` has at most ``rows`` rows; reads no more than rows + 1."""
    return df.limit(rows + 1).count() <= rows


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str] | str,
    how: str = "inner",
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only if it is proven small.

    The bound is checked with a capped count. Above it, the join is left to
    the planner (a shuffled join, re-planned by adaptive execution).
    """
    side = F.broadcast(small) if has_at_most(small, row_limit) else small
    return big.join(side, on=on, how=how)
