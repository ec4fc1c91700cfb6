"""Ordered top-k, globally or per group, with a 1-based rank column.

``row_number() <= k`` over a window lets Spark plan a ``WindowGroupLimit``:
each input partition keeps at most k rows per group before the shuffle, so
only k rows per group and partition travel, however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_top_k(
    df: DataFrame,
    order_by: Sequence[str | Column],
    k: int,
    partition_by: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order_by`` order, numbered 1..k.

    ``order_by`` must make the order total (end it with a unique key) so the
    kept rows and their ranks are deterministic.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    window = Window.partitionBy(*partition_by).orderBy(*order_by) if partition_by else Window.orderBy(*order_by)
    return (
        df.withColumn(rank_col, F.row_number().over(window))
        .where(F.col(rank_col) <= F.lit(k))
    )
