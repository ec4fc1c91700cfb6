"""Numbering rows in order without one task that holds them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctuality.sources.locations import shared_dir


def with_position(df: DataFrame, order_by: Sequence[str | Column], name: str = "position") -> DataFrame:
    """``df`` with each row's place from 1 in ``order_by``, which must make the order total.

    Rows are dealt into ranges and sorted within them. A place is the number of
    rows in earlier ranges, of which there is one count each, plus the place in
    the row's own range.
    """
    shared_dir(df.sparkSession)
    rows = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    rows = rows.withColumn("_range", F.shiftright("_at", 33))
    ranges = rows.groupBy("_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("_range", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return rows.join(F.broadcast(ranges), "_range").select(*df.columns, (F.col("_at") + F.col("_shift")).cast("int").alias(name))
