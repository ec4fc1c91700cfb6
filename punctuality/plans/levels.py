"""The months in which a route's arrival delay moved to a new level and stayed there."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.functions.legs import completed
from punctuality.sources.tables import read_flight_legs

# Every level costs this many times the variance times the logarithm of the number of legs.
LEVEL_COST = 3.0
# Costs that differ by less than this part count as equal.
TOLERANCE = 1e-9


def cheapest_levels(legs: np.ndarray, minutes: np.ndarray, squares: np.ndarray) -> list[int]:
    """Where the levels of a series begin, given each month's legs, sum and sum of squares.

    The best division from every month on is found from the last month back.
    Of equally cheap ones, the one with fewer levels counts, then the one whose
    first different level begins earlier.
    """
    months, mean = len(legs), minutes.sum() / legs.sum()
    squares = squares - 2 * mean * minutes + mean * mean * legs
    minutes = minutes - mean * legs
    n, s, q = [np.concatenate(([0.0], np.cumsum(x))) for x in (legs, minutes, squares)]
    level = LEVEL_COST * q[-1] / n[-1] * np.log(n[-1])
    cost, levels, following = np.zeros(months + 1), np.zeros(months + 1, int), np.full(months + 1, months)
    slack = TOLERANCE * (q[-1] + level)
    for first in range(months - 1, -1, -1):
        ends = np.arange(first + 1, months + 1)
        spread = q[ends] - q[first] - (s[ends] - s[first]) ** 2 / (n[ends] - n[first])
        total = np.maximum(spread, 0) + level + cost[ends]
        best = ends[total <= total.min() + slack]
        end = min(best.tolist(), key=lambda e: (levels[e], e))
        cost[first], levels[first], following[first] = total[end - first - 1], levels[end] + 1, end
    starts = [0]
    while following[starts[-1]] < months:
        starts.append(int(following[starts[-1]]))
    return starts


def _levels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for origin, dest, months in batch.itertuples(index=False):
            legs, minutes, squares = [np.array([m[k] for m in months], float) for k in ("legs", "minutes", "squares")]
            starts = cheapest_levels(legs, minutes, squares)
            before = None
            for number, (a, b) in enumerate(zip(starts, [*starts[1:], len(months)]), start=1):
                mean = minutes[a:b].sum() / legs[a:b].sum()
                rows.append((origin, dest, number, months[a]["month"], months[b - 1]["month"], int(legs[a:b].sum()), mean, None if before is None else mean - before))
                before = mean
        yield pd.DataFrame(rows, columns=["origin", "dest", "level", "first_month", "last_month", "legs", "avg_arr_delay", "change"])


def route_delay_shifts(legs: DataFrame) -> DataFrame:
    """Levels of every route's arrival delay over time: their months, legs, mean and change from the level before.

    Spark sums the legs of each month; only those few sums of a route meet in
    one task to be divided.
    """
    known = completed() & F.col("Origin").isNotNull() & F.col("Dest").isNotNull() & F.col("Date").isNotNull()
    months = (
        legs.where(known)
        .groupBy(F.col("Origin").alias("origin"), F.col("Dest").alias("dest"), F.trunc("Date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("legs"), F.sum("ArrDelay").alias("minutes"), F.sum(F.col("ArrDelay") * F.col("ArrDelay")).alias("squares"))
    )
    series = months.groupBy("origin", "dest").agg(F.array_sort(F.collect_list(F.struct("month", "legs", "minutes", "squares"))).alias("months"))
    schema = "origin string, dest string, level int, first_month date, last_month date, legs long, avg_arr_delay double, change double"
    return series.mapInPandas(_levels, schema)


def route_delay_shifts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_delay_shifts(read_flight_legs(spark, tables_dir))
