"""Punctuality by carrier, airport and month with every subtotal, for reports that drill down."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.functions.legs import LATE_MINUTES, completed
from punctuality.sources.tables import read_flight_legs

DIMENSIONS = {"carrier": "all_carriers", "airport": "all_airports", "month": "all_months"}


def punctuality_cube(legs: DataFrame) -> DataFrame:
    """Legs, completed legs, mean arrival delay and on-time share for all eight ways to keep or total the dimensions.

    Legs are first counted by all three dimensions; only those counts are
    multiplied for the subtotals. ``all_*`` tells a subtotal from legs whose
    carrier, airport or month is unknown.
    """
    delay = F.when(completed(), F.col("ArrDelay"))
    cells = (
        legs.groupBy(F.col("AirlineCode").alias("carrier"), F.col("Origin").alias("airport"), F.trunc("Date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.count(delay).alias("done"), F.sum(delay).alias("minutes"), F.count_if(delay < LATE_MINUTES).alias("on_time"))
    )
    totals = cells.cube(*DIMENSIONS).agg(
        *[F.grouping(name).cast("boolean").alias(flag) for name, flag in DIMENSIONS.items()],
        F.sum("n").alias("legs"), F.sum("done").alias("completed"), F.sum("minutes").alias("minutes"), F.sum("on_time").alias("on_time"),
    )
    return totals.select(
        *DIMENSIONS, *DIMENSIONS.values(), "legs", "completed",
        F.try_divide("minutes", "completed").alias("avg_arr_delay"), F.try_divide("on_time", "completed").alias("on_time_share"),
    )


def punctuality_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return punctuality_cube(read_flight_legs(spark, tables_dir))


# The same report in DuckDB SQL over a view named flight_legs.
PUNCTUALITY_CUBE_SQL = f"""
WITH l AS (
  SELECT AirlineCode AS carrier, Origin AS airport, CAST(date_trunc('month', Date) AS DATE) AS month,
    CASE WHEN Cancelled <> 1 AND Diverted <> 1 THEN ArrDelay END AS delay
  FROM flight_legs
)
SELECT carrier, airport, month, grouping(carrier) = 1 AS all_carriers, grouping(airport) = 1 AS all_airports,
  grouping(month) = 1 AS all_months, count(*) AS legs, count(delay) AS completed, avg(delay) AS avg_arr_delay,
  count(*) FILTER (delay < {LATE_MINUTES}) / nullif(count(delay), 0) AS on_time_share
FROM l GROUP BY CUBE (carrier, airport, month)
"""
