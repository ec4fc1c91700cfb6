"""How long flight codes stay on a route, counting fairly those that still fly."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctuality.functions.legs import DEFAULT_ACTIVE_SINCE
from punctuality.sources.tables import read_flight_legs

_KNOWN = ["AirlineCode", "FlightNumber", "Origin", "Dest", "Date"]


def flight_code_survival(legs: DataFrame, active_since: dt.date = DEFAULT_ACTIVE_SINCE) -> DataFrame:
    """Per carrier and months on a route, the share of stays that last longer (the product-limit estimate).

    A stay whose last leg is on or after ``active_since`` goes on: it counts
    among those at risk up to its present length, and never as ended.
    """
    stays = (
        legs.select(*_KNOWN).dropna().groupBy("AirlineCode", "FlightNumber", "Origin", "Dest")
        .agg(F.min("Date").alias("first"), F.max("Date").alias("last"))
    )
    months = (F.year("last") - F.year("first")) * 12 + F.month("last") - F.month("first")
    ended = F.col("last") < F.lit(active_since)
    lengths = stays.groupBy(F.col("AirlineCode").alias("carrier"), months.cast("int").alias("months")).agg(
        F.count_if(ended).alias("ended"), F.count_if(~ended).alias("ongoing")
    )
    # A carrier has at most one row for every month that the table covers.
    by_length = Window.partitionBy("carrier").orderBy("months")
    at_risk = F.sum(F.col("ended") + F.col("ongoing")).over(by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    so_far = by_length.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        lengths.withColumn("at_risk", at_risk)
        .withColumn("survival", F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far))
        .select("carrier", "months", "at_risk", "ended", "ongoing", "survival")
    )


def flight_code_survival_job(spark: SparkSession, tables_dir: str, active_since: dt.date = DEFAULT_ACTIVE_SINCE) -> DataFrame:
    return flight_code_survival(read_flight_legs(spark, tables_dir), active_since)


# The same report in DuckDB SQL over a view named flight_legs.
FLIGHT_CODE_SURVIVAL_SQL = f"""
WITH s AS (
  SELECT AirlineCode AS carrier, min(Date) AS a, max(Date) AS b FROM flight_legs
  WHERE AirlineCode IS NOT NULL AND FlightNumber IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL AND Date IS NOT NULL
  GROUP BY AirlineCode, FlightNumber, Origin, Dest
), m AS (
  SELECT carrier, CAST(date_diff('month', a, b) AS INTEGER) AS months, b < DATE '{DEFAULT_ACTIVE_SINCE}' AS ended FROM s
), c AS (
  SELECT carrier, months, (SELECT count(*) FROM m x WHERE x.carrier = m.carrier AND x.months >= m.months) AS at_risk,
    count(*) FILTER (ended) AS ended, count(*) FILTER (NOT ended) AS ongoing
  FROM m GROUP BY carrier, months
)
SELECT *, (SELECT product(1 - x.ended / x.at_risk) FROM c x WHERE x.carrier = c.carrier AND x.months <= c.months) AS survival FROM c
"""
