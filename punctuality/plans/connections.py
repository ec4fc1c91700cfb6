"""Journeys with one change of plane, and how often the change would have been missed.

Pairs of legs are matched by date, airport of the change and a slot of the day
as wide as the allowed waiting times, so a leg meets only departures close to
its arrival and never all those of its airport. Legs that agree in everything
that matters are counted together before they are matched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.functions.legs import clock_minutes, completed
from punctuality.sources.tables import read_flight_legs

# Shortest and longest scheduled time between the two legs, in minutes.
MIN_CHANGE = 45
MAX_CHANGE = 180


def one_stop_connections(legs: DataFrame, min_change: int = MIN_CHANGE, max_change: int = MAX_CHANGE) -> DataFrame:
    """Per origin, airport of the change and destination: connections on offer, those missed, and the last date.

    A connection is missed if the first leg really arrived after the second
    had really left. Overnight first legs and round trips are no connections.
    """
    if not 0 <= min_change <= max_change:
        raise ValueError("changes need 0 <= min_change <= max_change")
    usable = legs.select(
        "Date", "Origin", "Dest", "DepDelay", "ArrDelay", "Cancelled", "Diverted",
        clock_minutes("CRSDepTime").alias("departs"), clock_minutes("CRSArrTime").alias("arrives"),
    ).where(completed() & (F.col("Origin") != F.col("Dest")))
    for name in ["Date", "DepDelay", "departs", "arrives"]:
        usable = usable.where(F.col(name).isNotNull())

    width = max_change - min_change + 1

    def slot(minute: Column) -> Column:
        return F.floor(minute / width).cast("int")

    first = (
        usable.where(F.col("arrives") > F.col("departs"))
        .groupBy("Date", F.col("Origin").alias("origin"), F.col("Dest").alias("via"), "arrives", (F.col("arrives") + F.col("ArrDelay")).alias("arrived"))
        .agg(F.count(F.lit(1)).alias("first_legs"))
        .withColumn("slot", F.explode(F.sequence(slot(F.col("arrives") + min_change), slot(F.col("arrives") + max_change))))
    )
    second = (
        usable.groupBy("Date", F.col("Origin").alias("via"), F.col("Dest").alias("dest"), "departs", (F.col("departs") + F.col("DepDelay")).alias("departed"))
        .agg(F.count(F.lit(1)).alias("second_legs"))
        .withColumn("slot", slot(F.col("departs")))
    )
    wait = F.col("departs") - F.col("arrives")
    pairs = first.join(second, ["Date", "via", "slot"]).where(wait.between(min_change, max_change) & (F.col("origin") != F.col("dest")))
    count = F.col("first_legs") * F.col("second_legs")
    missed = F.when(F.col("arrived") > F.col("departed"), count).otherwise(F.lit(0))
    return (
        pairs.groupBy("origin", "via", "dest")
        .agg(F.sum(count).alias("connections"), F.sum(missed).alias("missed"), F.max("Date").alias("last_date"))
        .select("origin", "via", "dest", "connections", "missed", (F.col("missed") / F.col("connections")).alias("missed_share"), "last_date")
    )


def one_stop_connections_job(
    spark: SparkSession, tables_dir: str, min_change: int = MIN_CHANGE, max_change: int = MAX_CHANGE
) -> DataFrame:
    return one_stop_connections(read_flight_legs(spark, tables_dir), min_change, max_change)


# The same report in DuckDB SQL over a view named flight_legs.
ONE_STOP_CONNECTIONS_SQL = f"""
WITH u AS (
  SELECT Date, Origin, Dest, DepDelay, ArrDelay,
    CAST(CRSDepTime[1:2] AS INTEGER) * 60 + CAST(CRSDepTime[3:4] AS INTEGER) AS dep,
    CAST(CRSArrTime[1:2] AS INTEGER) * 60 + CAST(CRSArrTime[3:4] AS INTEGER) AS arr
  FROM (
    SELECT * FROM flight_legs
    WHERE regexp_full_match(CRSDepTime, '([01][0-9]|2[0-3])[0-5][0-9]|2400')
      AND regexp_full_match(CRSArrTime, '([01][0-9]|2[0-3])[0-5][0-9]|2400')
  )
  WHERE Cancelled <> 1 AND Diverted <> 1 AND Date IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL
    AND DepDelay IS NOT NULL AND ArrDelay IS NOT NULL
)
SELECT a.Origin AS origin, a.Dest AS via, b.Dest AS dest, count(*) AS connections,
  count(*) FILTER (a.arr + a.ArrDelay > b.dep + b.DepDelay) AS missed,
  count(*) FILTER (a.arr + a.ArrDelay > b.dep + b.DepDelay) / count(*) AS missed_share,
  max(a.Date) AS last_date
FROM u a JOIN u b ON a.Date = b.Date AND a.Dest = b.Origin
WHERE a.Origin <> a.Dest AND b.Dest <> a.Dest AND a.Origin <> b.Dest AND a.arr > a.dep
  AND b.dep - a.arr BETWEEN {MIN_CHANGE} AND {MAX_CHANGE}
GROUP BY 1, 2, 3
"""
