"""What delays do to an airport: late arrivals before each departure, and runs of late departures.

``*_SQL`` constants give the same reports in DuckDB SQL; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctuality.functions.legs import LATE_MINUTES, clock_minutes, completed, is_flag_set
from punctuality.sources.tables import AIRCRAFT_LEGS, read_flight_legs, read_table

# Longest pause between two late departures of one episode, in minutes.
EPISODE_GAP = 60


def _moment(minutes: Column) -> Column:
    """The local time so many minutes after the start of ``Date``, without a time zone."""
    return F.col("Date").cast("timestamp_ntz") + F.make_dt_interval(secs=(minutes * 60).cast("decimal(18,6)"))


def _left() -> Column:
    """A leg that took off as far as the table tells: not cancelled, with a delay and a place in time."""
    return (~is_flag_set("Cancelled")) & F.col("DepDelay").isNotNull() & F.col("Date").isNotNull() & F.col("Origin").isNotNull()


def inbound_delay_at_departure(legs: DataFrame) -> DataFrame:
    """For every departure, the last arrival at its airport before it and how late that was.

    Departures and arrivals of an airport are put in order of time, one day at
    a time, so a busy airport is spread over many tasks. What earlier days leave
    behind is one arrival per airport and day, carried forward on its own.
    """
    departs, arrives = clock_minutes("CRSDepTime"), clock_minutes("CRSArrTime")
    none = F.lit(None).cast("struct<time:timestamp_ntz,delay:double>")
    left = legs.where(_left() & departs.isNotNull()).select(
        F.col("Origin").alias("airport"), _moment(departs + F.col("DepDelay")).alias("at"), "leg_id", "DepDelay", none.alias("arrival")
    )
    arrived = _moment(arrives + F.when(arrives < departs, 24 * 60).otherwise(0) + F.col("ArrDelay"))
    landed = (
        legs.where(completed() & departs.isNotNull() & arrives.isNotNull() & F.col("Date").isNotNull() & F.col("Dest").isNotNull())
        .groupBy(F.col("Dest").alias("airport"), arrived.alias("at"))
        .agg(F.max("ArrDelay").alias("delay"))
        .select("airport", "at", F.lit(None).cast("long").alias("leg_id"), F.lit(None).cast("double").alias("DepDelay"), F.struct(F.col("at").alias("time"), "delay").alias("arrival"))
    )
    events = left.unionByName(landed).withColumn("day", F.to_date("at"))
    days = events.groupBy("airport", "day").agg(F.max("arrival").alias("arrival"))
    before = Window.partitionBy("airport").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("airport", "day", F.max("arrival").over(before).alias("carried"))
    so_far = Window.partitionBy("airport", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = events.withColumn("arrival", F.max("arrival").over(so_far)).where(F.col("leg_id").isNotNull())
    last = F.coalesce("arrival", "carried")
    return same_day.join(days, ["airport", "day"]).select(
        "leg_id", "airport", F.col("at").alias("departed"), F.col("DepDelay").alias("dep_delay"),
        last["time"].alias("last_arrival"), last["delay"].alias("inbound_delay"),
    )


def late_departures(legs: DataFrame) -> DataFrame:
    """Late departures with a known time, as ``airport, left, delay``."""
    departs = clock_minutes("CRSDepTime")
    late = legs.where(_left() & departs.isNotNull() & (F.col("DepDelay") >= LATE_MINUTES))
    return late.select(F.col("Origin").alias("airport"), _moment(departs + F.col("DepDelay")).alias("left"), F.col("DepDelay").alias("delay"))


def disruption_episodes(late: DataFrame, gap: int = EPISODE_GAP) -> DataFrame:
    """Runs of late departures with pauses of at most ``gap`` minutes; valid on a table and on a stream.

    ``late`` has ``airport, left, delay``, and ``legs`` if a row stands for several.
    """
    legs = F.col("legs") if "legs" in late.columns else F.lit(1)
    # A session ends when its gap has passed, so a pause of exactly the gap needs a moment more.
    session = F.session_window("left", f"{gap} minutes 1 microsecond")
    return (
        late.groupBy("airport", session.alias("session"))
        .agg(F.min("left").alias("started"), F.max("left").alias("ended"), F.sum(legs).alias("late_legs"), F.sum("delay").alias("delay_minutes"))
        .select("airport", "started", "ended", "late_legs", "delay_minutes")
    )


def airport_disruption_episodes(legs: DataFrame, gap: int = EPISODE_GAP) -> DataFrame:
    """When each airport had unbroken runs of late departures, and how much delay they held.

    Departures of one moment are counted together first, so the rows of an
    airport are bounded by its minutes and not by its legs.
    """
    moments = late_departures(legs).groupBy("airport", "left").agg(F.sum("delay").alias("delay"), F.count(F.lit(1)).alias("legs"))
    return disruption_episodes(moments, gap)


def inbound_delay_at_departure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inbound_delay_at_departure(read_table(spark, tables_dir, AIRCRAFT_LEGS))


def airport_disruption_episodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airport_disruption_episodes(read_flight_legs(spark, tables_dir))


# --- the same reports in DuckDB SQL -------------------------------------------

_CLOCK = "'([01][0-9]|2[0-3])[0-5][0-9]|2400'"


def _minutes(column: str) -> str:
    return f"(CAST({column}[1:2] AS INTEGER) * 60 + CAST({column}[3:4] AS INTEGER))"


INBOUND_DELAY_AT_DEPARTURE_SQL = f"""
WITH d AS (
  SELECT leg_id, Origin AS airport, DepDelay AS dep_delay,
    CAST(Date AS TIMESTAMP) + to_minutes(CAST({_minutes("CRSDepTime")} + DepDelay AS BIGINT)) AS departed
  FROM (SELECT * FROM aircraft_legs WHERE regexp_full_match(CRSDepTime, {_CLOCK}))
  WHERE Cancelled <> 1 AND Date IS NOT NULL AND Origin IS NOT NULL AND DepDelay IS NOT NULL
), a AS (
  SELECT Dest AS airport, CAST(Date AS TIMESTAMP) + to_minutes(CAST({_minutes("CRSArrTime")} + ArrDelay
      + CASE WHEN CRSArrTime < CRSDepTime THEN 1440 ELSE 0 END AS BIGINT)) AS arrived, max(ArrDelay) AS delay
  FROM (SELECT * FROM aircraft_legs WHERE regexp_full_match(CRSDepTime, {_CLOCK}) AND regexp_full_match(CRSArrTime, {_CLOCK}))
  WHERE Cancelled <> 1 AND Diverted <> 1 AND Date IS NOT NULL AND Dest IS NOT NULL AND ArrDelay IS NOT NULL
  GROUP BY 1, 2
)
SELECT d.leg_id, d.airport, d.departed, d.dep_delay, a.arrived AS last_arrival, a.delay AS inbound_delay
FROM d ASOF LEFT JOIN a ON d.airport = a.airport AND d.departed >= a.arrived
"""

AIRPORT_DISRUPTION_EPISODES_SQL = f"""
WITH late AS (
  SELECT Origin AS airport, DepDelay, CAST(Date AS TIMESTAMP) + to_minutes(CAST({_minutes("CRSDepTime")} + DepDelay AS BIGINT)) AS t
  FROM (SELECT * FROM flight_legs WHERE regexp_full_match(CRSDepTime, {_CLOCK}))
  WHERE Cancelled <> 1 AND DepDelay >= {LATE_MINUTES} AND Date IS NOT NULL AND Origin IS NOT NULL
), marked AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY airport ORDER BY t) > INTERVAL {EPISODE_GAP} MINUTE, true) AS fresh FROM late
), numbered AS (
  SELECT *, sum(CAST(fresh AS INTEGER)) OVER (PARTITION BY airport ORDER BY t, fresh DESC ROWS UNBOUNDED PRECEDING) AS episode FROM marked
)
SELECT airport, min(t) AS started, max(t) AS ended, count(*) AS late_legs, sum(DepDelay) AS delay_minutes
FROM numbered GROUP BY airport, episode
"""
