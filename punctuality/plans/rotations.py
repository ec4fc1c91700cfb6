"""How delays travel with an aircraft over its legs of one day.

The completed legs of an aircraft on one date are put in order of departure.
The leg right after another is its next leg if it leaves from where that one
landed. Both reports need one shuffle of the legs by aircraft and date, which
holds the few legs that one machine can fly in a day.

``*_SQL`` constants give the same reports in DuckDB SQL over a view named
``aircraft_legs``; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctuality.functions.legs import LATE_MINUTES, completed, year_of
from punctuality.sources.tables import AIRCRAFT_LEGS, read_table

AIRCRAFT_DAY = ["TailNumber", "Date"]


def flown_in_order(legs: DataFrame) -> DataFrame:
    """Completed legs of known aircraft whose place in the day is known."""
    known = completed()
    for name in [*AIRCRAFT_DAY, "CRSDepTime", "DepDelay"]:
        known &= F.col(name).isNotNull()
    return legs.where(known)


def _day() -> Window:
    return Window.partitionBy(*AIRCRAFT_DAY).orderBy("CRSDepTime", "leg_id")


def _is_late(delay: Column) -> Column:
    return delay >= F.lit(LATE_MINUTES)


def late_aircraft_propagation(legs: DataFrame) -> DataFrame:
    """Per carrier and year, how much of late legs' arrival delay their next legs departed with."""
    following = F.lead(F.struct("Origin", "DepDelay", "ArrDelay")).over(_day())
    linked = flown_in_order(legs).select("AirlineCode", "Date", "Dest", "ArrDelay", following.alias("next"))
    late = linked.where(_is_late(F.col("ArrDelay")) & (F.col("next.Origin") == F.col("Dest")) & F.col("AirlineCode").isNotNull())
    carried = F.greatest(F.lit(0.0), F.least("next.DepDelay", "ArrDelay"))
    return (
        late.groupBy(F.col("AirlineCode").alias("carrier"), year_of().alias("year"))
        .agg(
            F.count(F.lit(1)).alias("late_legs"),
            F.sum("ArrDelay").alias("delay_minutes"),
            F.sum(carried).alias("carried_minutes"),
            F.count_if(_is_late(F.col("next.ArrDelay"))).alias("next_late"),
        )
        .select(
            "carrier", "year", "late_legs", "delay_minutes", "carried_minutes",
            (F.col("carried_minutes") / F.col("delay_minutes")).alias("carried_share"), "next_late",
        )
    )


def delay_chain_origins(legs: DataFrame) -> DataFrame:
    """Per airport, the chains of late legs that began there and what they did to later legs.

    A chain is a longest run of late legs, each the next leg of the one before.
    """
    before = F.lag(F.struct("Dest", "ArrDelay")).over(_day())
    linked = flown_in_order(legs).select(*AIRCRAFT_DAY, "CRSDepTime", "leg_id", "Origin", "ArrDelay", before.alias("before"))
    goes_on = F.coalesce((F.col("before.Dest") == F.col("Origin")) & _is_late(F.col("before.ArrDelay")), F.lit(False))
    late = linked.where(_is_late(F.col("ArrDelay"))).withColumn("root", ~goes_on)
    number = F.count_if("root").over(_day().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    chains = (
        late.withColumn("chain", number)
        .groupBy(*AIRCRAFT_DAY, "chain")
        .agg(
            F.max(F.when(F.col("root"), F.col("Origin"))).alias("airport"),
            F.count(F.lit(1)).alias("legs"),
            F.sum(F.when(F.col("root"), F.lit(0.0)).otherwise(F.col("ArrDelay"))).alias("minutes"),
        )
    )
    return (
        chains.where(F.col("airport").isNotNull())
        .groupBy("airport")
        .agg(
            F.count(F.lit(1)).alias("chains"),
            F.sum(F.col("legs") - 1).alias("knock_on_legs"),
            F.sum("minutes").alias("knock_on_minutes"),
            F.max("legs").alias("longest_chain"),
        )
    )


# --- jobs over a tables folder ------------------------------------------------


def late_aircraft_propagation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_aircraft_propagation(read_table(spark, tables_dir, AIRCRAFT_LEGS))


def delay_chain_origins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delay_chain_origins(read_table(spark, tables_dir, AIRCRAFT_LEGS))


# --- the same reports in DuckDB SQL -------------------------------------------

_NUMBERED_SQL = """
flown AS (
  SELECT *, row_number() OVER (PARTITION BY TailNumber, Date ORDER BY CRSDepTime, leg_id) AS n
  FROM aircraft_legs
  WHERE Cancelled <> 1 AND Diverted <> 1 AND TailNumber IS NOT NULL AND Date IS NOT NULL
    AND CRSDepTime IS NOT NULL AND DepDelay IS NOT NULL AND ArrDelay IS NOT NULL
)"""

LATE_AIRCRAFT_PROPAGATION_SQL = f"""
WITH {_NUMBERED_SQL}
SELECT a.AirlineCode AS carrier, CAST(year(a.Date) AS INTEGER) AS year, count(*) AS late_legs,
  sum(a.ArrDelay) AS delay_minutes,
  sum(greatest(0, least(b.DepDelay, a.ArrDelay))) AS carried_minutes,
  sum(greatest(0, least(b.DepDelay, a.ArrDelay))) / sum(a.ArrDelay) AS carried_share,
  count(*) FILTER (b.ArrDelay >= 15) AS next_late
FROM flown a JOIN flown b
  ON a.TailNumber = b.TailNumber AND a.Date = b.Date AND b.n = a.n + 1 AND b.Origin = a.Dest
WHERE a.ArrDelay >= 15 AND a.AirlineCode IS NOT NULL
GROUP BY 1, 2
"""

# Chains are followed leg by leg from their roots.
DELAY_CHAIN_ORIGINS_SQL = f"""
WITH RECURSIVE {_NUMBERED_SQL}, late AS (SELECT * FROM flown WHERE ArrDelay >= 15),
chain AS (
  SELECT a.leg_id AS root, a.Origin AS airport, a.TailNumber, a.Date, a.n, a.Dest, 1 AS place, CAST(0 AS DOUBLE) AS minutes
  FROM late a LEFT JOIN late b
    ON a.TailNumber = b.TailNumber AND a.Date = b.Date AND a.n = b.n + 1 AND a.Origin = b.Dest
  WHERE b.leg_id IS NULL
  UNION ALL
  SELECT c.root, c.airport, a.TailNumber, a.Date, a.n, a.Dest, c.place + 1, a.ArrDelay
  FROM chain c JOIN late a
    ON a.TailNumber = c.TailNumber AND a.Date = c.Date AND a.n = c.n + 1 AND a.Origin = c.Dest
)
SELECT airport, count(*) FILTER (place = 1) AS chains, count(*) FILTER (place > 1) AS knock_on_legs,
  sum(minutes) AS knock_on_minutes, max(place) AS longest_chain
FROM chain WHERE airport IS NOT NULL GROUP BY airport
"""
