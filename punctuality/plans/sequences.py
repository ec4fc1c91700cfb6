"""Airport sequences that recur on the days of aircraft that run late."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.functions.legs import LATE_MINUTES
from punctuality.plans.rotations import AIRCRAFT_DAY, flown_in_order
from punctuality.sources.locations import shared_dir
from punctuality.sources.tables import AIRCRAFT_LEGS, read_table

# A sequence must occur on this many late days, and on one in this many.
MIN_DAYS = 2
ONE_IN = 1000


def late_day_paths(legs: DataFrame) -> DataFrame:
    """The airports that an aircraft saw, in order, on each day with a late arrival, as ``path``."""
    leg = F.struct("CRSDepTime", "leg_id", "Origin", "Dest")
    days = flown_in_order(legs).groupBy(*AIRCRAFT_DAY).agg(
        F.array_sort(F.collect_list(leg)).alias("legs"), F.max("ArrDelay").alias("worst")
    )
    stops = F.array_compact(F.flatten(F.transform("legs", lambda leg: F.array(leg["Origin"], leg["Dest"]))))
    days = days.where(F.col("worst") >= LATE_MINUTES).select(stops.alias("stops"))
    return days.select(F.filter("stops", lambda stop, i: (i == 0) | (stop != F.get("stops", i - 1))).alias("path"))


def late_airport_sequences(legs: DataFrame, min_days: int = MIN_DAYS, one_in: int = ONE_IN) -> DataFrame:
    """Sequences of two or more airports, others between them allowed, with the late days on which they occur."""
    shared_dir(legs.sparkSession)
    paths = late_day_paths(legs).checkpoint()
    days, longest = paths.agg(F.count(F.lit(1)), F.max(F.size("path"))).first()
    least = max(min_days, -(-days // one_in))
    # Half a day less keeps the required share clear of rounding.
    miner = PrefixSpan(minSupport=(least - 0.5) / max(days, 1), maxPatternLength=max(longest or 1, 1), sequenceCol="steps")
    steps = paths.select(F.transform("path", lambda stop: F.array(stop)).alias("steps"))
    if days < least:
        steps = steps.limit(0)
    found = miner.findFrequentSequentialPatterns(steps).where(F.size("sequence") > 1)
    return found.select(
        F.array_join(F.flatten("sequence"), ">").alias("sequence"), F.size("sequence").alias("airports"),
        F.col("freq").alias("days"), (F.col("freq") / F.lit(max(days, 1))).alias("share"),
    )


def late_airport_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_airport_sequences(read_table(spark, tables_dir, AIRCRAFT_LEGS))
