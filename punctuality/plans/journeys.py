"""How early one can arrive on a day, with any number of changes of plane."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctuality.functions.legs import clock_minutes, completed
from punctuality.plans.connections import MIN_CHANGE
from punctuality.sources.locations import shared_dir
from punctuality.sources.tables import read_flight_legs


def useful_legs(legs: DataFrame) -> DataFrame:
    """Scheduled legs of each day that no other leg of the route beats: ``flight_date, via, dest, departs, arrives``.

    A leg is beaten by one that departs no earlier and arrives no later.
    """
    usable = legs.select(
        F.col("Date").alias("flight_date"), F.col("Origin").alias("via"), F.col("Dest").alias("dest"), "DepDelay", "ArrDelay", "Cancelled", "Diverted",
        clock_minutes("CRSDepTime").alias("departs"), clock_minutes("CRSArrTime").alias("arrives"),
    ).where(completed() & (F.col("via") != F.col("dest")) & (F.col("arrives") > F.col("departs")))
    usable = usable.where(F.col("flight_date").isNotNull() & F.col("DepDelay").isNotNull())
    fastest = usable.groupBy("flight_date", "via", "dest", "departs").agg(F.min("arrives").alias("arrives"))
    later = Window.partitionBy("flight_date", "via", "dest").orderBy(F.desc("departs")).rowsBetween(Window.unboundedPreceding, -1)
    return fastest.withColumn("_best", F.min("arrives").over(later)).where("_best IS NULL OR arrives < _best").drop("_best")


def earliest_arrival_journeys(legs: DataFrame, min_change: int = MIN_CHANGE) -> DataFrame:
    """Per day, origin and destination, the earliest scheduled arrival for every number of changes that improves it.

    Each round adds one leg to the journeys that arrived earlier than all with
    fewer changes; the others cannot lead to an earlier arrival. It ends when a
    round improves nothing.
    """
    shared_dir(legs.sparkSession)
    onward = useful_legs(legs).checkpoint()
    pair = ["flight_date", "origin", "dest"]
    found = (
        onward.groupBy("flight_date", F.col("via").alias("origin"), "dest").agg(F.min("arrives").alias("arrival"))
        .select(*pair, F.lit(0).alias("changes"), "arrival").checkpoint()
    )
    latest, changes = found, 0
    while not latest.isEmpty():
        changes += 1
        reached = latest.select("flight_date", "origin", F.col("dest").alias("via"), "arrival")
        longer = reached.join(onward, ["flight_date", "via"]).where((F.col("departs") >= F.col("arrival") + min_change) & (F.col("dest") != F.col("origin")))
        longer = longer.groupBy(*pair).agg(F.min("arrives").alias("arrival"))
        best = found.groupBy(*pair).agg(F.min("arrival").alias("_best"))
        latest = longer.join(best, pair, "left").where("_best IS NULL OR arrival < _best").select(*pair, F.lit(changes).alias("changes"), "arrival").checkpoint()
        found = found.unionByName(latest)
    return found


def earliest_arrival_journeys_job(spark: SparkSession, tables_dir: str, min_change: int = MIN_CHANGE) -> DataFrame:
    return earliest_arrival_journeys(read_flight_legs(spark, tables_dir), min_change)
