"""Which flight codes still fly, and where.

Airlines reuse flight numbers across routes, so a code "serves" a route only
if its latest leg, over every route and status, is on that route. All of this
is expressed as grouped aggregates: partial aggregation runs before the
shuffle, so a code holding a large share of all legs costs one partial row
per input partition, not a hot task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctuality.functions.legs import completed, flight_code


def with_flight_code(legs: DataFrame) -> DataFrame:
    """Add ``flight_code`` and drop legs without one."""
    return legs.withColumn("flight_code", flight_code()).where(F.col("flight_code").isNotNull())


def latest_flight_dates(legs: DataFrame) -> DataFrame:
    """Latest non-null Date per code over all legs, with the number of dated legs."""
    return (
        with_flight_code(legs.select("AirlineCode", "FlightNumber", "Date"))
        .where(F.col("Date").isNotNull())
        .groupBy("flight_code")
        .agg(F.max("Date").alias("latest_flight"), F.count(F.lit(1)).alias("legs"))
    )


def route_code_stats(legs: DataFrame, match: Column) -> DataFrame:
    """One row per code: latest date, latest date on the route, and delay totals.

    ``match`` selects the legs of the route. Only completed legs on the route
    contribute to ``total_delay``/``number_of_flights``/``avg_delay``; every
    leg of the code contributes to ``latest_flight``.
    """
    delay = F.when(match & completed(), F.col("ArrDelay"))
    return (
        legs.select(
            flight_code().alias("flight_code"),
            F.col("Date"),
            F.when(match, F.col("Date")).alias("route_date"),
            delay.alias("route_delay"),
        )
        .where(F.col("flight_code").isNotNull())
        .groupBy("flight_code")
        .agg(
            F.max("Date").alias("latest_flight"),
            F.max("route_date").alias("latest_on_route"),
            F.sum("route_delay").alias("total_delay"),
            F.count("route_delay").alias("number_of_flights"),
            F.avg("route_delay").alias("avg_delay"),
        )
    )


def is_active(active_since: dt.date) -> Column:
    """Latest leg on the route and on or after the cutoff (for ``route_code_stats`` rows)."""
    return (
        F.col("latest_on_route").isNotNull()
        & (F.col("latest_on_route") == F.col("latest_flight"))
        & (F.col("latest_flight") >= F.lit(active_since))
    )


def code_route_stats(legs: DataFrame) -> DataFrame:
    """One row per (code, Origin, Dest), null airports kept as their own group.

    Holds the latest date of the code on that route and the completed-leg
    delay totals. This is the base aggregate of multi-route ranking: its size
    is the number of (code, route) pairs, not the number of legs.
    """
    delay = F.when(completed(), F.col("ArrDelay"))
    return (
        legs.select(
            flight_code().alias("flight_code"),
            F.col("Origin").alias("origin"),
            F.col("Dest").alias("dest"),
            F.col("Date"),
            delay.alias("delay"),
        )
        .where(F.col("flight_code").isNotNull())
        .groupBy("flight_code", "origin", "dest")
        .agg(
            F.max("Date").alias("latest_on_route"),
            F.sum("delay").alias("total_delay"),
            F.count("delay").alias("number_of_flights"),
            F.avg("delay").alias("avg_delay"),
        )
    )


def active_code_routes(stats: DataFrame, active_since: dt.date) -> DataFrame:
    """Rows of ``code_route_stats`` whose route holds the code's latest leg.

    The code's overall latest date is a window maximum over its (few) route
    rows, so the shuffle carries aggregated rows only. Rows with a null
    airport take part in the maximum, so a latest leg with an unknown airport
    makes the code inactive everywhere, and are then dropped.
    """
    by_code = Window.partitionBy("flight_code")
    return (
        stats.withColumn("latest_flight", F.max("latest_on_route").over(by_code))
        .where(
            F.col("latest_on_route").isNotNull()
            & (F.col("latest_on_route") == F.col("latest_flight"))
            & (F.col("latest_flight") >= F.lit(active_since))
            & F.col("origin").isNotNull()
            & F.col("dest").isNotNull()
        )
    )
