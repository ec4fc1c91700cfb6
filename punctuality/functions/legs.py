"""Column expressions over flight legs shared by every query.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and the optimizer can push or prune around them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legs on or after this date decide whether a flight code still flies.
DEFAULT_ACTIVE_SINCE = dt.date(2025, 1, 1)
# A code needs this many qualifying legs on a route to be ranked.
DEFAULT_MIN_FLIGHTS = 10
# Length of a ranking.
DEFAULT_TOP_K = 20
# Arrival delay, in minutes, from which a leg counts as late.
LATE_MINUTES = 15


def flight_code() -> Column:
    """Airline code followed directly by the flight number.

    ``concat`` yields null when either part is null, so such legs never form
    a code (``concat_ws`` would silently skip the null part).
    """
    return F.concat(F.col("AirlineCode"), F.col("FlightNumber").cast("string"))


def is_flag_set(name: str) -> Column:
    """True only for the value 1.0; null stays null."""
    return F.col(name) == F.lit(1.0)


def completed() -> Column:
    """A leg that counts for delay statistics.

    Cancelled and Diverted must both be known and not 1, and ArrDelay must be
    present. Never null: unknown flags give false.
    """
    cond = (
        F.col("Cancelled").isNotNull()
        & F.col("Diverted").isNotNull()
        & (F.col("Cancelled") != F.lit(1.0))
        & (F.col("Diverted") != F.lit(1.0))
        & F.col("ArrDelay").isNotNull()
    )
    return cond


def on_route(origin: str, dest: str) -> Column:
    """Exact, case-sensitive, one-direction route test that reaches the scan; null airports may give null."""
    return (F.col("Origin") == F.lit(origin)) & (F.col("Dest") == F.lit(dest))


def on_route_either_way(origin: str, dest: str) -> Column:
    """Route test that accepts the reverse direction too."""
    return on_route(origin, dest) | on_route(dest, origin)


def late(col: str = "ArrDelay") -> Column:
    """1.0 when the delay is at least 15 minutes, 0.0 below, null when unknown."""
    return F.when(F.col(col).isNull(), F.lit(None)).otherwise(
        (F.col(col) >= F.lit(LATE_MINUTES)).cast("double")
    )


def year_of(col: str = "Date") -> Column:
    return F.year(F.col(col)).cast("int")


def month_of(col: str = "Date") -> Column:
    return F.month(F.col(col)).cast("int")


def clock_hour(col: str = "CRSDepTime") -> Column:
    """Hour of a local hhmm clock text; 2400 is hour 0; null if not numeric or past the day."""
    value = F.expr(f"try_cast(trim({col}) AS INT)")
    hour = F.floor(value / F.lit(100)).cast("int")
    return F.when(F.col(col).rlike(r"^\s*[0-9]+\s*$") & ((hour < F.lit(24)) | (value == F.lit(2400))), hour % F.lit(24))


def clock_minutes(col: str) -> Column:
    """Minutes after midnight of a local hhmm clock text, 2400 being 1440; null for any other text."""
    hours, minutes = F.col(col).substr(1, 2).try_cast("int"), F.col(col).substr(3, 2).try_cast("int")
    return F.when(F.col(col).rlike(r"^(?:(?:[01][0-9]|2[0-3])[0-5][0-9]|2400)\z"), hours * 60 + minutes)
