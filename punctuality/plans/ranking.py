"""Ranking flights by punctuality, and the activity facts behind it.

The central question: of the flight codes that still serve a route, which
have the lowest mean arrival delay over their whole history? A code still
serves a route when its latest leg, over all routes and statuses, is on that
route and on or after a cutoff date. Delay statistics use completed legs on
the route only (not cancelled, not diverted, with an arrival delay).

Each query has a DataFrame function (legs in, result out) and a job function
``*_job(spark, tables_dir, ...)`` that reads the tables from ``tables_dir``.
Every ``*_SQL`` constant states the same query in DuckDB SQL over views named
after the tables, with the default parameters; tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctuality.functions.legs import (
    DEFAULT_ACTIVE_SINCE,
    DEFAULT_MIN_FLIGHTS,
    DEFAULT_TOP_K,
    completed,
    flight_code,
    on_route,
    on_route_either_way,
)
from punctuality.operators.activity import (
    active_code_routes,
    code_route_stats,
    is_active,
    latest_flight_dates,
    route_code_stats,
    with_flight_code,
)
from punctuality.operators.joins import join_small
from punctuality.operators.topk import rank_top_k
from punctuality.schema import QUERY_COLUMNS
from punctuality.sources.route_list import default_route, distinct_routes, read_route_list
from punctuality.sources.tables import read_flight_legs

RANKING_COLUMNS = ["rank", "flight_code", "avg_delay", "number_of_flights"]
ROUTE_RANKING_COLUMNS = ["origin", "dest", *RANKING_COLUMNS]


def route_or_default(spark, tables_dir, origin, dest) -> tuple[str, str]:
    if origin is None or dest is None:
        d_origin, d_dest = default_route(spark, tables_dir)
        origin = d_origin if origin is None else origin
        dest = d_dest if dest is None else dest
    return origin, dest


def _rank_codes(stats: DataFrame, active_since, min_flights, k) -> DataFrame:
    ranked = stats.where(is_active(active_since) & (F.col("number_of_flights") >= F.lit(min_flights)))
    return rank_top_k(ranked, ["avg_delay", "flight_code"], k).select(*RANKING_COLUMNS)


def best_flights(
    legs: DataFrame,
    origin: str,
    dest: str,
    active_since: dt.date = DEFAULT_ACTIVE_SINCE,
    min_flights: int = DEFAULT_MIN_FLIGHTS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Top ``k`` active codes of one route by mean arrival delay, ties by code.

    One scan and one aggregate: activity and the route's delay totals are
    conditional aggregates of the same ``groupBy(flight_code)``.
    """
    stats = route_code_stats(legs.select(*QUERY_COLUMNS), on_route(origin, dest))
    return _rank_codes(stats, active_since, min_flights, k)


def best_flights_both_directions(
    legs: DataFrame,
    origin: str,
    dest: str,
    active_since: dt.date = DEFAULT_ACTIVE_SINCE,
    min_flights: int = DEFAULT_MIN_FLIGHTS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """As ``best_flights``, but a leg in either direction matches the route."""
    stats = route_code_stats(legs.select(*QUERY_COLUMNS), on_route_either_way(origin, dest))
    return _rank_codes(stats, active_since, min_flights, k)


def rank_active_routes(
    legs: DataFrame,
    routes: DataFrame | None = None,
    active_since: dt.date = DEFAULT_ACTIVE_SINCE,
    min_flights: int = DEFAULT_MIN_FLIGHTS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Rank every route at once; ``routes`` (origin, dest) restricts the routes.

    1. aggregate legs by (code, route): one row per pair;
    2. keep pairs holding the code's latest leg (window max per code);
    3. semi-join to the route list, after step 2 so a code that moved to an
       unlisted route is not taken as active;
    4. top ``k`` per route.
    """
    active = active_code_routes(code_route_stats(legs.select(*QUERY_COLUMNS)), active_since)
    active = active.where(F.col("number_of_flights") >= F.lit(min_flights))
    if routes is not None:
        active = join_small(active, distinct_routes(routes), ["origin", "dest"], "left_semi")
    ranked = rank_top_k(active, ["avg_delay", "flight_code"], k, partition_by=["origin", "dest"])
    return ranked.select(*ROUTE_RANKING_COLUMNS)


def active_flights(
    legs: DataFrame, origin: str, dest: str, active_since: dt.date = DEFAULT_ACTIVE_SINCE
) -> DataFrame:
    """Codes whose latest leg is on the route and on or after ``active_since``.

    Legs before the cutoff can never be a qualifying latest leg, and dropping
    them does not change the latest date of a code that qualifies, so the
    date filter is applied first and reaches the Parquet scan.
    """
    recent = legs.select(*QUERY_COLUMNS).where(F.col("Date") >= F.lit(active_since))
    stats = route_code_stats(recent, on_route(origin, dest))
    return stats.where(is_active(active_since)).select("flight_code", "latest_flight")


def latest_flight_date(legs: DataFrame) -> DataFrame:
    """Latest flown date and number of dated legs of every code."""
    return latest_flight_dates(legs)


def active_flight_routes(legs: DataFrame, active_since: dt.date = DEFAULT_ACTIVE_SINCE) -> DataFrame:
    """For each code flying since the cutoff, the routes flown on its latest day."""
    recent = with_flight_code(
        legs.select("AirlineCode", "FlightNumber", "Origin", "Dest", "Date").where(
            F.col("Date") >= F.lit(active_since)
        )
    )
    per_day = recent.groupBy("flight_code", "Origin", "Dest", "Date").agg(F.count(F.lit(1)).alias("legs_that_day"))
    by_code = Window.partitionBy("flight_code")
    return (
        per_day.withColumn("latest_flight", F.max("Date").over(by_code))
        .where(
            (F.col("Date") == F.col("latest_flight"))
            & F.col("Origin").isNotNull()
            & F.col("Dest").isNotNull()
        )
        .select(
            "flight_code",
            F.col("Origin").alias("origin"),
            F.col("Dest").alias("dest"),
            "latest_flight",
            "legs_that_day",
        )
    )


def route_flight_delay_stats(
    legs: DataFrame, origin: str, dest: str, min_flights: int = DEFAULT_MIN_FLIGHTS
) -> DataFrame:
    """Mergeable delay totals per code on one route, activity ignored."""
    on = legs.select(*QUERY_COLUMNS).where(on_route(origin, dest) & completed())
    return (
        with_flight_code(on)
        .groupBy("flight_code")
        .agg(
            F.sum("ArrDelay").alias("total_delay"),
            F.count(F.lit(1)).alias("number_of_flights"),
        )
        .where(F.col("number_of_flights") >= F.lit(min_flights))
        .withColumn("avg_delay", F.col("total_delay") / F.col("number_of_flights"))
    )


def flight_route_delay_stats(legs: DataFrame) -> DataFrame:
    """Delay totals per (code, route) over completed legs of the whole table."""
    base = legs.select(*QUERY_COLUMNS).where(
        completed() & F.col("Origin").isNotNull() & F.col("Dest").isNotNull()
    )
    return (
        with_flight_code(base)
        .groupBy("flight_code", F.col("Origin").alias("origin"), F.col("Dest").alias("dest"))
        .agg(
            F.sum("ArrDelay").alias("total_delay"),
            F.count(F.lit(1)).alias("number_of_flights"),
            F.avg("ArrDelay").alias("avg_delay"),
        )
    )


def route_service_periods(legs: DataFrame) -> DataFrame:
    """First and last date and leg count of every (code, route)."""
    base = legs.select("AirlineCode", "FlightNumber", "Origin", "Dest", "Date").where(
        F.col("Origin").isNotNull() & F.col("Dest").isNotNull() & F.col("Date").isNotNull()
    )
    return (
        with_flight_code(base)
        .groupBy("flight_code", F.col("Origin").alias("origin"), F.col("Dest").alias("dest"))
        .agg(
            F.min("Date").alias("first_flight"),
            F.max("Date").alias("last_flight"),
            F.count(F.lit(1)).alias("legs"),
        )
    )


def discontinued_flights(legs: DataFrame, active_since: dt.date = DEFAULT_ACTIVE_SINCE) -> DataFrame:
    """Codes whose latest dated leg is before the cutoff."""
    return latest_flight_dates(legs).where(F.col("latest_flight") < F.lit(active_since))


# --- jobs over a tables folder ------------------------------------------------


def best_flights_job(
    spark: SparkSession,
    tables_dir: str,
    origin: str | None = None,
    dest: str | None = None,
    active_since: dt.date = DEFAULT_ACTIVE_SINCE,
    min_flights: int = DEFAULT_MIN_FLIGHTS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Rank one route; the route defaults to line 1 of the route list."""
    origin, dest = route_or_default(spark, tables_dir, origin, dest)
    return best_flights(read_flight_legs(spark, tables_dir), origin, dest, active_since, min_flights, k)


def best_flights_both_directions_job(
    spark: SparkSession,
    tables_dir: str,
    origin: str | None = None,
    dest: str | None = None,
    active_since: dt.date = DEFAULT_ACTIVE_SINCE,
    min_flights: int = DEFAULT_MIN_FLIGHTS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    origin, dest = route_or_default(spark, tables_dir, origin, dest)
    return best_flights_both_directions(
        read_flight_legs(spark, tables_dir), origin, dest, active_since, min_flights, k
    )


def best_flights_for_routes_job(
    spark: SparkSession,
    tables_dir: str,
    active_since: dt.date = DEFAULT_ACTIVE_SINCE,
    min_flights: int = DEFAULT_MIN_FLIGHTS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Rank every route of the route list in one job."""
    routes = read_route_list(spark, tables_dir)
    return rank_active_routes(read_flight_legs(spark, tables_dir), routes, active_since, min_flights, k)


def best_flights_every_route_job(
    spark: SparkSession,
    tables_dir: str,
    active_since: dt.date = DEFAULT_ACTIVE_SINCE,
    min_flights: int = DEFAULT_MIN_FLIGHTS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Rank every route that occurs in the flight table."""
    return rank_active_routes(read_flight_legs(spark, tables_dir), None, active_since, min_flights, k)


def active_flights_job(
    spark: SparkSession,
    tables_dir: str,
    origin: str | None = None,
    dest: str | None = None,
    active_since: dt.date = DEFAULT_ACTIVE_SINCE,
) -> DataFrame:
    origin, dest = route_or_default(spark, tables_dir, origin, dest)
    return active_flights(read_flight_legs(spark, tables_dir), origin, dest, active_since)


def latest_flight_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_flight_date(read_flight_legs(spark, tables_dir))


def active_flight_routes_job(
    spark: SparkSession, tables_dir: str, active_since: dt.date = DEFAULT_ACTIVE_SINCE
) -> DataFrame:
    return active_flight_routes(read_flight_legs(spark, tables_dir), active_since)


def route_flight_delay_stats_job(
    spark: SparkSession,
    tables_dir: str,
    origin: str | None = None,
    dest: str | None = None,
    min_flights: int = DEFAULT_MIN_FLIGHTS,
) -> DataFrame:
    origin, dest = route_or_default(spark, tables_dir, origin, dest)
    return route_flight_delay_stats(read_flight_legs(spark, tables_dir), origin, dest, min_flights)


def flight_route_delay_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flight_route_delay_stats(read_flight_legs(spark, tables_dir))


def route_service_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_service_periods(read_flight_legs(spark, tables_dir))


def discontinued_flights_job(
    spark: SparkSession, tables_dir: str, active_since: dt.date = DEFAULT_ACTIVE_SINCE
) -> DataFrame:
    return discontinued_flights(read_flight_legs(spark, tables_dir), active_since)


# --- the same queries in DuckDB SQL, default parameters ------------------------

# The default route: line 1 of the route list, quotes removed, fields trimmed.
DEFAULT_ROUTE_SQL = """
r AS (
  SELECT regexp_replace(split_part(replace(line, '"', ''), ',', 1), '^\\s+|\\s+$', '', 'g') AS o,
         regexp_replace(split_part(replace(line, '"', ''), ',', 2), '^\\s+|\\s+$', '', 'g') AS d
  FROM route_requests WHERE line_no = 1
)"""

# Completed legs: both flags known and not 1, arrival delay present.
_COMPLETED = "Cancelled IS NOT NULL AND Diverted IS NOT NULL AND Cancelled <> 1 AND Diverted <> 1 AND ArrDelay IS NOT NULL"

BEST_FLIGHTS_SQL = f"""
WITH {DEFAULT_ROUTE_SQL},
f AS (SELECT *, AirlineCode || FlightNumber AS flight_code FROM flight_legs),
active AS (
  SELECT flight_code FROM f WHERE flight_code IS NOT NULL GROUP BY flight_code
  HAVING max(CASE WHEN Origin = (SELECT o FROM r) AND Dest = (SELECT d FROM r) THEN Date END) = max(Date)
     AND max(Date) >= DATE '2025-01-01'
),
s AS (
  SELECT flight_code, avg(ArrDelay) AS avg_delay, count(*) AS number_of_flights
  FROM f
  WHERE Origin = (SELECT o FROM r) AND Dest = (SELECT d FROM r) AND {_COMPLETED}
    AND flight_code IN (SELECT flight_code FROM active)
  GROUP BY flight_code HAVING count(*) >= 10
)
SELECT CAST(row_number() OVER (ORDER BY avg_delay, flight_code) AS INTEGER) AS rank,
       flight_code, avg_delay, number_of_flights
FROM s QUALIFY rank <= 20
"""

BEST_FLIGHTS_BOTH_DIRECTIONS_SQL = f"""
WITH {DEFAULT_ROUTE_SQL},
f AS (
  SELECT *, AirlineCode || FlightNumber AS flight_code,
    coalesce((Origin = (SELECT o FROM r) AND Dest = (SELECT d FROM r))
          OR (Origin = (SELECT d FROM r) AND Dest = (SELECT o FROM r)), false) AS m
  FROM flight_legs
),
active AS (
  SELECT flight_code FROM f WHERE flight_code IS NOT NULL GROUP BY flight_code
  HAVING max(CASE WHEN m THEN Date END) = max(Date) AND max(Date) >= DATE '2025-01-01'
),
s AS (
  SELECT flight_code, avg(ArrDelay) AS avg_delay, count(*) AS number_of_flights
  FROM f WHERE m AND {_COMPLETED} AND flight_code IN (SELECT flight_code FROM active)
  GROUP BY flight_code HAVING count(*) >= 10
)
SELECT CAST(row_number() OVER (ORDER BY avg_delay, flight_code) AS INTEGER) AS rank,
       flight_code, avg_delay, number_of_flights
FROM s QUALIFY rank <= 20
"""

# Every route in the table, or the listed routes when ``routes`` is joined in.
_ROUTE_RANKING_BODY = f"""
f AS (SELECT *, AirlineCode || FlightNumber AS flight_code FROM flight_legs),
latest AS (
  SELECT flight_code, max(Date) AS latest_flight FROM f WHERE flight_code IS NOT NULL GROUP BY flight_code
),
on_latest AS (
  SELECT DISTINCT f.flight_code, f.Origin, f.Dest
  FROM f JOIN latest l ON f.flight_code = l.flight_code AND f.Date = l.latest_flight
  WHERE l.latest_flight >= DATE '2025-01-01' AND f.Origin IS NOT NULL AND f.Dest IS NOT NULL
),
s AS (
  SELECT f.Origin AS origin, f.Dest AS dest, f.flight_code,
         avg(ArrDelay) AS avg_delay, count(*) AS number_of_flights
  FROM f JOIN on_latest a ON f.flight_code = a.flight_code AND f.Origin = a.Origin AND f.Dest = a.Dest
  WHERE {_COMPLETED}
  GROUP BY 1, 2, 3 HAVING count(*) >= 10
)"""

BEST_FLIGHTS_EVERY_ROUTE_SQL = f"""
WITH {_ROUTE_RANKING_BODY}
SELECT origin, dest,
       CAST(row_number() OVER (PARTITION BY origin, dest ORDER BY avg_delay, flight_code) AS INTEGER) AS rank,
       flight_code, avg_delay, number_of_flights
FROM s QUALIFY rank <= 20
"""

BEST_FLIGHTS_FOR_ROUTES_SQL = f"""
WITH {_ROUTE_RANKING_BODY},
p AS (SELECT string_split(replace(line, '"', ''), ',') AS parts FROM route_requests),
routes AS (
  SELECT DISTINCT regexp_replace(parts[1], '^\\s+|\\s+$', '', 'g') AS origin,
                  regexp_replace(parts[2], '^\\s+|\\s+$', '', 'g') AS dest
  FROM p
  WHERE len(parts) = 2 AND length(regexp_replace(parts[1], '^\\s+|\\s+$', '', 'g')) > 0
    AND length(regexp_replace(parts[2], '^\\s+|\\s+$', '', 'g')) > 0
)
SELECT s.origin, s.dest,
       CAST(row_number() OVER (PARTITION BY s.origin, s.dest ORDER BY avg_delay, flight_code) AS INTEGER) AS rank,
       flight_code, avg_delay, number_of_flights
FROM s JOIN routes USING (origin, dest) QUALIFY rank <= 20
"""

ACTIVE_FLIGHTS_SQL = f"""
WITH {DEFAULT_ROUTE_SQL},
f AS (SELECT *, AirlineCode || FlightNumber AS flight_code FROM flight_legs)
SELECT flight_code, max(Date) AS latest_flight FROM f WHERE flight_code IS NOT NULL GROUP BY flight_code
HAVING max(CASE WHEN Origin = (SELECT o FROM r) AND Dest = (SELECT d FROM r) THEN Date END) = max(Date)
   AND max(Date) >= DATE '2025-01-01'
"""

LATEST_FLIGHT_DATE_SQL = """
SELECT AirlineCode || FlightNumber AS flight_code, max(Date) AS latest_flight, count(*) AS legs
FROM flight_legs WHERE AirlineCode || FlightNumber IS NOT NULL AND Date IS NOT NULL
GROUP BY 1
"""

ACTIVE_FLIGHT_ROUTES_SQL = """
WITH f AS (SELECT *, AirlineCode || FlightNumber AS flight_code FROM flight_legs WHERE Date IS NOT NULL),
latest AS (SELECT flight_code, max(Date) AS latest_flight FROM f WHERE flight_code IS NOT NULL GROUP BY 1)
SELECT f.flight_code, f.Origin AS origin, f.Dest AS dest, l.latest_flight, count(*) AS legs_that_day
FROM f JOIN latest l ON f.flight_code = l.flight_code AND f.Date = l.latest_flight
WHERE l.latest_flight >= DATE '2025-01-01' AND f.Origin IS NOT NULL AND f.Dest IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

ROUTE_FLIGHT_DELAY_STATS_SQL = f"""
WITH {DEFAULT_ROUTE_SQL}
SELECT AirlineCode || FlightNumber AS flight_code, sum(ArrDelay) AS total_delay,
       count(*) AS number_of_flights, sum(ArrDelay) / count(*) AS avg_delay
FROM flight_legs
WHERE Origin = (SELECT o FROM r) AND Dest = (SELECT d FROM r) AND {_COMPLETED}
  AND AirlineCode || FlightNumber IS NOT NULL
GROUP BY 1 HAVING count(*) >= 10
"""

FLIGHT_ROUTE_DELAY_STATS_SQL = f"""
SELECT AirlineCode || FlightNumber AS flight_code, Origin AS origin, Dest AS dest,
       sum(ArrDelay) AS total_delay, count(*) AS number_of_flights, avg(ArrDelay) AS avg_delay
FROM flight_legs
WHERE {_COMPLETED} AND Origin IS NOT NULL AND Dest IS NOT NULL AND AirlineCode || FlightNumber IS NOT NULL
GROUP BY 1, 2, 3
"""

ROUTE_SERVICE_PERIODS_SQL = """
SELECT AirlineCode || FlightNumber AS flight_code, Origin AS origin, Dest AS dest,
       min(Date) AS first_flight, max(Date) AS last_flight, count(*) AS legs
FROM flight_legs
WHERE AirlineCode || FlightNumber IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL AND Date IS NOT NULL
GROUP BY 1, 2, 3
"""

DISCONTINUED_FLIGHTS_SQL = """
SELECT AirlineCode || FlightNumber AS flight_code, max(Date) AS latest_flight, count(*) AS legs
FROM flight_legs WHERE AirlineCode || FlightNumber IS NOT NULL AND Date IS NOT NULL
GROUP BY 1 HAVING max(Date) < DATE '2025-01-01'
"""
