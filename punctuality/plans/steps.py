"""The individual steps of ranking and ingest, each runnable on its own.

``best_flights`` and ``ingest_flights`` compose these steps into one plan;
here every step is a job over the tables folder, so it can be inspected,
timed and checked separately. Route steps use the default route (line 1 of
the route list) and the default cutoff and thresholds. The tests show that
composing the steps gives the end-to-end results.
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
)
from punctuality.functions.csv_fields import fields
from punctuality.operators.activity import route_code_stats, with_flight_code
from punctuality.operators.joins import join_small
from punctuality.plans.ranking import active_flights, route_or_default
from punctuality.schema import FLIGHT_COLUMN_NAMES, QUERY_COLUMNS, RAW_COLUMN_NAMES
from punctuality.sources.archives import archive_lines, read_archives
from punctuality.sources.export_lines import (
    file_headers,
    flight_rows,
    parse_exports,
    position_column,
    read_export_lines,
)
from punctuality.sources.tables import read_flight_legs


def _legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_flight_legs(spark, tables_dir)


def _route_legs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str, str]:
    origin, dest = route_or_default(spark, tables_dir, None, None)
    return _legs(spark, tables_dir), origin, dest


# --- scans and projections --------------------------------------------------------


def parquet_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flight table read lazily with its fixed 31-column schema."""
    return _legs(spark, tables_dir)


def query_projection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flight table narrowed to the eight columns the ranking reads."""
    return _legs(spark, tables_dir).select(*QUERY_COLUMNS)


def union_by_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export file's data lines as raw text, columns matched by header name.

    One column per raw export name; a column missing from a file is null for
    its rows. This is the bag union of all files by column name, before typing.
    """
    lines = read_export_lines(spark, tables_dir)
    headers = file_headers(lines).drop("header_names")
    data = join_small(lines.where(F.col("line_no") > 1), headers, "file_name", "left")
    values = data.withColumn("_fields", fields(F.col("line")))
    return values.select(
        "file_name",
        "line_no",
        *[
            F.when(F.col(position_column(raw)) > 0, F.try_element_at("_fields", F.col(position_column(raw)))).alias(raw)
            for raw in RAW_COLUMN_NAMES
        ],
    )


def csv_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files read by their own headers into typed canonical columns, with their origin."""
    lines = read_export_lines(spark, tables_dir)
    headers = file_headers(lines)
    return flight_rows(parse_exports(lines, headers, headers.count()), keep=["file_name", "line_no"])


def canonical_projection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines projected to the fixed 31-column flight table, unwritten."""
    lines = read_export_lines(spark, tables_dir)
    headers = file_headers(lines)
    return flight_rows(parse_exports(lines, headers, headers.count()))


def zip_archive_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text lines of the CSV members of every delivered archive."""
    return archive_lines(read_archives(spark, tables_dir))


# --- scalar functions and predicates -------------------------------------------------


def flight_code_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every leg with its flight code (null when the airline or number is missing)."""
    return _legs(spark, tables_dir).select(flight_code().alias("flight_code"), *QUERY_COLUMNS)


def iso_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight dates rendered as ``yyyy-MM-dd`` text."""
    return _legs(spark, tables_dir).select("Date", F.date_format("Date", "yyyy-MM-dd").alias("iso_date"))


def on_or_after_cutoff_job(
    spark: SparkSession, tables_dir: str, active_since: dt.date = DEFAULT_ACTIVE_SINCE
) -> DataFrame:
    """Every leg's date and whether it is on or after the activity cutoff (null date gives null)."""
    return _legs(spark, tables_dir).select("Date", (F.col("Date") >= F.lit(active_since)).alias("on_or_after_cutoff"))


def route_flag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every leg with its flight code and whether it flies the route; null airports give false."""
    legs, origin, dest = _route_legs(spark, tables_dir)
    flies = F.coalesce(on_route(origin, dest), F.lit(False))
    return legs.select(flight_code().alias("flight_code"), "Date", "Origin", "Dest", flies.alias("on_route"))


def route_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs of one direction of the route, matched exactly."""
    legs, origin, dest = _route_legs(spark, tables_dir)
    return legs.select(*QUERY_COLUMNS).where((F.col("Origin") == F.lit(origin)) & (F.col("Dest") == F.lit(dest)))


def not_cancelled_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs whose Cancelled flag is known and not 1."""
    return _legs(spark, tables_dir).select(*QUERY_COLUMNS).where(F.col("Cancelled") != F.lit(1.0))


def not_diverted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs whose Diverted flag is known and not 1."""
    return _legs(spark, tables_dir).select(*QUERY_COLUMNS).where(F.col("Diverted") != F.lit(1.0))


def delay_present_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs with an arrival delay."""
    return _legs(spark, tables_dir).select(*QUERY_COLUMNS).where(F.col("ArrDelay").isNotNull())


# --- activity, joins and aggregates of one route -----------------------------------------


def _qualifying(legs: DataFrame, origin: str, dest: str) -> DataFrame:
    return with_flight_code(legs.select(*QUERY_COLUMNS).where(on_route(origin, dest) & completed()))


def latest_route_flag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per code: its latest date and whether a leg on that day flew the route."""
    legs, origin, dest = _route_legs(spark, tables_dir)
    stats = route_code_stats(legs.select(*QUERY_COLUMNS), on_route(origin, dest))
    return stats.select(
        "flight_code",
        "latest_flight",
        F.coalesce(F.col("latest_on_route") == F.col("latest_flight"), F.lit(False)).alias("on_route"),
    )


def active_semi_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualifying route legs of active codes, by a semi-join on the code."""
    legs, origin, dest = _route_legs(spark, tables_dir)
    active = active_flights(legs, origin, dest).select("flight_code")
    return _qualifying(legs, origin, dest).join(active, "flight_code", "left_semi").select("flight_code", "ArrDelay")


def active_inner_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same legs by an inner join; active codes are unique, so no leg repeats."""
    legs, origin, dest = _route_legs(spark, tables_dir)
    active = active_flights(legs, origin, dest).select("flight_code")
    return _qualifying(legs, origin, dest).join(active, "flight_code", "inner").select("flight_code", "ArrDelay")


def _route_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    legs, origin, dest = _route_legs(spark, tables_dir)
    return _qualifying(legs, origin, dest).groupBy("flight_code").agg(
        F.sum("ArrDelay").alias("total_delay"),
        F.count(F.lit(1)).alias("number_of_flights"),
        F.avg("ArrDelay").alias("avg_delay"),
    )


def avg_arrival_delay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean signed arrival delay per code over its qualifying route legs."""
    return _route_stats(spark, tables_dir).select("flight_code", "avg_delay")


def flight_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of qualifying route legs per code, repeats included."""
    return _route_stats(spark, tables_dir).select("flight_code", "number_of_flights")


def delay_sum_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mergeable sum and count per code, divided at the end for the mean."""
    return _route_stats(spark, tables_dir).select(
        "flight_code", "total_delay", "number_of_flights",
        (F.col("total_delay") / F.col("number_of_flights")).alias("avg_delay"),
    )


def min_flights_having_job(
    spark: SparkSession, tables_dir: str, min_flights: int = DEFAULT_MIN_FLIGHTS
) -> DataFrame:
    """Codes with at least ``min_flights`` qualifying route legs."""
    return _route_stats(spark, tables_dir).where(F.col("number_of_flights") >= F.lit(min_flights))


def sort_by_delay_job(spark: SparkSession, tables_dir: str, min_flights: int = DEFAULT_MIN_FLIGHTS) -> DataFrame:
    """Route codes with enough legs in ascending mean delay, ties by code, with their position."""
    # Codes are numbered within each minute of delay, so no task sorts them all.
    stats = min_flights_having_job(spark, tables_dir, min_flights).withColumn("_minute", F.round("avg_delay"))
    before = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = stats.groupBy("_minute").agg(F.count(F.lit(1)).alias("_codes"))
    minutes = minutes.select("_minute", F.coalesce(F.sum("_codes").over(before), F.lit(0)).alias("_earlier"))
    place = F.row_number().over(Window.partitionBy("_minute").orderBy("avg_delay", "flight_code"))
    position = (F.col("_earlier") + place).cast("int").alias("position")
    return stats.join(F.broadcast(minutes), "_minute").select(position, "flight_code", "avg_delay", "number_of_flights")


def top_k_job(
    spark: SparkSession, tables_dir: str, min_flights: int = DEFAULT_MIN_FLIGHTS, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """The first ``k`` rows of that order; ties at the boundary are not extended."""
    stats = min_flights_having_job(spark, tables_dir, min_flights)
    order = Window.orderBy("avg_delay", "flight_code")
    ranked = stats.select(F.row_number().over(order).alias("position"), "flight_code", "avg_delay", "number_of_flights")
    return ranked.where(F.col("position") <= F.lit(k))


# --- the same steps in DuckDB SQL, default parameters -------------------------------------

_ROUTE = """r AS (
  SELECT regexp_replace(split_part(replace(line, '"', ''), ',', 1), '^\\s+|\\s+$', '', 'g') AS o,
         regexp_replace(split_part(replace(line, '"', ''), ',', 2), '^\\s+|\\s+$', '', 'g') AS d
  FROM route_requests WHERE line_no = 1
)"""
_Q = ", ".join(QUERY_COLUMNS)
_COMPLETED = "Cancelled IS NOT NULL AND Diverted IS NOT NULL AND Cancelled <> 1 AND Diverted <> 1 AND ArrDelay IS NOT NULL"
_ON_ROUTE = "Origin = (SELECT o FROM r) AND Dest = (SELECT d FROM r)"
_QUALIFYING = f"""q AS (
  SELECT AirlineCode || FlightNumber AS flight_code, ArrDelay FROM flight_legs
  WHERE {_ON_ROUTE} AND {_COMPLETED} AND AirlineCode || FlightNumber IS NOT NULL
)"""
_ACTIVE = f"""a AS (
  SELECT AirlineCode || FlightNumber AS flight_code FROM flight_legs
  WHERE AirlineCode || FlightNumber IS NOT NULL GROUP BY 1
  HAVING max(CASE WHEN {_ON_ROUTE} THEN Date END) = max(Date) AND max(Date) >= DATE '2025-01-01'
)"""
_STATS = f"""s AS (
  SELECT flight_code, sum(ArrDelay) AS total_delay, count(*) AS number_of_flights, avg(ArrDelay) AS avg_delay
  FROM q GROUP BY 1
)"""

PARQUET_SCAN_SQL = f"SELECT {', '.join(FLIGHT_COLUMN_NAMES)} FROM flight_legs"
QUERY_PROJECTION_SQL = f"SELECT {_Q} FROM flight_legs"
FLIGHT_CODE_SQL = f"SELECT AirlineCode || FlightNumber AS flight_code, {_Q} FROM flight_legs"
ISO_DATE_SQL = "SELECT Date, strftime(Date, '%Y-%m-%d') AS iso_date FROM flight_legs"
ON_OR_AFTER_CUTOFF_SQL = "SELECT Date, Date >= DATE '2025-01-01' AS on_or_after_cutoff FROM flight_legs"
ROUTE_FLAG_SQL = f"""WITH {_ROUTE}
SELECT AirlineCode || FlightNumber AS flight_code, Date, Origin, Dest, coalesce({_ON_ROUTE}, false) AS on_route
FROM flight_legs"""
ROUTE_FILTER_SQL = f"WITH {_ROUTE} SELECT {_Q} FROM flight_legs WHERE {_ON_ROUTE}"
NOT_CANCELLED_SQL = f"SELECT {_Q} FROM flight_legs WHERE Cancelled <> 1"
NOT_DIVERTED_SQL = f"SELECT {_Q} FROM flight_legs WHERE Diverted <> 1"
DELAY_PRESENT_SQL = f"SELECT {_Q} FROM flight_legs WHERE ArrDelay IS NOT NULL"
LATEST_ROUTE_FLAG_SQL = f"""WITH {_ROUTE}
SELECT AirlineCode || FlightNumber AS flight_code, max(Date) AS latest_flight,
  coalesce(max(CASE WHEN {_ON_ROUTE} THEN Date END) = max(Date), false) AS on_route
FROM flight_legs WHERE AirlineCode || FlightNumber IS NOT NULL GROUP BY 1"""
ACTIVE_SEMI_JOIN_SQL = f"""WITH {_ROUTE}, {_QUALIFYING}, {_ACTIVE}
SELECT flight_code, ArrDelay FROM q WHERE flight_code IN (SELECT flight_code FROM a)"""
ACTIVE_INNER_JOIN_SQL = ACTIVE_SEMI_JOIN_SQL
AVG_ARRIVAL_DELAY_SQL = f"WITH {_ROUTE}, {_QUALIFYING}, {_STATS} SELECT flight_code, avg_delay FROM s"
FLIGHT_COUNT_SQL = f"WITH {_ROUTE}, {_QUALIFYING}, {_STATS} SELECT flight_code, number_of_flights FROM s"
DELAY_SUM_COUNT_SQL = f"""WITH {_ROUTE}, {_QUALIFYING}, {_STATS}
SELECT flight_code, total_delay, number_of_flights, total_delay / number_of_flights AS avg_delay FROM s"""
MIN_FLIGHTS_HAVING_SQL = f"""WITH {_ROUTE}, {_QUALIFYING}, {_STATS}
SELECT flight_code, total_delay, number_of_flights, avg_delay FROM s WHERE number_of_flights >= 10"""
SORT_BY_DELAY_SQL = f"""WITH {_ROUTE}, {_QUALIFYING}, {_STATS}
SELECT row_number() OVER (ORDER BY avg_delay, flight_code) AS position, flight_code, avg_delay, number_of_flights
FROM s WHERE number_of_flights >= 10"""
TOP_K_SQL = f"SELECT * FROM ({SORT_BY_DELAY_SQL}) WHERE position <= 20"


def _union_by_name_sql() -> str:
    split = "regexp_extract_all(',' || line, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1)"
    unq = "CASE WHEN x LIKE '\"%\"' AND length(x) >= 2 THEN replace(substr(x, 2, length(x) - 2), '\"\"', '\"') ELSE x END"
    cols = ",\n".join(f"  nullif(f[list_position(names, '{raw}')], '') AS {raw}" for raw in RAW_COLUMN_NAMES)
    return f"""
WITH h AS (
  SELECT file_name, list_transform({split}, lambda x: replace(x, '"', '')) AS names
  FROM ontime_csv_lines WHERE line_no = 1
), d AS (
  SELECT l.file_name, l.line_no, h.names, list_transform({split}, lambda x: {unq}) AS f
  FROM ontime_csv_lines l JOIN h USING (file_name) WHERE l.line_no > 1
)
SELECT file_name, line_no,
{cols}
FROM d
"""


UNION_BY_NAME_SQL = _union_by_name_sql()
