"""The benchmark run and single-route reports, with their result files.

The benchmark reads the raw route list, ranks every listed route in one job
and delivers one result file per route. The two single-route reports rank one
route and write its file: with a header and LF line ends, or without a header
and with CR LF line ends. ``route_list_validation`` says, before a run, why a
line of the route list would rank nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctuality.functions.legs import DEFAULT_ACTIVE_SINCE, DEFAULT_MIN_FLIGHTS, DEFAULT_TOP_K
from punctuality.operators.joins import join_small
from punctuality.plans.ingest import ingest_archive_folder
from punctuality.plans.ranking import route_or_default, best_flights, rank_active_routes
from punctuality.sources.locations import run_dir
from punctuality.sources.result_files import write_route_file, write_route_files
from punctuality.sources.route_list import parsed_fields, read_route_file, read_route_list, strip_space
from punctuality.sources.tables import ROUTE_REQUESTS, read_flight_legs, read_table


def route_benchmark(
    legs: DataFrame,
    routes: DataFrame,
    out_dir: str,
    active_since: dt.date = DEFAULT_ACTIVE_SINCE,
    min_flights: int = DEFAULT_MIN_FLIGHTS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Rank all listed routes, write one headed CSV file per route, return the rankings.

    The rankings are persisted so the files and the returned rows come from
    one computation.
    """
    rankings = rank_active_routes(legs, routes, active_since, min_flights, k).persist()
    write_route_files(rankings, routes, out_dir, header=True, line_sep="\n")
    return rankings


def benchmark_from_files(spark: SparkSession, archives: str, route_file: str, table_path: str, out_dir: str) -> DataFrame:
    """The benchmark run from delivered files: a folder of ZIP archives and a route list.

    Builds the flight table at ``table_path``, then ranks the listed routes.
    """
    legs = ingest_archive_folder(spark, archives, table_path)
    return route_benchmark(legs, read_route_file(spark, route_file), out_dir)


def route_list_validation(lines: DataFrame, legs: DataFrame) -> DataFrame:
    """Status of every route-list line: blank, malformed, unknown_airport, repeat or ok."""
    origin, dest, valid = parsed_fields(F.col("line"))
    parsed = lines.select(
        "line_no",
        origin.alias("origin"),
        dest.alias("dest"),
        (F.length(strip_space(F.col("line"))) == 0).alias("blank"),
    )
    airports = (
        legs.select(F.col("Origin").alias("code"))
        .unionByName(legs.select(F.col("Dest").alias("code")))
        .where(F.col("code").isNotNull())
        .distinct()
    )
    known = parsed.select(F.col("origin").alias("code")).unionByName(parsed.select(F.col("dest").alias("code")))
    known = join_small(airports, known.where(F.col("code").isNotNull()).distinct(), "code", "left_semi")
    known = known.withColumn("known", F.lit(True))
    checked = (
        parsed.join(known.withColumnRenamed("code", "origin").withColumnRenamed("known", "origin_known"), "origin", "left")
        .join(known.withColumnRenamed("code", "dest").withColumnRenamed("known", "dest_known"), "dest", "left")
    )
    first = F.row_number().over(Window.partitionBy("origin", "dest").orderBy("line_no"))
    status = (
        F.when(F.col("blank"), F.lit("blank"))
        .when(F.col("origin").isNull(), F.lit("malformed"))
        .when(F.col("origin_known").isNull() | F.col("dest_known").isNull(), F.lit("unknown_airport"))
        .when(F.col("_first") > 1, F.lit("repeat"))
        .otherwise(F.lit("ok"))
    )
    return checked.withColumn("_first", first).select("line_no", "origin", "dest", status.alias("status"))


# --- jobs over a tables folder ------------------------------------------------


def route_benchmark_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    active_since: dt.date = DEFAULT_ACTIVE_SINCE,
    min_flights: int = DEFAULT_MIN_FLIGHTS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    routes = read_route_list(spark, tables_dir)
    return route_benchmark(
        read_flight_legs(spark, tables_dir), routes, out_dir or run_dir(spark, "route_results"),
        active_since, min_flights, k,
    )


def _single_route_report(spark, tables_dir, out_dir, origin, dest, active_since, min_flights, k, header, line_sep, job):
    origin, dest = route_or_default(spark, tables_dir, origin, dest)
    ranking = best_flights(read_flight_legs(spark, tables_dir), origin, dest, active_since, min_flights, k).persist()
    write_route_file(ranking, out_dir or run_dir(spark, job), origin, dest, header=header, line_sep=line_sep)
    return ranking


def best_flights_report_csv_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    origin: str | None = None,
    dest: str | None = None,
    active_since: dt.date = DEFAULT_ACTIVE_SINCE,
    min_flights: int = DEFAULT_MIN_FLIGHTS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Rank one route and write its file with a header and LF line ends."""
    return _single_route_report(
        spark, tables_dir, out_dir, origin, dest, active_since, min_flights, k, True, "\n", "route_reports"
    )


def best_flights_report_headerless_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    origin: str | None = None,
    dest: str | None = None,
    active_since: dt.date = DEFAULT_ACTIVE_SINCE,
    min_flights: int = DEFAULT_MIN_FLIGHTS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Rank one route and write its file without a header, lines ended by CR LF."""
    return _single_route_report(
        spark, tables_dir, out_dir, origin, dest, active_since, min_flights, k, False, "\r\n", "route_reports_crlf"
    )


def route_list_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_list_validation(read_table(spark, tables_dir, ROUTE_REQUESTS), read_flight_legs(spark, tables_dir))


# --- the same check in DuckDB SQL ---------------------------------------------

ROUTE_LIST_VALIDATION_SQL = """
WITH p AS (
  SELECT line_no, line, string_split(replace(line, '"', ''), ',') AS parts FROM route_requests
), f AS (
  SELECT line_no, line,
    regexp_replace(parts[1], '^\\s+|\\s+$', '', 'g') AS o,
    regexp_replace(parts[2], '^\\s+|\\s+$', '', 'g') AS d,
    len(parts) = 2 AS two
  FROM p
), v AS (
  SELECT line_no, line,
    CASE WHEN two AND length(o) > 0 AND length(d) > 0 THEN o END AS origin,
    CASE WHEN two AND length(o) > 0 AND length(d) > 0 THEN d END AS dest
  FROM f
), a AS (SELECT Origin AS code FROM flight_legs UNION SELECT Dest FROM flight_legs)
SELECT line_no, origin, dest,
  CASE
    WHEN length(regexp_replace(line, '^\\s+|\\s+$', '', 'g')) = 0 THEN 'blank'
    WHEN origin IS NULL THEN 'malformed'
    WHEN origin NOT IN (SELECT code FROM a WHERE code IS NOT NULL)
      OR dest NOT IN (SELECT code FROM a WHERE code IS NOT NULL) THEN 'unknown_airport'
    WHEN row_number() OVER (PARTITION BY origin, dest ORDER BY line_no) > 1 THEN 'repeat'
    ELSE 'ok'
  END AS status
FROM v
"""
