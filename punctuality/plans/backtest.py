"""Does the ranking help travellers? Each January's ranking against the year that followed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.functions.legs import DEFAULT_MIN_FLIGHTS, DEFAULT_TOP_K, completed, flight_code, year_of
from punctuality.plans.ranking import rank_active_routes
from punctuality.sources.tables import read_flight_legs

YEARS = (2021, 2022, 2023, 2024, 2025)


def ranking_backtest(legs: DataFrame, years: Sequence[int] = YEARS, min_flights: int = DEFAULT_MIN_FLIGHTS, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Per year and rank, how the codes ranked on 1 January did until its end, beside all flights on the same routes.

    A ranking uses only legs dated before its year, and codes that flew within
    the year before. Later legs are summed by year, route and code first, so
    rankings meet totals and never legs.
    """
    ranked = reduce(
        DataFrame.unionByName,
        [
            rank_active_routes(legs.where(F.col("Date") < F.lit(dt.date(year, 1, 1))), None, dt.date(year - 1, 1, 1), min_flights, k)
            .select(F.lit(year).alias("year"), "origin", "dest", "flight_code", "rank")
            for year in years
        ],
    )
    later = (
        legs.where(completed() & F.col("Date").isNotNull())
        .groupBy(year_of().alias("year"), F.col("Origin").alias("origin"), F.col("Dest").alias("dest"), flight_code().alias("flight_code"))
        .agg(F.sum("ArrDelay").alias("minutes"), F.count(F.lit(1)).alias("legs"))
    )
    routes = later.groupBy("year", "origin", "dest").agg((F.sum("minutes") / F.sum("legs")).alias("route_delay"))
    followed = ranked.join(later, ["year", "origin", "dest", "flight_code"], "left").join(routes, ["year", "origin", "dest"], "left")
    return followed.groupBy("year", "rank").agg(
        F.count(F.lit(1)).alias("recommended"),
        F.count("legs").alias("still_flown"),
        F.coalesce(F.sum("legs"), F.lit(0)).alias("legs"),
        (F.sum("minutes") / F.sum("legs")).alias("avg_arr_delay"),
        (F.sum(F.col("route_delay") * F.col("legs")) / F.sum("legs")).alias("route_delay"),
    )


def ranking_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking_backtest(read_flight_legs(spark, tables_dir))


# The same report in DuckDB SQL over a view named flight_legs.
RANKING_BACKTEST_SQL = f"""
WITH l AS (
  SELECT Date, year(Date) AS y, AirlineCode || FlightNumber AS code, Origin AS o, Dest AS d,
    CASE WHEN Cancelled <> 1 AND Diverted <> 1 THEN ArrDelay END AS delay
  FROM flight_legs WHERE Date IS NOT NULL
), s AS (
  SELECT b.y AS year, code, o, d, max(Date) AS last, count(delay) AS n, avg(delay) AS mean
  FROM l, (SELECT unnest({list(YEARS)}) AS y) b WHERE code IS NOT NULL AND l.y < b.y GROUP BY ALL
), dated AS (
  SELECT *, max(last) OVER (PARTITION BY year, code) AS latest FROM s
), r AS (
  SELECT year, o, d, code, row_number() OVER (PARTITION BY year, o, d ORDER BY mean, code) AS rank
  FROM dated WHERE last = latest AND year(latest) >= year - 1 AND o IS NOT NULL AND d IS NOT NULL AND n >= {DEFAULT_MIN_FLIGHTS}
), f AS (
  SELECT r.*, (SELECT count(delay) FROM l WHERE l.y = r.year AND l.code = r.code AND l.o = r.o AND l.d = r.d) AS n,
    (SELECT sum(delay) FROM l WHERE l.y = r.year AND l.code = r.code AND l.o = r.o AND l.d = r.d) AS total,
    (SELECT avg(delay) FROM l WHERE l.y = r.year AND l.o = r.o AND l.d = r.d) AS route
  FROM r WHERE rank <= {DEFAULT_TOP_K}
)
SELECT year, CAST(rank AS INTEGER) AS rank, count(*) AS recommended, count(*) FILTER (n > 0) AS still_flown, CAST(sum(n) AS BIGINT) AS legs,
  sum(total) / nullif(sum(n), 0) AS avg_arr_delay, sum(n * route) / nullif(sum(n), 0) AS route_delay
FROM f GROUP BY year, rank
"""
