"""How a route's ranking changed over time: the ranking as it stood at each month end.

For every month M up to the last month with legs, the snapshot is the ranking computed from the
dated legs up to the end of M, with the activity cutoff ``active_months``
months before the start of M (11 by default: for November 2025 the cutoff is
2025-01-01, the project's fixed cutoff). Legs without a date belong to no
month and are left out.

The plan never recomputes a ranking per month. Legs collapse to one row per
(code, month) with its latest date, latest date on the route and the route's
delay totals. A window per code turns these into running totals. Each row
then stands for the snapshots from its month up to the code's next month with
legs, at most ``active_months + 1`` of them (a code without legs for longer
is inactive). So the expansion is bounded per row, and the snapshots are
ranked with one per-month top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctuality.functions.legs import DEFAULT_MIN_FLIGHTS, DEFAULT_TOP_K, completed, flight_code, on_route
from punctuality.operators.topk import rank_top_k
from punctuality.plans.ranking import route_or_default
from punctuality.schema import QUERY_COLUMNS
from punctuality.sources.tables import read_flight_legs

# Months before a snapshot month in which a code must have flown to count as active.
DEFAULT_ACTIVE_MONTHS = 11


def _month_index(col: str = "Date"):
    return F.year(col) * F.lit(12) + F.month(col) - F.lit(1)


def route_ranking_history(
    legs: DataFrame,
    origin: str,
    dest: str,
    active_months: int = DEFAULT_ACTIVE_MONTHS,
    min_flights: int = DEFAULT_MIN_FLIGHTS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Top ``k`` of the route at every month end: snapshot year and month, rank, code, mean, count."""
    match = on_route(origin, dest)
    delay = F.when(match & completed(), F.col("ArrDelay"))
    per_month = (
        legs.select(*QUERY_COLUMNS)
        .where(F.col("Date").isNotNull())
        .select(
            flight_code().alias("flight_code"),
            _month_index().alias("m"),
            "Date",
            F.when(match, F.col("Date")).alias("route_date"),
            delay.alias("route_delay"),
        )
        .where(F.col("flight_code").isNotNull())
        .groupBy("flight_code", "m")
        .agg(
            F.max("Date").alias("latest"),
            F.max("route_date").alias("latest_route"),
            F.sum("route_delay").alias("delay_sum"),
            F.count("route_delay").alias("n"),
        )
    )
    # The last month with legs, one scalar, bounds every expansion.
    last = per_month.agg(F.max("m")).first()[0]
    if last is None:
        last = -1
    by_code = Window.partitionBy("flight_code").orderBy("m")
    running = by_code.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = per_month.select(
        "flight_code",
        "m",
        F.max("latest").over(running).alias("latest_flight"),
        F.max("latest_route").over(running).alias("latest_on_route"),
        F.sum("delay_sum").over(running).alias("total_delay"),
        F.sum("n").over(running).alias("number_of_flights"),
        F.lead("m").over(by_code).alias("next_m"),
    )
    # Snapshots this row stands for: its month up to the month before the
    # code's next month with legs, and never past the active window.
    until = F.least(
        F.coalesce(F.col("next_m") - F.lit(1), F.lit(last)),
        F.col("m") + F.lit(active_months),
        F.lit(last),
    )
    snapshots = state.select(
        "*", F.explode(F.sequence(F.col("m"), until)).alias("snapshot")
    )
    cutoff = F.make_date(
        F.floor((F.col("snapshot") - F.lit(active_months)) / F.lit(12)).cast("int"),
        ((F.col("snapshot") - F.lit(active_months)) % F.lit(12) + F.lit(1)).cast("int"),
        F.lit(1),
    )
    active = snapshots.where(
        F.col("latest_on_route").isNotNull()
        & (F.col("latest_on_route") == F.col("latest_flight"))
        & (F.col("latest_flight") >= cutoff)
        & (F.col("number_of_flights") >= F.lit(min_flights))
    ).withColumn("avg_delay", F.col("total_delay") / F.col("number_of_flights"))
    ranked = rank_top_k(active, ["avg_delay", "flight_code"], k, partition_by=["snapshot"])
    return ranked.select(
        F.floor(F.col("snapshot") / F.lit(12)).cast("int").alias("snapshot_year"),
        (F.col("snapshot") % F.lit(12) + F.lit(1)).cast("int").alias("snapshot_month"),
        "rank",
        "flight_code",
        "avg_delay",
        F.col("number_of_flights").cast("long").alias("number_of_flights"),
    )


def route_ranking_history_job(
    spark: SparkSession,
    tables_dir: str,
    origin: str | None = None,
    dest: str | None = None,
    active_months: int = DEFAULT_ACTIVE_MONTHS,
    min_flights: int = DEFAULT_MIN_FLIGHTS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Monthly ranking snapshots of one route; the route defaults to line 1 of the route list."""
    origin, dest = route_or_default(spark, tables_dir, origin, dest)
    return route_ranking_history(read_flight_legs(spark, tables_dir), origin, dest, active_months, min_flights, k)
