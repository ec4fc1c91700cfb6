"""Punctuality reports over the flight table.

Each report is one or two grouped aggregates. Spark aggregates partially
before every shuffle, so hot groups (a carrier or route holding a large share
of legs) are combined on the map side and never land whole in one task.
Distinct counts are computed in two levels (first group by the distinct key,
then count), which keeps the shuffle at one row per distinct value instead of
expanding rows.

``*_SQL`` constants give the same reports in DuckDB SQL over a view named
``flight_legs``; tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctuality.functions.legs import (
    DEFAULT_ACTIVE_SINCE,
    LATE_MINUTES,
    clock_hour,
    completed,
    flight_code,
    is_flag_set,
    month_of,
    year_of,
)
from punctuality.schema import CAUSE_COLUMNS
from punctuality.sources.tables import read_flight_legs


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _completed_delay():
    """ArrDelay of completed legs, null for the others (for avg/count)."""
    return F.when(completed(), F.col("ArrDelay"))


def _late_of_completed():
    return F.when(completed(), (F.col("ArrDelay") >= F.lit(LATE_MINUTES)).cast("double"))


def route_summary(legs: DataFrame) -> DataFrame:
    """Volume, cancellations, diversions, mean delay, on-time share and codes per route."""
    base = legs.select(
        "Origin", "Dest", "Cancelled", "Diverted", "ArrDelay", flight_code().alias("flight_code")
    ).where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
    delay = _completed_delay()
    per_code = base.groupBy("Origin", "Dest", "flight_code").agg(
        F.count(F.lit(1)).alias("legs"),
        _count_if(is_flag_set("Cancelled")).alias("cancelled"),
        _count_if(is_flag_set("Diverted")).alias("diverted"),
        F.sum(delay).alias("delay_sum"),
        F.count(delay).alias("completed"),
        _count_if(completed() & (F.col("ArrDelay") < F.lit(LATE_MINUTES))).alias("on_time"),
    )
    return per_code.groupBy(F.col("Origin").alias("origin"), F.col("Dest").alias("dest")).agg(
        F.sum("legs").alias("legs"),
        F.sum("cancelled").alias("cancelled"),
        F.sum("diverted").alias("diverted"),
        F.try_divide(F.sum("delay_sum"), F.sum("completed")).alias("avg_arr_delay"),
        F.try_divide(F.sum("on_time"), F.sum("completed")).alias("on_time_share"),
        F.count("flight_code").alias("flight_codes"),
    ).select(
        "origin", "dest", F.col("legs").cast("long").alias("legs"),
        F.col("cancelled").cast("long").alias("cancelled"),
        F.col("diverted").cast("long").alias("diverted"),
        F.col("avg_arr_delay").cast("double").alias("avg_arr_delay"),
        F.col("on_time_share").cast("double").alias("on_time_share"),
        "flight_codes",
    )


def carrier_month_performance(legs: DataFrame) -> DataFrame:
    """Legs, cancellations, diversions, mean delay and late share per carrier and month."""
    base = legs.where(F.col("AirlineCode").isNotNull() & F.col("Date").isNotNull())
    return base.groupBy(
        F.col("AirlineCode").alias("carrier"), year_of().alias("year"), month_of().alias("month")
    ).agg(*_performance_aggs())


def _performance_aggs():
    return [
        F.count(F.lit(1)).alias("legs"),
        _count_if(is_flag_set("Cancelled")).alias("cancelled"),
        _count_if(is_flag_set("Diverted")).alias("diverted"),
        F.avg(_completed_delay()).alias("avg_arr_delay"),
        F.avg(_late_of_completed()).alias("late_share"),
    ]


def airport_departure_delays(legs: DataFrame) -> DataFrame:
    """Departures, mean departure delay and late share per origin airport and month."""
    base = legs.where(F.col("Origin").isNotNull() & F.col("Date").isNotNull() & F.col("DepDelay").isNotNull())
    return base.groupBy(
        F.col("Origin").alias("origin"), year_of().alias("year"), month_of().alias("month")
    ).agg(
        F.count(F.lit(1)).alias("departures"),
        F.avg("DepDelay").alias("avg_dep_delay"),
        F.avg((F.col("DepDelay") >= F.lit(LATE_MINUTES)).cast("double")).alias("late_share"),
    )


def delay_cause_totals(legs: DataFrame) -> DataFrame:
    """Minutes of arrival delay by cause per carrier and year."""
    base = legs.where(F.col("AirlineCode").isNotNull() & F.col("Date").isNotNull())
    any_cause = None
    for c in CAUSE_COLUMNS:
        any_cause = F.col(c).isNotNull() if any_cause is None else (any_cause | F.col(c).isNotNull())
    names = ["carrier_minutes", "weather_minutes", "nas_minutes", "security_minutes", "late_aircraft_minutes"]
    return base.groupBy(F.col("AirlineCode").alias("carrier"), year_of().alias("year")).agg(
        *[F.sum(c).alias(n) for c, n in zip(CAUSE_COLUMNS, names)],
        _count_if(any_cause).alias("delayed_legs"),
    )


def hourly_delay_profile(legs: DataFrame) -> DataFrame:
    """Mean arrival delay and late share by scheduled departure hour."""
    base = legs.select(clock_hour("CRSDepTime").alias("hour"), "Cancelled", "Diverted", "ArrDelay").where(
        F.col("hour").isNotNull() & completed()
    )
    return _delay_profile(base, "hour")


def _delay_profile(base: DataFrame, key: str) -> DataFrame:
    return base.groupBy(key).agg(
        F.count(F.lit(1)).alias("legs"),
        F.avg("ArrDelay").alias("avg_arr_delay"),
        F.avg((F.col("ArrDelay") >= F.lit(LATE_MINUTES)).cast("double")).alias("late_share"),
    )


def weekday_delay_profile(legs: DataFrame) -> DataFrame:
    """Arrival punctuality by weekday, 1 = Monday to 7 = Sunday."""
    base = legs.select(
        (F.weekday("Date") + F.lit(1)).cast("int").alias("weekday"), "Cancelled", "Diverted", "ArrDelay"
    ).where(F.col("weekday").isNotNull() & completed())
    return _delay_profile(base, "weekday")


def market_pair_delays(legs: DataFrame) -> DataFrame:
    """Arrival punctuality between city markets; airports sharing a market are pooled."""
    base = legs.where(
        F.col("OriginCityMarketID").isNotNull() & F.col("DestCityMarketID").isNotNull() & completed()
    )
    per_pair = base.groupBy(
        F.col("OriginCityMarketID").alias("origin_market"),
        F.col("DestCityMarketID").alias("dest_market"),
        "OriginAirportID",
        "DestAirportID",
    ).agg(F.count(F.lit(1)).alias("legs"), F.sum("ArrDelay").alias("delay_sum"))
    return per_pair.groupBy("origin_market", "dest_market").agg(
        F.sum("legs").cast("long").alias("legs"),
        F.try_divide(F.sum("delay_sum"), F.sum("legs")).alias("avg_arr_delay"),
        F.count_distinct("OriginAirportID").alias("origin_airports"),
        F.count_distinct("DestAirportID").alias("dest_airports"),
    )


def carrier_ranking_by_year(legs: DataFrame) -> DataFrame:
    """Carriers ranked within each year by mean arrival delay of completed legs."""
    base = legs.where(F.col("AirlineCode").isNotNull() & F.col("Date").isNotNull() & completed())
    stats = base.groupBy(year_of().alias("year"), F.col("AirlineCode").alias("carrier")).agg(
        F.avg("ArrDelay").alias("avg_arr_delay"), F.count(F.lit(1)).alias("legs")
    )
    w = Window.partitionBy("year").orderBy("avg_arr_delay", "carrier")
    return stats.select("year", F.row_number().over(w).alias("rank"), "carrier", "avg_arr_delay", "legs")


def daily_operations(legs: DataFrame) -> DataFrame:
    """Network totals per flight date."""
    base = legs.where(F.col("Date").isNotNull())
    delay = _completed_delay()
    return base.groupBy(F.col("Date").alias("flight_date")).agg(
        F.count(F.lit(1)).alias("legs"),
        _count_if(is_flag_set("Cancelled")).alias("cancelled"),
        _count_if(is_flag_set("Diverted")).alias("diverted"),
        F.count(delay).alias("completed"),
        F.avg(delay).alias("avg_arr_delay"),
    )


def route_yearly_trend(legs: DataFrame) -> DataFrame:
    """Mean arrival delay per route and year, with the change from the previous year."""
    base = legs.where(
        F.col("Origin").isNotNull() & F.col("Dest").isNotNull() & F.col("Date").isNotNull() & completed()
    )
    stats = base.groupBy(F.col("Origin").alias("origin"), F.col("Dest").alias("dest"), year_of().alias("year")).agg(
        F.count(F.lit(1)).alias("legs"), F.avg("ArrDelay").alias("avg_arr_delay")
    )
    w = Window.partitionBy("origin", "dest").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_avg = F.lag("avg_arr_delay").over(w)
    return stats.select(
        "origin", "dest", "year", "legs", "avg_arr_delay",
        F.when(prev_year == F.col("year") - F.lit(1), F.col("avg_arr_delay") - prev_avg).alias("change"),
    )


def delay_group_histogram(legs: DataFrame) -> DataFrame:
    """Share of each carrier's legs in each stored arrival delay group."""
    base = legs.where(F.col("AirlineCode").isNotNull() & F.col("ArrivalDelayGroups").isNotNull())
    counts = base.groupBy(
        F.col("AirlineCode").alias("carrier"), F.col("ArrivalDelayGroups").alias("delay_group")
    ).agg(F.count(F.lit(1)).alias("legs"))
    total = F.sum("legs").over(Window.partitionBy("carrier"))
    return counts.select("carrier", "delay_group", "legs", (F.col("legs") / total).alias("share"))


def route_delay_median(legs: DataFrame) -> DataFrame:
    """Exact median arrival delay of completed legs per route.

    Spark's exact percentile keeps a count per distinct value, merged across
    partitions, so its memory follows the number of distinct delays of a route
    (whole minutes), not its number of legs.
    """
    base = legs.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull() & completed())
    return base.groupBy(F.col("Origin").alias("origin"), F.col("Dest").alias("dest")).agg(
        F.count(F.lit(1)).alias("legs"), F.median("ArrDelay").alias("median_arr_delay")
    )


# Rank accuracy of the percentile sketch: 1 / accuracy of the row count.
PERCENTILE_ACCURACY = 10_000


def route_delay_percentiles(legs: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th arrival-delay percentiles per route.

    A mergeable quantile sketch per route: its error in rank is at most
    legs / accuracy, and every reported value is a delay of that route.
    """
    base = legs.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull() & completed())
    q = F.percentile_approx("ArrDelay", [0.5, 0.9, 0.99], accuracy)
    return (
        base.groupBy(F.col("Origin").alias("origin"), F.col("Dest").alias("dest"))
        .agg(F.count(F.lit(1)).alias("legs"), q.alias("q"))
        .select(
            "origin", "dest", "legs",
            F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
        )
    )


# log2 of the number of buckets of the distinct-count sketch (65536: ~0.4% error).
DISTINCT_SKETCH_LG_K = 16


def carrier_distinct_codes_approx(legs: DataFrame, lg_k: int = DISTINCT_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct flight numbers per carrier and year, with exact leg counts.

    Uses a mergeable HyperLogLog sketch per group. Small groups stay in the
    sketch's exact coupon-list mode, so counts below a few hundred are exact.
    """
    base = legs.where(
        F.col("AirlineCode").isNotNull() & F.col("FlightNumber").isNotNull() & F.col("Date").isNotNull()
    )
    return base.groupBy(F.col("AirlineCode").alias("carrier"), year_of().alias("year")).agg(
        F.count(F.lit(1)).alias("legs"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("FlightNumber").cast("string"), lg_k)).alias("flight_codes"),
    )


def carrier_route_share(legs: DataFrame) -> DataFrame:
    """Each carrier's share of a route's completed legs per year.

    One aggregate per (route, year, carrier), then a window over the few
    carrier rows of each route and year for the total.
    """
    base = legs.where(
        F.col("Origin").isNotNull() & F.col("Dest").isNotNull() & F.col("Date").isNotNull()
        & F.col("AirlineCode").isNotNull() & completed()
    )
    counts = base.groupBy(
        F.col("Origin").alias("origin"), F.col("Dest").alias("dest"), year_of().alias("year"),
        F.col("AirlineCode").alias("carrier"),
    ).agg(F.count(F.lit(1)).alias("legs"), F.avg("ArrDelay").alias("avg_arr_delay"))
    total = F.sum("legs").over(Window.partitionBy("origin", "dest", "year"))
    return counts.select(
        "origin", "dest", "year", "carrier", "legs", (F.col("legs") / total).alias("share"), "avg_arr_delay"
    )


def delay_recovery(legs: DataFrame) -> DataFrame:
    """Minutes made up en route after a late departure, per carrier and year.

    Looks at completed legs that left 15 or more minutes late: their mean
    departure and arrival delay, the mean minutes recovered (departure delay
    minus arrival delay) and the share that still arrived on time. One
    partially combined aggregate per (carrier, year).
    """
    base = legs.where(
        F.col("AirlineCode").isNotNull() & F.col("Date").isNotNull() & completed()
        & (F.col("DepDelay") >= F.lit(LATE_MINUTES))
    )
    return base.groupBy(F.col("AirlineCode").alias("carrier"), year_of().alias("year")).agg(
        F.count(F.lit(1)).alias("late_departures"),
        F.avg("DepDelay").alias("avg_dep_delay"),
        F.avg("ArrDelay").alias("avg_arr_delay"),
        F.avg(F.col("DepDelay") - F.col("ArrDelay")).alias("avg_recovered_minutes"),
        F.avg((F.col("ArrDelay") < F.lit(LATE_MINUTES)).cast("double")).alias("recovered_share"),
    )


def schedule_padding(legs: DataFrame) -> DataFrame:
    """Scheduled against flown block time per route and carrier.

    Over completed legs with both elapsed times: the mean scheduled and actual
    gate-to-gate minutes, their mean difference (positive when the schedule
    holds slack) and the share of legs that took longer than scheduled. Slack
    in the schedule turns departure delays into on-time arrivals, so this
    explains part of the gap between carriers' departure and arrival
    punctuality.
    """
    base = legs.where(
        F.col("Origin").isNotNull() & F.col("Dest").isNotNull() & F.col("AirlineCode").isNotNull()
        & completed() & F.col("CRSElapsedTime").isNotNull() & F.col("ActualElapsedTime").isNotNull()
    )
    return base.groupBy(
        F.col("Origin").alias("origin"), F.col("Dest").alias("dest"), F.col("AirlineCode").alias("carrier")
    ).agg(
        F.count(F.lit(1)).alias("legs"),
        F.avg("CRSElapsedTime").alias("avg_scheduled_minutes"),
        F.avg("ActualElapsedTime").alias("avg_actual_minutes"),
        F.avg(F.col("CRSElapsedTime") - F.col("ActualElapsedTime")).alias("avg_padding_minutes"),
        F.avg((F.col("ActualElapsedTime") > F.col("CRSElapsedTime")).cast("double")).alias("overrun_share"),
    )


def route_competition(legs: DataFrame) -> DataFrame:
    """Carrier concentration per route and year, beside the route's punctuality.

    Counts each carrier's completed legs on the route, then sums the squared
    shares (the Herfindahl-Hirschman index: 1.0 for a single carrier, 1/n for
    n equal carriers) and keeps the largest carrier's share. Two partially
    combined aggregates: the second runs over at most one row per carrier of
    a route and year, so a dominant route never collects its legs in one task.
    """
    base = legs.where(
        F.col("Origin").isNotNull() & F.col("Dest").isNotNull() & F.col("Date").isNotNull()
        & F.col("AirlineCode").isNotNull() & completed()
    )
    per_carrier = base.groupBy(
        F.col("Origin").alias("origin"), F.col("Dest").alias("dest"), year_of().alias("year"),
        F.col("AirlineCode").alias("carrier"),
    ).agg(F.count(F.lit(1)).alias("legs"), F.sum("ArrDelay").alias("delay_sum"))
    per_route = per_carrier.groupBy("origin", "dest", "year").agg(
        F.count(F.lit(1)).alias("carriers"),
        F.sum("legs").alias("legs"),
        F.sum(F.col("legs") * F.col("legs")).alias("_sq"),
        F.max("legs").alias("_top"),
        F.sum("delay_sum").alias("_delay"),
    )
    total = F.col("legs").cast("double")
    return per_route.select(
        "origin", "dest", "year", "carriers", F.col("legs").cast("long").alias("legs"),
        (F.col("_sq") / (total * total)).alias("concentration"),
        (F.col("_top") / total).alias("top_carrier_share"),
        (F.col("_delay") / total).alias("avg_arr_delay"),
    )


def airport_connectivity(legs: DataFrame, active_since: dt.date = DEFAULT_ACTIVE_SINCE) -> DataFrame:
    """Distinct destinations and origins, departures and arrivals per airport since the cutoff.

    Legs collapse to one row per route first; both directions are then read
    from that small route table and merged with a union and one aggregate.
    """
    routes = (
        legs.where(
            (F.col("Date") >= F.lit(active_since)) & F.col("Origin").isNotNull() & F.col("Dest").isNotNull()
        )
        .groupBy("Origin", "Dest")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    zero = F.lit(0).cast("long")
    out = routes.select(
        F.col("Origin").alias("airport"), F.lit(1).cast("long").alias("destinations"), zero.alias("origins"),
        F.col("n").alias("departures"), zero.alias("arrivals"),
    )
    inn = routes.select(
        F.col("Dest").alias("airport"), zero.alias("destinations"), F.lit(1).cast("long").alias("origins"),
        zero.alias("departures"), F.col("n").alias("arrivals"),
    )
    return out.unionByName(inn).groupBy("airport").agg(
        *[F.sum(c).cast("long").alias(c) for c in ["destinations", "origins", "departures", "arrivals"]]
    )


def carrier_like_for_like(legs: DataFrame) -> DataFrame:
    """Each carrier's mean arrival delay per year beside that of all carriers on its routes and months.

    Legs are summed by carrier, route and month first; only those sums are
    compared with their route's.
    """
    known = completed() & F.col("AirlineCode").isNotNull() & F.col("Date").isNotNull()
    sums = (
        legs.where(known & F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
        .groupBy("Origin", "Dest", year_of().alias("year"), month_of().alias("month"), F.col("AirlineCode").alias("carrier"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("ArrDelay").alias("delay"))
    )
    route_month = Window.partitionBy("Origin", "Dest", "year", "month")
    usual = F.sum("delay").over(route_month) / F.sum("n").over(route_month)
    return (
        sums.withColumn("expected", F.col("n") * usual)
        .groupBy("carrier", "year")
        .agg(F.sum("n").alias("legs"), F.sum("delay").alias("delay"), F.sum("expected").alias("expected"))
        .select(
            "carrier", "year", "legs", (F.col("delay") / F.col("legs")).alias("avg_arr_delay"),
            (F.col("expected") / F.col("legs")).alias("expected_delay"),
        )
    )


# --- jobs over a tables folder ------------------------------------------------


def carrier_like_for_like_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carrier_like_for_like(read_flight_legs(spark, tables_dir))


def _job(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(read_flight_legs(spark, tables_dir))

    job.__name__ = f"{fn.__name__}_job"
    job.__qualname__ = job.__name__
    job.__doc__ = f"Run ``{fn.__name__}`` over the flight table in ``tables_dir``."
    return job


route_summary_job = _job(route_summary)
carrier_month_performance_job = _job(carrier_month_performance)
airport_departure_delays_job = _job(airport_departure_delays)
delay_cause_totals_job = _job(delay_cause_totals)
hourly_delay_profile_job = _job(hourly_delay_profile)
weekday_delay_profile_job = _job(weekday_delay_profile)
market_pair_delays_job = _job(market_pair_delays)
carrier_ranking_by_year_job = _job(carrier_ranking_by_year)
daily_operations_job = _job(daily_operations)
route_yearly_trend_job = _job(route_yearly_trend)
delay_group_histogram_job = _job(delay_group_histogram)
route_delay_median_job = _job(route_delay_median)
route_delay_percentiles_job = _job(route_delay_percentiles)
carrier_distinct_codes_approx_job = _job(carrier_distinct_codes_approx)
airport_connectivity_job = _job(airport_connectivity)
carrier_route_share_job = _job(carrier_route_share)
delay_recovery_job = _job(delay_recovery)
schedule_padding_job = _job(schedule_padding)
route_competition_job = _job(route_competition)


# --- the same reports in DuckDB SQL -------------------------------------------

_COMPLETED = "(Cancelled IS NOT NULL AND Diverted IS NOT NULL AND Cancelled <> 1 AND Diverted <> 1 AND ArrDelay IS NOT NULL)"

ROUTE_SUMMARY_SQL = f"""
SELECT Origin AS origin, Dest AS dest, count(*) AS legs,
  count(*) FILTER (WHERE Cancelled = 1) AS cancelled,
  count(*) FILTER (WHERE Diverted = 1) AS diverted,
  avg(ArrDelay) FILTER (WHERE {_COMPLETED}) AS avg_arr_delay,
  avg(CASE WHEN ArrDelay < 15 THEN 1.0 ELSE 0.0 END) FILTER (WHERE {_COMPLETED}) AS on_time_share,
  count(DISTINCT AirlineCode || FlightNumber) AS flight_codes
FROM flight_legs WHERE Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY 1, 2
"""

CARRIER_MONTH_PERFORMANCE_SQL = f"""
SELECT AirlineCode AS carrier, CAST(year(Date) AS INT) AS year, CAST(month(Date) AS INT) AS month,
  count(*) AS legs,
  count(*) FILTER (WHERE Cancelled = 1) AS cancelled,
  count(*) FILTER (WHERE Diverted = 1) AS diverted,
  avg(ArrDelay) FILTER (WHERE {_COMPLETED}) AS avg_arr_delay,
  avg(CASE WHEN ArrDelay >= 15 THEN 1.0 ELSE 0.0 END) FILTER (WHERE {_COMPLETED}) AS late_share
FROM flight_legs WHERE AirlineCode IS NOT NULL AND Date IS NOT NULL GROUP BY 1, 2, 3
"""

AIRPORT_DEPARTURE_DELAYS_SQL = """
SELECT Origin AS origin, CAST(year(Date) AS INT) AS year, CAST(month(Date) AS INT) AS month,
  count(*) AS departures, avg(DepDelay) AS avg_dep_delay,
  avg(CASE WHEN DepDelay >= 15 THEN 1.0 ELSE 0.0 END) AS late_share
FROM flight_legs WHERE Origin IS NOT NULL AND Date IS NOT NULL AND DepDelay IS NOT NULL GROUP BY 1, 2, 3
"""

DELAY_CAUSE_TOTALS_SQL = """
SELECT AirlineCode AS carrier, CAST(year(Date) AS INT) AS year,
  sum(CarrierDelay) AS carrier_minutes, sum(WeatherDelay) AS weather_minutes, sum(NASDelay) AS nas_minutes,
  sum(SecurityDelay) AS security_minutes, sum(LateAircraftDelay) AS late_aircraft_minutes,
  count(*) FILTER (WHERE CarrierDelay IS NOT NULL OR WeatherDelay IS NOT NULL OR NASDelay IS NOT NULL
                   OR SecurityDelay IS NOT NULL OR LateAircraftDelay IS NOT NULL) AS delayed_legs
FROM flight_legs WHERE AirlineCode IS NOT NULL AND Date IS NOT NULL GROUP BY 1, 2
"""

HOURLY_DELAY_PROFILE_SQL = f"""
WITH h AS (
  SELECT CAST(floor(CAST(trim(CRSDepTime) AS INT) / 100) AS INT) % 24 AS hour, ArrDelay
  FROM flight_legs WHERE regexp_full_match(CRSDepTime, '\\s*[0-9]+\\s*') AND {_COMPLETED}
)
SELECT hour, count(*) AS legs, avg(ArrDelay) AS avg_arr_delay,
  avg(CASE WHEN ArrDelay >= 15 THEN 1.0 ELSE 0.0 END) AS late_share
FROM h GROUP BY 1
"""

WEEKDAY_DELAY_PROFILE_SQL = f"""
SELECT CAST(isodow(Date) AS INT) AS weekday, count(*) AS legs, avg(ArrDelay) AS avg_arr_delay,
  avg(CASE WHEN ArrDelay >= 15 THEN 1.0 ELSE 0.0 END) AS late_share
FROM flight_legs WHERE Date IS NOT NULL AND {_COMPLETED} GROUP BY 1
"""

MARKET_PAIR_DELAYS_SQL = f"""
SELECT OriginCityMarketID AS origin_market, DestCityMarketID AS dest_market, count(*) AS legs,
  avg(ArrDelay) AS avg_arr_delay, count(DISTINCT OriginAirportID) AS origin_airports,
  count(DISTINCT DestAirportID) AS dest_airports
FROM flight_legs
WHERE OriginCityMarketID IS NOT NULL AND DestCityMarketID IS NOT NULL AND {_COMPLETED}
GROUP BY 1, 2
"""

CARRIER_RANKING_BY_YEAR_SQL = f"""
WITH s AS (
  SELECT CAST(year(Date) AS INT) AS year, AirlineCode AS carrier, avg(ArrDelay) AS avg_arr_delay, count(*) AS legs
  FROM flight_legs WHERE AirlineCode IS NOT NULL AND Date IS NOT NULL AND {_COMPLETED} GROUP BY 1, 2
)
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY avg_arr_delay, carrier) AS INT) AS rank,
  carrier, avg_arr_delay, legs
FROM s
"""

DAILY_OPERATIONS_SQL = f"""
SELECT Date AS flight_date, count(*) AS legs,
  count(*) FILTER (WHERE Cancelled = 1) AS cancelled,
  count(*) FILTER (WHERE Diverted = 1) AS diverted,
  count(*) FILTER (WHERE {_COMPLETED}) AS completed,
  avg(ArrDelay) FILTER (WHERE {_COMPLETED}) AS avg_arr_delay
FROM flight_legs WHERE Date IS NOT NULL GROUP BY 1
"""

ROUTE_YEARLY_TREND_SQL = f"""
WITH s AS (
  SELECT Origin AS origin, Dest AS dest, CAST(year(Date) AS INT) AS year, count(*) AS legs,
    avg(ArrDelay) AS avg_arr_delay
  FROM flight_legs
  WHERE Origin IS NOT NULL AND Dest IS NOT NULL AND Date IS NOT NULL AND {_COMPLETED}
  GROUP BY 1, 2, 3
)
SELECT s.origin, s.dest, s.year, s.legs, s.avg_arr_delay, s.avg_arr_delay - p.avg_arr_delay AS change
FROM s LEFT JOIN s p ON p.origin = s.origin AND p.dest = s.dest AND p.year = s.year - 1
"""

DELAY_GROUP_HISTOGRAM_SQL = """
WITH c AS (
  SELECT AirlineCode AS carrier, ArrivalDelayGroups AS delay_group, count(*) AS legs
  FROM flight_legs WHERE AirlineCode IS NOT NULL AND ArrivalDelayGroups IS NOT NULL GROUP BY 1, 2
)
SELECT carrier, delay_group, legs, legs / sum(legs) OVER (PARTITION BY carrier) AS share FROM c
"""

ROUTE_DELAY_MEDIAN_SQL = f"""
SELECT Origin AS origin, Dest AS dest, count(*) AS legs, median(ArrDelay) AS median_arr_delay
FROM flight_legs WHERE Origin IS NOT NULL AND Dest IS NOT NULL AND {_COMPLETED} GROUP BY 1, 2
"""

AIRPORT_CONNECTIVITY_SQL = """
WITH l AS (
  SELECT Origin, Dest FROM flight_legs
  WHERE Date >= DATE '2025-01-01' AND Origin IS NOT NULL AND Dest IS NOT NULL
), a AS (SELECT Origin AS airport FROM l UNION SELECT Dest FROM l)
SELECT a.airport,
  (SELECT count(DISTINCT Dest) FROM l WHERE l.Origin = a.airport) AS destinations,
  (SELECT count(DISTINCT Origin) FROM l WHERE l.Dest = a.airport) AS origins,
  (SELECT count(*) FROM l WHERE l.Origin = a.airport) AS departures,
  (SELECT count(*) FROM l WHERE l.Dest = a.airport) AS arrivals
FROM a
"""

CARRIER_ROUTE_SHARE_SQL = f"""
WITH c AS (
  SELECT Origin AS origin, Dest AS dest, CAST(year(Date) AS INT) AS year, AirlineCode AS carrier,
    count(*) AS legs, avg(ArrDelay) AS avg_arr_delay
  FROM flight_legs
  WHERE Origin IS NOT NULL AND Dest IS NOT NULL AND Date IS NOT NULL AND AirlineCode IS NOT NULL AND {_COMPLETED}
  GROUP BY 1, 2, 3, 4
)
SELECT origin, dest, year, carrier, legs, legs / sum(legs) OVER (PARTITION BY origin, dest, year) AS share,
  avg_arr_delay
FROM c
"""

DELAY_RECOVERY_SQL = f"""
SELECT AirlineCode AS carrier, CAST(year(Date) AS INT) AS year, count(*) AS late_departures,
  avg(DepDelay) AS avg_dep_delay, avg(ArrDelay) AS avg_arr_delay,
  avg(DepDelay - ArrDelay) AS avg_recovered_minutes,
  avg(CASE WHEN ArrDelay < 15 THEN 1.0 ELSE 0.0 END) AS recovered_share
FROM flight_legs
WHERE AirlineCode IS NOT NULL AND Date IS NOT NULL AND {_COMPLETED} AND DepDelay >= 15
GROUP BY 1, 2
"""

SCHEDULE_PADDING_SQL = f"""
SELECT Origin AS origin, Dest AS dest, AirlineCode AS carrier, count(*) AS legs,
  avg(CRSElapsedTime) AS avg_scheduled_minutes, avg(ActualElapsedTime) AS avg_actual_minutes,
  avg(CRSElapsedTime - ActualElapsedTime) AS avg_padding_minutes,
  avg(CASE WHEN ActualElapsedTime > CRSElapsedTime THEN 1.0 ELSE 0.0 END) AS overrun_share
FROM flight_legs
WHERE Origin IS NOT NULL AND Dest IS NOT NULL AND AirlineCode IS NOT NULL AND {_COMPLETED}
  AND CRSElapsedTime IS NOT NULL AND ActualElapsedTime IS NOT NULL
GROUP BY 1, 2, 3
"""

ROUTE_COMPETITION_SQL = f"""
WITH c AS (
  SELECT Origin AS origin, Dest AS dest, CAST(year(Date) AS INT) AS year, AirlineCode AS carrier,
    count(*) AS legs, sum(ArrDelay) AS delay_sum
  FROM flight_legs
  WHERE Origin IS NOT NULL AND Dest IS NOT NULL AND Date IS NOT NULL AND AirlineCode IS NOT NULL AND {_COMPLETED}
  GROUP BY 1, 2, 3, 4
)
SELECT origin, dest, year, count(*) AS carriers, sum(legs) AS legs,
  sum(legs * legs) / (CAST(sum(legs) AS DOUBLE) * sum(legs)) AS concentration,
  max(legs) / CAST(sum(legs) AS DOUBLE) AS top_carrier_share, sum(delay_sum) / sum(legs) AS avg_arr_delay
FROM c GROUP BY 1, 2, 3
"""

CARRIER_LIKE_FOR_LIKE_SQL = f"""
WITH q AS (
  SELECT AirlineCode, year(Date) AS y, ArrDelay,
    avg(ArrDelay) OVER (PARTITION BY Origin, Dest, year(Date), month(Date)) AS expected
  FROM flight_legs
  WHERE AirlineCode IS NOT NULL AND Date IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL AND {_COMPLETED}
)
SELECT AirlineCode AS carrier, CAST(y AS INT) AS year, count(*) AS legs, avg(ArrDelay) AS avg_arr_delay,
  avg(expected) AS expected_delay
FROM q GROUP BY 1, 2
"""
