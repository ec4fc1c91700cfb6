"""Punctuality reports against DuckDB statements of the same rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from punctuality.plans import reports
from punctuality.sources.tables import read_flight_legs
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = [
    (reports.route_summary_job, reports.ROUTE_SUMMARY_SQL),
    (reports.carrier_month_performance_job, reports.CARRIER_MONTH_PERFORMANCE_SQL),
    (reports.airport_departure_delays_job, reports.AIRPORT_DEPARTURE_DELAYS_SQL),
    (reports.delay_cause_totals_job, reports.DELAY_CAUSE_TOTALS_SQL),
    (reports.hourly_delay_profile_job, reports.HOURLY_DELAY_PROFILE_SQL),
    (reports.weekday_delay_profile_job, reports.WEEKDAY_DELAY_PROFILE_SQL),
    (reports.market_pair_delays_job, reports.MARKET_PAIR_DELAYS_SQL),
    (reports.carrier_ranking_by_year_job, reports.CARRIER_RANKING_BY_YEAR_SQL),
    (reports.daily_operations_job, reports.DAILY_OPERATIONS_SQL),
    (reports.route_yearly_trend_job, reports.ROUTE_YEARLY_TREND_SQL),
    (reports.delay_group_histogram_job, reports.DELAY_GROUP_HISTOGRAM_SQL),
    (reports.route_delay_median_job, reports.ROUTE_DELAY_MEDIAN_SQL),
    (reports.airport_connectivity_job, reports.AIRPORT_CONNECTIVITY_SQL),
    (reports.carrier_route_share_job, reports.CARRIER_ROUTE_SHARE_SQL),
    (reports.delay_recovery_job, reports.DELAY_RECOVERY_SQL),
    (reports.schedule_padding_job, reports.SCHEDULE_PADDING_SQL),
    (reports.route_competition_job, reports.ROUTE_COMPETITION_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    d = sf_dir(sf)
    assert_same_rows(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_percentiles_within_rank_bounds(spark, sf):
    """Every reported percentile satisfies the rank condition against all delays."""
    d = sf_dir(sf)
    got = {(r.origin, r.dest): r for r in reports.route_delay_percentiles_job(spark, d).collect()}
    con = duck(d)
    values = con.sql(
        f"SELECT Origin, Dest, list(ArrDelay) FROM flight_legs WHERE Origin IS NOT NULL AND Dest IS NOT NULL "
        f"AND {reports._COMPLETED} GROUP BY 1, 2"
    ).fetchall()
    assert len(values) == len(got)
    for origin, dest, delays in values:
        row = got[(origin, dest)]
        n = len(delays)
        assert row.legs == n
        for q, x in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert x in delays
            below = sum(1 for v in delays if v < x)
            at_most = sum(1 for v in delays if v <= x)
            assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_codes_close_to_exact(spark, sf):
    d = sf_dir(sf)
    got = reports.carrier_distinct_codes_approx_job(spark, d)
    legs = read_flight_legs(spark, d).where(
        F.col("AirlineCode").isNotNull() & F.col("FlightNumber").isNotNull() & F.col("Date").isNotNull()
    )
    exact = legs.groupBy(F.col("AirlineCode").alias("carrier"), F.year("Date").alias("year")).agg(
        F.count(F.lit(1)).alias("exact_legs"), F.count_distinct("FlightNumber").alias("exact")
    )
    rows = got.join(exact, ["carrier", "year"], "full").collect()
    assert rows
    for r in rows:
        assert r.legs == r.exact_legs
        if r.exact < 100:
            assert r.flight_codes == r.exact
        assert abs(r.flight_codes - r.exact) <= 0.05 * r.exact


def test_route_competition_on_hand_built_legs(spark):
    """Concentration is 1 for one carrier and 1/n for n equal carriers; made-up legs."""
    import datetime as dt

    day = dt.date(2024, 5, 1)
    rows = (
        [(day, "AA", "JFK", "LAX", 10.0, 0.0, 0.0)] * 3
        + [(day, "AA", "JFK", "SEA", 0.0, 0.0, 0.0)] * 2
        + [(day, "DL", "JFK", "SEA", 20.0, 0.0, 0.0)] * 2
        + [(day, "DL", "JFK", "SEA", 99.0, 1.0, 0.0)]  # cancelled: not counted
        + [(day, None, "JFK", "SEA", 99.0, 0.0, 0.0)]  # no carrier: not counted
    )
    legs = spark.createDataFrame(
        rows, "Date date, AirlineCode string, Origin string, Dest string, ArrDelay double, Cancelled double, "
        "Diverted double",
    )
    got = {(r.origin, r.dest): r for r in reports.route_competition(legs).collect()}
    assert (got["JFK", "LAX"].carriers, got["JFK", "LAX"].concentration) == (1, 1.0)
    sea = got["JFK", "SEA"]
    assert (sea.carriers, sea.legs, sea.concentration, sea.top_carrier_share, sea.avg_arr_delay) == (
        2, 4, 0.5, 0.5, 10.0
    )


def test_hourly_profile_of_known_clock_times(spark):
    """Made-up legs: midnight written as 2400 is hour 0, and 2530 is no time at all."""
    rows = [("2400", 10.0), ("0015", 20.0), ("2530", 99.0), ("0905", 5.0), ("none", 99.0), (None, 99.0)]
    legs = spark.createDataFrame([(*r, 0.0, 0.0) for r in rows], "CRSDepTime string, ArrDelay double, Cancelled double, Diverted double")
    got = sorted(tuple(r) for r in reports.hourly_delay_profile(legs).select("hour", "legs", "avg_arr_delay", "late_share").collect())
    assert got == [(0, 2, 15.0, 0.5), (9, 1, 5.0, 0.0)]


@pytest.fixture(scope="module")
def few_legs(spark):
    """Six made-up legs of one route: four completed, one cancelled, one diverted, and none in 2025."""
    columns = ["AirlineCode", "FlightNumber", "Date", "Origin", "Dest", "Cancelled", "Diverted", "ArrDelay"]
    rows = [
        ("AA", "1", "2023-05-01", "QAA", "QBB", "0", "0", "10"),
        ("AA", "1", "2023-05-09", "QAA", "QBB", "0", "0", "20"),
        ("AA", "1", "2024-05-01", "QAA", "QBB", "0", "0", "45"),
        ("BB", "7", "2024-06-02", "QAA", "QBB", "1", "0", None),
        ("BB", "7", "2024-06-03", "QAA", "QBB", "0", "1", None),
        ("BB", "7", "2026-01-01", "QAA", "QBB", "0", "0", "0"),
    ]
    types = read_flight_legs(spark, sf_dir("sf0.001")).schema
    legs = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    return legs.select(*[F.col(c).cast(types[c].dataType).alias(c) for c in columns])


def test_route_summary_by_hand(few_legs):
    assert [tuple(r) for r in reports.route_summary(few_legs).collect()] == [("QAA", "QBB", 6, 1, 1, 18.75, 0.5, 2)]


def test_yearly_trend_compares_neighbouring_years_only(few_legs):
    found = sorted(tuple(r)[2:] for r in reports.route_yearly_trend(few_legs).collect())
    assert found == [(2023, 2, 15.0, None), (2024, 1, 45.0, 30.0), (2026, 1, 0.0, None)]


def test_carrier_months_by_hand(few_legs):
    assert sorted(tuple(r) for r in reports.carrier_month_performance(few_legs).collect()) == [
        ("AA", 2023, 5, 2, 0, 0, 15.0, 0.5),
        ("AA", 2024, 5, 1, 0, 0, 45.0, 1.0),
        ("BB", 2024, 6, 2, 1, 1, None, None),
        ("BB", 2026, 1, 1, 0, 0, 0.0, 0.0),
    ]
