"""Reports on airports, subtotals, stays on routes and past rankings, against SQL and worked examples."""

from __future__ import annotations

import datetime as dt

import pytest

from punctuality.plans import airports, backtest, cube, survival
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = [
    (airports.inbound_delay_at_departure_job, airports.INBOUND_DELAY_AT_DEPARTURE_SQL),
    (airports.airport_disruption_episodes_job, airports.AIRPORT_DISRUPTION_EPISODES_SQL),
    (cube.punctuality_cube_job, cube.PUNCTUALITY_CUBE_SQL),
    (survival.flight_code_survival_job, survival.FLIGHT_CODE_SURVIVAL_SQL),
    (backtest.ranking_backtest_job, backtest.RANKING_BACKTEST_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    d = sf_dir(sf)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_pause_of_exactly_the_gap_keeps_an_episode(spark):
    """Made-up late departures 60 and 61 minutes apart, in a zone whose clocks change that day."""
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        day = dt.date(2021, 3, 14)
        legs = spark.createDataFrame(
            [(day, "QAA", t, 20.0, 0.0) for t in ("0010", "0110", "0211")], "Date date, Origin string, CRSDepTime string, DepDelay double, Cancelled double"
        )
        got = [tuple(r) for r in airports.airport_disruption_episodes(legs).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    at = [dt.datetime(2021, 3, 14, 0, 30), dt.datetime(2021, 3, 14, 1, 30), dt.datetime(2021, 3, 14, 2, 31)]
    assert sorted(got) == [("QAA", at[0], at[1], 2, 40.0), ("QAA", at[2], at[2], 1, 20.0)]


def test_survival_of_a_small_carrier(spark):
    """Made-up stays of 0, 2, 2 and 5 months; one of 2 months goes on."""
    spans = [("1", "2024-01-05", "2024-01-09"), ("2", "2024-01-05", "2024-03-01"), ("3", "2024-11-30", "2025-01-01"), ("4", "2024-01-05", "2024-06-01")]
    rows = [("AA", n, "QAA", "QBB", dt.date.fromisoformat(d)) for n, *span in spans for d in span]
    legs = spark.createDataFrame(rows, "AirlineCode string, FlightNumber string, Origin string, Dest string, Date date")
    got = sorted(tuple(r) for r in survival.flight_code_survival(legs).collect())
    assert got == [("AA", 0, 4, 1, 0, 0.75), ("AA", 2, 3, 1, 1, 0.5), ("AA", 5, 1, 1, 0, 0.0)]
