"""Ranking queries against DuckDB statements of the same rules."""

from __future__ import annotations

import pytest

from punctuality.plans import ranking
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = [
    (ranking.best_flights_job, ranking.BEST_FLIGHTS_SQL),
    (ranking.best_flights_both_directions_job, ranking.BEST_FLIGHTS_BOTH_DIRECTIONS_SQL),
    (ranking.best_flights_for_routes_job, ranking.BEST_FLIGHTS_FOR_ROUTES_SQL),
    (ranking.best_flights_every_route_job, ranking.BEST_FLIGHTS_EVERY_ROUTE_SQL),
    (ranking.active_flights_job, ranking.ACTIVE_FLIGHTS_SQL),
    (ranking.latest_flight_date_job, ranking.LATEST_FLIGHT_DATE_SQL),
    (ranking.active_flight_routes_job, ranking.ACTIVE_FLIGHT_ROUTES_SQL),
    (ranking.route_flight_delay_stats_job, ranking.ROUTE_FLIGHT_DELAY_STATS_SQL),
    (ranking.flight_route_delay_stats_job, ranking.FLIGHT_ROUTE_DELAY_STATS_SQL),
    (ranking.route_service_periods_job, ranking.ROUTE_SERVICE_PERIODS_SQL),
    (ranking.discontinued_flights_job, ranking.DISCONTINUED_FLIGHTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    d = sf_dir(sf)
    assert_same_rows(job(spark, d), duck(d), sql)
