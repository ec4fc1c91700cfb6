"""Monthly ranking snapshots against the single ranking recomputed for chosen month ends."""

from __future__ import annotations

import calendar
import datetime as dt

import pytest
from pyspark.sql import functions as F

from punctuality.plans import history, ranking
from punctuality.sources.tables import read_flight_legs
from tests.conftest import rows_of_spark, sf_dir


def _month_start(year, month, back):
    index = year * 12 + month - 1 - back
    return dt.date(index // 12, index % 12 + 1, 1)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_snapshots_equal_rankings_as_of_month_end(spark, sf):
    d = sf_dir(sf)
    origin, dest = ranking.route_or_default(spark, d, None, None)
    got = history.route_ranking_history_job(spark, d)
    legs = read_flight_legs(spark, d).where(F.col("Date").isNotNull())
    checked = 0
    for year, month in [(2021, 6), (2023, 2), (2024, 12), (2025, 3), (2025, 11)]:
        end = dt.date(year, month, calendar.monthrange(year, month)[1])
        cutoff = _month_start(year, month, history.DEFAULT_ACTIVE_MONTHS)
        want = ranking.best_flights(legs.where(F.col("Date") <= F.lit(end)), origin, dest, active_since=cutoff)
        snap = got.where((F.col("snapshot_year") == year) & (F.col("snapshot_month") == month)).drop(
            "snapshot_year", "snapshot_month"
        )
        w = rows_of_spark(want)
        assert rows_of_spark(snap, want.columns) == w
        checked += len(w)
    assert checked > 0


def test_default_window_matches_fixed_cutoff(spark):
    """For the last month the snapshot is the flagship ranking over dated legs."""
    d = sf_dir("sf0.01")
    origin, dest = ranking.route_or_default(spark, d, None, None)
    legs = read_flight_legs(spark, d).where(F.col("Date").isNotNull())
    last = history.route_ranking_history_job(spark, d).where(
        (F.col("snapshot_year") == 2025) & (F.col("snapshot_month") == 11)
    ).drop("snapshot_year", "snapshot_month")
    assert rows_of_spark(last) == rows_of_spark(ranking.best_flights(legs, origin, dest))
