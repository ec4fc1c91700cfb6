"""Risk model on made-up carriers; forecast against a brute-force least-squares fit."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from punctuality.plans import models
from punctuality.sources.tables import read_flight_legs
from tests.conftest import duck, sf_dir


def _legs(spark, rows):
    """Made-up completed legs of ``(date, carrier, origin, dest, delay)``."""
    schema = "Date date, AirlineCode string, Origin string, Dest string, ArrDelay double, FlightNumber string, CRSDepTime string, Cancelled double, Diverted double"
    return spark.createDataFrame([(*r, str(i), "0905", 0.0, 0.0) for i, r in enumerate(rows)], schema)


def test_delay_risk_model_learns_late_carriers(spark):
    day = dt.date(2024, 5, 1)
    legs = _legs(spark, [(day, c, "JFK", "LAX", 30.0 if i % 10 < late else 0.0) for c, late in (("AA", 9), ("DL", 1)) for i in range(300)])
    rows = models.delay_risk_model(legs).collect()
    assert len(rows) == 600 and 60 < sum(r.held_out for r in rows) < 180
    loss = [-np.log(r.late_probability if r.late else 1 - r.late_probability) for r in rows if r.held_out]
    assert np.mean(loss) < 0.6 * np.log(2)
    assert rows[0].held_out_auc > 0.8


def test_delay_risk_model_scores_every_completed_leg(spark):
    d = sf_dir("sf0.01")
    got = models.delay_risk_model_job(spark, d)
    assert got.count() == models.risk_features(read_flight_legs(spark, d)).count()
    assert got.where(~F.col("late_probability").between(0, 1)).isEmpty()


def test_forecast_uses_whole_history_and_one_month(spark):
    months = [dt.date(2020 + m // 12, m % 12 + 1, 5) for m in range(18)]
    rows = [(day, "AA", "JFK", "LAX", float(m)) for m, day in enumerate(months)]
    rows += [(day, "AA", "JFK", "SEA", float(m)) for m, day in enumerate(months[:3])]  # stopped early
    for r in models.arrival_delay_forecast(_legs(spark, rows)).collect():
        assert (r.forecast_year, r.forecast_month) == (2021, 7)
        assert r.forecast_avg_delay == pytest.approx(18) and r.months_used == (18 if r.dest == "LAX" else 3)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_forecast_matches_least_squares(spark, sf):
    d = sf_dir(sf)
    monthly = duck(d).sql(
        """SELECT Origin, Dest, year(Date) * 12 + month(Date) - 1 AS m, avg(ArrDelay)
           FROM flight_legs
           WHERE Cancelled IS NOT NULL AND Diverted IS NOT NULL AND Cancelled <> 1 AND Diverted <> 1
             AND ArrDelay IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL AND Date IS NOT NULL
           GROUP BY 1, 2, 3"""
    ).fetchall()
    target = duck(d).sql("SELECT max(year(Date) * 12 + month(Date)) FROM flight_legs").fetchall()[0][0]
    series = {}
    for o, t, m, v in monthly:
        series.setdefault((o, t), []).append((m, v))
    got = {(r.origin, r.dest): r for r in models.arrival_delay_forecast_job(spark, d).collect()}
    assert set(got) == set(series)
    for key, points in series.items():
        points = sorted(points)
        xs = np.array([p[0] for p in points], dtype=float)
        ys = np.array([p[1] for p in points])
        want = ys[0] if len(xs) == 1 else np.polyval(np.polyfit(xs, ys, 1), target)
        r = got[key]
        assert r.months_used == len(xs)
        assert abs(r.forecast_avg_delay - want) < 1e-6 * max(1.0, abs(want))
        assert r.forecast_year * 12 + r.forecast_month - 1 == target
