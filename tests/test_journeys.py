"""Reports on aircraft rotations, connections and fair carrier comparison."""

from __future__ import annotations

import datetime as dt

import pytest

from punctuality.plans import connections, reports, rotations
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = [
    (rotations.late_aircraft_propagation_job, rotations.LATE_AIRCRAFT_PROPAGATION_SQL),
    (rotations.delay_chain_origins_job, rotations.DELAY_CHAIN_ORIGINS_SQL),
    (connections.one_stop_connections_job, connections.ONE_STOP_CONNECTIONS_SQL),
    (reports.carrier_like_for_like_job, reports.CARRIER_LIKE_FOR_LIKE_SQL),
]
DAY = dt.date(2024, 5, 1)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    d = sf_dir(sf)
    assert_same_rows(job(spark, d), duck(d), sql)


def _rotation(spark):
    """Made-up day of one aircraft: late twice, on time, then late again after a break in its route."""
    legs = [
        (1, "QAA", "QBB", "0600", 0.0, 30.0),
        (2, "QBB", "QCC", "0900", 20.0, 15.0),
        (3, "QCC", "QDD", "1200", -5.0, 0.0),
        (4, "QEE", "QFF", "1500", 40.0, 50.0),
    ]
    return spark.createDataFrame(
        [(i, "N1", DAY, "AA", o, d, t, dep, arr, 0.0, 0.0) for i, o, d, t, dep, arr in legs],
        "leg_id long, TailNumber string, Date date, AirlineCode string, Origin string, Dest string, CRSDepTime string, "
        "DepDelay double, ArrDelay double, Cancelled double, Diverted double",
    )


def test_delay_carried_to_the_next_leg(spark):
    got = [tuple(r) for r in rotations.late_aircraft_propagation(_rotation(spark)).collect()]
    assert got == [("AA", 2024, 2, 45.0, 20.0, 20.0 / 45.0, 1)]


def test_chains_begin_where_the_first_late_leg_left(spark):
    got = sorted(tuple(r) for r in rotations.delay_chain_origins(_rotation(spark)).collect())
    assert got == [("QAA", 1, 1, 15.0, 2), ("QEE", 1, 0, 0.0, 1)]


def test_connections_at_the_limits_of_the_wait(spark):
    """Made-up legs: waits of 44, 45, 180 and 181 minutes; the first leg lands 50 minutes late."""
    onward = [("1044", 0.0), ("1045", 0.0), ("1300", 0.0), ("1301", 0.0)]
    rows = [("QAA", "QBB", "0800", "1000", 0.0, 50.0)] + [("QBB", "QCC", t, "2359", d, 0.0) for t, d in onward]
    legs = spark.createDataFrame(
        [(DAY, *r, 0.0, 0.0) for r in rows],
        "Date date, Origin string, Dest string, CRSDepTime string, CRSArrTime string, DepDelay double, ArrDelay double, "
        "Cancelled double, Diverted double",
    )
    got = [tuple(r) for r in connections.one_stop_connections(legs).collect()]
    assert got == [("QAA", "QBB", "QCC", 2, 1, 0.5, DAY)]
