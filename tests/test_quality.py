"""Data-quality jobs against DuckDB statements of the same rules."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from punctuality.plans import quality
from punctuality.schema import FLIGHT_SCHEMA
from punctuality.sources.tables import read_flight_legs
from tests.conftest import assert_same_rows, duck, sf_dir


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (quality.leg_consistency_check_job, quality.LEG_CONSISTENCY_CHECK_SQL),
        (quality.duplicate_leg_summary_job, quality.DUPLICATE_LEG_SUMMARY_SQL),
        (quality.flight_leg_timestamps_job, quality.FLIGHT_LEG_TIMESTAMPS_SQL),
    ],
    ids=["consistency", "duplicates", "timestamps"],
)
def test_matches_sql(spark, sf, job, sql):
    d = sf_dir(sf)
    assert_same_rows(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_dedup(spark, sf, scratch_dir):
    d = sf_dir(sf)
    path = os.path.join(scratch_dir, "t")
    got = quality.dedup_flight_legs_job(spark, d, path)
    assert_same_rows(got, duck(d), quality.DEDUP_FLIGHT_LEGS_SQL)
    assert len(spark.read.parquet(path).columns) == 31


def test_repeats_are_counted_by_a_short_key(spark):
    def leg(**values):
        return tuple(values.get(n) for n in FLIGHT_SCHEMA.names)

    rows = [leg(), leg(), leg(DepDelay=0.0), leg(DepDelay=-0.0), leg(DepDelayMinutes=0.0), leg(Origin="A", Dest=""), leg(Origin="", Dest="A"), leg(Origin="A")]
    found = quality.duplicate_leg_summary(spark.createDataFrame(rows, FLIGHT_SCHEMA))
    assert tuple(found.first()) == (8, 6, 2, 2)
    shuffles = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("Origin" in line for line in shuffles)


def test_rules_all_listed_on_clean_rows(spark):
    # A made-up, fully consistent leg.
    row = spark.createDataFrame(
        [("AA", "1", 20.0, 20.0, 1.0, 1, 20.0, 20.0, 1.0, 1, 0.0, 0.0, 5.0, 5.0, 10.0, 0.0, 0.0)],
        "AirlineCode string, FlightNumber string, DepDelay double, DepDelayMinutes double, DepDel15 double, "
        "DepartureDelayGroups int, ArrDelay double, ArrDelayMinutes double, ArrDel15 double, ArrivalDelayGroups int, "
        "Cancelled double, Diverted double, CarrierDelay double, WeatherDelay double, NASDelay double, "
        "SecurityDelay double, LateAircraftDelay double",
    )
    got = {r.rule: r.violations for r in quality.leg_consistency_check(row).collect()}
    assert got == {r: 0 for r in quality.RULES}


def test_midnight_clock(spark):
    df = spark.createDataFrame(
        [("2024-03-01", "2400", 30.0, "0030"), ("2024-03-01", "2500", 0.0, "2500"), ("2024-03-01", "0905", -5.0, "0900")],
        "d string, CRSDepTime string, DepDelay double, DepTime string",
    ).selectExpr("to_date(d) AS Date", "CRSDepTime", "DepDelay", "DepTime", "'AA' AS AirlineCode",
                 "'1' AS FlightNumber", "'QAA' AS Origin", "'QBB' AS Dest")
    rows = quality.flight_leg_timestamps(df).collect()
    assert str(rows[0].sched_departure) == "2024-03-02 00:00:00" and rows[0].clock_matches is True
    assert rows[1].sched_departure is None and rows[1].clock_matches is None
    assert str(rows[2].actual_departure) == "2024-03-01 09:00:00" and rows[2].clock_matches is True


def test_clocks_do_not_depend_on_the_session_zone(spark):
    """02:35 on the day that New York's clocks skip that hour."""
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        legs = spark.createDataFrame(
            [(dt.date(2021, 3, 14), "AA", "1", "QAA", "QBB", "0230", "0235", 5.0)],
            "Date date, AirlineCode string, FlightNumber string, Origin string, Dest string, CRSDepTime string, DepTime string, DepDelay double",
        )
        row = quality.flight_leg_timestamps(legs).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.clock_matches and row.actual_departure == dt.datetime(2021, 3, 14, 2, 35)


def test_each_broken_rule_is_counted(spark):
    """Made-up legs: a right one, and copies of it that each break the rules named beside them."""
    right = {
        "AirlineCode": "AA", "FlightNumber": "1", "Cancelled": 0, "Diverted": 0,
        "DepDelay": 31, "DepDelayMinutes": 31, "DepDel15": 1, "DepartureDelayGroups": 2,
        "ArrDelay": -20, "ArrDelayMinutes": 0, "ArrDel15": 0, "ArrivalDelayGroups": -2,
    }
    late = {"ArrDelay": 40, "ArrDelayMinutes": 40, "ArrDel15": 1, "ArrivalDelayGroups": 2, "CarrierDelay": 30}
    broken = [
        ({"DepDelayMinutes": 30}, ["dep_minutes"]),
        ({"ArrDelayMinutes": -20}, ["arr_minutes"]),
        ({"DepDel15": 0}, ["dep_del15"]),
        ({"ArrDel15": None}, ["arr_del15"]),
        ({"DepartureDelayGroups": 3}, ["dep_group"]),
        ({"ArrivalDelayGroups": -1}, ["arr_group"]),
        (late, ["causes_sum"]),
        (late | {"WeatherDelay": 10}, []),
        ({"Cancelled": 1}, ["cancelled_with_arrival"]),
        ({"Diverted": None}, ["null_flag"]),
        ({"FlightNumber": None, "Cancelled": None}, ["null_flight_code", "null_flag"]),
    ]
    schema = read_flight_legs(spark, sf_dir("sf0.001")).schema
    rows = [[None if (right | change).get(c) is None else str((right | change)[c]) for c in schema.names] for change, _ in [({}, []), *broken]]
    texts = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in schema.names))
    legs = texts.select(*[texts[f.name].cast(f.dataType).alias(f.name) for f in schema])
    want = Counter(rule for _, rules in broken for rule in rules)
    assert {r.rule: r.violations for r in quality.leg_consistency_check(legs).collect()} == {rule: want[rule] for rule in quality.RULES}
