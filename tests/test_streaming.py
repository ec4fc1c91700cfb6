"""Streams that publish results: readers see whole results, also over a restart."""

from __future__ import annotations

import datetime as dt

from punctuality.schema import FLIGHT_SCHEMA
from punctuality.streaming import aircraft, jobs


def _deliver(spark, source: str, *months: int) -> None:
    """One completed leg in each of the ``months`` of 2024."""
    known = {"AirlineCode": "Q1", "FlightNumber": "7", "Cancelled": 0.0, "Diverted": 0.0, "ArrDelay": 20.0}
    rows = [tuple({**known, "Date": dt.date(2024, m, 1)}.get(n) for n in FLIGHT_SCHEMA.names) for m in months]
    spark.createDataFrame(rows, FLIGHT_SCHEMA).coalesce(1).write.mode("append").parquet(source)


def test_newest_result_is_read_and_earlier_ones_stay_readable(spark, tmp_path):
    source, result, checkpoint = (str(tmp_path / n) for n in ("source", "result", "checkpoint"))
    _deliver(spark, source, 1, 1)
    jobs.carrier_month_performance_stream(spark, source, result, checkpoint).awaitTermination()
    first = jobs.read_published(spark, result)
    _deliver(spark, source, 1, 2)
    jobs.carrier_month_performance_stream(spark, source, result, checkpoint).awaitTermination()

    def legs(df):
        return {(r.month, r.legs, r.late_share) for r in df.collect()}

    assert legs(jobs.read_published(spark, result)) == {(1, 3, 1.0), (2, 1, 1.0)}
    assert legs(first) == {(1, 2, 1.0)}


def _fly(spark, source: str, *legs: tuple) -> None:
    """Made-up legs as leg_id, aircraft, date, clock, destination and arrival delay."""
    known = [(i, tail, dt.date.fromisoformat(day), "AA", "1", "QAA", dest, clock, clock, 0.0, delay, 0.0, 0.0) for i, tail, day, clock, dest, delay in legs]
    spark.createDataFrame(known, aircraft.LEGS_SCHEMA).coalesce(1).write.mode("append").parquet(source)


def test_aircraft_over_restarts(spark, tmp_path):
    source, result, checkpoint = (str(tmp_path / n) for n in ("source", "result", "checkpoint"))

    def states():
        aircraft.aircraft_state_stream(spark, source, result, checkpoint).awaitTermination()
        return sorted((r.tail_number, r.leg_id, r.airport, r.late_legs) for r in jobs.read_published(spark, result).collect())

    _fly(spark, source, (5, "N1", "2024-05-02", "0900", "QBB", 20.0), (2, "N2", "2024-05-01", "0900", "QCC", 0.0))
    assert states() == [("N1", 5, "QBB", 1), ("N2", 2, "QCC", 0)]
    # Older legs of N1 come late: one of the same day counts, none moves it back.
    _fly(spark, source, (4, "N1", "2024-05-02", "0700", "QDD", 30.0), (3, "N1", "2024-04-30", "2300", "QEE", 99.0))
    assert states() == [("N1", 5, "QBB", 2), ("N2", 2, "QCC", 0)]
    _fly(spark, source, (9, "N1", "2024-06-01", "0600", "QFF", None))
    assert states() == [("N1", 9, "QFF", 0)]
    _fly(spark, source, (8, "N2", "2024-07-15", "0600", "QGG", 15.0))
    assert states() == [("N2", 8, "QGG", 1)]


def test_late_leg_joins_two_episodes(spark, tmp_path):
    source, result, checkpoint = (str(tmp_path / n) for n in ("source", "result", "checkpoint"))

    def leave(*clocks):
        known = {"Date": dt.date(2024, 5, 1), "Origin": "QAA", "DepDelay": 15.0, "Cancelled": 0.0}
        rows = [tuple({**known, "CRSDepTime": c}.get(n) for n in FLIGHT_SCHEMA.names) for c in clocks]
        spark.createDataFrame(rows, FLIGHT_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        jobs.airport_disruption_stream(spark, source, result, checkpoint).awaitTermination()
        return sorted((r.started.hour, r.ended.hour, r.late_legs) for r in jobs.read_published(spark, result).collect())

    assert leave("0800", "1000") == [(8, 8, 1), (10, 10, 1)]
    assert leave("0900") == [(8, 10, 3)]


def test_months_without_legs_leave_no_part_of_the_stream_unread(spark, tmp_path):
    source, result, checkpoint = (str(tmp_path / n) for n in ("source", "result", "checkpoint"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for legs in ([2, 5, 5], [5, 9]):
            _deliver(spark, source, *legs)
            jobs.month_coverage_stream(spark, source, result, checkpoint, "2024-04", "2024-05").awaitTermination()
        found = jobs.read_published(spark, result).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(tuple(r) for r in found) == [(2024, 4, 0), (2024, 5, 3)]
