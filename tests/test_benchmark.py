"""Benchmark run, single-route report files and route-list validation."""

from __future__ import annotations

import glob
import os

import pytest

from punctuality.plans import benchmark, ranking
from punctuality.sources.result_files import route_dir
from tests.conftest import assert_same_rows, duck, rows_of_spark, sf_dir


def _file_text(path):
    files = [f for f in glob.glob(os.path.join(path, "part-*")) if not f.endswith(".crc")]
    assert len(files) == 1, files
    with open(files[0], "rb") as fh:
        return fh.read().decode("utf-8")


def _expected_lines(rows):
    return [f"{r.flight_code},{r.avg_delay!r},{r.number_of_flights}" for r in sorted(rows, key=lambda r: r.rank)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_validation_matches_sql(spark, sf):
    d = sf_dir(sf)
    got = benchmark.route_list_validation_job(spark, d)
    assert_same_rows(got, duck(d), benchmark.ROUTE_LIST_VALIDATION_SQL)
    statuses = {r.status for r in got.collect()}
    assert {"ok", "blank", "repeat", "unknown_airport"} <= statuses


def test_route_benchmark_files(spark, scratch_dir):
    d = sf_dir("sf0.01")
    out = os.path.join(scratch_dir, "results")
    other = route_dir(out, "QXX", "QYY")
    os.makedirs(other)
    with open(os.path.join(other, "part-keep.csv"), "w") as fh:
        fh.write("FlightCode,AverageDelay,FlightCount\nZZ1,1.0,10\n")
    got = benchmark.route_benchmark_job(spark, d, out)
    assert_same_rows(got, duck(d), ranking.BEST_FLIGHTS_FOR_ROUTES_SQL)
    rows = got.collect()
    routes = {(r.origin, r.dest) for r in benchmark.read_route_list(spark, d).collect()}
    for origin, dest in routes:
        text = _file_text(route_dir(out, origin, dest))
        lines = text.split("\n")
        assert lines[0] == "FlightCode,AverageDelay,FlightCount" and lines[-1] == ""
        assert lines[1:-1] == _expected_lines([r for r in rows if (r.origin, r.dest) == (origin, dest)])
    assert _file_text(route_dir(out, "qla", "QVM")) == "FlightCode,AverageDelay,FlightCount\n"
    # A rerun replaces every listed route's file and keeps the unlisted one.
    benchmark.route_benchmark_job(spark, d, out, min_flights=10**9)
    for origin, dest in routes:
        assert _file_text(route_dir(out, origin, dest)) == "FlightCode,AverageDelay,FlightCount\n"
    assert os.path.exists(os.path.join(other, "part-keep.csv"))


def test_report_csv_and_rerun(spark, scratch_dir):
    d = sf_dir("sf0.01")
    out = os.path.join(scratch_dir, "reports")
    got = benchmark.best_flights_report_csv_job(spark, d, out)
    assert_same_rows(got, duck(d), ranking.BEST_FLIGHTS_SQL)
    origin, dest = ranking.route_or_default(spark, d, None, None)
    text = _file_text(route_dir(out, origin, dest))
    assert text.split("\n")[1:-1] == _expected_lines(got.collect())
    benchmark.best_flights_report_csv_job(spark, d, out, min_flights=10**9)
    assert _file_text(route_dir(out, origin, dest)) == "FlightCode,AverageDelay,FlightCount\n"


def test_report_headerless_crlf(spark, scratch_dir):
    d = sf_dir("sf0.01")
    out = os.path.join(scratch_dir, "reports")
    got = benchmark.best_flights_report_headerless_job(spark, d, out)
    origin, dest = ranking.route_or_default(spark, d, None, None)
    text = _file_text(route_dir(out, origin, dest))
    assert text.endswith("\r\n") and "FlightCode" not in text
    assert text.split("\r\n")[:-1] == _expected_lines(got.collect())
    benchmark.best_flights_report_headerless_job(spark, d, out, min_flights=10**9)
    assert _file_text(route_dir(out, origin, dest)) == ""


def test_route_files_one_job_with_and_without_header(spark, scratch_dir):
    from punctuality.sources.result_files import write_route_files

    rankings = spark.createDataFrame(
        [("AAA", "BBB", 2, "X2", 3.5, 12), ("AAA", "BBB", 1, "X1", -1.0, 10), ("CCC", "DDD", 1, "Y,1", 0.0, 11)],
        "origin string, dest string, rank int, flight_code string, avg_delay double, number_of_flights long",
    )
    routes = spark.createDataFrame(
        [("AAA", "BBB"), ("CCC", "DDD"), ("EEE", "FFF"), ("AAA", "BBB")], "origin string, dest string"
    )
    headed = os.path.join(scratch_dir, "headed")
    write_route_files(rankings, routes, headed)
    assert _file_text(route_dir(headed, "AAA", "BBB")) == "FlightCode,AverageDelay,FlightCount\nX1,-1.0,10\nX2,3.5,12\n"
    assert _file_text(route_dir(headed, "CCC", "DDD")) == 'FlightCode,AverageDelay,FlightCount\n"Y,1",0.0,11\n'
    assert _file_text(route_dir(headed, "EEE", "FFF")) == "FlightCode,AverageDelay,FlightCount\n"
    bare = os.path.join(scratch_dir, "bare")
    write_route_files(rankings, routes, bare, header=False, line_sep="\r\n")
    assert _file_text(route_dir(bare, "AAA", "BBB")) == "X1,-1.0,10\r\nX2,3.5,12\r\n"
    assert _file_text(route_dir(bare, "EEE", "FFF")) == ""
