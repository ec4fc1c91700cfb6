"""Individual steps against SQL, and their compositions against the end-to-end jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from punctuality.plans import ingest, ranking, steps
from tests.conftest import assert_same_rows, duck, rows_of_spark, sf_dir

CASES = [
    (steps.parquet_scan_job, steps.PARQUET_SCAN_SQL),
    (steps.query_projection_job, steps.QUERY_PROJECTION_SQL),
    (steps.union_by_name_job, steps.UNION_BY_NAME_SQL),
    (steps.canonical_projection_job, ingest.INGEST_FLIGHTS_SQL),
    (steps.flight_code_job, steps.FLIGHT_CODE_SQL),
    (steps.iso_date_job, steps.ISO_DATE_SQL),
    (steps.on_or_after_cutoff_job, steps.ON_OR_AFTER_CUTOFF_SQL),
    (steps.route_flag_job, steps.ROUTE_FLAG_SQL),
    (steps.route_filter_job, steps.ROUTE_FILTER_SQL),
    (steps.not_cancelled_job, steps.NOT_CANCELLED_SQL),
    (steps.not_diverted_job, steps.NOT_DIVERTED_SQL),
    (steps.delay_present_job, steps.DELAY_PRESENT_SQL),
    (steps.latest_route_flag_job, steps.LATEST_ROUTE_FLAG_SQL),
    (steps.active_semi_join_job, steps.ACTIVE_SEMI_JOIN_SQL),
    (steps.active_inner_join_job, steps.ACTIVE_INNER_JOIN_SQL),
    (steps.avg_arrival_delay_job, steps.AVG_ARRIVAL_DELAY_SQL),
    (steps.flight_count_job, steps.FLIGHT_COUNT_SQL),
    (steps.delay_sum_count_job, steps.DELAY_SUM_COUNT_SQL),
    (steps.min_flights_having_job, steps.MIN_FLIGHTS_HAVING_SQL),
    (steps.sort_by_delay_job, steps.SORT_BY_DELAY_SQL),
    (steps.top_k_job, steps.TOP_K_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_step_matches_sql(spark, sf, job, sql):
    d = sf_dir(sf)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_semi_and_inner_join_agree(spark):
    d = sf_dir("sf0.01")
    assert rows_of_spark(steps.active_semi_join_job(spark, d)) == rows_of_spark(steps.active_inner_join_job(spark, d))


def test_steps_compose_to_best_flights(spark):
    """Semi-join, aggregate, minimum, order and limit give the flagship ranking."""
    d = sf_dir("sf0.01")
    legs = steps.active_semi_join_job(spark, d)
    stats = legs.groupBy("flight_code").agg(
        F.avg("ArrDelay").alias("avg_delay"), F.count(F.lit(1)).alias("number_of_flights")
    ).where(F.col("number_of_flights") >= 10)
    top = sorted(stats.collect(), key=lambda r: (r.avg_delay, r.flight_code))[:20]
    got = ranking.best_flights_job(spark, d).orderBy("rank").collect()
    assert [(r.flight_code, r.number_of_flights) for r in got] == [(r.flight_code, r.number_of_flights) for r in top]
    assert [r.rank for r in got] == list(range(1, len(got) + 1))


def test_mean_equals_sum_over_count(spark):
    d = sf_dir("sf0.01")
    a = {r.flight_code: r.avg_delay for r in steps.avg_arrival_delay_job(spark, d).collect()}
    n = {r.flight_code: r.number_of_flights for r in steps.flight_count_job(spark, d).collect()}
    for r in steps.delay_sum_count_job(spark, d).collect():
        assert r.number_of_flights == n[r.flight_code]
        assert abs(r.avg_delay - a[r.flight_code]) < 1e-9


def test_csv_scan_is_canonical_projection_with_origin(spark):
    d = sf_dir("sf0.001")
    scan = steps.csv_scan_job(spark, d)
    assert scan.columns[-2:] == ["file_name", "line_no"]
    assert rows_of_spark(scan.drop("file_name", "line_no")) == rows_of_spark(steps.canonical_projection_job(spark, d))


def test_zip_archive_scan_lines(spark):
    d = sf_dir("sf0.001")
    lines = steps.zip_archive_scan_job(spark, d)
    headers = lines.where(F.col("line_no") == 1).collect()
    assert headers and all("FlightDate" in r.line for r in headers)
    assert all(r.member.lower().endswith(".csv") for r in headers)


def test_result_is_independent_of_partitioning(spark):
    from punctuality.sources.tables import read_flight_legs

    d = sf_dir("sf0.01")
    legs = read_flight_legs(spark, d)
    origin, dest = ranking.route_or_default(spark, d, None, None)
    a = rows_of_spark(ranking.best_flights(legs, origin, dest))
    b = rows_of_spark(ranking.best_flights(legs.repartition(13), origin, dest))
    assert a == b
