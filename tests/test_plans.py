"""Physical plans: one pruned scan of the flight table, no Python, partial aggregates before shuffles."""

from __future__ import annotations

import pytest

from punctuality.plans import ranking, reports, steps
from punctuality.sources import export_lines
from tests.conftest import sf_dir


def _plan(df) -> str:
    """The executed plan; with adaptive execution, only its final form."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("job", [ranking.best_flights_job, ranking.best_flights_for_routes_job])
def test_one_pruned_scan_and_no_python(spark, job):
    df = job(spark, sf_dir("sf0.01"))
    df.collect()
    plan = _plan(df)
    flights_scans = [line for line in plan.splitlines() if "Scan parquet" in line and "flight_legs" in line]
    assert len(flights_scans) == 1, plan
    read = flights_scans[0]
    assert "DepDelay" not in read and "CarrierDelay" not in read
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_single_route_ranking_has_no_join(spark):
    df = ranking.best_flights_job(spark, sf_dir("sf0.01"))
    df.collect()
    assert "Join" not in _plan(df)


def test_route_list_join_is_broadcast(spark):
    df = ranking.best_flights_for_routes_job(spark, sf_dir("sf0.01"))
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "WindowGroupLimit" in plan


REPORT_JOBS = [
    reports.route_summary_job,
    reports.carrier_month_performance_job,
    reports.route_delay_median_job,
    reports.delay_recovery_job,
    reports.schedule_padding_job,
    reports.route_competition_job,
]


@pytest.mark.parametrize("job", REPORT_JOBS, ids=[j.__name__ for j in REPORT_JOBS])
def test_reports_combine_before_every_shuffle(spark, job):
    """Each shuffle of a report carries partial aggregates, never raw legs."""
    df = job(spark, sf_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert exchanges, plan
    for i in exchanges:
        below = lines[i + 1]
        assert "partial_" in below or "HashAggregate" in below or "ObjectHashAggregate" in below, plan
    scans = [line for line in lines if "FileScan parquet" in line]
    assert len(scans) == 1 and "SecurityDelay" not in scans[0], plan


ROUTE_JOBS = [ranking.route_flight_delay_stats_job, steps.avg_arrival_delay_job, steps.sort_by_delay_job, steps.top_k_job]


@pytest.mark.parametrize("job", ROUTE_JOBS, ids=[j.__name__ for j in ROUTE_JOBS])
def test_route_filter_reaches_the_scan(spark, job):
    plan = job(spark, sf_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(Origin," in plan and "EqualTo(Dest," in plan, plan


def test_bad_lines_are_found_with_one_split_of_each_line(spark):
    """A filter on the parsed columns must not split the line again for every column."""
    lines = spark.createDataFrame([], export_lines.LINES_SCHEMA)
    headers = spark.createDataFrame([], export_lines.file_headers(lines).schema)
    bad = export_lines.parse_exports(lines, headers, 1).where("bad").select("line")
    spark.conf.set("spark.sql.optimizer.excludedRules", "org.apache.spark.sql.catalyst.optimizer.ConvertToLocalRelation,org.apache.spark.sql.catalyst.optimizer.PropagateEmptyRelation")
    try:
        plan = bad._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.optimizer.excludedRules")
    assert plan.count("regexp_extract_all") == 1, plan
