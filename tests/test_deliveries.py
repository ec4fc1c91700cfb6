"""Later deliveries of the flight table: changed months and republished rankings."""

from __future__ import annotations

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from punctuality.plans import revisions
from punctuality.plans.ranking import rank_active_routes
from punctuality.sources.tables import read_flight_legs
from tests.conftest import assert_same_rows, duck, sf_dir


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_changed_months(spark, sf):
    d = sf_dir(sf)
    assert_same_rows(revisions.flight_table_changes_job(spark, d), duck(d), revisions.FLIGHT_TABLE_CHANGES_SQL)


def test_value_that_moves_to_the_next_column_is_a_change(spark):
    legs = read_flight_legs(spark, sf_dir("sf0.001"))
    first = legs.where("WeatherDelay IS NOT NULL").limit(1).withColumn("NASDelay", F.lit(None).cast("double")).persist()
    moved = first.withColumn("NASDelay", F.col("WeatherDelay")).withColumn("WeatherDelay", F.lit(None).cast("double"))
    rows = revisions.flight_table_changes(first, moved).collect()
    assert [(r.old_rows, r.new_rows, r.removed, r.added) for r in rows] == [(1, 1, 1, 1)]
    assert revisions.flight_table_changes(legs, legs.repartition(7)).collect() == []


def _files(out_dir):
    files = {}
    for path in glob.glob(f"{out_dir}/origin=*/dest=*/part-*.csv"):
        origin, dest = [p.split("=")[1] for p in path.split(os.sep)[-3:-1]]
        with open(path, newline="") as lines:
            files[origin, dest] = (os.stat(path).st_mtime_ns, list(csv.reader(lines)))
    return files


def test_only_changed_routes_are_published_again(spark, scratch_dir):
    stored = read_flight_legs(spark, sf_dir("sf0.001"))
    ranked = rank_active_routes(stored).collect()
    lost, slower = ranked[0], next(r for r in ranked if (r.origin, r.dest) != (ranked[0].origin, ranked[0].dest))
    on = lambda r: (F.col("Origin") == r.origin) & (F.col("Dest") == r.dest)
    revised = stored.where(~F.coalesce(on(lost), F.lit(False))).withColumn("ArrDelay", F.when(on(slower), F.col("ArrDelay") + 1).otherwise(F.col("ArrDelay")))
    out = os.path.join(scratch_dir, "routes")
    got = revisions.ranking_revision_update(stored, revised, out).collect()
    before = {(r.origin, r.dest, r.flight_code): r for r in ranked}
    after = {(r.origin, r.dest, r.flight_code): r for r in rank_active_routes(revised).collect()}
    want = {k for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    assert {(r.origin, r.dest, r.flight_code) for r in got} == want and want
    files, changed = _files(out), {k[:2] for k in want}
    assert set(files) == {k[:2] for k in before} | changed
    assert files[lost.origin, lost.dest][1] == [["FlightCode", "AverageDelay", "FlightCount"]]
    for route, (_, lines) in files.items():
        assert [line[0] for line in lines[1:]] == [r.flight_code for r in sorted((r for k, r in after.items() if k[:2] == route), key=lambda r: r.rank)]
    untouched = [at for route, (at, _) in files.items() if route not in changed]
    if untouched:
        assert max(untouched) < min(at for route, (at, _) in files.items() if route in changed)


def test_equal_tables_change_nothing(spark, scratch_dir):
    legs = read_flight_legs(spark, sf_dir("sf0.001"))
    assert revisions.ranking_revision_update(legs, legs.repartition(3), os.path.join(scratch_dir, "routes")).collect() == []
