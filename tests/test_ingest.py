"""Ingest of raw export lines and storage of the flight table."""

from __future__ import annotations

import os
import zipfile

import pytest
from pyspark.sql import functions as F

from punctuality.plans import ingest
from punctuality.schema import FLIGHT_COLUMN_NAMES, LEGACY_COLUMN_NAMES, QUERY_COLUMNS
from punctuality.sources.export_lines import LINES_SCHEMA
from punctuality.sources.flight_table import write_partitioned_flight_table
from punctuality.sources.tables import read_flight_legs
from tests.conftest import assert_same_rows, duck, rows_of_spark, sf_dir

HEADER_A = "FlightDate,Reporting_Airline,Flight_Number_Reporting_Airline,Origin,Dest,ArrDelay,Cancelled,Diverted,AirTime"
# Same names in another order, quoted, with an extra text column and a trailing comma.
HEADER_B = '"Dest","Origin","UnusedText","Reporting_Airline","Flight_Number_Reporting_Airline","FlightDate","Cancelled","Diverted","ArrDelay",'
OTHER = [
    "OriginAirportID", "OriginCityMarketID", "DestAirportID", "DestCityMarketID", "CRSDepTime", "DepTime",
    "DepDelay", "DepDelayMinutes", "DepDel15", "DepartureDelayGroups", "CRSArrTime", "ArrTime",
    "ArrDelayMinutes", "ArrDel15", "ArrivalDelayGroups", "CRSElapsedTime", "ActualElapsedTime",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def _full(header, *rows):
    return [header + "," + ",".join(OTHER), *rows]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_ingest_matches_sql(spark, sf, scratch_dir):
    d = sf_dir(sf)
    got = ingest.ingest_flights_job(spark, d, os.path.join(scratch_dir, "t"))
    assert got.columns == FLIGHT_COLUMN_NAMES
    assert_same_rows(got, duck(d), ingest.INGEST_FLIGHTS_SQL)


def test_legacy_matches_sql(spark, scratch_dir):
    d = sf_dir("sf0.01")
    got = ingest.ingest_flights_legacy_columns_job(spark, d, os.path.join(scratch_dir, "t"))
    assert got.columns == LEGACY_COLUMN_NAMES
    assert_same_rows(got, duck(d), ingest.INGEST_FLIGHTS_LEGACY_COLUMNS_SQL)


def test_columns_matched_by_name(spark, scratch_dir):
    extra = "," * (len(OTHER))
    files = {
        "ontime_2020_1_s00.csv": _full(HEADER_A, "2020-01-02,AA,12.00,QAA,QBB,-3.00,0.00,0.00,55.00" + extra),
        "ontime_2023_1_s00.csv": [
            HEADER_B,
            '"QCC","QDD","Town, ST",UA,7,2023-01-05,0.00,1.00,"",',
            '"QCC","QDD","A ""quoted"" town",UA,8,2023-01-06,0.00,0.00,4.00,',
        ],
    }
    got = ingest.ingest_flights(spark, _lines(spark, files), os.path.join(scratch_dir, "t"))
    rows = {r.FlightNumber: r for r in got.collect()}
    assert set(rows) == {"12", "7", "8"}
    assert rows["12"].Origin == "QAA" and rows["12"].AirTime == 55.0 and rows["12"].ArrDelay == -3.0
    assert rows["7"].Origin == "QDD" and rows["7"].Dest == "QCC" and rows["7"].ArrDelay is None
    assert rows["7"].AirTime is None and rows["7"].Diverted == 1.0
    assert str(rows["8"].Date) == "2023-01-06" and rows["8"].ArrDelay == 4.0


def test_bad_value_fails(spark, scratch_dir):
    files = {"ontime_2020_1_s00.csv": _full(HEADER_A, "2020-01-02,AA,12,QAA,QBB,late,0,0,1" + "," * len(OTHER))}
    with pytest.raises(Exception, match="ArrDelay"):
        ingest.ingest_flights(spark, _lines(spark, files), os.path.join(scratch_dir, "t"))


def test_column_absent_everywhere_is_null(spark, scratch_dir):
    header = HEADER_A.replace(",ArrDelay", "")
    files = {"ontime_2020_1_s00.csv": _full(header, "2020-01-02,AA,12,QAA,QBB,0,0,1" + "," * len(OTHER))}
    row = ingest.ingest_flights(spark, _lines(spark, files), os.path.join(scratch_dir, "t")).first()
    assert row.ArrDelay is None and row.AirTime == 1.0


def test_very_long_quoted_field(spark, scratch_dir):
    town = "x" * 1_000_000
    files = {"ontime_2023_1_s00.csv": [HEADER_B, f'"QCC","QDD","{town}, ""y""",UA,7,2023-01-05,0.00,1.00,5,']}
    row = ingest.ingest_flights(spark, _lines(spark, files), os.path.join(scratch_dir, "t")).first()
    assert (row.Origin, row.FlightNumber, row.ArrDelay) == ("QDD", "7", 5.0)


def test_lines_without_header_fail(spark, scratch_dir):
    lines = _lines(spark, {"ontime_2023_1_s00.csv": [HEADER_B, '"QCC","QDD","",UA,7,2023-01-05,0.00,1.00,5,']})
    with pytest.raises(Exception, match="header is missing"):
        ingest.ingest_flights_incremental(spark, lines.where("line_no > 1"), os.path.join(scratch_dir, "t"))
    assert ingest.read_loaded_table(spark, os.path.join(scratch_dir, "t")).count() == 0


def test_redelivery_without_lines_removes_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    row = '"QCC","QDD","",UA,{},2023-01-05,0.00,1.00,5,'
    files = {"a.csv": [HEADER_B, row.format(1), row.format(2)], "b.csv": [HEADER_B, row.format(3)]}
    assert ingest.ingest_flights_incremental(spark, _lines(spark, files), path).count() == 3
    left = ingest.ingest_flights_incremental(spark, _lines(spark, {"a.csv": [HEADER_B]}), path)
    assert [r.FlightNumber for r in left.collect()] == ["3"]


def test_months_are_written_as_few_files(spark, scratch_dir):
    legs = read_flight_legs(spark, sf_dir("sf0.01")).repartition(16)
    write_partitioned_flight_table(legs, os.path.join(scratch_dir, "t"))
    written = spark.read.parquet(os.path.join(scratch_dir, "t")).select("flight_year", "flight_month", F.col("_metadata.file_path").alias("file"))
    files = written.groupBy("flight_year", "flight_month").agg(F.count_distinct("file").alias("n"))
    assert files.agg(F.max("n")).first()[0] <= 2


def test_quarantine_sets_bad_lines_aside(spark, scratch_dir):
    tail = "," * len(OTHER)
    files = {
        "ontime_2020_1_s00.csv": _full(
            HEADER_A,
            "2020-01-02,AA,12,QAA,QBB,1,0,0,1" + tail,
            "2020-01-03,AA,12,QAA,QBB,x,0,0,1" + tail,
            "2020-01-04,AA,12,QAA,QBB,1,0,0" + tail,
        )
    }
    table = os.path.join(scratch_dir, "t")
    bad = ingest.ingest_with_quarantine(spark, _lines(spark, files), table, os.path.join(scratch_dir, "q"))
    assert sorted(r.line_no for r in bad.collect()) == [3, 4]
    good = spark.read.parquet(table).collect()
    assert [str(r.Date) for r in good] == ["2020-01-02"]
    reasons = spark.read.parquet(os.path.join(scratch_dir, "q")).orderBy("line_no").collect()
    assert "ArrDelay" in reasons[0].reason and "field count" in reasons[1].reason


def test_quarantine_clean_data_equals_ingest(spark, scratch_dir):
    d = sf_dir("sf0.001")
    bad = ingest.ingest_with_quarantine_job(spark, d, os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "q"))
    assert bad.count() == 0
    assert_same_rows(spark.read.parquet(os.path.join(scratch_dir, "t")), duck(d), ingest.INGEST_FLIGHTS_SQL)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_flight_table_round_trips(spark, sf, scratch_dir):
    d = sf_dir(sf)
    path = os.path.join(scratch_dir, "t")
    got = ingest.flight_table_write_job(spark, d, path)
    assert rows_of_spark(got) == rows_of_spark(read_flight_legs(spark, d).select(*QUERY_COLUMNS))
    # A second write replaces the first instead of adding to it.
    again = ingest.flight_table_write_job(spark, d, path)
    assert again.count() == read_flight_legs(spark, d).count()


def test_integer_flight_number_read_as_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    spark.createDataFrame([(123, "AA")], "FlightNumber int, AirlineCode string").write.parquet(path)
    from punctuality.sources.tables import read_flight_table

    row = read_flight_table(spark, path).first()
    assert row.FlightNumber == "123" and row.Date is None


def test_partitioned_write_replaces_only_written_months(spark, scratch_dir):
    d = sf_dir("odd")
    path = os.path.join(scratch_dir, "t")
    legs = read_flight_legs(spark, d)
    got = ingest.flight_table_partitioned_write_job(spark, d, path)
    assert rows_of_spark(got) == rows_of_spark(legs.select(*QUERY_COLUMNS))
    assert any("flight_year=__HIVE_DEFAULT_PARTITION__" in p for p in os.listdir(path)) == (
        legs.where(F.col("Date").isNull()).count() > 0
    )
    # Rewrite one month with a single row: that month is replaced, the others stay.
    from punctuality.sources.flight_table import read_partitioned_flight_table, write_partitioned_flight_table

    one = legs.where((F.year("Date") == 2021) & (F.month("Date") == 3)).limit(1)
    write_partitioned_flight_table(one, path)
    back = read_partitioned_flight_table(spark, path)
    march = back.where((F.year("Date") == 2021) & (F.month("Date") == 3)).count()
    assert march == 1
    assert back.count() == legs.count() - legs.where((F.year("Date") == 2021) & (F.month("Date") == 3)).count() + 1
