"""Reading the project's Parquet tables.

Every table lives as ``<tables_dir>/<name>.parquet``. The flight table is
conformed to its fixed schema on read: a column stored with another type
(for example an integer FlightNumber) is cast to the canonical type, and a
missing column reads as null. Casting to the type a column already has is
removed by the optimizer, so column pruning and filter pushdown reach the
Parquet scan unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.schema import FLIGHT_COLUMNS

FLIGHT_LEGS = "flight_legs"
FLIGHT_LEGS_REVISED = "flight_legs_revised"
AIRCRAFT_LEGS = "aircraft_legs"
CSV_LINES = "ontime_csv_lines"
ARCHIVES = "ontime_archives"
ROUTE_REQUESTS = "route_requests"
ARCHIVE_MONTHS = "archive_months"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def conform_flights(df: DataFrame) -> DataFrame:
    """Select the 31 canonical columns with their canonical types."""
    present = set(df.columns)
    cols = []
    for name, dtype in FLIGHT_COLUMNS:
        if name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def read_flight_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet flight table at ``path`` with the fixed schema."""
    return conform_flights(spark.read.parquet(path))


def read_flight_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_flight_table(spark, table_path(tables_dir, FLIGHT_LEGS))
