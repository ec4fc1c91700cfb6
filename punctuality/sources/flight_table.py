"""Storing the flight table as Parquet with its fixed schema.

Two layouts: one flat table, replaced as a whole, and a table split by year
and month of ``Date`` where writing a set of rows replaces exactly the months
present in it (dynamic partition overwrite). Rows without a date go to a
partition of their own. Month partitions let monthly reloads and month-bounded
reads touch only their months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.schema import FLIGHT_COLUMN_NAMES
from punctuality.sources.tables import conform_flights, read_flight_table

PARTITION_COLUMNS = ["flight_year", "flight_month"]


def write_flight_table(legs: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the 31-column flight table to ``path``, replacing an earlier table."""
    conform_flights(legs).write.mode(mode).parquet(path)


def with_month_partition(legs: DataFrame) -> DataFrame:
    return conform_flights(legs).withColumns(
        {"flight_year": F.year("Date").cast("int"), "flight_month": F.month("Date").cast("int")}
    )


def write_partitioned_flight_table(legs: DataFrame, path: str) -> None:
    """Write rows into month partitions, replacing only the months present in ``legs``.

    Rows are rebalanced by month first: a small month becomes one file, and a
    large one is split over several tasks.
    """
    (
        with_month_partition(legs)
        .hint("rebalance", *[F.col(c) for c in PARTITION_COLUMNS])
        .sortWithinPartitions(*PARTITION_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def read_partitioned_flight_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the month-partitioned table back with the fixed 31-column schema.

    Filters on ``flight_year``/``flight_month`` prune partitions; callers that
    want them can read the path directly.
    """
    return read_flight_table(spark, path).select(*FLIGHT_COLUMN_NAMES)
