"""Per-route ranking result files.

Each route gets its own folder ``<out_dir>/origin=<o>/dest=<d>/`` holding one
CSV file: optionally the header ``FlightCode,AverageDelay,FlightCount``, then
one line per ranking row in rank order. Writing replaces the files of the
routes written and leaves every other route's file in place (dynamic
partition overwrite). A route without rows still gets a file: header-only, or
empty without a header.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILE_HEADER = ["FlightCode", "AverageDelay", "FlightCount"]


def decimal_text(col: str) -> Column:
    """A double as plain decimal text (``-19.0``, ``0.00001``), never in exponent form."""
    x = F.col(col)
    plain = F.regexp_replace(F.regexp_replace(x.cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0")
    usual = (F.abs(x) >= F.lit(1e-3)) & (F.abs(x) < F.lit(1e7)) | (x == F.lit(0.0))
    return F.when(usual, x.cast("string")).otherwise(plain)


def _file_rows(ranking: DataFrame) -> DataFrame:
    return ranking.select(
        F.col("flight_code").alias(FILE_HEADER[0]),
        decimal_text("avg_delay").alias(FILE_HEADER[1]),
        F.col("number_of_flights").cast("long").alias(FILE_HEADER[2]),
    )


def route_dir(out_dir: str, origin: str, dest: str) -> str:
    return os.path.join(out_dir, f"origin={origin}", f"dest={dest}")


def _writer(df: DataFrame, header: bool, line_sep: str):
    return df.write.option("header", header).option("lineSep", line_sep).option("quote", '"')


def write_route_file(
    ranking: DataFrame, out_dir: str, origin: str, dest: str, header: bool = True, line_sep: str = "\n"
) -> str:
    """Write one route's ranking (``rank, flight_code, avg_delay, number_of_flights``) as its single file."""
    path = route_dir(out_dir, origin, dest)
    rows = _file_rows(ranking.orderBy("rank")).coalesce(1)
    _writer(rows, header, line_sep).mode("overwrite").csv(path)
    return path


def write_route_files(
    rankings: DataFrame,
    routes: DataFrame,
    out_dir: str,
    header: bool = True,
    line_sep: str = "\n",
) -> None:
    """Write one file per route of ``routes`` from per-route ``rankings``.

    Every file's lines, the header included, come from one left join of the
    route list with the rankings: the header as line 0 of every listed route,
    then each ranking row at its rank. Rankings hold at most k rows per route,
    so clustering by route puts each route in one task (one file), sorted by
    line number, and all routes are written in one job with dynamic partition
    overwrite. A route without rows
    thus gets its header-only file in the same job. Without a header such a
    route's file is empty, which a partitioned write cannot produce, so those
    files are written one by one; their number is bounded by the route list.
    """
    routes = routes.select("origin", "dest").distinct()
    ranked = routes.join(rankings, ["origin", "dest"], "left")
    row = F.struct(
        F.col("rank").alias("line"),
        F.col("flight_code").alias(FILE_HEADER[0]),
        decimal_text("avg_delay").alias(FILE_HEADER[1]),
        F.col("number_of_flights").cast("long").cast("string").alias(FILE_HEADER[2]),
    )
    head = F.struct(F.lit(0).alias("line"), *[F.lit(c).alias(c) for c in FILE_HEADER])
    # A route's first ranking row, or the null row of a route without any,
    # also carries the header line; routes without rows and header have none.
    first = F.coalesce(F.col("rank") == 1, F.lit(True)) if header else F.lit(False)
    entries = (
        F.when(F.col("rank").isNull(), F.when(first, F.array(head)).otherwise(F.array()))
        .when(first, F.array(head, row))
        .otherwise(F.array(row))
    )
    lines = ranked.select("origin", "dest", F.explode(entries).alias("l")).select("origin", "dest", "l.*")
    (
        _writer(
            lines.repartition("origin", "dest").sortWithinPartitions("origin", "dest", "line").drop("line"),
            False,
            line_sep,
        )
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("origin", "dest")
        .csv(out_dir)
    )
    if header:
        return
    empty = routes.join(rankings.select("origin", "dest").distinct(), ["origin", "dest"], "left_anti")
    spark = rankings.sparkSession
    none = spark.createDataFrame([], ", ".join(f"{c} string" for c in FILE_HEADER))
    for row in empty.collect():
        _writer(none.coalesce(1), header, line_sep).mode("overwrite").csv(route_dir(out_dir, row.origin, row.dest))
