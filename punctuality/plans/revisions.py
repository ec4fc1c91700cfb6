"""What a later delivery of the flight table changes: the months that differ, and the rankings."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.functions.legs import DEFAULT_ACTIVE_SINCE, DEFAULT_MIN_FLIGHTS, DEFAULT_TOP_K
from punctuality.plans.ranking import rank_active_routes
from punctuality.schema import FLIGHT_COLUMN_NAMES
from punctuality.sources.locations import run_dir, shared_dir
from punctuality.sources.result_files import write_route_files
from punctuality.sources.tables import FLIGHT_LEGS_REVISED, read_flight_legs, read_flight_table, table_path

# Means that differ by less than this part of their size differ only by rounding.
ROUNDING = 1e-9


def _month() -> Column:
    return F.trunc("Date", "month")


def month_digests(legs: DataFrame) -> DataFrame:
    """Rows of every month and a digest that does not depend on their order, as ``month, rows, digest``.

    Two 64-bit hashes of every row are summed, so repeated rows count. A hash
    passes over nulls; a number that tells which columns are null goes with it.
    """
    nulls = reduce(Column.__add__, [F.col(c).isNull().cast("long") * (1 << i) for i, c in enumerate(FLIGHT_COLUMN_NAMES)])
    sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *FLIGHT_COLUMN_NAMES).cast("decimal(38,0)")) for seed in (1, 2)]
    return legs.groupBy(_month().alias("month")).agg(F.count(F.lit(1)).alias("rows"), F.struct(*sums).alias("digest"))


def _in_months(months: list[dt.date | None]) -> Column:
    """Legs of the given months, as date ranges that reach the scan."""
    known = F.lit(False)
    for month in months:
        if month is None:
            known |= F.col("Date").isNull()
        else:
            after = dt.date(month.year + month.month // 12, month.month % 12 + 1, 1)
            known |= (F.col("Date") >= F.lit(month)) & (F.col("Date") < F.lit(after))
    return known


def flight_table_changes(stored: DataFrame, later: DataFrame) -> DataFrame:
    """Months in which ``later`` differs from ``stored``, with the rows removed and added.

    Months are compared by digest first. Only those that differ are compared
    row by row, which shuffles all columns.
    """
    old, new = month_digests(stored).alias("old"), month_digests(later).alias("new")
    pairs = old.join(new, F.col("old.month").eqNullSafe(F.col("new.month")), "full")
    pairs = pairs.where(~F.col("old.digest").eqNullSafe(F.col("new.digest")) | ~F.col("old.rows").eqNullSafe(F.col("new.rows")))
    differing = _in_months([r[0] for r in pairs.select(F.coalesce("old.month", "new.month")).collect()])
    rows = stored.where(differing).withColumn("side", F.lit(-1)).unionByName(later.where(differing).withColumn("side", F.lit(1)))
    copies = rows.groupBy(*FLIGHT_COLUMN_NAMES).agg(
        F.count_if(F.col("side") < 0).alias("old_rows"), F.count_if(F.col("side") > 0).alias("new_rows")
    )
    more = F.col("new_rows") - F.col("old_rows")
    return (
        copies.groupBy(_month().alias("month"))
        .agg(
            F.sum("old_rows").alias("old_rows"), F.sum("new_rows").alias("new_rows"),
            F.sum(F.greatest(-more, F.lit(0))).alias("removed"), F.sum(F.greatest(more, F.lit(0))).alias("added"),
        )
        .where((F.col("removed") > 0) | (F.col("added") > 0))
    )


def ranking_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Codes that entered or left a route's ranking, or whose rank, mean delay or number of flights changed."""

    def side(ranking: DataFrame, name: str) -> DataFrame:
        return ranking.select(
            "origin", "dest", "flight_code", F.col("rank").alias(f"{name}_rank"), F.col("avg_delay").alias(f"{name}_delay"),
            F.col("number_of_flights").alias(f"{name}_flights"),
        )

    both = side(old, "old").join(side(new, "new"), ["origin", "dest", "flight_code"], "full")
    apart = F.abs(F.col("old_delay") - F.col("new_delay")) > ROUNDING * F.greatest(F.abs("old_delay"), F.abs("new_delay"), F.lit(1.0))
    changed = (
        ~F.col("old_rank").eqNullSafe(F.col("new_rank")) | ~F.col("old_flights").eqNullSafe(F.col("new_flights")) | F.coalesce(apart, F.lit(False))
    )
    return both.where(changed).select(
        "origin", "dest", "flight_code", "old_rank", "new_rank", "old_delay", "new_delay", "old_flights", "new_flights"
    )


def ranking_revision_update(
    stored: DataFrame, revised: DataFrame, out_dir: str,
    active_since: dt.date = DEFAULT_ACTIVE_SINCE, min_flights: int = DEFAULT_MIN_FLIGHTS, k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Ranking entries that a revised flight table changes; result files at ``out_dir`` follow for just those routes.

    The stored table's rankings are published there first. A route that lost its
    ranking keeps a file with the header only.
    """
    shared_dir(stored.sparkSession)
    old = rank_active_routes(stored, None, active_since, min_flights, k).checkpoint()
    new = rank_active_routes(revised, None, active_since, min_flights, k).checkpoint()
    changes = ranking_changes(old, new).checkpoint()
    write_route_files(old, old, out_dir)
    routes = changes.select("origin", "dest").distinct()
    if not routes.isEmpty():
        write_route_files(new, routes, out_dir)
    return changes


def read_revised_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_flight_table(spark, table_path(tables_dir, FLIGHT_LEGS_REVISED))


def flight_table_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flight_table_changes(read_flight_legs(spark, tables_dir), read_revised_legs(spark, tables_dir))


def ranking_revision_update_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or os.path.join(run_dir(spark, "revised_rankings"), "routes")
    return ranking_revision_update(read_flight_legs(spark, tables_dir), read_revised_legs(spark, tables_dir), out_dir)


# The changed months in DuckDB SQL over views named flight_legs and flight_legs_revised.
FLIGHT_TABLE_CHANGES_SQL = f"""
WITH r AS (
  SELECT {', '.join(FLIGHT_COLUMN_NAMES)}, 1 AS o, 0 AS n FROM flight_legs
  UNION ALL SELECT {', '.join(FLIGHT_COLUMN_NAMES)}, 0, 1 FROM flight_legs_revised
), c AS (SELECT Date, sum(o) AS o, sum(n) AS n FROM r GROUP BY {', '.join(FLIGHT_COLUMN_NAMES)})
SELECT CAST(date_trunc('month', Date) AS DATE) AS month, CAST(sum(o) AS BIGINT) AS old_rows, CAST(sum(n) AS BIGINT) AS new_rows,
  CAST(sum(greatest(o - n, 0)) AS BIGINT) AS removed, CAST(sum(greatest(n - o, 0)) AS BIGINT) AS added
FROM c GROUP BY 1 HAVING sum(abs(o - n)) > 0
"""
