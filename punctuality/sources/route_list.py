"""The benchmark route list: raw text lines of quoted ``origin,dest`` pairs.

Parsing removes every double quote, splits at the comma and trims both
fields; a line needs exactly one comma and two non-empty fields. Case is kept,
so airport codes are compared exactly later on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.sources.tables import ROUTE_REQUESTS, read_table


def _unquoted(line: Column) -> Column:
    return F.regexp_replace(line, '"', "")


def strip_space(text: Column) -> Column:
    """Trim every kind of white space, not only blanks, from both ends."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parsed_fields(line: Column) -> tuple[Column, Column, Column]:
    """(origin, dest, valid) for one raw line; origin/dest null unless valid."""
    text = _unquoted(line)
    parts = F.split(text, ",", -1)
    origin = strip_space(F.element_at(parts, 1))
    dest = strip_space(F.element_at(parts, 2))
    valid = (F.size(parts) == 2) & (F.length(origin) > 0) & (F.length(dest) > 0)
    valid = F.coalesce(valid, F.lit(False))
    return F.when(valid, origin), F.when(valid, dest), valid


def parse_route_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines that yield a route: ``line_no, origin, dest``."""
    origin, dest, valid = parsed_fields(F.col("line"))
    return (
        lines.select("line_no", origin.alias("origin"), dest.alias("dest"), valid.alias("_valid"))
        .where("_valid")
        .drop("_valid")
    )


def read_route_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_route_lines(read_table(spark, tables_dir, ROUTE_REQUESTS))


def read_route_file(spark: SparkSession, path: str) -> DataFrame:
    """Clean (line_no, origin, dest) pairs of a route list stored as one text file."""
    text = spark.read.text(path, wholetext=True)
    lines = text.select(F.posexplode(F.split("value", "\r?\n")).alias("at", "line"))
    return parse_route_lines(lines.select((F.col("at") + 1).cast("long").alias("line_no"), "line"))


def route_list_parse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean (line_no, origin, dest) pairs of the benchmark route list."""
    return read_route_list(spark, tables_dir)


def distinct_routes(routes: DataFrame) -> DataFrame:
    """One row per distinct (origin, dest); a route listed twice is ranked once."""
    return routes.select("origin", "dest").distinct()


def default_route(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """The route on line 1 of the route list, the benchmark's first route."""
    row = read_route_list(spark, tables_dir).where(F.col("line_no") == 1).first()
    if row is None:
        raise ValueError("route list has no usable line 1")
    return row["origin"], row["dest"]


# Route list parse as DuckDB SQL over a view named route_requests.
ROUTE_LIST_PARSE_SQL = """
WITH p AS (
  SELECT line_no, string_split(replace(line, '"', ''), ',') AS parts FROM route_requests
)
SELECT line_no, regexp_replace(parts[1], '^\\s+|\\s+$', '', 'g') AS origin,
       regexp_replace(parts[2], '^\\s+|\\s+$', '', 'g') AS dest
FROM p
WHERE len(parts) = 2
  AND length(regexp_replace(parts[1], '^\\s+|\\s+$', '', 'g')) > 0
  AND length(regexp_replace(parts[2], '^\\s+|\\s+$', '', 'g')) > 0
"""
