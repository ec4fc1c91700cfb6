"""Raw monthly CSV exports, held as a table of text lines, into typed flight rows.

Export files differ in their headers (extra columns, other orders, quoted
names, trailing commas), so values are matched by header name, never by
position. The plan:

1. the header of each file (its line 1) becomes one small row: the position
   of every canonical column in that file and the header's field count;
2. data lines join that row by ``file_name``. The header table has one row per
   file; it is broadcast once its row count is proven small, so the lines are
   never shuffled and a very large file never lands in one task;
3. every line is split into fields by a JVM regular expression and each
   canonical column is picked by its position and parsed to its type.

Nothing here runs Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punctuality.functions.csv_fields import fields, header_names, number_text, typed_value
from punctuality.operators.joins import join_small
from punctuality.operators.partitioning import spread
from punctuality.schema import (
    FLIGHT_COLUMNS,
    LEGACY_COLUMN_NAMES,
    LEGACY_SOURCES,
    RAW_COLUMN_NAMES,
    CANONICAL_TO_RAW,
)
from punctuality.sources.tables import CSV_LINES, read_table

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

# Largest number of export files whose headers are broadcast to the lines, about 100 MB.
HEADER_BROADCAST_LIMIT = 300_000


def read_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CSV_LINES).select("file_name", "line_no", "line")


def read_export_folder(spark: SparkSession, path: str) -> DataFrame:
    """Export lines of the files at ``path``, a folder or a pattern, whose names end in ``.csv``.

    ``file_name`` is a file's whole path, so files of the same name in
    different folders stay apart.
    Large files are read in splits by several tasks, so only the header is
    known by its number, 1. The other numbers are unique and grow within a
    split, but have gaps.
    """
    text = spark.read.option("pathGlobFilter", "*.csv").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_at"),
        F.col("value").alias("line"),
    )
    first = text.where(F.col("_split") == 0).groupBy("file_name").agg(F.min("_at").alias("_first"))
    number = F.when(F.col("_at") == F.col("_first"), F.lit(1)).otherwise(F.col("_at") + F.lit(2)).cast("long")
    return join_small(text, first, "file_name", "left", HEADER_BROADCAST_LIMIT).select("file_name", number.alias("line_no"), "line")


def position_column(raw: str) -> str:
    """Name of the header-table column holding the 1-based position of ``raw`` (0 if absent)."""
    return f"_pos_{raw}"


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: header names, field count and each canonical column's position."""
    names = header_names(F.col("line"))
    headers = lines.where(F.col("line_no") == 1).select("file_name", names.alias("header_names"))
    return headers.select(
        "file_name",
        "header_names",
        F.size("header_names").alias("header_width"),
        *[F.array_position("header_names", F.lit(raw)).cast("int").alias(position_column(raw)) for raw in RAW_COLUMN_NAMES],
    )


def parse_exports(lines: DataFrame, headers: DataFrame | None = None, files: int | None = None) -> DataFrame:
    """Data lines with typed canonical columns and their problems.

    Output columns: ``file_name, line_no, line``, the 31 canonical columns,
    ``raw_fields`` (field count), ``no_header`` (the lines hold no header of
    that file), ``bad_width`` (field count differs from the header's), ``bad_columns`` (comma-separated names of canonical columns
    whose text cannot be parsed, empty if none) and ``bad`` (any problem).
    ``files``, when known, is the number of header rows; it decides the
    broadcast without another pass over the headers.

    Fields are unquoted once per line; each column then picks its field by
    position and parses it with plain scalar expressions.
    """
    if headers is None:
        headers = file_headers(lines)
    positions = headers.drop("header_names")
    data = spread(lines.where(F.col("line_no") > 1).select("file_name", "line_no", "line"))
    if files is not None and files <= HEADER_BROADCAST_LIMIT:
        joined = data.join(F.broadcast(positions), "file_name", "left")
    else:
        joined = join_small(data, positions, "file_name", "left", HEADER_BROADCAST_LIMIT)
    # Filters stay above a generated column. Below it, one on the typed columns would split the line for each of them.
    values = joined.select("*", F.explode(F.array(fields(F.col("line")))).alias("_fields"))

    typed: list[Column] = []
    problems: list[Column] = []
    for name, dtype in FLIGHT_COLUMNS:
        raw = CANONICAL_TO_RAW.get(name, name)
        pos = F.col(position_column(raw))
        text = F.when(pos > 0, F.try_element_at(F.col("_fields"), pos))
        value = number_text(text) if name == "FlightNumber" else typed_value(text, dtype)
        typed.append(value.cast(dtype).alias(name))
        problems.append(text.isNotNull() & value.isNull())

    width = F.size("_fields")
    bad_columns = F.concat_ws(", ", *[F.when(p, F.lit(n)) for p, (n, _) in zip(problems, FLIGHT_COLUMNS)])
    return values.select(
        "file_name",
        "line_no",
        "line",
        *typed,
        width.alias("raw_fields"),
        F.col("header_width").isNull().alias("no_header"),
        F.coalesce(width != F.col("header_width"), F.lit(False)).alias("bad_width"),
        bad_columns.alias("bad_columns"),
    ).withColumn("bad", F.col("no_header") | F.col("bad_width") | (F.col("bad_columns") != F.lit("")))


def bad_reason() -> Column:
    """Human-readable reason for a bad line."""
    header = F.when(F.col("no_header"), F.lit("the file's header is missing"))
    width = F.when(F.col("bad_width"), F.lit("field count differs from header"))
    cast = F.when(F.col("bad_columns") != "", F.concat(F.lit("cannot parse "), F.col("bad_columns")))
    return F.concat_ws("; ", header, width, cast)


def flight_rows(
    parsed: DataFrame, legacy: bool = False, strict: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """Project parsed lines to the flight table's columns.

    ``strict`` makes the job fail on the first bad line, with its file, line
    number and reason. ``legacy`` gives the original conversion's 30 columns:
    no CarrierDelay, and WeatherDelay holding the raw carrier delay. Columns
    named in ``keep`` (such as ``file_name``) are carried along at the end.
    """
    if strict:
        guard = F.when(
            F.col("bad"),
            F.raise_error(
                F.concat(
                    F.lit("bad export line "), F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"),
                    F.lit(": "), bad_reason(),
                )
            ),
        )
    types = dict(FLIGHT_COLUMNS)
    names = LEGACY_COLUMN_NAMES if legacy else [n for n, _ in FLIGHT_COLUMNS]
    cols = []
    for name in names:
        source = LEGACY_SOURCES.get(name, name) if legacy else name
        value = F.col(source)
        if strict:
            # Every written column carries the check, so the failure fires
            # whatever subset of columns a later step evaluates.
            value = F.coalesce(guard.cast(types[name]), value)
        cols.append(value.cast(types[name]).alias(name))
    return parsed.select(*cols, *keep)


def parse_file_name(col: str = "file_name") -> tuple[Column, Column]:
    """(year, month) from names like ``ontime_{year}_{month}_...``."""
    pattern = r"(?:^|/)ontime_(\d{4})_(\d{1,2})(?:_|\.|$)"
    year = F.regexp_extract(F.col(col), pattern, 1)
    month = F.regexp_extract(F.col(col), pattern, 2)
    return (
        F.when(year != "", year.cast("int")).alias("year"),
        F.when(month != "", month.cast("int")).alias("month"),
    )
