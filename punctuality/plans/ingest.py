"""Loading raw exports into the Parquet flight table, and storing that table.

``ingest_flights`` reads every export file by its own header, unions the
files by column name, casts to the fixed 31-column schema (failing on a value
that cannot be cast) and writes Parquet. ``ingest_with_quarantine`` writes
the good lines the same way and sets bad lines aside with a reason.

Job functions take ``(spark, tables_dir)`` and write under the session's
shared folder unless given an explicit output path; they return the written
table read back.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.schema import (
    CANONICAL_TO_RAW,
    FLIGHT_COLUMNS,
    FLIGHT_SCHEMA,
    LEGACY_COLUMN_NAMES,
    LEGACY_SOURCES,
    QUERY_COLUMNS,
)
from punctuality.sources.archives import archive_export_lines, read_archive_folder, read_archives
from punctuality.sources.export_lines import (
    bad_reason,
    file_headers,
    flight_rows,
    parse_exports,
    read_export_folder,
    read_export_lines,
)
from punctuality.sources.flight_table import (
    read_partitioned_flight_table,
    write_flight_table,
    write_partitioned_flight_table,
)
from punctuality.sources.locations import run_dir
from punctuality.sources.tables import conform_flights, read_flight_legs, read_flight_table


def ingest_flights(
    spark: SparkSession, lines: DataFrame, table_path: str, legacy: bool = False, header_lines: DataFrame | None = None
) -> DataFrame:
    """Parse export lines into the flight table at ``table_path``; return it read back.

    ``header_lines`` are the files' first lines, where those can be read
    without the rest. A canonical column that no file has is null.
    """
    headers = file_headers(lines if header_lines is None else header_lines).persist()
    try:
        rows = flight_rows(parse_exports(lines, headers, headers.count()), legacy=legacy, strict=True)
        rows.write.mode("overwrite").parquet(table_path)
    finally:
        headers.unpersist()
    back = spark.read.parquet(table_path)
    return back.select(*(LEGACY_COLUMN_NAMES if legacy else [n for n, _ in FLIGHT_COLUMNS]))


def ingest_archives(spark: SparkSession, archives: DataFrame, table_path: str) -> DataFrame:
    """Load the CSV members of delivered archives into the flight table at ``table_path``."""
    return ingest_flights(spark, archive_export_lines(archives), table_path, header_lines=archive_export_lines(archives, most=1))


def ingest_csv_folder(spark: SparkSession, path: str, table_path: str) -> DataFrame:
    """Load all CSV export files at ``path``, a folder or a pattern, into the flight table at ``table_path``."""
    return ingest_flights(spark, read_export_folder(spark, path), table_path)


def ingest_archive_folder(spark: SparkSession, path: str, table_path: str) -> DataFrame:
    """Load all ZIP archives at ``path``, a folder or a pattern, into the flight table at ``table_path``."""
    return ingest_archives(spark, read_archive_folder(spark, path), table_path)


def ingest_with_quarantine(
    spark: SparkSession, lines: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Load good lines into the flight table and bad lines, with a reason, into a quarantine table.

    A line is bad when its file has no header, its field count differs from
    the header's or a value cannot be parsed to its column's type. The lines
    are parsed once for each table rather than kept. Returns the bad lines.
    """
    headers = file_headers(lines).persist()
    try:
        parsed = parse_exports(lines, headers, headers.count())
        flight_rows(parsed.where(~F.col("bad")), strict=False).write.mode("overwrite").parquet(table_path)
        (
            parsed.where(F.col("bad"))
            .select("file_name", "line_no", "line", bad_reason().alias("reason"))
            .write.mode("overwrite")
            .parquet(quarantine_path)
        )
    finally:
        headers.unpersist()
    return spark.read.parquet(quarantine_path).select("file_name", "line_no", "line")


def ingest_flights_job(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    lines = read_export_lines(spark, tables_dir)
    return ingest_flights(spark, lines, table_path or run_dir(spark, "flight_table"))


def ingest_flights_legacy_columns_job(
    spark: SparkSession, tables_dir: str, table_path: str | None = None
) -> DataFrame:
    lines = read_export_lines(spark, tables_dir)
    return ingest_flights(spark, lines, table_path or run_dir(spark, "flight_table_legacy"), legacy=True)


# Folders inside an incrementally loaded table: the rows of every load, and the log of loads.
LOADED_ROWS = "rows"
LOAD_LOG = "loads"


def _load(lines: DataFrame, headers: DataFrame, source: Column, sources: DataFrame, table_path: str, kind: str) -> None:
    """Write the rows of one delivery, then log its ``sources``.

    Each load has a folder of its own, and the newest logged load of a source
    is the one that counts. So a stopped load leaves nothing that is read, a
    rerun or a new delivery replaces a source's rows, also by none at all, and
    readers never see half a load. Rows of earlier loads stay on disk.
    """
    load_id = f"load-{uuid.uuid4().hex}"
    headers = headers.persist()
    try:
        rows = flight_rows(parse_exports(lines, headers, headers.count()), strict=True, keep=["file_name"])
        rows.withColumn("source", source).drop("file_name").write.parquet(f"{table_path}/{LOADED_ROWS}/load_id={load_id}")
    finally:
        headers.unpersist()
    (
        sources.toDF("name")
        .distinct()
        .select("name", F.lit(kind).alias("kind"), F.lit(load_id).alias("load_id"), F.current_timestamp().alias("loaded_at"))
        .write.mode("append")
        .parquet(f"{table_path}/{LOAD_LOG}")
    )


def load_export_files(lines: DataFrame, table_path: str) -> None:
    """Load whole export files into the table at ``table_path``; a file that was there before is replaced."""
    _load(lines, file_headers(lines), F.col("file_name"), lines.select("file_name"), table_path, "export_file")


def load_archives(archives: DataFrame, table_path: str) -> None:
    """Load delivered archives into the table at ``table_path``; an archive that was there before is replaced.

    Member lines are named ``<archive>/<member>``, so the archive of every row
    is the part of its file name up to the ZIP file's name.
    """
    headers = file_headers(archive_export_lines(archives, most=1))
    archive = F.regexp_extract("file_name", r"^(.+?\.[zZ][iI][pP]|[^/]*)/", 1)
    _load(archive_export_lines(archives), headers, archive, archives.select("archive_name"), table_path, "archive")


def loaded_sources(spark: SparkSession, table_path: str) -> DataFrame:
    """The load log: one row per source file or archive and load."""
    return spark.read.parquet(f"{table_path}/{LOAD_LOG}")


def read_loaded_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The incrementally loaded flight table with its 31 columns; empty before the first load."""
    try:
        log = loaded_sources(spark, table_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], FLIGHT_SCHEMA)
    newest = log.groupBy(F.col("name").alias("source")).agg(F.max_by("load_id", "loaded_at").alias("load_id"))
    rows = spark.read.parquet(f"{table_path}/{LOADED_ROWS}")
    return conform_flights(rows.join(newest, ["source", "load_id"], "left_semi"))


def ingest_flights_incremental(spark: SparkSession, lines: DataFrame, table_path: str) -> DataFrame:
    """Add a delivery of export files to the flight table at ``table_path``; return the table."""
    load_export_files(lines, table_path)
    return read_loaded_table(spark, table_path)


def ingest_archives_incremental(spark: SparkSession, archives: DataFrame, table_path: str) -> DataFrame:
    """Add a delivery of archives to the flight table at ``table_path``; return the table."""
    load_archives(archives, table_path)
    return read_loaded_table(spark, table_path)


def ingest_archives_job(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Read the delivered ZIP archives in parallel and load their CSV members into the flight table."""
    return ingest_archives(spark, read_archives(spark, tables_dir), table_path or run_dir(spark, "flight_table_from_archives"))


def ingest_with_quarantine_job(
    spark: SparkSession,
    tables_dir: str,
    table_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    base = run_dir(spark, "quarantined_ingest")
    lines = read_export_lines(spark, tables_dir)
    return ingest_with_quarantine(
        spark, lines, table_path or f"{base}/flights", quarantine_path or f"{base}/quarantine"
    )


def flight_table_write_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Store the flight table with its fixed schema, replacing any table there, and read it back."""
    path = path or run_dir(spark, "flight_table")
    write_flight_table(read_flight_legs(spark, tables_dir), path)
    return read_flight_table(spark, path).select(*QUERY_COLUMNS)


def flight_table_partitioned_write_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Store the flight table split by month into an empty location and read it back."""
    path = path or run_dir(spark, "flight_table_by_month")
    write_partitioned_flight_table(read_flight_legs(spark, tables_dir), path)
    return read_partitioned_flight_table(spark, path).select(*QUERY_COLUMNS)


# --- ingest in DuckDB SQL over a view named ontime_csv_lines --------------------


def _ingest_sql(legacy: bool) -> str:
    split = "regexp_extract_all(',' || line, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1)"
    unq = "CASE WHEN x LIKE '\"%\"' AND length(x) >= 2 THEN replace(substr(x, 2, length(x) - 2), '\"\"', '\"') ELSE x END"
    names = LEGACY_COLUMN_NAMES if legacy else [n for n, _ in FLIGHT_COLUMNS]
    types = dict(FLIGHT_COLUMNS)
    cols = []
    for name in names:
        source = LEGACY_SOURCES.get(name, name) if legacy else name
        raw = CANONICAL_TO_RAW.get(source, source)
        text = f"nullif(f[list_position(names, '{raw}')], '')"
        t = types[name].simpleString()
        if name == "FlightNumber":
            expr = f"CAST(CAST(trunc(CAST({text} AS DOUBLE)) AS BIGINT) AS VARCHAR)"
        elif t == "string":
            expr = text
        elif t == "date":
            expr = f"CAST({text} AS DATE)"
        elif t == "int":
            expr = f"CAST(trunc(CAST({text} AS DOUBLE)) AS INTEGER)"
        else:
            expr = f"CAST({text} AS DOUBLE)"
        cols.append(f"  {expr} AS {name}")
    select = ",\n".join(cols)
    return f"""
WITH h AS (
  SELECT file_name, list_transform({split}, lambda x: replace(x, '"', '')) AS names
  FROM ontime_csv_lines WHERE line_no = 1
), d AS (
  SELECT h.names, list_transform({split}, lambda x: {unq}) AS f
  FROM ontime_csv_lines l JOIN h USING (file_name) WHERE l.line_no > 1
)
SELECT
{select}
FROM d
"""


INGEST_FLIGHTS_SQL = _ingest_sql(legacy=False)
INGEST_FLIGHTS_LEGACY_COLUMNS_SQL = _ingest_sql(legacy=True)

# A stored flight table read back: the same bag of rows as the input table.
FLIGHT_TABLE_READ_BACK_SQL = f"SELECT {', '.join(QUERY_COLUMNS)} FROM flight_legs"
