"""Structured Streaming jobs that keep the flight table and its reports current.

Sources are folders that receive Parquet files: flight legs for the report
streams, export lines for the ingest stream. Each query records its progress
(files read per micro-batch, aggregation state) in its checkpoint folder, so a
stopped query restarts where it left off, and every sink write is idempotent
per micro-batch:

* aggregates run in ``complete`` mode and each micro-batch publishes the full
  result in a folder of its own; ``read_published`` reads the newest one, so a
  reader always finds a whole result, and a replayed batch changes nothing;
* the ingest stream logs a load for every micro-batch, and the newest load of
  an export file counts, so a replayed batch (or a re-delivered file) replaces
  rows instead of adding them.

No watermark is set: legs of any month may arrive at any time, and the state
holds one row per group (carrier-month, month, flight code), which grows with
the number of groups, not with the number of legs.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from punctuality.functions.legs import (
    DEFAULT_ACTIVE_SINCE,
    DEFAULT_MIN_FLIGHTS,
    DEFAULT_TOP_K,
    LATE_MINUTES,
    completed,
    flight_code,
    is_flag_set,
    on_route,
)
from punctuality.operators.activity import is_active
from punctuality.operators.topk import rank_top_k
from punctuality.plans.airports import EPISODE_GAP, disruption_episodes, late_departures
from punctuality.plans.coverage import FIRST_MONTH, LAST_MONTH, month_calendar
from punctuality.schema import FLIGHT_SCHEMA
from punctuality.plans.ingest import load_export_files
from punctuality.sources.export_lines import LINES_SCHEMA


def legs_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Flight legs arriving as Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(FLIGHT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def lines_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Export lines arriving as Parquet files; each file holds whole export files."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_stream(df: DataFrame, mode: str, checkpoint_dir: str, write_batch, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Folders at a result's path: every published result, and the log that names them.
RESULTS = "results"
RESULT_LOG = "published"


def publish(result: DataFrame, path: str) -> None:
    """Write ``result`` beside earlier ones at ``path``, then log it. Earlier results stay on disk."""
    name = f"result-{uuid.uuid4().hex}"
    result.write.parquet(f"{path}/{RESULTS}/{name}")
    log = result.sparkSession.range(1).select(F.lit(name).alias("name"), F.current_timestamp().alias("published_at"))
    log.write.mode("append").parquet(f"{path}/{RESULT_LOG}")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest result that a stream published at ``path``."""
    newest = spark.read.parquet(f"{path}/{RESULT_LOG}").agg(F.max_by("name", "published_at")).first()[0]
    return spark.read.parquet(f"{path}/{RESULTS}/{newest}")


# --- carrier monthly punctuality ------------------------------------------------


def carrier_month_state(legs: DataFrame) -> DataFrame:
    """Mergeable counters per carrier and month (valid on a stream)."""
    late = completed() & (F.col("ArrDelay") >= F.lit(LATE_MINUTES))
    return (
        legs.where(F.col("AirlineCode").isNotNull() & F.col("Date").isNotNull())
        .groupBy(
            F.col("AirlineCode").alias("carrier"),
            F.year("Date").cast("int").alias("year"),
            F.month("Date").cast("int").alias("month"),
        )
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.count(F.when(is_flag_set("Cancelled"), F.lit(1))).alias("cancelled"),
            F.count(F.when(is_flag_set("Diverted"), F.lit(1))).alias("diverted"),
            F.count(F.when(completed(), F.lit(1))).alias("completed"),
            F.sum(F.when(completed(), F.col("ArrDelay"))).alias("delay_sum"),
            F.count(F.when(late, F.lit(1))).alias("late"),
        )
    )


def carrier_month_result(state: DataFrame) -> DataFrame:
    return state.select(
        "carrier", "year", "month", "legs", "cancelled", "diverted",
        F.try_divide(F.col("delay_sum"), F.col("completed")).alias("avg_arr_delay"),
        F.try_divide(F.col("late").cast("double"), F.col("completed")).alias("late_share"),
    )


def carrier_month_performance_stream(
    spark: SparkSession, source_dir: str, result_path: str, checkpoint_dir: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep carrier monthly punctuality at ``result_path`` current as legs arrive."""
    state = carrier_month_state(legs_stream(spark, source_dir, max_files_per_trigger))
    return start_stream(carrier_month_result(state), "complete", checkpoint_dir, lambda batch, _: publish(batch, result_path), available_now)


# --- legs per month -------------------------------------------------------------


def month_coverage_stream(
    spark: SparkSession, source_dir: str, result_path: str, checkpoint_dir: str,
    first_month: str = FIRST_MONTH, last_month: str = LAST_MONTH,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep legs per calendar month at ``result_path`` current; months without legs show 0."""
    counts = (
        legs_stream(spark, source_dir, max_files_per_trigger)
        .where(F.col("Date").isNotNull())
        .groupBy(F.year("Date").cast("int").alias("year"), F.month("Date").cast("int").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    calendar = month_calendar(spark, first_month, last_month)

    def write(batch: DataFrame, batch_id: int) -> None:
        # An aggregate reads every row of the batch. A join may skip some, and a stream whose rows are not all read fails.
        months = calendar.select("year", "month", F.lit(0).cast("long").alias("n"), F.lit(True).alias("listed"))
        months = months.unionByName(batch.select("year", "month", "n", F.lit(False).alias("listed")))
        months = months.groupBy("year", "month").agg(F.sum("n").alias("number_of_flights"), F.max("listed").alias("listed"))
        publish(months.where("listed").drop("listed"), result_path)

    return start_stream(counts, "complete", checkpoint_dir, write, available_now)


# --- ranking of one route ---------------------------------------------------------


def best_flights_stream(
    spark: SparkSession, source_dir: str, result_path: str, checkpoint_dir: str,
    origin: str, dest: str,
    active_since: dt.date = DEFAULT_ACTIVE_SINCE, min_flights: int = DEFAULT_MIN_FLIGHTS, k: int = DEFAULT_TOP_K,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Publish the ranking of one route at ``result_path`` after every micro-batch.

    The state keeps, per flight code, its latest date, its latest date on the
    route and the route's delay sum and count, so a leg on another route that
    arrives later still moves the code's latest date and deactivates it.
    """
    match = on_route(origin, dest)
    delay = F.when(match & completed(), F.col("ArrDelay"))
    state = (
        legs_stream(spark, source_dir, max_files_per_trigger)
        .select(
            flight_code().alias("flight_code"), "Date",
            F.when(match, F.col("Date")).alias("route_date"), delay.alias("route_delay"),
        )
        .where(F.col("flight_code").isNotNull())
        .groupBy("flight_code")
        .agg(
            F.max("Date").alias("latest_flight"),
            F.max("route_date").alias("latest_on_route"),
            F.sum("route_delay").alias("total_delay"),
            F.count("route_delay").alias("number_of_flights"),
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        ranked = batch.where(is_active(active_since) & (F.col("number_of_flights") >= F.lit(min_flights)))
        ranked = ranked.withColumn("avg_delay", F.col("total_delay") / F.col("number_of_flights"))
        best = rank_top_k(ranked, ["avg_delay", "flight_code"], k)
        publish(best.select("rank", "flight_code", "avg_delay", "number_of_flights"), result_path)

    return start_stream(state, "complete", checkpoint_dir, write, available_now)


# --- runs of late departures --------------------------------------------------------


def airport_disruption_stream(
    spark: SparkSession, source_dir: str, result_path: str, checkpoint_dir: str, gap: int = EPISODE_GAP,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep each airport's runs of late departures at ``result_path`` current.

    A leg that arrives late extends an earlier run, or joins two of them.
    """
    episodes = disruption_episodes(late_departures(legs_stream(spark, source_dir, max_files_per_trigger)), gap)
    return start_stream(episodes, "complete", checkpoint_dir, lambda batch, _: publish(batch, result_path), available_now)


# --- ingest of arriving export files -------------------------------------------------


def ingest_flights_stream(
    spark: SparkSession, source_dir: str, table_path: str, checkpoint_dir: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Load export files into the flight table at ``table_path`` as they arrive.

    Each micro-batch holds whole export files and is parsed by its own
    headers; lines without their header fail it. ``read_loaded_table`` reads
    the table.
    """
    lines = lines_stream(spark, source_dir, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        load_export_files(batch, table_path)

    return start_stream(lines, "append", checkpoint_dir, write, available_now)
