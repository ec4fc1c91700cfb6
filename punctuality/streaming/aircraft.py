"""Where each aircraft is and how late it runs, kept current while its legs arrive in any order.

Every aircraft has a state of its own: its latest leg and the late legs of that
day. A leg from before that day changes nothing, so late legs never move an
aircraft back. An aircraft without a leg for too long is forgotten, first in the
published table, then in the state, which a timer clears. So state and table
hold the aircraft that fly, not all that ever flew.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from punctuality.functions.legs import LATE_MINUTES, is_flag_set
from punctuality.streaming.jobs import publish, read_published, start_stream

SILENT_DAYS = 30
DAY_MS = 24 * 60 * 60 * 1000
LEGS_SCHEMA = (
    "leg_id long, TailNumber string, Date date, AirlineCode string, FlightNumber string, Origin string, Dest string, "
    "CRSDepTime string, CRSArrTime string, DepDelay double, ArrDelay double, Cancelled double, Diverted double"
)
STATE = "last_date date, departs string, leg_id long, airport string, arr_delay double, late_legs long"
RESULT = ["tail_number", "leg_id", "last_date", "airport", "arr_delay", "late_legs"]


def _updates(silent_days: int):
    """The function that brings the state of one aircraft up to date."""

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        latest = state.get if state.exists else None
        for batch in batches:
            for day, departs, leg_id, airport, delay in batch[["last_date", "departs", "leg_id", "airport", "arr_delay"]].itertuples(index=False):
                late = int(delay is not None and delay >= LATE_MINUTES)
                if latest is None or day > latest[0]:
                    latest = (day, departs, leg_id, airport, delay, late)
                elif day == latest[0]:
                    newest = (day, departs, leg_id, airport, delay) if (departs, leg_id) > latest[1:3] else latest[:5]
                    latest = (*newest, latest[5] + late)
        latest = tuple(None if pd.isna(v) else v for v in latest)
        state.update(latest)
        silent = int(pd.Timestamp(latest[0]).timestamp() * 1000) + (silent_days + 2) * DAY_MS
        state.setTimeoutTimestamp(max(silent, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame([(*key, *latest)], columns=["tail_number", "last_date", "departs", "leg_id", "airport", "arr_delay", "late_legs"])

    return update


def aircraft_states(legs: DataFrame, silent_days: int = SILENT_DAYS) -> DataFrame:
    """A stream of the new state of every aircraft that has new legs."""
    known = ~is_flag_set("Cancelled") & F.col("TailNumber").isNotNull() & F.col("Date").isNotNull() & F.col("CRSDepTime").isNotNull()
    flown = legs.where(known).select(
        F.col("TailNumber").alias("tail_number"), F.col("Date").alias("last_date"), F.col("CRSDepTime").alias("departs"), "leg_id",
        F.when(~is_flag_set("Diverted"), F.col("Dest")).alias("airport"), F.col("ArrDelay").alias("arr_delay"), F.col("Date").cast("timestamp").alias("flown"),
    )
    # Legs older than the watermark belong to aircraft that are silent by now, or to days that later legs replaced.
    return (
        flown.withWatermark("flown", f"{silent_days + 1} days")
        .groupBy("tail_number")
        .applyInPandasWithState(_updates(silent_days), f"tail_number string, {STATE}", STATE, "update", GroupStateTimeout.EventTimeTimeout)
    )


def _published(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return read_published(spark, path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def aircraft_state_stream(
    spark: SparkSession, source_dir: str, result_path: str, checkpoint_dir: str, silent_days: int = SILENT_DAYS,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the aircraft that flew within ``silent_days`` of the latest leg at ``result_path``.

    Each micro-batch replaces the rows of the aircraft it brought legs for. A
    batch that is played again replaces them by the same rows.
    """
    reader = spark.readStream.schema(LEGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(*RESULT).persist()
        before = _published(spark, result_path)
        table = new if before is None else before.join(new, "tail_number", "left_anti").select(*RESULT).unionByName(new)
        newest = table.agg(F.max("last_date")).first()[0]
        publish(table.where(F.date_diff(F.lit(newest).cast("date"), "last_date") <= silent_days), result_path)
        new.unpersist()

    return start_stream(aircraft_states(reader.parquet(source_dir), silent_days), "update", checkpoint_dir, write, available_now)
