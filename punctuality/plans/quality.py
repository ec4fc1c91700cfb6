"""Data quality of the flight table: derived-column rules, exact repeats, timestamps.

The project keeps repeated rows as data; these jobs measure them, produce a
de-duplicated copy on request, and check derived columns against the raw
delays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.functions.legs import LATE_MINUTES, flight_code
from punctuality.schema import CAUSE_COLUMNS, FLIGHT_COLUMN_NAMES
from punctuality.sources.flight_table import write_flight_table
from punctuality.sources.locations import run_dir
from punctuality.sources.tables import read_flight_legs, read_flight_table

# Delay groups are 15-minute bands clipped to this range.
DELAY_GROUP_MIN, DELAY_GROUP_MAX = -2, 12

RULES = [
    "dep_minutes", "arr_minutes", "dep_del15", "arr_del15", "dep_group", "arr_group",
    "causes_sum", "cancelled_with_arrival", "null_flag", "null_flight_code",
]


def _differs(actual: str, expected: Column) -> Column:
    """Null-safe inequality: a null where a value is expected counts as differing."""
    return ~F.col(actual).eqNullSafe(expected)


def _delay_rules(delay: str, minutes: str, del15: str, group: str) -> tuple[Column, Column, Column]:
    known = F.col(delay).isNotNull()
    d = F.col(delay)
    expected_minutes = F.greatest(d, F.lit(0.0))
    expected_flag = F.when(d >= F.lit(LATE_MINUTES), F.lit(1.0)).otherwise(F.lit(0.0))
    expected_group = F.least(
        F.greatest(F.floor(d / F.lit(15)), F.lit(DELAY_GROUP_MIN)), F.lit(DELAY_GROUP_MAX)
    ).cast("int")
    return (
        known & _differs(minutes, expected_minutes),
        known & _differs(del15, expected_flag),
        known & _differs(group, expected_group),
    )


def rule_violations(legs: DataFrame) -> list[Column]:
    """One boolean per rule, in ``RULES`` order; true where the row violates it."""
    dep_minutes, dep_del15, dep_group = _delay_rules("DepDelay", "DepDelayMinutes", "DepDel15", "DepartureDelayGroups")
    arr_minutes, arr_del15, arr_group = _delay_rules("ArrDelay", "ArrDelayMinutes", "ArrDel15", "ArrivalDelayGroups")
    any_cause = F.lit(False)
    total = F.lit(0.0)
    for c in CAUSE_COLUMNS:
        any_cause = any_cause | F.col(c).isNotNull()
        total = total + F.coalesce(F.col(c), F.lit(0.0))
    causes_sum = (F.col("ArrDelay") >= F.lit(LATE_MINUTES)) & any_cause & (total != F.col("ArrDelay"))
    cancelled_with_arrival = (F.col("Cancelled") == F.lit(1.0)) & F.col("ArrDelay").isNotNull()
    null_flag = F.col("Cancelled").isNull() | F.col("Diverted").isNull()
    null_code = F.col("AirlineCode").isNull() | F.col("FlightNumber").isNull()
    return [
        dep_minutes, arr_minutes, dep_del15, arr_del15, dep_group, arr_group,
        causes_sum, cancelled_with_arrival, null_flag, null_code,
    ]


def leg_consistency_check(legs: DataFrame) -> DataFrame:
    """Violations per rule; all rules are listed, with 0 when none is violated.

    One pass with one counter per rule (a single-row aggregate), then the row
    is turned into one row per rule.
    """
    counts = legs.agg(
        *[F.count(F.when(F.coalesce(v, F.lit(False)), F.lit(1))).alias(r) for r, v in zip(RULES, rule_violations(legs))]
    )
    pairs = ", ".join(f"'{r}', `{r}`" for r in RULES)
    return counts.selectExpr(f"stack({len(RULES)}, {pairs}) AS (rule, violations)")


def _row_digest() -> list[Column]:
    """128 bits that tell 31-column rows apart, a null from any value too; 0.0 and -0.0 are equal, as in a grouping."""
    marked = [c for name in FLIGHT_COLUMN_NAMES for c in (F.col(name).isNull(), F.col(name))]
    return [F.xxhash64(F.lit(half), *marked).alias(f"digest_{half}") for half in (1, 2)]


def _row_counts(legs: DataFrame) -> DataFrame:
    """Occurrences of every distinct 31-column row (nulls equal to nulls).

    Nearly all rows are distinct, so a task holds a key for each row it reads.
    A digest takes far less memory there than the row's 31 values.
    """
    return legs.groupBy(*_row_digest()).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_leg_summary(legs: DataFrame) -> DataFrame:
    """Total, distinct and repeated rows of the flight table."""
    return _row_counts(legs).agg(
        F.sum("copies").cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("copies") > 1, F.lit(1))).alias("repeated_groups"),
    ).select(
        F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
        "distinct_rows",
        "repeated_groups",
        (F.coalesce("total_rows", F.lit(0)) - F.col("distinct_rows")).cast("long").alias("extra_copies"),
    )


def dedup_flight_legs(spark: SparkSession, legs: DataFrame, path: str) -> DataFrame:
    """Write each distinct 31-column row once to ``path`` and return the table read back."""
    write_flight_table(legs.select(*FLIGHT_COLUMN_NAMES).dropDuplicates(), path)
    return read_flight_table(spark, path)


def _valid_clock(col: str) -> Column:
    text = F.col(col)
    hh = F.substring(text, 1, 2).cast("int")
    mm = F.substring(text, 3, 2).cast("int")
    return text.rlike("^[0-9]{4}$") & (((hh < 24) & (mm < 60)) | (text == F.lit("2400")))


def scheduled_timestamp(date: str, clock: str) -> Column:
    """Local date and hhmm clock as a timestamp without time zone; 2400 is next day 00:00."""
    text = F.col(clock)
    midnight_end = text == F.lit("2400")
    day = F.when(midnight_end, F.date_add(F.col(date), 1)).otherwise(F.col(date))
    hh = F.when(midnight_end, F.lit(0)).otherwise(F.substring(text, 1, 2).cast("int"))
    mm = F.when(midnight_end, F.lit(0)).otherwise(F.substring(text, 3, 2).cast("int"))
    ts = F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hh, mm, F.lit(0))
    return F.when(F.col(date).isNotNull() & F.coalesce(_valid_clock(clock), F.lit(False)), ts)


def flight_leg_timestamps(legs: DataFrame) -> DataFrame:
    """Scheduled and actual departure timestamps per leg, and whether the clock agrees with the delay."""
    sched = scheduled_timestamp("Date", "CRSDepTime")
    base = legs.select(
        flight_code().alias("flight_code"),
        F.col("Origin").alias("origin"),
        F.col("Dest").alias("dest"),
        sched.alias("sched_departure"),
        "DepDelay",
        "DepTime",
    )
    actual = F.when(
        F.col("sched_departure").isNotNull() & F.col("DepDelay").isNotNull(),
        F.timestamp_add("SECOND", F.round(F.col("DepDelay") * F.lit(60)).cast("long"), F.col("sched_departure")),
    )
    dep_clock = F.when(F.col("DepTime") == F.lit("2400"), F.lit("0000")).otherwise(F.col("DepTime"))
    # The text of a timestamp without a zone does not depend on the session's zone, as date_format does.
    written = F.col("actual_departure").cast("string")
    left_at = F.concat(F.substring(written, 12, 2), F.substring(written, 15, 2))
    return base.withColumn("actual_departure", actual).select(
        "flight_code", "origin", "dest", "sched_departure", "actual_departure",
        (left_at == dep_clock).alias("clock_matches"),
    )


# --- jobs over a tables folder ------------------------------------------------


def leg_consistency_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leg_consistency_check(read_flight_legs(spark, tables_dir))


def duplicate_leg_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_leg_summary(read_flight_legs(spark, tables_dir))


DEDUP_COLUMNS = [
    "Date", "AirlineCode", "FlightNumber", "Origin", "Dest", "CRSDepTime", "DepTime",
    "ArrDelay", "Cancelled", "Diverted", "CarrierDelay",
]


def dedup_flight_legs_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the de-duplicated flight table (31 columns) and return its rows."""
    table = dedup_flight_legs(spark, read_flight_legs(spark, tables_dir), path or run_dir(spark, "flight_table_distinct"))
    return table.select(*DEDUP_COLUMNS)


def flight_leg_timestamps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flight_leg_timestamps(read_flight_legs(spark, tables_dir))


# --- the same checks in DuckDB SQL --------------------------------------------

_DISTINCT_ROWS = f"SELECT {', '.join(FLIGHT_COLUMN_NAMES)}, count(*) AS copies FROM flight_legs GROUP BY ALL"

DUPLICATE_LEG_SUMMARY_SQL = f"""
WITH g AS ({_DISTINCT_ROWS})
SELECT coalesce(sum(copies), 0)::BIGINT AS total_rows, count(*) AS distinct_rows,
  count(*) FILTER (WHERE copies > 1) AS repeated_groups, (coalesce(sum(copies), 0) - count(*))::BIGINT AS extra_copies
FROM g
"""

DEDUP_FLIGHT_LEGS_SQL = f"SELECT DISTINCT {', '.join(FLIGHT_COLUMN_NAMES)} FROM flight_legs"
DEDUP_FLIGHT_LEGS_SQL = f"SELECT {', '.join(DEDUP_COLUMNS)} FROM ({DEDUP_FLIGHT_LEGS_SQL})"


def _rule_sql(delay: str, minutes: str, del15: str, group: str) -> tuple[str, str, str]:
    return (
        f"{delay} IS NOT NULL AND {minutes} IS DISTINCT FROM greatest({delay}, 0.0)",
        f"{delay} IS NOT NULL AND {del15} IS DISTINCT FROM (CASE WHEN {delay} >= 15 THEN 1.0 ELSE 0.0 END)",
        f"{delay} IS NOT NULL AND {group} IS DISTINCT FROM CAST(least(greatest(floor({delay} / 15), -2), 12) AS INTEGER)",
    )


def _consistency_sql() -> str:
    dm, d15, dg = _rule_sql("DepDelay", "DepDelayMinutes", "DepDel15", "DepartureDelayGroups")
    am, a15, ag = _rule_sql("ArrDelay", "ArrDelayMinutes", "ArrDel15", "ArrivalDelayGroups")
    any_cause = " OR ".join(f"{c} IS NOT NULL" for c in CAUSE_COLUMNS)
    total = " + ".join(f"coalesce({c}, 0)" for c in CAUSE_COLUMNS)
    conds = [
        dm, am, d15, a15, dg, ag,
        f"ArrDelay >= 15 AND ({any_cause}) AND ({total}) <> ArrDelay",
        "Cancelled = 1 AND ArrDelay IS NOT NULL",
        "Cancelled IS NULL OR Diverted IS NULL",
        "AirlineCode IS NULL OR FlightNumber IS NULL",
    ]
    parts = [
        f"SELECT '{r}' AS rule, count(*) FILTER (WHERE coalesce(({c}), false)) AS violations FROM flight_legs"
        for r, c in zip(RULES, conds)
    ]
    return "\nUNION ALL\n".join(parts)


LEG_CONSISTENCY_CHECK_SQL = _consistency_sql()

FLIGHT_LEG_TIMESTAMPS_SQL = """
WITH s AS (
  SELECT AirlineCode || FlightNumber AS flight_code, Origin AS origin, Dest AS dest, DepDelay, DepTime,
    CASE
      WHEN Date IS NULL OR CRSDepTime IS NULL OR NOT regexp_full_match(CRSDepTime, '[0-9]{4}') THEN NULL
      WHEN CRSDepTime = '2400' THEN CAST(Date + 1 AS TIMESTAMP)
      WHEN CAST(substr(CRSDepTime, 1, 2) AS INT) < 24 AND CAST(substr(CRSDepTime, 3, 2) AS INT) < 60
        THEN CAST(Date AS TIMESTAMP) + to_minutes(CAST(substr(CRSDepTime, 1, 2) AS INT) * 60
                                                  + CAST(substr(CRSDepTime, 3, 2) AS INT))
    END AS sched_departure
  FROM flight_legs
), a AS (
  SELECT *, sched_departure + to_seconds(CAST(round(DepDelay * 60) AS BIGINT)) AS actual_departure FROM s
)
SELECT flight_code, origin, dest, sched_departure, actual_departure,
  strftime(actual_departure, '%H%M') = CASE WHEN DepTime = '2400' THEN '0000' ELSE DepTime END AS clock_matches
FROM a
"""
