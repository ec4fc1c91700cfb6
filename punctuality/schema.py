"""The flight table: canonical column names, types and the raw export names.

The flight table holds one row per reported flight leg with 31 typed
columns. Raw monthly exports name three of them differently; the other 28
raw names are the canonical ones.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Canonical flight table columns, in table order, with their Spark types.
FLIGHT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("Date", T.DateType()),
    ("AirlineCode", T.StringType()),
    ("FlightNumber", T.StringType()),
    ("OriginAirportID", T.IntegerType()),
    ("Origin", T.StringType()),
    ("OriginCityMarketID", T.IntegerType()),
    ("DestAirportID", T.IntegerType()),
    ("Dest", T.StringType()),
    ("DestCityMarketID", T.IntegerType()),
    ("CRSDepTime", T.StringType()),
    ("DepTime", T.StringType()),
    ("DepDelay", T.DoubleType()),
    ("DepDelayMinutes", T.DoubleType()),
    ("DepDel15", T.DoubleType()),
    ("DepartureDelayGroups", T.IntegerType()),
    ("CRSArrTime", T.StringType()),
    ("ArrTime", T.StringType()),
    ("ArrDelay", T.DoubleType()),
    ("ArrDelayMinutes", T.DoubleType()),
    ("ArrDel15", T.DoubleType()),
    ("ArrivalDelayGroups", T.IntegerType()),
    ("Cancelled", T.DoubleType()),
    ("Diverted", T.DoubleType()),
    ("CRSElapsedTime", T.DoubleType()),
    ("ActualElapsedTime", T.DoubleType()),
    ("AirTime", T.DoubleType()),
    ("CarrierDelay", T.DoubleType()),
    ("WeatherDelay", T.DoubleType()),
    ("NASDelay", T.DoubleType()),
    ("SecurityDelay", T.DoubleType()),
    ("LateAircraftDelay", T.DoubleType()),
]

FLIGHT_COLUMN_NAMES: list[str] = [name for name, _ in FLIGHT_COLUMNS]
FLIGHT_TYPES: dict[str, T.DataType] = dict(FLIGHT_COLUMNS)
FLIGHT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLIGHT_COLUMNS])

# Raw export names that differ from the canonical names.
RAW_RENAMES: dict[str, str] = {
    "FlightDate": "Date",
    "Reporting_Airline": "AirlineCode",
    "Flight_Number_Reporting_Airline": "FlightNumber",
}
CANONICAL_TO_RAW: dict[str, str] = {v: k for k, v in RAW_RENAMES.items()}

# Raw export name of every canonical column, in table order.
RAW_COLUMN_NAMES: list[str] = [CANONICAL_TO_RAW.get(n, n) for n in FLIGHT_COLUMN_NAMES]

# The original conversion lost the comma after CarrierDelay, so its output
# has 30 columns and the carrier-delay values sit under the name WeatherDelay.
LEGACY_COLUMN_NAMES: list[str] = [n for n in FLIGHT_COLUMN_NAMES if n != "CarrierDelay"]
LEGACY_SOURCES: dict[str, str] = {"WeatherDelay": "CarrierDelay"}

# The eight columns the ranking queries read.
QUERY_COLUMNS: list[str] = [
    "Date", "AirlineCode", "FlightNumber", "Origin", "Dest",
    "ArrDelay", "Cancelled", "Diverted",
]

# The five delay-cause columns, in table order.
CAUSE_COLUMNS: list[str] = [
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]
