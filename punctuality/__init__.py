"""Flight punctuality analytics on Spark.

Loads monthly on-time performance exports (CSV files or ZIP archives) into a
typed Parquet flight table, works out which flight codes still serve a route
and ranks them by mean arrival delay, and reports punctuality by route,
carrier, airport and time. Every job is a plain function from DataFrames to
DataFrames; the caller owns the Spark session.
"""
