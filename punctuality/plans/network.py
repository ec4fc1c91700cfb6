"""The route network flown since the activity cutoff.

Legs collapse to one weighted directed link per route first (a partially
aggregated ``groupBy``), so the iterative steps work on routes, not legs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.functions.legs import DEFAULT_ACTIVE_SINCE
from punctuality.operators.graph import bfs_hops, weighted_pagerank
from punctuality.operators.numbering import with_position
from punctuality.sources.locations import shared_dir
from punctuality.sources.route_list import default_route
from punctuality.sources.tables import read_flight_legs


def flown_links(legs: DataFrame, active_since: dt.date = DEFAULT_ACTIVE_SINCE) -> DataFrame:
    """``src, dst, weight``: legs flown (not cancelled) on each route since the cutoff."""
    flown = legs.where(
        (F.col("Date") >= F.lit(active_since))
        & F.col("Origin").isNotNull()
        & F.col("Dest").isNotNull()
        & F.col("Cancelled").isNotNull()
        & (F.col("Cancelled") != F.lit(1.0))
    )
    return flown.groupBy(F.col("Origin").alias("src"), F.col("Dest").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    )


def airport_min_connections(
    legs: DataFrame, origin: str, active_since: dt.date = DEFAULT_ACTIVE_SINCE
) -> DataFrame:
    """Fewest legs needed to reach each airport from ``origin``; the origin itself has 0."""
    shared_dir(legs.sparkSession)
    links = flown_links(legs, active_since).checkpoint()
    return bfs_hops(links, origin).select(F.col("node").alias("airport"), F.col("hops").cast("int").alias("hops"))


def airport_hub_rank(legs: DataFrame, active_since: dt.date = DEFAULT_ACTIVE_SINCE) -> DataFrame:
    """Airports ranked by weighted PageRank of the network flown since the cutoff."""
    shared_dir(legs.sparkSession)
    links = flown_links(legs, active_since).checkpoint()
    scores = weighted_pagerank(links)
    return with_position(scores.select(F.col("node").alias("airport"), "score"), [F.desc("score"), "airport"], "rank")


def airport_min_connections_job(
    spark: SparkSession,
    tables_dir: str,
    origin: str | None = None,
    active_since: dt.date = DEFAULT_ACTIVE_SINCE,
) -> DataFrame:
    """Hops from ``origin``; it defaults to the first airport of the route list's line 1."""
    if origin is None:
        origin = default_route(spark, tables_dir)[0]
    return airport_min_connections(read_flight_legs(spark, tables_dir), origin, active_since)


def airport_hub_rank_job(
    spark: SparkSession, tables_dir: str, active_since: dt.date = DEFAULT_ACTIVE_SINCE
) -> DataFrame:
    return airport_hub_rank(read_flight_legs(spark, tables_dir), active_since)
