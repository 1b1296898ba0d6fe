"""Per-station and network capacity statistics.

Both are single aggregations with map-side partial aggregation, so a hot
station (one code listed many times per poll) is pre-combined in every task
before the shuffle and never gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockstats.functions.stamps import utc_date


def station_stats(snapshots: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per (``keys`` +) ``(stationcode, name)``: largest capacity and mean
    bikes and free docks.  Null codes and names form their own groups."""
    keys = list(keys or [])
    return snapshots.groupBy(*keys, F.col("number").alias("stationcode"), "name").agg(
        F.max("bike_stands").alias("max_capacity"),
        F.avg("available_bikes").alias("avg_available_bikes"),
        F.avg("available_bike_stands").alias("avg_available_stands"),
    )


def _capacity_aggs():
    return [
        F.avg("bike_stands").alias("avg_capacity"),
        F.min("bike_stands").alias("min_capacity"),
        F.max("bike_stands").alias("max_capacity"),
    ]


def global_stats(snapshots: DataFrame) -> DataFrame:
    """Mean, least and greatest capacity over all snapshots (not stations):
    always exactly one row, all null when no capacity is known."""
    return snapshots.agg(*_capacity_aggs())


def global_stats_by(snapshots: DataFrame, keys: list[str]) -> DataFrame:
    """:func:`global_stats` per group of ``keys`` (for example ``contract``)."""
    return snapshots.groupBy(*keys).agg(*_capacity_aggs())


def ingest_counts(snapshots: DataFrame) -> DataFrame:
    """Rows per contract and raw poll stamp, as reported after each poll."""
    return snapshots.groupBy("contract", "collection_timestamp").agg(F.count(F.lit(1)).alias("rows"))


def empty_full_share(snapshots: DataFrame) -> DataFrame:
    """Per (stationcode, name): snapshots, and the shares of snapshots with no
    bike (``empty_share``) and with no free dock (``full_share``), each over
    the snapshots where that measure is known (null when none is)."""
    def share(c):
        known = F.count(c)
        return F.when(known > 0, F.count(F.when(F.col(c) == 0, 1)) / known)

    return snapshots.groupBy(F.col("number").alias("stationcode"), "name").agg(
        F.count(F.lit(1)).alias("snapshots"),
        share("available_bikes").alias("empty_share"),
        share("available_bike_stands").alias("full_share"),
    )


def daily_turnover(events: DataFrame) -> DataFrame:
    """Per (contract, stationcode, UTC day): polls with a bike count, and the
    sum of absolute changes in bikes between consecutive polls of that day.

    Repeated entries of one poll are first averaged into one value per
    (contract, code, poll time), which also collapses a hub station listed
    many times per poll.  The ordered step then runs per station and day, so
    no group holds more than one day of polls.
    """
    polls = (
        events.where(F.col("ts").isNotNull() & F.col("available_bikes").isNotNull() & F.col("stationcode").isNotNull())
        .groupBy("contract", "stationcode", "ts")
        .agg(F.avg("available_bikes").alias("bikes"))
        .withColumn("day", utc_date("ts"))
    )
    order = Window.partitionBy("contract", "stationcode", "day").orderBy("ts")
    steps = polls.withColumn("change", F.abs(F.col("bikes") - F.lag("bikes").over(order)))
    return steps.groupBy("contract", "stationcode", "day").agg(
        F.count(F.lit(1)).alias("polls"),
        F.coalesce(F.sum("change"), F.lit(0.0)).alias("turnover"),
    )
