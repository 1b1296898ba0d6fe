"""Queries about single stations over time (``station_snapshots``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockstats.operators import forecast, readings, rebalancing, usage
from dockstats.plans import _sql
from dockstats.sources.tables import read_table


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "station_snapshots")


_READINGS_SQL = f"""
readings AS (
  SELECT * FROM (SELECT *, {_sql.stamp_ts('collection_timestamp')} AS ts FROM station_snapshots)
  WHERE ts IS NOT NULL AND number IS NOT NULL)"""


def current_station_state(spark: SparkSession, root: str) -> DataFrame:
    """The network as it stands: every station's latest known state."""
    return readings.current_state(_snapshots(spark, root))


CURRENT_STATION_STATE_SQL = f"""
WITH {_READINGS_SQL}
SELECT contract, number AS stationcode, name, status, bike_stands AS capacity, available_bikes,
       available_bike_stands AS available_stands, position.lat AS lat, position.lng AS lon, last_update, ts,
       CAST(epoch(newest) - epoch(ts) AS BIGINT) AS behind_seconds
FROM (SELECT *, max(ts) OVER (PARTITION BY contract) AS newest FROM readings)
QUALIFY row_number() OVER (PARTITION BY contract, number ORDER BY ts DESC, last_update DESC NULLS LAST,
  available_bikes DESC NULLS LAST, available_bike_stands DESC NULLS LAST, bike_stands DESC NULLS LAST,
  name DESC NULLS LAST, status DESC NULLS LAST, position.lat DESC NULLS LAST, position.lng DESC NULLS LAST) = 1"""


def station_versions(spark: SparkSession, root: str) -> DataFrame:
    """Dated versions of every station's name and capacity."""
    return readings.station_versions(_snapshots(spark, root))


STATION_VERSIONS_SQL = f"""
WITH {_READINGS_SQL},
chosen AS (
  SELECT contract, number, ts, name, bike_stands FROM readings WHERE name IS NOT NULL AND bike_stands IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY contract, number, ts
    ORDER BY last_update DESC NULLS LAST, name DESC, bike_stands DESC) = 1),
changes AS (
  SELECT * FROM chosen WINDOW w AS (PARTITION BY contract, number ORDER BY ts)
  QUALIFY (lag(name) OVER w IS DISTINCT FROM name) OR (lag(bike_stands) OVER w IS DISTINCT FROM bike_stands))
SELECT contract, number AS stationcode, CAST(row_number() OVER w AS INTEGER) AS version, name,
       bike_stands AS capacity, ts AS valid_from, lead(ts) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY contract, number ORDER BY ts)"""


def station_outages(spark: SparkSession, root: str) -> DataFrame:
    """Every period in which an open station had no bike or no free dock."""
    return readings.station_outages(_snapshots(spark, root))


STATION_OUTAGES_SQL = f"""
WITH {_READINGS_SQL},
chosen AS (
  SELECT * FROM readings
  QUALIFY row_number() OVER (PARTITION BY contract, number, ts ORDER BY last_update DESC NULLS LAST,
    available_bikes DESC NULLS LAST, available_bike_stands DESC NULLS LAST, status DESC NULLS LAST) = 1),
kinds AS (
  SELECT contract, number, ts, status, 'empty' AS kind, available_bikes AS n FROM chosen
  UNION ALL SELECT contract, number, ts, status, 'full', available_bike_stands FROM chosen),
counted AS (
  SELECT *, n = 0 AND coalesce(lower(status), '') <> 'closed' AS is_out, lead(ts) OVER w AS next_ts,
         row_number() OVER w AS place
  FROM kinds WHERE n IS NOT NULL WINDOW w AS (PARTITION BY contract, number, kind ORDER BY ts)),
runs AS (
  SELECT *, place - row_number() OVER (PARTITION BY contract, number, kind ORDER BY ts) AS run FROM counted WHERE is_out)
SELECT contract, number AS stationcode, kind, min(ts) AS start_ts,
       CASE WHEN count(next_ts) = count(*) THEN max(next_ts) END AS end_ts, count(*) AS readings
FROM runs GROUP BY contract, number, kind, run"""


def hub_repeat_collapse(spark: SparkSession, root: str) -> DataFrame:
    """Station statistics in which a station listed many times in a poll counts once."""
    return readings.collapsed_station_stats(_snapshots(spark, root))


HUB_REPEAT_COLLAPSE_SQL = """
WITH ranked AS (
  SELECT *, number IS NULL OR collection_timestamp IS NULL OR row_number() OVER (
    PARTITION BY contract, collection_timestamp, number, name ORDER BY last_update DESC NULLS LAST,
    available_bikes DESC NULLS LAST, available_bike_stands DESC NULLS LAST, bike_stands DESC NULLS LAST) = 1 AS stays
  FROM station_snapshots)
SELECT contract, number AS stationcode, name, max(bike_stands) FILTER (stays) AS max_capacity,
       avg(available_bikes) FILTER (stays) AS avg_available_bikes,
       avg(available_bike_stands) FILTER (stays) AS avg_available_stands,
       count(*) FILTER (stays) AS kept_rows, count(*) FILTER (NOT stays) AS collapsed_rows
FROM ranked GROUP BY contract, number, name"""


def rebalancing_plan(spark: SparkSession, root: str) -> DataFrame:
    """Bikes to drive between the stations of each city, from their latest state."""
    return rebalancing.rebalancing_plan(readings.current_state(_snapshots(spark, root)))


def availability_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Every station's bikes in the hour to come, with a test on the last quarter of the hours."""
    return forecast.availability_forecast(_snapshots(spark, root))


def station_usage_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Stations in four groups by the shape of their day."""
    return usage.station_usage_clusters(_snapshots(spark, root))
