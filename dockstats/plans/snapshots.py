"""Queries over the typed snapshot table (``station_snapshots``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstats.operators import clean, lateness, quality, stats, views, windows
from dockstats.operators.incremental import StationStatsTable
from dockstats.plans import _sql
from dockstats.session import fresh_dir
from dockstats.sources.landing import land_snapshots, read_landed_json
from dockstats.sources.tables import read_table


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "station_snapshots")


def _events(spark: SparkSession, root: str, extra=None) -> DataFrame:
    return clean.clean_events(_snapshots(spark, root), extra)


def clean_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The batch job's cleaned snapshots."""
    return clean.clean_snapshots(_snapshots(spark, root))


CLEAN_SNAPSHOTS_SQL = """
SELECT number AS stationcode, name, contract_name, CAST(bike_stands AS INTEGER) AS capacity,
       available_bikes, available_bike_stands, status, position.lat AS lat, position.lng AS lon,
       last_update, collection_timestamp
FROM station_snapshots"""


def clean_events(spark: SparkSession, root: str) -> DataFrame:
    """The stream job's cleaned events, with the parsed event time."""
    return _events(spark, root)


CLEAN_EVENTS_SQL = f"""
SELECT number AS stationcode, name, bike_stands AS capacity, available_bikes, available_bike_stands,
       position.lat AS lat, position.lng AS lon, {_sql.stamp_ts('collection_timestamp')} AS ts
FROM station_snapshots"""


def station_stats(spark: SparkSession, root: str) -> DataFrame:
    """Capacity and average availability per (code, name)."""
    return stats.station_stats(_snapshots(spark, root))


STATION_STATS_SQL = """
SELECT number AS stationcode, name, max(bike_stands) AS max_capacity,
       avg(available_bikes) AS avg_available_bikes, avg(available_bike_stands) AS avg_available_stands
FROM station_snapshots GROUP BY number, name"""


def station_stats_by_contract(spark: SparkSession, root: str) -> DataFrame:
    """Station statistics keyed also by landing contract."""
    return stats.station_stats(_snapshots(spark, root), keys=["contract"])


STATION_STATS_BY_CONTRACT_SQL = """
SELECT contract, number AS stationcode, name, max(bike_stands) AS max_capacity,
       avg(available_bikes) AS avg_available_bikes, avg(available_bike_stands) AS avg_available_stands
FROM station_snapshots GROUP BY contract, number, name"""


def global_stats(spark: SparkSession, root: str) -> DataFrame:
    """Capacity mean, minimum and maximum over all snapshots (one row)."""
    return stats.global_stats(_snapshots(spark, root))


GLOBAL_STATS_SQL = """
SELECT avg(bike_stands) AS avg_capacity, min(bike_stands) AS min_capacity, max(bike_stands) AS max_capacity
FROM station_snapshots"""


def global_stats_by_contract(spark: SparkSession, root: str) -> DataFrame:
    """Capacity statistics per landing contract."""
    return stats.global_stats_by(_snapshots(spark, root), ["contract"])


GLOBAL_STATS_BY_CONTRACT_SQL = """
SELECT contract, avg(bike_stands) AS avg_capacity, min(bike_stands) AS min_capacity,
       max(bike_stands) AS max_capacity
FROM station_snapshots GROUP BY contract"""


def landing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per contract and raw poll stamp."""
    return stats.ingest_counts(_snapshots(spark, root))


LANDING_COUNTS_SQL = """
SELECT contract, collection_timestamp, count(*) AS rows
FROM station_snapshots GROUP BY contract, collection_timestamp"""


def stamp_validation(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct stamp, its parsed time and its rows."""
    return quality.stamp_validation(_snapshots(spark, root))


STAMP_VALIDATION_SQL = f"""
SELECT collection_timestamp, {_sql.stamp_ts('collection_timestamp')} AS ts, count(*) AS rows
FROM station_snapshots GROUP BY collection_timestamp"""


SNAPSHOT_PREVIEW_ORDER = ["contract", "collection_timestamp", "number", "name", "available_bikes", "bike_stands"]


def snapshot_preview(spark: SparkSession, root: str) -> DataFrame:
    """The collector's 20-row preview in a fixed order."""
    return clean.preview_columns(views.preview(_snapshots(spark, root), 20, SNAPSHOT_PREVIEW_ORDER))


SNAPSHOT_PREVIEW_SQL = """
SELECT number, name, available_bikes, bike_stands FROM station_snapshots
ORDER BY contract NULLS FIRST, collection_timestamp NULLS FIRST, number NULLS FIRST, name NULLS FIRST,
         available_bikes NULLS FIRST, bike_stands NULLS FIRST
LIMIT 20"""


def repeated_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows repeated within a poll."""
    return quality.repeated_snapshot_rows(_snapshots(spark, root))


REPEATED_SNAPSHOT_ROWS_SQL = """
SELECT contract, collection_timestamp, number, name, bike_stands, available_bike_stands, available_bikes,
       status, last_update, count(*) AS copies, count(DISTINCT file_name) AS files
FROM station_snapshots
GROUP BY contract, collection_timestamp, number, name, bike_stands, available_bike_stands, available_bikes,
         status, last_update
HAVING count(*) >= 2"""


def station_identity_report(spark: SparkSession, root: str) -> DataFrame:
    """Codes listed under several names within a contract."""
    return quality.station_identity_report(_snapshots(spark, root))


STATION_IDENTITY_REPORT_SQL = f"""
SELECT contract_name, number, count(DISTINCT name) AS names, list_sort(list(DISTINCT name)) AS name_list,
       min({_sql.stamp_ts('collection_timestamp')}) AS first_seen_ts,
       max({_sql.stamp_ts('collection_timestamp')}) AS last_seen_ts
FROM station_snapshots
WHERE contract_name IS NOT NULL AND number IS NOT NULL AND name IS NOT NULL
GROUP BY contract_name, number HAVING count(DISTINCT name) >= 2"""


def window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Sliding-window averages per station, every window."""
    return windows.window_stats_flat(_events(spark, root))


WINDOW_STATS_SQL = _sql.window_stats("station_snapshots")


def window_stats_by_contract(spark: SparkSession, root: str) -> DataFrame:
    """Sliding-window averages keyed also by landing contract."""
    return windows.window_stats_flat(_events(spark, root, ["contract"]), keys=["contract"])


WINDOW_STATS_BY_CONTRACT_SQL = _sql.window_stats("station_snapshots", "contract")


def finalized_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Windows a 10-minute watermark has closed when the table is one batch."""
    events = _events(spark, root)
    return windows.closed_windows(windows.window_stats_flat(events), events)


FINALIZED_WINDOW_STATS_SQL = f"""
WITH w AS ({_sql.window_stats('station_snapshots')})
SELECT * FROM w
WHERE window_end <= (SELECT max({_sql.stamp_ts('collection_timestamp')}) FROM station_snapshots)
                    - INTERVAL 10 MINUTES"""


def _window_frame(spark: SparkSession, root: str) -> DataFrame:
    return windows.window_stats_flat(_events(spark, root))


def snapshot_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures from window averages computed from the snapshots."""
    return views.kpis(_window_frame(spark, root))


_SNAPSHOT_WINDOWS = f"({_sql.window_stats('station_snapshots')})"
SNAPSHOT_KPIS_SQL = _sql.kpis(_SNAPSHOT_WINDOWS)


def snapshot_availability_series(spark: SparkSession, root: str) -> DataFrame:
    """Network time series from window averages computed from the snapshots."""
    return views.availability_series(_window_frame(spark, root))


SNAPSHOT_AVAILABILITY_SERIES_SQL = _sql.availability_series(_SNAPSHOT_WINDOWS)


def snapshot_top_stations(spark: SparkSession, root: str) -> DataFrame:
    """Top ten names by mean window bike average from the snapshots."""
    return views.top_stations(_window_frame(spark, root))


SNAPSHOT_TOP_STATIONS_SQL = _sql.top_stations(_SNAPSHOT_WINDOWS)


def snapshot_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Hour-of-day heatmap for every name, from the snapshots."""
    frame = _window_frame(spark, root)
    return views.hourly_profile(frame, n=None)


SNAPSHOT_HOURLY_PROFILE_SQL = _sql.hourly_profile(
    f"(SELECT *, CAST(hour(window_start) AS INTEGER) AS hour FROM {_SNAPSHOT_WINDOWS} sw)", None
)


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file, the row-window pairs a file-per-batch stream drops."""
    return lateness.late_row_report(_events(spark, root, ["file_name", "arrived_at"]))


def replayed_stream_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """What the file-per-batch stream job appends over the whole table,
    derived in batch (see :mod:`dockstats.operators.lateness`)."""
    return lateness.replayed_window_stats(_events(spark, root, ["file_name", "arrived_at"]))




def reland_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Land every snapshot as JSON lines per contract under a new, empty
    root and read the root back under the declared schema."""
    landing = fresh_dir(spark, "reland")
    land_snapshots(_snapshots(spark, root), landing)
    return read_landed_json(spark, landing)


def arrival_runs(snapshots: DataFrame, run_seconds: int = 86_400) -> list[int]:
    """Run boundaries for applying landed files: one run per arrival day.
    Only the (few) distinct run numbers reach the driver."""
    run = F.floor(F.unix_seconds("arrived_at") / F.lit(run_seconds))
    return sorted(r[0] for r in snapshots.select(run.alias("run")).distinct().collect())


def arrival_range(run: int, run_seconds: int = 86_400):
    """Rows that arrived during run ``run``: a range on ``arrived_at`` that
    reaches the Parquet scan as pushed filters."""
    start = F.timestamp_seconds(F.lit(run * run_seconds))
    end = F.timestamp_seconds(F.lit((run + 1) * run_seconds))
    return (F.col("arrived_at") >= start) & (F.col("arrived_at") < end)


def incremental_station_stats(spark: SparkSession, root: str, run_seconds: int = 86_400) -> DataFrame:
    """Apply the landed files day by day to a versioned station table, each
    run merging only files not applied before; the table after the last run."""
    snapshots = _snapshots(spark, root)
    table = StationStatsTable(spark, fresh_dir(spark, "incremental-stats"))
    for r in arrival_runs(snapshots, run_seconds):
        table.apply(snapshots.where(arrival_range(r, run_seconds)))
    return table.read()


def station_empty_full_share(spark: SparkSession, root: str) -> DataFrame:
    """How often each station had no bike or no free dock."""
    return stats.empty_full_share(_snapshots(spark, root))


STATION_EMPTY_FULL_SHARE_SQL = """
SELECT number AS stationcode, name, count(*) AS snapshots,
       CASE WHEN count(available_bikes) > 0
            THEN count(CASE WHEN available_bikes = 0 THEN 1 END) / count(available_bikes) END AS empty_share,
       CASE WHEN count(available_bike_stands) > 0
            THEN count(CASE WHEN available_bike_stands = 0 THEN 1 END) / count(available_bike_stands) END AS full_share
FROM station_snapshots GROUP BY number, name"""


def station_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Daily bike turnover per station: how much its stock moved."""
    return stats.daily_turnover(_events(spark, root, ["contract"]))


STATION_TURNOVER_SQL = f"""
WITH polls AS (
    SELECT contract, number AS stationcode, ts, CAST(ts AS DATE) AS day, avg(available_bikes) AS bikes
    FROM (SELECT *, {_sql.stamp_ts('collection_timestamp')} AS ts FROM station_snapshots) s
    WHERE ts IS NOT NULL AND available_bikes IS NOT NULL AND number IS NOT NULL
    GROUP BY contract, number, ts),
steps AS (
    SELECT *, abs(bikes - lag(bikes) OVER (PARTITION BY contract, stationcode, day ORDER BY ts)) AS change
    FROM polls)
SELECT contract, stationcode, day, count(*) AS polls, coalesce(sum(change), 0.0) AS turnover
FROM steps GROUP BY contract, stationcode, day"""
