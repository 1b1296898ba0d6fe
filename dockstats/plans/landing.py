"""Batch jobs over the landing zone, given as its lines (``landed_lines``).

A production landing zone is a folder tree of JSON-lines files; the same
typing applies to it through :func:`dockstats.sources.landing.read_landed_snapshots`.
Here the zone arrives as a table of its lines, one row per line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstats.operators import quality, stats
from dockstats.session import fresh_dir
from dockstats.sources.landing import parse_snapshot_lines
from dockstats.sources.store import Store, read_results, write_results
from dockstats.sources.tables import read_table

STATION_TABLE = "station_stats"
GLOBAL_TABLE = "global_stats"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_lines")


def landed_snapshots(lines: DataFrame) -> DataFrame:
    """Typed snapshots of landed lines, with contract, file_name and line_no."""
    return parse_snapshot_lines(lines, keep=["contract", "file_name", "line_no"])


def read_landed_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank landed line typed under the declared schema."""
    return landed_snapshots(_lines(spark, root))


@dataclass(frozen=True)
class BatchStatsResult:
    store: Store
    station_table: str = STATION_TABLE
    global_table: str = GLOBAL_TABLE


def run_batch_stats(snapshots: DataFrame, store: Store) -> BatchStatsResult:
    """The batch job: replace the station table, then, in its own write, the
    one-row global table.  Both are pure functions of the input, so a rerun
    leaves them unchanged."""
    write_results(stats.station_stats(snapshots), store, STATION_TABLE, "overwrite")
    write_results(stats.global_stats(snapshots), store, GLOBAL_TABLE, "overwrite")
    return BatchStatsResult(store)


def _run_batch_job(spark: SparkSession, root: str) -> Store:
    store = Store(fresh_dir(spark, "batch-stats"))
    run_batch_stats(read_landed_snapshots(spark, root), store)
    return store


def batch_station_stats(spark: SparkSession, root: str) -> DataFrame:
    """Run the batch job into a new store; the stored station table."""
    return read_results(spark, _run_batch_job(spark, root), STATION_TABLE)


def batch_global_stats(spark: SparkSession, root: str) -> DataFrame:
    """Run the batch job into a new store; the stored global table."""
    return read_results(spark, _run_batch_job(spark, root), GLOBAL_TABLE)


def quarantine_lines(lines: DataFrame, store: Store, quarantine: str = "quarantine", clean: str = "clean_lines") -> None:
    """Write failing lines (with their reason) and passing lines to two
    separate tables.  Each line is checked once: the checked lines are kept
    for both writes (spilling to disk as needed)."""
    checked = quality.with_line_reason(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        failing = checked.where(F.col("reason").isNotNull())
        write_results(failing.select("file_name", "line_no", "contract", "reason", "line"), store, quarantine,
                      "overwrite")
        write_results(checked.where(F.col("reason").isNull()).drop("reason"), store, clean, "overwrite")
    finally:
        checked.unpersist()


def invalid_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the landing zone's failing lines; the quarantine table."""
    store = Store(fresh_dir(spark, "quarantine"))
    quarantine_lines(_lines(spark, root), store)
    return read_results(spark, store, "quarantine")
