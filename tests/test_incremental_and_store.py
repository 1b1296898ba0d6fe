"""Incremental station statistics, the result store and the reland round trip."""

import os

from pyspark.sql import functions as F

from dockstats.operators import stats
from dockstats.operators.incremental import StationStatsTable
from dockstats.plans import snapshots as snapshot_queries
from dockstats.sources.store import Store, from_rows, read_results, write_results
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root


def _snapshots(spark, sf="odd"):
    return spark.read.parquet(f"{data_root(sf)}/station_snapshots.parquet")


def test_incremental_equals_full_recompute(spark):
    root = data_root("odd")
    got = snapshot_queries.incremental_station_stats(spark, root)
    assert_same_rows(spark_rows(got), spark_rows(stats.station_stats(_snapshots(spark))))


def test_runs_of_any_size_and_reapplied_files(spark, scratch):
    snaps = _snapshots(spark, "sf0.001")
    table = StationStatsTable(spark, os.path.join(scratch, "table"))
    hour = F.floor(F.unix_seconds("arrived_at") / 3600)
    hours = sorted(r[0] for r in snaps.select(hour).distinct().collect())
    for lo in range(0, len(hours), 5):
        table.apply(snaps.where(hour.isin(hours[lo:lo + 5])))
    version = table.current_version()
    assert table.apply(snaps) == version
    assert_same_rows(spark_rows(table.read()), spark_rows(stats.station_stats(snaps)))


def test_uncommitted_version_is_ignored(spark, scratch):
    snaps = _snapshots(spark, "sf0.001")
    root = os.path.join(scratch, "table")
    table = StationStatsTable(spark, root)
    table.apply(snaps.where(F.col("arrived_at") < F.lit("2024-03-04 12:00:00").cast("timestamp")))
    # A run that stopped before its commit marker leaves a version folder
    # without the marker; it must not count.
    stale = os.path.join(root, "v=00000001", "state")
    stats.station_stats(snaps).write.parquet(stale)
    assert table.current_version() == 0
    table.apply(snaps)
    assert_same_rows(spark_rows(table.read()), spark_rows(stats.station_stats(snaps)))


def test_store_append_and_overwrite(spark, scratch):
    store = Store(os.path.join(scratch, "store"))
    rows = from_rows(spark, [("Station A", 10), ("Station B", 5)], "name string, bikes bigint")
    write_results(rows, store, "check", "append")
    assert read_results(spark, store, "check").count() == 2
    write_results(rows, store, "check", "append")
    assert read_results(spark, store, "check").count() == 4
    write_results(rows, store, "check", "overwrite")
    assert read_results(spark, store, "check").count() == 2


def test_reland_round_trip_is_exact(spark):
    root = data_root("odd")
    got = snapshot_queries.reland_snapshots(spark, root)
    cols = [f.name for f in got.schema.fields]
    expected = _snapshots(spark).select(*cols)
    diff_a = got.exceptAll(expected).count()
    diff_b = expected.exceptAll(got).count()
    assert (diff_a, diff_b) == (0, 0)
    assert got.count() == expected.count()


def test_batch_job_rerun_leaves_tables_unchanged(spark, scratch):
    from dockstats.plans.landing import run_batch_stats
    from dockstats.sources.landing import parse_snapshot_lines

    lines = spark.read.parquet(f"{data_root('sf0.001')}/landed_lines.parquet")
    snaps = parse_snapshot_lines(lines)
    store = Store(os.path.join(scratch, "store"))
    run_batch_stats(snaps, store)
    first = spark_rows(read_results(spark, store, "station_stats"))
    run_batch_stats(snaps, store)
    assert_same_rows(spark_rows(read_results(spark, store, "station_stats")), first)
    assert read_results(spark, store, "global_stats").count() == 1
