"""Steps that would hold most of a large file in one task come after rows are dealt out."""

import os

import pytest
from pyspark.sql import functions as F

from dockstats.operators import lateness, readings, rebalancing
from dockstats.sources.landing import land_snapshots, read_landed_json
from dockstats.streaming import file_windows


@pytest.fixture()
def snapshots(spark):
    rows = spark.range(3000).select(
        F.lit("Test").alias("contract"),
        (F.col("id") % 50).cast("int").alias("number"),
        F.lit("Test").alias("contract_name"),
        F.concat(F.lit("S"), F.col("id") % 50).alias("name"),
        F.lit("1 Main Street").alias("address"),
        *[F.lit(n).alias(c) for c, n in (("bike_stands", 10), ("available_bike_stands", 4), ("available_bikes", 6))],
        F.lit("OPEN").alias("status"),
        F.col("id").alias("last_update"),
        F.format_string("20240101_%02d%02d00", (F.col("id") / 250).cast("int"), F.col("id") % 60).alias("collection_timestamp"),
        F.struct(F.lit(1.5).alias("lat"), F.lit(2.5).alias("lng")).alias("position"),
    )
    return rows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_the_latest_rows_are_compared_whole(snapshots):
    plan = _plan(readings.current_state(snapshots))
    assert "BroadcastHashJoin" in plan[plan.rindex("SortAggregate") :]


def test_plans_of_moves_start_from_the_latest_rows(snapshots):
    plan = _plan(rebalancing.rebalancing_plan(readings.current_state(snapshots)))
    assert "BroadcastHashJoin" in plan[plan.rindex("SortAggregate") :]


def test_readings_are_dealt_out_before_they_are_compared(snapshots):
    plan = _plan(readings.station_outages(snapshots))
    assert "Exchange hashpartitioning" in plan[plan.rindex("SortAggregate") :]


def test_window_pairs_are_dealt_out_before_they_are_added_up(snapshots):
    events = snapshots.select(
        "name", F.col("number").alias("stationcode"), "available_bikes", "available_bike_stands",
        F.to_timestamp("collection_timestamp", "yyyyMMdd_HHmmss").alias("ts"), F.lit("f").alias("file_name"),
        F.lit("2024-01-01").cast("timestamp").alias("arrived_at"),
    )
    plan = _plan(lateness.replayed_window_stats(events))
    assert "Exchange hashpartitioning(window" in plan[plan.rindex("partial_avg") :]


def test_streamed_lines_are_dealt_out_before_they_are_parsed(snapshots):
    lines = snapshots.coalesce(1).select(
        F.col("name").alias("file_name"), F.timestamp_seconds("last_update").alias("arrived_at"), F.to_json(F.struct("*")).alias("line")
    )
    plan = _plan(file_windows._slots(lines))
    assert "Exchange hashpartitioning" in plan[plan.rindex("HashAggregate") :]


def test_landed_files_are_compressed(spark, scratch, snapshots):
    root = os.path.join(scratch, "landing")
    land_snapshots(snapshots, root)
    files = [os.path.join(folder, f) for folder, _, names in os.walk(root) for f in names if f.startswith("part-")]
    text = sum(map(len, (r.line for r in snapshots.select(F.to_json(F.struct("*")).alias("line")).collect())))
    assert 0 < sum(map(os.path.getsize, files)) < text / 5
    assert read_landed_json(spark, root).select(snapshots.columns).exceptAll(snapshots).count() == 0
