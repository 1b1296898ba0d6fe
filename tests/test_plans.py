"""Physical plans: built-in expressions only, pruned and pushed-down scans,
top-k without a global sort, one shuffle per aggregation."""

import pytest

from dockstats.plans import documents, feed, landing, snapshots
from tests.conftest import data_root

LAZY = [
    (snapshots, "station_stats"), (snapshots, "window_stats"), (snapshots, "finalized_window_stats"),
    (snapshots, "late_row_report"), (snapshots, "station_identity_report"), (snapshots, "snapshot_top_stations"),
    (documents, "kpis"), (documents, "hourly_profile"), (documents, "top_stations"), (documents, "window_preview"),
    (documents, "repeated_window_documents"), (documents, "approx_daily_stations"),
    (landing, "read_landed_snapshots"), (feed, "explode_payloads"), (feed, "rejected_payloads"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", LAZY, ids=[n for _, n in LAZY])
def test_no_python_in_the_plan(spark, module, name):
    plan = _plan(getattr(module, name)(spark, data_root("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, name


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(snapshots.station_stats(spark, data_root("sf0.001")))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    for c in ("number", "name", "bike_stands", "available_bikes", "available_bike_stands"):
        assert c in read
    for c in ("address", "position", "file_name", "last_update", "status"):
        assert c not in read


def test_station_filter_reaches_the_scan(spark):
    plan = _plan(documents.filter_station(spark, data_root("sf0.001"), "00001 - X"))
    assert "PushedFilters: [IsNotNull(name), EqualTo(name,00001 - X)]" in plan


def test_rankings_are_distributed_top_k(spark):
    for df in (documents.top_stations(spark, data_root("sf0.001")),
               documents.window_preview(spark, data_root("sf0.001")),
               documents.hourly_profile(spark, data_root("sf0.001"))):
        plan = _plan(df)
        assert "TakeOrderedAndProject" in plan


def test_hourly_profile_is_one_aggregation(spark):
    plan = _plan(documents.hourly_profile_all_names(spark, data_root("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1


def test_incremental_runs_push_the_arrival_range(spark):
    df = spark.read.parquet(f"{data_root('sf0.001')}/station_snapshots.parquet")
    plan = _plan(df.where(snapshots.arrival_range(19786)))
    pushed = plan[plan.index("PushedFilters"):].split("]")[0]
    assert "GreaterThanOrEqual(arrived_at" in pushed and "LessThan(arrived_at" in pushed
