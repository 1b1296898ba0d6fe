"""Dashboard refresh stores every view exactly as the views compute it."""

import os

import pytest

from dockstats.operators import views
from dockstats.plans.documents import DASHBOARD_VIEWS, refresh_dashboard
from dockstats.sources.store import Store, read_results
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root


@pytest.mark.parametrize("pick_name", [False, True])
def test_refresh_matches_views(spark, scratch, pick_name):
    docs = spark.read.parquet(f"{data_root('odd')}/window_documents.parquet")
    frame = views.window_frame(docs)
    name = views.station_names(frame).first().name if pick_name else None
    root = os.path.join(scratch, "dash")
    summary = {r.view: r.rows for r in refresh_dashboard(frame, root, name).collect()}
    assert set(summary) == set(DASHBOARD_VIEWS)
    chosen = views.filter_station(frame, name)
    expected = {
        "station_names": views.station_names(frame),
        "kpis": views.kpis(chosen),
        "availability_series": views.availability_series(chosen),
        "top_stations": views.top_stations(chosen),
        "availability_long": views.availability_long(chosen),
        "hourly_profile": views.hourly_profile(chosen),
        "window_preview": views.window_preview(chosen),
    }
    for view, df in expected.items():
        stored = read_results(spark, Store(root), view)
        want = spark_rows(df)
        assert summary[view] == len(want)
        assert_same_rows(spark_rows(stored), want)
