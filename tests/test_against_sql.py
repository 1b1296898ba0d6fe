"""Each query with a DuckDB statement returns the same rows as DuckDB over
the same tables, at two scales and on the table copy with odd rows."""

import pytest

from dockstats.plans import documents, feed, landing, snapshots, stations
from tests.compare import assert_matches_sql, duck
from tests.conftest import data_root

ORDERED = {"snapshot_preview", "window_preview", "station_names", "availability_series", "snapshot_availability_series"}


def _cases():
    for module in (snapshots, documents, landing, feed, stations):
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and hasattr(module, attr[:-4].lower()):
                yield pytest.param(module, attr[:-4].lower(), attr, id=attr[:-4].lower())


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,query,sql_name", list(_cases()))
def test_query_matches_sql(spark, sf, module, query, sql_name):
    root = data_root(sf)
    df = getattr(module, query)(spark, root)
    assert_matches_sql(df, duck(root), getattr(module, sql_name), ordered=query in ORDERED)


def test_daily_station_estimate_within_five_percent(spark):
    root = data_root("odd")
    got = {r["day"].toordinal(): r["stations_estimate"] for r in documents.approx_daily_stations(spark, root).collect()}
    con = duck(root)
    exact = {d.toordinal(): n for d, n in con.sql(documents.EXACT_DAILY_STATIONS_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n
